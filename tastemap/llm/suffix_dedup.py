"""Remove strings that occur earlier in the corpus, with suffix arrays built block by block.

Only text that lies where strings can repeat is suffix-sorted.  Two rounds of
:mod:`tastemap.llm.windows` settle stretches that recur whole or not at all and
leave the text around the ends of repeats.  Tasks sort the suffixes of that
text one block at a time:

1. The suffixes at the places of a difference cover are ranked by doubling.
2. Suffixes are dealt into buckets by their first byte, and each bucket is
   sorted by itself on the next bytes.
3. Longer ties are resolved by the ranks of the two cover places that lie at
   the same distance behind both suffixes, so no comparison reads on.

Neighbours that share a whole string form a class.  The first member of every
class in a block goes on to meet its like from other blocks.
"""

from __future__ import annotations

import hashlib
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.rows import KEY, columns_of, keyed, unzipped, zipped
from tastemap.llm.windows import compared, covered, grouped, open_pieces, repeated_runs, whole, window_hashes
from tastemap.storage import materialize

MIN_BYTES = 100

#: A difference cover: every distance modulo PERIOD is the difference of two members.
PERIOD = 13
COVER = (0, 1, 3, 9)
#: For two places modulo PERIOD, the distance after which both lie in the cover.
SHIFT = [
    [next(d for d in range(PERIOD) if (i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER) for j in range(PERIOD)]
    for i in range(PERIOD)
]


def byte_grams(text: bytes) -> np.ndarray:
    """The 8 bytes from each place on as an integer that sorts as they do; zeros follow the end."""
    padded, out = text + bytes(8), np.empty(len(text), np.uint64)
    for at in range(min(8, len(text))):
        out[at::8] = np.frombuffer(padded, ">u8", count=(len(text) - at + 7) // 8, offset=at)
    return out


def cover_ranks(grams: np.ndarray, depth: int) -> np.ndarray:
    """Ranks of the suffixes at cover places by their first ``depth`` bytes or more; 0 elsewhere and past the end."""
    places = np.flatnonzero(np.isin(np.arange(len(grams) - PERIOD) % PERIOD, COVER))
    rank = np.zeros(len(grams) + depth + 2 * PERIOD, np.int64)
    order = np.lexsort((grams[places + PERIOD - 8], grams[places]))
    rest = places[order]
    new = (np.diff(grams[rest], prepend=0) != 0) | (np.diff(grams[rest + PERIOD - 8], prepend=0) != 0)
    rank[rest] = np.cumsum(new) + 1
    width = PERIOD
    while width < depth:
        pair = rank[places] * (len(rank) + 1) + rank[places + width]
        rank[places] = np.unique(pair, return_inverse=True)[1] + 1
        width *= 2
    return rank


def sorted_suffixes(grams: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the suffixes there, as far as their first ``depth`` bytes tell."""
    ranks = cover_ranks(grams, depth)
    rests = starts % PERIOD
    nexts = ranks[starts + np.array([shifts[at] for at, shifts in enumerate(SHIFT)])[rests]]

    def by_cover(a: int, b: int) -> int:
        shift = SHIFT[a % PERIOD][b % PERIOD]
        return int(ranks[a + shift]) - int(ranks[b + shift])

    heads = (grams[starts] >> np.uint64(56)).astype(np.int64)
    out = []
    for head in np.unique(heads):
        members = np.flatnonzero(heads == head)
        bucket, rest, rank = starts[members], rests[members], nexts[members]
        first, second = grams[bucket], grams[bucket + PERIOD - 8]
        order = np.lexsort((rank, rest, second, first))
        bucket, rest, rank, first, second = (x[order] for x in (bucket, rest, rank, first, second))
        tied = (first[1:] == first[:-1]) & (second[1:] == second[:-1])
        # Ties at places of one remainder are in the order of their next cover place already.
        mixed = np.flatnonzero(tied & (rest[1:] != rest[:-1]))
        lows = np.concatenate(([0], np.flatnonzero(~tied) + 1))
        highs = np.append(lows[1:], len(bucket))
        for tie in np.unique(np.searchsorted(lows, mixed, side="right") - 1):
            low, high = lows[tie], highs[tie]
            if high - low > 2:  # two are neighbours in either order
                new = np.flatnonzero((np.diff(rest[low:high]) != 0) | (np.diff(rank[low:high]) != 0)) + 1
                equals = np.split(bucket[low:high], new)
                equals.sort(key=cmp_to_key(lambda a, b: by_cover(int(a[0]), int(b[0]))))
                bucket[low:high] = np.concatenate(equals)
        out.append(bucket)
    return np.concatenate(out)


def _string_classes(min_bytes: int):
    def classes(texts: list[bytes]):
        sizes = np.array([len(text) - min_bytes + 1 for text in texts])
        # Texts start at multiples of the period, so copies tend to lie at places of one remainder.
        texts = [text + bytes(-len(text) % PERIOD) for text in texts]
        lengths = np.array([len(text) for text in texts])
        grams = byte_grams(b"".join(texts) + bytes(PERIOD))
        starts = np.repeat(np.cumsum(lengths) - lengths - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        order = sorted_suffixes(grams, starts, min_bytes)
        same = np.ones(len(order) - 1, bool)
        for at in [*range(0, min_bytes - 8, 8), min_bytes - 8]:
            values = grams[order + at]
            same &= values[1:] == values[:-1]
        kind = np.zeros(len(grams), np.int64)
        kind[order] = np.cumsum(np.concatenate(([True], ~same)))
        phrases, windows = window_hashes(grams, 8, min(32, min_bytes), min_bytes)
        return sizes, kind[starts], windows[starts], phrases[starts] ^ (phrases[starts + min_bytes - min(32, min_bytes)] << np.uint64(1))

    return classes


def _repeats(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Runs of strings that occur earlier; texts are narrowed down with anchors of a third and of most of the length."""
    short, long = min_bytes // 3, min_bytes - min_bytes // 6
    runs = materialize(repeated_runs(whole(texts), byte_grams, 8, short, min_bytes), "byte-runs")
    packed = whole(texts).withColumn("text", zipped("text"))
    near = materialize(open_pieces(packed, runs, min_bytes, unzipped, b""), "open-text")
    closer = materialize(repeated_runs(near, byte_grams, 8, long, min_bytes), "closer-runs")
    ends = open_pieces(near, closer, min_bytes, bytes, b"")
    known = runs.unionByName(closer).where(F.col("ref_doc").isNotNull())
    return known.unionByName(compared(ends, _string_classes(min_bytes)))


def _cut(min_bytes: int):
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, runs):
            text, gone, found = unzipped(text.as_py()), 0, 0
            kept = text
            if spans.is_valid:
                drop = covered(spans.as_py(), len(text), min_bytes)
                kept = np.frombuffer(text, np.uint8)[~drop].tobytes()
                gone = len(text) - len(kept)
                found = int(np.count_nonzero(drop[1:] > drop[:-1])) + int(drop[0])
            out.append((len(text), gone, found, kept, hashlib.sha256(kept).hexdigest()))
        total, gone, found, kept, digest = zip(*out) if out else ((), (), (), (), ())
        return pa.StructArray.from_arrays(
            [*(pa.array(x, pa.int64()) for x in (total, gone, found)), pa.array(kept, pa.binary()), pa.array(digest, pa.string())],
            names=["n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
        )

    return F.arrow_udf(cut, "n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each input row with what is left of its text: the input columns and a struct ``strings``.

    A byte goes if a string of ``min_bytes`` (24 or more) bytes that covers it
    also starts earlier, in a row with a smaller id or before it in the same
    row; strings are judged on the input and never cross rows.  ``strings`` has
    n_bytes, n_removed, n_spans (runs removed), kept (bytes; a cut may fall
    inside a character) and kept_sha256.

    Null texts count as empty.  Rows with null or repeated ids count as
    documents of their own, in (id, text) order with null ids last.  Of equal
    texts the first is kept whole.  An input column named ``strings`` is
    replaced.
    """
    if min_bytes < 24:
        raise ValueError("min_bytes must be 24 or more")
    texts = keyed(docs, id_column, text_column)
    runs = grouped(_repeats(texts, min_bytes))
    rest = columns_of(docs, without="strings")
    packed = texts.withColumn("text", zipped("text"))
    return packed.join(runs, KEY, "left").select(*rest, _cut(min_bytes)("text", "runs").alias("strings"))
