"""Near-duplicate documents by 64-bit SimHash fingerprints and Golay-code fuzzy hashing.

Fingerprints that differ in up to three bits are linked.  A fingerprint is cut
into three segments of at most 23 bits.  If two fingerprints differ in three
bits, at most one segment has more than one of them, so two segments are equal
but for one bit each.

The binary Golay code puts every 23-bit word within three bits of exactly one
codeword.  A segment is filed under that codeword's index, and looked up under
those of all codewords within four bits, six or so; segments one bit apart
always meet.  A join key is made of the indices of two segments.  Candidates
are then verified on all 64 bits.

Each distinct fingerprint takes part once, however many documents share it.
A task passes on only as many links as connect what it has found connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.llm.components import components, stars
from tastemap.llm.rows import KEY, RECORD, columns_of, give_back, keyed
from tastemap.storage import materialize

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

#: Generator polynomial of the binary Golay code.
GOLAY = 0b101011100011
#: Lowest bit and number of bits of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Fingerprints that a task files, and candidate pairs that it verifies, at a time.
PRINTS_AT_ONCE = 1 << 12
PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer; 0 without words.

    A-Z are lower-cased; words are split at ASCII white space.  A text with
    fewer words than a shingle is one shingle.
    """
    found = text.lower().split()
    if not found:
        return 0
    shingles = zip(*(found[at:] for at in range(words))) if len(found) >= words else (found,)
    join, digest = b" ".join, xxhash.xxh64_digest
    hashes = b"".join([digest(join(shingle), HASH_SEED) for shingle in shingles])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big", signed=True)


@lru_cache(maxsize=1)
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each value of the three bytes of a word, and the error of up to three bits with each remainder."""
    remainders = []
    for bit in range(24):
        rest = 1 << bit
        while rest.bit_length() > 11:
            rest ^= GOLAY << (rest.bit_length() - 12)
        remainders.append(rest)
    of_bytes = []
    for byte in range(3):
        found = np.zeros(1, np.uint16)
        for rest in remainders[8 * byte : 8 * byte + 8]:
            found = np.concatenate((found, found ^ np.uint16(rest)))
        of_bytes.append(found)
    errors = np.zeros(2048, np.int64)
    for flipped in (flipped for weight in range(4) for flipped in combinations(range(23), weight)):
        errors[np.bitwise_xor.reduce([remainders[bit] for bit in flipped] or [0])] = sum(1 << bit for bit in flipped)
    return np.array(of_bytes), errors


def nearest_codewords(words: np.ndarray) -> np.ndarray:
    """For each 23-bit word, the 12-bit index of the codeword within three bits of it."""
    (low, middle, high), errors = _golay_tables()
    remainder = low[words & 255] ^ middle[words >> 8 & 255] ^ high[words >> 16]
    return (words ^ errors[remainder]) >> 11


def near_codewords(segments: np.ndarray) -> np.ndarray:
    """A row of codeword indices for each segment: all within four bits of it, repeats as -1."""
    flips = np.array([0, *(1 << bit for bit in range(23))])
    found = np.sort(nearest_codewords(segments[:, None] ^ flips), axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, print, filed) under which fingerprints are filed and looked up."""
    for batch in batches:
        for at in range(0, batch.num_rows, PRINTS_AT_ONCE):
            prints = np.asarray(batch.column(0).slice(at, PRINTS_AT_ONCE))
            parts = [(prints >> low) & ((1 << size) - 1) for low, size in SEGMENTS]
            for nth, (one, two) in enumerate(combinations(parts, 2)):
                filed = nearest_codewords(one) << 12 | nearest_codewords(two)
                near = near_codewords(one)[:, :, None] << 12 | near_codewords(two)[:, None, :]
                row, left, right = np.nonzero(near >= 0)
                keys = np.concatenate((filed, near[row, left, right])) | nth << 24
                names = np.concatenate((prints, prints[row]))
                kind = np.arange(len(keys)) < len(filed)
                yield pa.record_batch([pa.array(keys), pa.array(names), pa.array(kind)], names=["key", "print", "filed"])


def _verify(max_bits: int):
    def links(keys: np.ndarray, prints: np.ndarray, filed: np.ndarray):
        """Linked pairs among rows in key order, a bounded number of candidates at a time."""
        file, look = np.flatnonzero(filed), np.flatnonzero(~filed)
        low, high = (np.searchsorted(keys[file], keys[look], side=side) for side in ("left", "right"))
        look, low, high = (x[high > low] for x in (look, low, high))
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        ends = np.cumsum(high - low)
        at = 0
        while at < len(look):
            to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE)))
            size = high[at:to] - low[at:to]
            nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            one, two = np.repeat(prints[look[at:to]], size), prints[file[np.repeat(low[at:to], size) + nth]]
            near = (one != two) & (np.bitwise_count((one ^ two).view(np.uint64)) <= max_bits)
            one, two = stars(one[near], two[near])
            a.append(one)
            b.append(two)
            at = to
        return stars(np.concatenate(a), np.concatenate(b))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [np.asarray(batch.column(0)), np.asarray(batch.column(1)), batch.column(2).to_numpy(zero_copy_only=False)]
            held = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole:
                yield pa.record_batch(list(map(pa.array, links(*(x[:whole] for x in held)))), names=["node", "low"])
                held = [x[whole:] for x in held]
        if held is not None:
            yield pa.record_batch(list(map(pa.array, links(*held))), names=["node", "low"])
        del held
        give_back()

    return verify


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (node, low) that connect all distinct fingerprints within ``max_bits`` (3 or fewer) bits of each other."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    keys = prints.select("print").distinct().mapInArrow(_keys, "key long, print long, filed boolean")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(_verify(max_bits), "node long, low long")


def near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The group of near-duplicates of each row: (_row, doc_id, fingerprint, first_row, component_id).

    ``fingerprint`` has 16 hexadecimal digits.  Documents are in one group if
    links of up to ``max_bits`` differing bits lead from one to the other.
    ``component_id`` is the smallest id in the group and ``first_row`` the
    smallest row key, which are the same where ids are unique.

    Null, empty and blank texts have fingerprint 0 and are linked like others.
    Rows with null or repeated ids are documents of their own; null ids are
    never the smallest unless all in the group are null.
    """

    return _groups(keyed(docs, id_column, text_column), words, max_bits, id_column)


def _groups(texts: DataFrame, words: int, max_bits: int, id_column: str) -> DataFrame:
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(text.as_py(), words) for text in batch.column(2)], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), found], names=[KEY, "doc_id", "print"])

    texts = texts.select(KEY, F.col(RECORD).getField(id_column).cast("long").alias("doc_id"), "text")
    found = materialize(texts.mapInArrow(prints, f"{KEY} long, doc_id long, print long"), "fingerprints")
    roots = components(linked_prints(found, max_bits)).select(F.col("node").alias("print"), F.col("low").alias("root"))
    rooted = found.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = rooted.groupBy("root").agg(F.min(KEY).alias("first_row"), F.min("doc_id").alias("component_id"))
    digits = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return rooted.join(firsts, "root").select(KEY, "doc_id", digits, "first_row", "component_id")


def first_of_each_group(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id."""
    texts = keyed(docs, id_column, text_column)
    groups = _groups(texts, words, max_bits, id_column)
    kept = groups.where(F.col(KEY) == F.col("first_row")).select(KEY)
    return texts.join(kept, KEY, "left_semi").select(*columns_of(docs))
