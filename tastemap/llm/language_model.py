"""Score texts with an n-gram model that runs as a weighted backoff automaton.

Every n-gram of the training texts, from its first occurrence on, is a state.
From a state, a word leads along an arc with its probability to the next state;
where there is no arc, a failure arc leads to the state of the shorter context
at a cost.  With c(h) the count of a context h and k the weight of its order,

    P(w | h) = (c(h w) + k P(w | shorter h)) / (c(h) + k)

gives both: the failure arc of h weighs k / (c(h) + k), and the probabilities of
all words after any context add up to one.  States are told apart by hashes of
their n-grams, which get longer as the corpus grows (see ``SPARE_BITS``).

The automaton grows with the corpus, so no task holds it.  Texts are dealt into
batches, and each batch sends the distinct n-grams it holds to the tasks that
count them, by ranges of their hashes.  These add up the counts of all batches
and send each batch back the totals of its own n-grams: the part of the
automaton that its texts run through.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.rows import KEY, RECORD, give_back, keyed
from tastemap.storage import materialize

ORDER = 3
#: How much the shorter context weighs against the counts after a context of one
#: word, of two words and so on (the last for all longer ones).
WEIGHTS = (1000.0, 10.0)

#: Takes the place of the end of a text, which no word can equal.
END = b"\n"
#: Tokens that are hashed at a time, and for which a range of hashes is made.
TOKENS_AT_ONCE = 1 << 20
#: Tokens of a batch of texts; a longer text is a batch of its own.
BATCH_TOKENS = 1 << 21
#: Bits that the hash of an n-gram of several words has beyond those that number the corpus's tokens.
#: At any corpus size, an n-gram then shares its hash with another one in at most 1 of 2**24 cases.
SPARE_BITS = 24
#: Odd, so that different contexts stay different when multiplied.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: bytes) -> list[bytes]:
    """Words with A-Z lower-cased, split at ASCII white space, and the end."""
    return [*text.lower().split(), END]


def token_hashes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False).astype(np.uint64)


def _many(batches: Iterator[pa.RecordBatch], text_column: int = 0):
    """Hashed tokens of several texts at a time: (row in the batch, batch, hashes) lists."""
    for batch in batches:
        words, sizes, first = [], [], 0
        for row, text in enumerate(batch.column(text_column)):
            found = tokens(text.as_py())
            words += found
            sizes.append(len(found))
            if len(words) >= TOKENS_AT_ONCE or row == batch.num_rows - 1:
                yield batch.slice(first, row + 1 - first), np.array(sizes), token_hashes(words)
                words, sizes, first = [], [], row + 1


def pack(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with their first bytes together, then their second bytes and so on."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    # A frame for each plane, as together they would share one code.
    compress = zstandard.ZstdCompressor(level=1).compress
    return b"".join(compress(plane.tobytes()) for plane in planes)


def unpack(packed: bytes) -> np.ndarray:
    frames = zstandard.ZstdDecompressor().stream_reader(packed, read_across_frames=True)
    planes = np.frombuffer(frames.read(), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _unpacked(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    return [unpack(value.as_py()) for value in column]


def _batches(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of BATCHES: texts as numbered words, those to learn from apart from those held out."""
    serial = itertools.count(TaskContext.get().partitionId() << 32)

    def batch(held_out: bool, parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        keys, sizes, hashes = map(np.concatenate, zip(*parts))
        words, numbers, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        # Common words get small numbers, which pack well.
        order = np.argsort(-counts)
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        packed = [pack(values) for values in (keys, sizes, words[order], ranks[numbers])]
        values = [next(serial), held_out, len(hashes), *packed]
        return pa.record_batch([pa.array([value]) for value in values], names=BATCH_COLUMNS)

    held: dict[bool, list[tuple[np.ndarray, ...]]] = {False: [], True: []}
    for rows, sizes, hashes in _many(texts, 1):
        out = np.asarray(rows.column(2).to_numpy(zero_copy_only=False), bool)
        for side, parts in held.items():
            here = out == side
            if not here.any():
                continue
            parts.append((np.asarray(rows.column(0))[here], sizes[here], hashes[np.repeat(here, sizes)]))
            if sum(len(part[2]) for part in parts) >= BATCH_TOKENS:
                yield batch(side, parts)
                parts.clear()
    for side, parts in held.items():
        if parts:
            yield batch(side, parts)
            parts.clear()
    give_back()


BATCHES = "batch long, held_out boolean, n_tokens long, keys binary, sizes binary, words binary, numbers binary"
BATCH_COLUMNS = [column.split()[0] for column in BATCHES.split(", ")]


def gram_bits(n_tokens: int) -> int:
    """Bits of the hashes of n-grams of several words in a corpus of that size."""
    return min(n_tokens.bit_length() + SPARE_BITS, 64)


def _grams(words: np.ndarray, sizes: np.ndarray, order: int, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the hash of the n-gram that ends at each token, and where the text has one.

    Single words keep all 64 bits, n-grams of several words the first ``bits``.
    """
    kept = np.uint64((1 << 64) - (1 << 64 - bits))
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = words
    for longer in range(order):
        if longer:
            grams = np.concatenate((words[:1], grams[:-1])) * FACTOR + words
        yield grams & kept if longer else grams, place >= longer


def _asked(order: int, ranges: int, bits: int):
    """Rows (part, size, batch, grams, counts): the distinct n-grams of each batch by hash range."""
    bounds = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges) if ranges > 1 else np.zeros(0, np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for row in range(rows.num_rows):
                number, held_out, sizes, words, numbers = (rows.column(at)[row].as_py() for at in range(5))
                tokens = unpack(words)[unpack(numbers)]
                for size, (grams, whole) in enumerate(_grams(tokens, unpack(sizes).astype(np.int64), order, bits), 1):
                    found, counts = np.unique(grams[whole], return_counts=True)
                    if held_out:
                        counts = np.zeros_like(counts)
                    cuts = np.searchsorted(found, bounds)
                    # Sorted hashes are packed as steps from one to the next.
                    steps = [pack(np.diff(part, prepend=np.uint64(0))) for part in np.split(found, cuts)]
                    yield pa.record_batch(
                        [
                            pa.array(np.arange(ranges)),
                            pa.array(np.full(ranges, size)),
                            pa.array(np.full(ranges, number)),
                            pa.array(steps, pa.binary()),
                            pa.array([pack(part) for part in np.split(counts, cuts)], pa.binary()),
                        ],
                        names=["part", "size", "batch", "grams", "counts"],
                    )
                give_back()

    return ask


def _answered(rows: pa.Table) -> pa.Table:
    """The training counts of the n-grams that each batch asked for, and sums over the range."""
    asked = [np.cumsum(steps, dtype=np.uint64) for steps in _unpacked(rows["grams"])]
    grams, at = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(at, np.concatenate(_unpacked(rows["counts"])), len(grams)).astype(np.int64)
    ends = np.cumsum([len(part) for part in asked])
    sums = {"total": counts.sum(), "distinct": (counts > 0).sum(), "once": (counts == 1).sum()}
    return pa.table(
        {name: rows[name] for name in ("part", "size", "batch")}
        | {"counts": pa.array([pack(part) for part in np.split(counts[at], ends[:-1])], pa.binary())}
        | {name: pa.array(np.full(len(asked), value, np.int64)) for name, value in sums.items()}
    )


def probabilities(counts: list[np.ndarray], total: int, once: int) -> np.ndarray:
    """The probability of each token after the ones before it.

    ``counts`` has, for each order, the training count of the n-gram that ends
    at each token, -1 where the text is too short for one.  All words not seen
    in training are one symbol, as probable as the words seen once.
    """
    unknown = (once + 1) / (total + 2)
    found = np.where(counts[0] > 0, counts[0] / max(total, 1) * (1 - unknown), unknown)
    for longer in range(1, len(counts)):
        weight = WEIGHTS[min(longer, len(WEIGHTS)) - 1]
        context = np.concatenate(([0], counts[longer - 1][:-1]))
        after = (counts[longer] + weight * found) / (context + weight)
        found = np.where(counts[longer] >= 0, after, found)
    return found


SCORES = f"{KEY} long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _scored(order: int, bits: int):
    def score(batch: pa.Table, answers: pa.Table) -> pa.Table:
        """The sums of each text of a batch, from the counts of all its n-grams."""
        give_back()
        keys, sizes, words, numbers = (unpack(batch[name][0].as_py()) for name in ("keys", "sizes", "words", "numbers"))
        sizes = sizes.astype(np.int64)
        answers = answers.sort_by([("size", "ascending"), ("part", "ascending")])
        of = np.asarray(answers["size"])
        # Every batch asks every range for its words, so the sums over the ranges are those of the corpus.
        total, distinct, once = (int(np.asarray(answers[name])[of == 1].sum()) for name in ("total", "distinct", "once"))
        counts = []
        for size, (grams, whole) in enumerate(_grams(words[numbers], sizes, order, bits), 1):
            known = np.concatenate(_unpacked(answers["counts"].filter(pa.array(of == size)))).astype(np.int64)
            here = np.full(len(grams), -1)
            here[whole] = known[np.unique(grams[whole], return_inverse=True)[1]]
            counts.append(here)
        starts = np.cumsum(sizes) - sizes
        base = np.log10(counts[0] + 1) - np.log10(total + distinct + 1)
        columns = [
            keys.astype(np.int64),
            sizes,
            np.add.reduceat(counts[0] > 0, starts, dtype=np.int64),
            np.full(len(keys), total),
            np.add.reduceat(base, starts),
            np.add.reduceat(np.log10(probabilities(counts, total, once)), starts),
        ]
        return pa.table(columns, names=[column.split()[0] for column in SCORES.split(", ")])

    return score


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = ORDER,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Log-probabilities of every whole text under a model of those that aren't ``held_out``.

    Returns a row for each document: _row, doc_id, held_out, n_tokens (the end
    of the text is one), n_known (tokens seen in training), train_tokens,
    base_score (single words with one added to each count) and score (the
    automaton's log10 probability, all unknown words being one symbol).  Texts
    that the model learned from score higher than held-out ones, as their own
    n-grams are counted.

    Null and empty texts are an end alone.  A null ``held_out`` counts as
    false.  Rows with null or repeated ids are documents of their own.
    Without training texts every token is unknown.
    """
    row = docs.withColumn("_held_out", F.coalesce(held_out, F.lit(False)))
    texts = keyed(row, id_column, text_column).select(
        *[KEY, "text", F.col(RECORD).getField(id_column).cast("long").alias("doc_id")],
        F.col(RECORD).getField("_held_out").alias("held_out"),
    )
    batches = materialize(texts.select(KEY, "text", "held_out").mapInArrow(_batches, BATCHES), "text-batches")
    n_tokens = batches.agg(F.sum("n_tokens")).first()[0] or 0
    ranges = -(-n_tokens // TOKENS_AT_ONCE) or 1
    bits = gram_bits(n_tokens)
    asked = batches.select("batch", "held_out", "sizes", "words", "numbers").mapInArrow(
        _asked(order, ranges, bits), "part long, size long, batch long, grams binary, counts binary"
    )
    answers = asked.groupBy("part", "size").applyInArrow(
        _answered, "part long, size long, batch long, counts binary, total long, distinct long, once long"
    )
    sums = batches.groupBy("batch").cogroup(answers.groupBy("batch")).applyInArrow(_scored(order, bits), SCORES)
    return texts.select(KEY, "doc_id", "held_out").join(sums, KEY)
