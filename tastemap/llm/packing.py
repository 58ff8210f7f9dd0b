"""Pack documents into training sequences of a fixed number of tokens.

Only the number of pieces of each length matters for how well they fit, and
there are at most as many lengths as a sequence has tokens.  The plan is made
from those counts: the longest piece leaves a gap, and an index of single,
pair and triple length sums gives the pieces that fill it exactly; as many
sequences are made alike as the counts allow.  A gap without an exact complement
gets the piece that fits it best first.  Pieces then take their places in the
plan by their rank among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.encode import batches, encoder
from tastemap.llm.rows import give_back, name
from tastemap.storage import materialize

SEQUENCE_TOKENS = 1024
#: Words that a worker remembers within a task if it is to forget them afterwards.
REMEMBERED_BRIEFLY = 200_000
#: Parts in which the pieces of one length are ranked, so that no task ranks all of them.
RANK_BUCKETS = 1024

#: Sequences filled alike: how many, and the (length, copies) in each, in order.
Group = tuple[int, list[tuple[int, int]]]


def _exact(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``, the longest ones first."""
    if left[gap]:
        return (gap,)
    lengths = np.flatnonzero(left[: gap + 1])[::-1]
    rest = gap - lengths
    for one, two in zip(lengths[left[rest] > 0].tolist(), rest[left[rest] > 0].tolist()):
        if one != two or left[one] > 1:
            return one, two
    for one in lengths.tolist():
        two = lengths[(lengths <= one) & (lengths < gap - one)]
        three = gap - one - two
        for pair in np.flatnonzero((left[three] > 0) & (three <= two)).tolist():
            found = (one, int(two[pair]), int(three[pair]))
            if all(left[length] >= found.count(length) for length in found):
                return found
    return None


def plan(counts: dict[int, int], capacity: int) -> list[Group]:
    """Groups of sequences that hold ``counts[length]`` pieces of every length, each once.

    A sequence starts with the longest piece left.  If no combination fills the
    gap exactly, the longest piece that fits goes in and the search goes on.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    groups: list[Group] = []
    while left.any():
        spare, gap, held = left.copy(), capacity, Counter()
        while len(fits := np.flatnonzero(spare[: gap + 1])):
            exact = _exact(spare, gap) if held else None
            for length in exact or (int(fits[-1]),):
                spare[length] -= 1
                gap -= length
                held[length] += 1
            if exact:
                break
        alike = min(int(left[length]) // copies for length, copies in held.items())
        for length, copies in held.items():
            left[length] -= alike * copies
        groups.append((alike, list(held.items())))
    return groups


def places(groups: list[Group]) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go by rank: (length, first rank, end rank, first sequence, copies, offset)."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for alike, held in groups:
        offset = 0
        for length, copies in held:
            low = ranks[length]
            ranks[length] += alike * copies
            rows.append((length, low, ranks[length], sequence, copies, offset))
            offset += length * copies
        sequence += alike
    return rows


def _lengths(total: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: all full but the first, which holds the remainder."""
    return [(total - 1) % capacity + 1] + [capacity] * ((total - 1) // capacity)


def _tokenized(texts: DataFrame, tokenizer: str, end_id: int, capacity: int, forget: bool) -> DataFrame:
    """(doc_id, pieces array<struct<start, length, ids_crc32>>)."""
    end = np.array([end_id], "<u4").tobytes()
    remembered = REMEMBERED_BRIEFLY if forget else None
    piece = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def cut(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for part in batches(batch.column(1)):
                for ids in encoder(tokenizer, remembered).encode([text for _, text in part]):
                    ids, at, pieces = ids + end, 0, []
                    for length in _lengths(len(ids) // 4, capacity):
                        part_ids = memoryview(ids)[4 * at : 4 * (at + length)]
                        pieces.append({"start": at, "length": length, "ids_crc32": zlib.crc32(part_ids)})
                        at += length
                    out.append(pieces)
            yield pa.record_batch([batch.column(0), pa.array(out, pa.list_(piece))], names=["doc_id", "pieces"])
        if forget:
            encoder.cache_clear()
            give_back()

    schema = "doc_id long, pieces array<struct<start: long, length: long, ids_crc32: long>>"
    return texts.mapInArrow(cut, schema)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    forget: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack every whole text, encoded and followed by ``end_id``, into sequences of ``capacity`` tokens.

    Returns a row for each piece: doc_id, piece (from 0), start (tokens of the
    document before it), length, ids_crc32 (of its ids as little-endian
    unsigned 32-bit integers), sequence_id and offset.  Only documents longer
    than a sequence are cut, into full pieces behind one that holds the
    remainder.  The pieces of a sequence follow one another without a gap from
    offset 0.  Python workers remember encoded words for their next task; with
    ``forget`` they don't, which takes more time and leaves memory to others.

    Null and empty texts are pieces of one token.  Rows with null or repeated
    ids are packed as documents of their own, copies included.  The same rows
    give the same packing.
    """
    spark = docs.sparkSession
    text = F.coalesce(name(text_column).cast("binary"), F.lit(b"")).alias("text")
    texts = docs.select(name(id_column).cast("long").alias("doc_id"), text)
    tokenized = materialize(_tokenized(texts, tokenizer, end_id, capacity, forget), "pieces")
    pieces = tokenized.select("doc_id", F.posexplode("pieces").alias("piece", "at")).select("doc_id", "piece", "at.*")

    # A length may hold many of the pieces, so ranks are taken in buckets and shifted.
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_BUCKETS)))
    sizes = pieces.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = pieces.withColumn("nth", F.row_number().over(within) - 1).join(shifts, ["length", "bucket"])
    ranked = ranked.withColumn("rank", F.col("nth") + F.col("shift"))

    # At most one count for each length, and a plan whose size follows from the capacity alone.
    counts = {row["length"]: row["count"] for row in sizes.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    schema = "length long, low long, high long, sequence long, copies long, place long"
    slots = spark.createDataFrame(places(plan(counts, capacity)), schema)
    inside = (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    placed = ranked.alias("r").join(F.broadcast(slots.alias("s")), (F.col("r.length") == F.col("s.length")) & inside)
    nth = F.col("rank") - F.col("low")
    return placed.select(
        *["doc_id", "piece", "start", "r.length", "ids_crc32"],
        (F.col("sequence") + F.floor(nth / F.col("copies"))).alias("sequence_id"),
        (F.col("place") + nth % F.col("copies") * F.col("r.length")).alias("offset"),
    )
