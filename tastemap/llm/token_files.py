"""Token ids of a corpus in compressed bit or byte planes.

The ids of all documents, in id order, form one long sequence.  It is cut into
blocks of a fixed number of ids.  In each block the first bytes (or bits) of
all ids are stored together, then the second ones and so on, and every such
plane is compressed by itself with zstandard: the high planes hardly vary and
shrink to little.

The files are Parquet, so they can lie in any store that Spark writes to and a
lost task leaves nothing behind.  A row holds whole documents: their ids and
lengths, the compressed planes end to end (``data``) and the index of its
blocks (``blocks``: number of ids and size of each plane).  ``shards.parquet``
says where in the sequence each part of the table starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.llm.encode import batches, encoder
from tastemap.llm.rows import KEY, RECORD, keyed

BLOCK_IDS = 1 << 16
#: A row is closed once it holds this many ids.
ROW_IDS = 1 << 20

SCHEMA = (
    "shard int, first long, ids long, docs array<long>, lengths array<long>, "
    "blocks array<struct<ids int, planes array<int>>>, data binary"
)


def to_planes(ids: np.ndarray, bits: bool) -> np.ndarray:
    """The byte or bit planes of 32-bit ids, one row each."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return np.concatenate([np.packbits((planes >> bit) & 1, axis=1) for bit in range(8)]) if bits else planes


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ids that :func:`to_planes` made the planes from; 32 planes are bits, 4 are bytes."""
    rows = np.stack([np.frombuffer(plane, np.uint8) for plane in planes])
    if len(planes) == 32:
        split = np.unpackbits(rows, axis=1, count=count).reshape(8, 4, count)
        rows = np.bitwise_or.reduce(split << np.arange(8, dtype=np.uint8)[:, None, None], axis=0)
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def _row(shard: int, first: int, docs: list, texts: list[bytes], bits: bool) -> pa.RecordBatch:
    pack = zstandard.ZstdCompressor(level=3)
    ids, blocks, data = np.frombuffer(b"".join(texts), "<u4"), [], []
    for at in range(0, len(ids), BLOCK_IDS):
        part = ids[at : at + BLOCK_IDS]
        planes = [pack.compress(plane.tobytes()) for plane in to_planes(part, bits)]
        blocks.append({"ids": len(part), "planes": [len(plane) for plane in planes]})
        data += planes
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    kinds += [pa.list_(pa.struct([("ids", pa.int32()), ("planes", pa.list_(pa.int32()))])), pa.binary()]
    values = [shard, first, len(ids), docs, [len(text) // 4 for text in texts], blocks, b"".join(data)]
    names = ["shard", "first", "ids", "docs", "lengths", "blocks", "data"]
    return pa.record_batch([pa.array([value], kind) for value, kind in zip(values, kinds)], names=names)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    bits: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Encode every whole text, add ``end_id`` to each, and write the ids to a new ``folder``.

    ``tokenizer`` is the path of a tokenizers file.  Documents go in ascending
    id order; rows with null or repeated ids are documents of their own, in
    (id, text) order with null ids last.  Null and empty texts have the end id
    alone.  ``bits`` stores 32 bit planes instead of 4 byte planes.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, ids, texts, held = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in rows:
            names = batch.column(0).to_pylist()
            for part in batches(batch.column(1)):
                for (at, _), found in zip(part, encoder(tokenizer).encode([text for _, text in part])):
                    ids.append(names[at])
                    texts.append(found + end)
                    held += len(texts[-1]) // 4
                    if held >= ROW_IDS:
                        yield _row(shard, first, ids, texts, bits)
                        first, ids, texts, held = first + held, [], [], 0
        if ids:
            yield _row(shard, first, ids, texts, bits)

    spark = docs.sparkSession
    texts = keyed(docs, id_column, text_column)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.select(KEY, F.col(RECORD).getField(id_column).cast("long").alias("doc"), "text")
    ordered = texts.repartitionByRange(parts, KEY).sortWithinPartitions(KEY).select("doc", "text")
    ordered.mapInArrow(write, SCHEMA).write.option("compression", "none").parquet(f"{folder}/ids.parquet")

    # One row for each partition written.
    sizes = spark.read.schema(SCHEMA).parquet(f"{folder}/ids.parquet").groupBy("shard").agg(F.sum("ids").alias("ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    shards.write.parquet(f"{folder}/shards.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a token folder: (doc_id, start, ids).

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """

    def read(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in rows:
            for row in batch.to_pylist():
                at, ids = 0, []
                for block in row["blocks"]:
                    planes = []
                    for size in block["planes"]:
                        planes.append(unpack.decompress(row["data"][at : at + size]))
                        at += size
                    ids.append(from_planes(planes, block["ids"]).tobytes())
                ids = b"".join(ids)
                ends = np.cumsum([0, *row["lengths"]])
                texts = [ids[4 * low : 4 * high] for low, high in zip(ends[:-1].tolist(), ends[1:].tolist())]
                starts = pa.array(ends[:-1] + row["start"])
                yield pa.record_batch(
                    [pa.array(row["docs"], pa.int64()), starts, pa.array(texts, pa.binary())], names=["doc_id", "start", "ids"]
                )

    rows = spark.read.schema(SCHEMA).parquet(f"{folder}/ids.parquet")
    shards = spark.read.schema("shard int, offset long").parquet(f"{folder}/shards.parquet")
    placed = rows.join(F.broadcast(shards), "shard")
    start = (F.col("first") + F.col("offset")).alias("start")
    return placed.select("docs", "lengths", "blocks", "data", start).mapInArrow(read, "doc_id long, start long, ids binary")
