"""The prefix trie of a table of conversations: every beginning they share, with what it would save to share it.

Conversations are sorted by their turns, so those that begin alike are
neighbours, and each node of the trie is an interval of them.  Blocks of the
sorted conversations are worked off in parallel.  A sparse table of the turns
that neighbours have in common gives the minimum of any range at once; with it
each node finds the left and the right end of its interval by binary search,
independently of all others.  Everything else about a node is a sum or a
minimum over its interval.  A node that reaches over the edge of a block has a part
in each block; the parts are added up afterwards, and there are only as many as
the conversations at the edges have turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.storage import checkpoint_root, materialize

#: Bytes that stand for a turn.
WIDTH = 16

_NODES = (
    "block long, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ids string"
)
_NO_ENDS = hashlib.sha256().hexdigest()


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, turns, sizes): the turns in order as ``WIDTH`` bytes each, and the length of each text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat_ws(":", F.length(role), role, text)).alias("key"), F.length(text).alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("t"))
    return ordered.select(F.col("conv_id").cast("long"), F.unhex(F.array_join("t.key", "")).alias("turns"), F.col("t.size").alias("sizes"))


def shared_turns(one: bytes, other: bytes) -> int:
    """How many turns two conversations have in common at the start."""
    size = min(len(one), len(other))
    unlike = np.flatnonzero(np.frombuffer(one, np.uint8, size) != np.frombuffer(other, np.uint8, size))
    return (int(unlike[0]) if len(unlike) else size) // WIDTH


def beginnings(turns: bytes) -> list[bytes]:
    """A key for each number of first turns, from none to all."""
    read = hashlib.blake2b(digest_size=WIDTH)
    keys = [read.digest()]
    for at in range(0, len(turns), WIDTH):
        read.update(turns[at : at + WIDTH])
        keys.append(read.copy().digest())
    return keys


def minima(values: np.ndarray) -> np.ndarray:
    """A sparse table: row k holds the minimum of the 2**k values from each position on."""
    levels = [values]
    while 2 << (len(levels) - 1) <= len(values):
        step, last = 1 << (len(levels) - 1), levels[-1]
        levels.append(np.append(np.minimum(last[:-step], last[step:]), last[-step:]))
    return np.array(levels)


def intervals(common: np.ndarray, rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last conversation that begin with the first ``depths`` turns of ``rows``.

    ``common`` has the turns that each conversation shares with the one before it.
    """
    table, end = minima(common), len(common) - 1
    left, right = rows.copy(), rows.copy()
    for level in range(len(table) - 1, -1, -1):
        step = 1 << level
        left -= step * ((left >= step) & (table[level][np.maximum(left - step + 1, 0)] >= depths))
        right += step * ((right + step <= end) & (table[level][np.minimum(right + 1, end)] >= depths))
    return left, right


def _common(turns: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Turns that each conversation has in common with the one before it."""
    common = np.zeros(len(sizes), np.int64)
    open_ = np.arange(1, len(sizes))
    while len(open_):
        at = common[open_]
        open_, at = (x[(at < sizes[open_]) & (at < sizes[open_ - 1])] for x in (open_, at))
        open_ = open_[(turns[first[open_] + at] == turns[first[open_ - 1] + at]).all(axis=1)]
        common[open_] += 1
    return common


def _block(number: int, rows: pa.RecordBatch, before: int, after: int) -> pa.RecordBatch:
    """The nodes of consecutive conversations, which share ``before`` and ``after`` turns with their neighbours."""
    names, keys = rows.column("conv_id").to_numpy(), rows.column("turns").to_pylist()
    turns = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    depth = np.array([len(key) // WIDTH for key in keys])
    first = np.cumsum(depth) - depth
    read = np.append(0, np.cumsum(rows.column("sizes").flatten().to_numpy()))
    common = _common(turns, first, depth)

    # A node belongs to its first conversation; the first of the block has all its beginnings, the root included.
    known = np.append(-1, common[1:])
    base = np.cumsum(depth - known) - (depth - known)
    row = np.repeat(np.arange(len(depth)), depth - known)
    at = np.arange(len(row)) - base[row] + known[row] + 1
    left, right = intervals(common, row, at)

    common[0] = before
    begins = (row > 0) | (at > before)
    above = np.maximum(at - 1, 0)
    start = np.where(at - 1 > known[row], row, intervals(common, row, above)[0])
    parent = np.where(at > 0, base[start] + above - known[start] - 1, -1)
    children = np.bincount(parent[begins & (at > 0)], minlength=len(row))
    leaf = np.append(0, np.cumsum(np.append(common[1:], after) < depth))
    # What a conversation shares with the one before it is saved, from the node's own turn on.
    shared = np.append(0, np.cumsum(read[first + np.maximum(common, 0)] - read[first]))
    pairs = right - left + ~begins
    saved = shared[right + 1] - shared[left + begins] - pairs * (read[first[row] + above] - read[first[row]])
    least = minima(names)
    level = np.frexp(right - left + 1)[1] - 1
    smallest = np.minimum(least[level, left], least[level, right + 1 - (1 << level)])

    same = np.append(np.flatnonzero((common != depth) | (depth != np.append(-1, depth[:-1])) | (np.arange(len(depth)) == 0)), len(depth))
    ending = dict(zip(same[:-1].tolist(), same[1:].tolist()))
    edge = ~begins | ((right == len(depth) - 1) & (at <= after))
    ends, ids = [_NO_ENDS] * len(row), [None] * len(row)
    for node in np.flatnonzero(at == depth[row]).tolist():
        text = ",".join(map(str, names[row[node] : ending[int(row[node])]].tolist()))
        if edge[node]:
            ids[node] = text
        else:
            ends[node] = hashlib.sha256(text.encode()).hexdigest()
    # A node at an edge is a beginning of the first or of the last conversation.
    of_first, of_last = beginnings(keys[0]), beginnings(keys[-1])
    prefix = [None] * len(row)
    for node in np.flatnonzero(edge).tolist():
        prefix[node] = (of_last if begins[node] else of_first)[at[node]]
    columns = {
        "block": np.full(len(row), number),
        "key": pa.array(prefix, pa.binary()),
        "parent_key": pa.array([prefix[node] if node >= 0 else None for node in parent.tolist()], pa.binary()),
        "conv_id": smallest,
        "depth": at,
        "parent_conv_id": pa.array(smallest[parent], mask=parent < 0),
        "n_convs": right - left + 1,
        "n_children": children,
        "n_leaves": leaf[right + 1] - leaf[left],
        "saved_tokens": saved,
        "ends_sha256": ends,
        "ids": pa.array(ids, pa.string()),
    }
    return pa.record_batch(columns)


def _hashed(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of the ids of each key, whose parts come one after another."""
    last, found = None, None
    for batch in rows:
        done = []
        for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if key == last:
                found.update(b",")
            else:
                done += [(last, found.hexdigest())] if found else []
                last, found = key, hashlib.sha256()
            found.update(ids.encode())
        yield pa.record_batch([pa.array([k for k, _ in done], pa.binary()), pa.array([h for _, h in done], pa.string())], ["key", "ends_sha256"])
    if found:
        yield pa.record_batch([pa.array([last], pa.binary()), pa.array([found.hexdigest()])], ["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node: a sequence of turns (role and text) with which some conversation begins.

    ``turns`` has conv_id (an integer), turn, role and text; turns are taken in
    order of ``turn``, nulls first, and other columns are ignored.  ``conversations`` may list
    ids (conv_id) of which some have no turns; these end at the root, the node
    of depth 0.  A null role or text is the empty string, and rows without a
    conv_id are in no conversation.  Repeated turns are turns of their own.
    Without conversations there are no nodes.

    Returns conv_id (the smallest of the conversations that begin so), depth, parent_conv_id
    (null for the root), n_convs, n_children, n_leaves (nodes without children from
    this one on), saved_tokens (characters that would be stored once instead of for each
    conversation, from this node on) and ends_sha256 (the hash of the ids that end here).
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = _sequences(turns, conversations).repartitionByRange(parts, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    ranges = ranges.withColumn("part", F.spark_partition_id()).checkpoint()

    # One row for each partition: how many turns it shares with the one before.
    edges = ranges.groupBy("part").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    pairs = edges.select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("before"))
    common = F.udf(lambda one, other: -1 if other is None else shared_turns(one, other), "int")
    shared = dict(sorted(tuple(row) for row in pairs.select("part", common("first", "before")).collect()))
    after = dict(zip(shared, [*list(shared.values())[1:], -1]))

    def nodes(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number, before = None, 0, 0
        for batch in rows:
            if not len(batch):
                continue
            if held is None:
                part = batch.column("part")[0].as_py()
                number, before = part << 32, shared[part]
            else:
                common = shared_turns(held.column("turns")[-1].as_py(), batch.column("turns")[0].as_py())
                yield _block(number, held, before, common)
                number, before = number + 1, common
            held = batch
        if held is not None:
            yield _block(number, held, before, after[part])

    found = materialize(ranges.mapInArrow(nodes, _NODES), "trie-nodes")
    inner, edge = found.where(F.col("key").isNull()), found.where(F.col("key").isNotNull())
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    whole = edge.groupBy("key").agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums)
    ids = edge.where(F.col("ids").isNotNull()).select("key", "block", "ids")
    ends = ids.repartition("key").sortWithinPartitions("key", "block").select("key", "ids").mapInArrow(_hashed, "key binary, ends_sha256 string")
    smallest = materialize(whole.join(ends, "key", "left").fillna({"ends_sha256": _NO_ENDS}), "trie-edges")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    names = smallest.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # Joined by block, so the children of a common beginning don't meet in one task.
    in_block = edge.select("block", F.col("key").alias("parent_key")).join(names, "parent_key")
    below = inner.where(F.col("parent_key").isNotNull()).drop("parent_conv_id").join(in_block, ["block", "parent_key"])
    return (
        inner.where(F.col("parent_key").isNull()).select(columns)
        .unionByName(below.select(columns))
        .unionByName(smallest.join(names, "parent_key", "left").select(columns))
    )
