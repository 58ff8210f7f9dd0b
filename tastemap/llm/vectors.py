"""What vector searches share: usable vectors, each stored once, and a search within cells.

Copies of a vector are one row with the smallest ids that have it, so a vector
that fills a third of a table weighs no more than any other.  An index puts
vectors into cells and says which cells a query looks into; queries and vectors
meet cell by cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.rows import name
from tastemap.storage import materialize

#: Queries whose best results a task keeps before it passes them on.
QUERIES_AT_ONCE = 1 << 16
#: Numbers in one block of scores.
SCORES_AT_ONCE = 1 << 21

CELL_SCHEMA = "cell long, query long, vector binary, ids array<long>"


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors stored as bytes of doubles, one in a row."""
    rows = vectors.to_pylist()
    return np.frombuffer(b"".join(rows), np.float64).reshape(len(rows), -1)


def usable(table: DataFrame, id_column: str, vector_column: str, prepare: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(id, vector): ``prepare``d vectors as bytes of doubles.

    Rows with a null id, a null or empty vector, or null or non-finite
    components are left out, and so are vectors that don't have the most common
    number of dimensions.
    """
    vector = name(vector_column).cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.select(name(id_column).cast("long").alias("id"), vector.alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~bad)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = prepare(np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1))
                packed = pa.array([row.tobytes() for row in values], pa.binary())
                yield pa.record_batch([batch.column(0), packed], names=["id", "vector"])

    rows = rows.where(F.size("vector") == (sizes["size"] if sizes else 0))
    return rows.mapInArrow(pack, "id long, vector binary")


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """(vector, ids): each vector once, with the ``keep`` smallest ids that have it."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids: dict[bytes, list[int]] = {}
            for number, vector in sorted(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                held = ids.setdefault(vector, [])
                if len(held) < keep and number not in held:
                    held.append(number)
            arrays = [pa.array(list(ids), pa.binary()), pa.array(list(ids.values()), pa.list_(pa.int64()))]
            yield pa.record_batch(arrays, names=["vector", "ids"])

    parts = rows.mapInArrow(collapse, "vector binary, ids array<long>")
    ids = F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, keep)
    return parts.groupBy("vector").agg(ids.alias("ids"))


def _best(ids: np.ndarray, scores: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` highest scores, ties to smaller ids, each id once."""
    order = np.lexsort((ids, -scores))
    ids, scores = ids[order], scores[order]
    first = np.sort(np.unique(ids, return_index=True)[1])[:keep]
    return ids[first], scores[first]


def search_cells(vectors: DataFrame, probes: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], keep: int) -> DataFrame:
    """The best vectors in the cells that each query looks into: (query, ids, scores).

    ``vectors`` (cell, vector, ids) and ``probes`` (cell, query, vector) are
    dealt out by cell.  A task holds the vectors of one cell and lets its
    queries pass; it keeps the ``keep`` best of each query over all its cells.
    """
    held = vectors.select("cell", F.lit(None).cast("long").alias("query"), "vector", "ids")
    looks = probes.select("cell", "query", "vector", F.lit(None).cast("array<long>").alias("ids"))
    dealt = held.unionByName(looks).repartition("cell").sortWithinPartitions("cell", F.col("query").asc_nulls_first())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        cell, rows, owners = None, None, []

        def results() -> pa.RecordBatch:
            arrays = [pa.array(list(found), pa.int64())]
            arrays += [pa.array([pair[0] for pair in found.values()], pa.list_(pa.int64()))]
            arrays += [pa.array([pair[1] for pair in found.values()], pa.list_(pa.float64()))]
            return pa.record_batch(arrays, names=["query", "ids", "scores"])

        for batch in batches:
            cells, asked = np.asarray(batch.column(0)), batch.column(1).is_valid().to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((cells[1:] != cells[:-1]) | (asked[1:] != asked[:-1])) + 1
            for low, high in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
                if low == high:
                    continue
                part = batch.slice(low, high - low)
                if cells[low] != cell:
                    cell, rows, owners = cells[low], None, []
                values = matrix(part.column(2))
                if not asked[low]:
                    rows = values if rows is None else np.concatenate((rows, values))
                    owners += part.column(3).to_pylist()
                    continue
                if rows is None:
                    continue
                step = max(1, SCORES_AT_ONCE // len(rows))
                numbers = part.column(1).to_pylist()
                for at in range(0, len(values), step):
                    scores = score(values[at : at + step], rows)
                    least = np.partition(scores, -min(keep, len(rows)), axis=1)[:, -min(keep, len(rows))]
                    for query, line, limit in zip(numbers[at : at + step], scores, least):
                        near = np.flatnonzero(line >= limit)
                        ids = np.concatenate([owners[nth] for nth in near])
                        own = np.repeat(line[near], [len(owners[nth]) for nth in near])
                        if query in found:
                            ids, own = np.concatenate((ids, found[query][0])), np.concatenate((own, found[query][1]))
                        found[query] = _best(ids, own, keep)
                if len(found) >= QUERIES_AT_ONCE:
                    yield results()
                    found.clear()
        yield results()

    return dealt.mapInArrow(search, "query long, ids array<long>, scores array<double>")


def best_of(results: DataFrame, keep: int) -> DataFrame:
    """The ``keep`` best of each query over all results: (query, found array<struct<order, id>>), best first.

    ``order`` is the negative score, so the array is in ascending order.
    """
    hits = results.select("query", F.explode(F.arrays_zip("ids", "scores")).alias("hit"))
    # Blocks of another shape may round a score differently, so a vector counts once by its id.
    once = hits.groupBy("query", F.col("hit.ids").alias("id")).agg(F.min(-F.col("hit.scores")).alias("order"))
    every = F.array_sort(F.collect_list(F.struct("order", "id")))
    return once.groupBy("query").agg(F.slice(every, 1, keep).alias("found"))


def ranked(found: DataFrame, queries: DataFrame, top: int, score_type: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the results of each id in ``queries`` (id, query), without itself."""
    others = F.filter("found", lambda x: x["id"] != F.col("id"))
    rows = queries.join(found, "query").select("id", F.posexplode(F.slice(others, 1, top)).alias("rank", "hit"))
    score = (-F.col("hit.order")).cast(score_type).alias("score")
    return rows.select(F.col("id").alias("query_id"), (F.col("rank") + 1).alias("rank"), F.col("hit.id").alias("vec_id"), score)


def prepared(table: DataFrame, is_query: Column, prepare, top: int, id_column: str, vector_column: str):
    """The distinct vectors (vector, ids), the distinct queries (query, vector) and who asks them (id, query).

    Equal query vectors are searched for once; ``query`` is the smallest of their ids.
    """
    rows = materialize(usable(table, id_column, vector_column, prepare), "vectors")
    vectors = materialize(distinct_vectors(rows, top + 1), "distinct-vectors")
    asked = rows.where(is_query).distinct()
    queries = materialize(asked.groupBy("vector").agg(F.min("id").alias("query")), "queries")
    return vectors, queries, asked.join(queries, "vector").select("id", "query")
