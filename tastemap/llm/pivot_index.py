"""Exact search for the largest inner products, with an index of distances to pivots.

Vectors get one more component that makes all of them equally long.  The
largest inner product with a query then belongs to the nearest vector, and the
triangle inequality holds.  Each vector is filed under its nearest pivot and
its distance from it, in rings (annuli) around the pivots.

A query first looks into the rings that can hold the nearest vectors.  What it
finds there is a score to beat; of the other rings it looks into those whose
distance bounds don't rule out a score as good.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.vectors import CELL_SCHEMA, best_of, matrix, prepared, ranked, search_cells
from tastemap.storage import materialize

PIVOTS = 32
RING_VECTORS = 512
#: Rings there are at most; beyond that they grow with the table.
MOST_RINGS = 8192
#: Vectors that pivots and ring widths are taken from, chosen by a hash.
SAMPLE_VECTORS = 16_384
#: Rings that set the score to beat.
FIRST_RINGS = 4


@dataclass
class Rings:
    """Pivots, the distances at which their rings begin, and the bounds of the rings that hold vectors."""

    pivots: np.ndarray
    edges: np.ndarray
    square: float
    cells: np.ndarray | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    def distances(self, vectors: np.ndarray, level: bool) -> np.ndarray:
        """Distances to the pivots; ``level`` adds the component that makes the vectors equally long."""
        squares = (vectors**2).sum(axis=1)
        rest = np.sqrt(np.maximum(self.square - squares, 0)) if level else np.zeros(len(vectors))
        pivot_squares = (self.pivots**2).sum(axis=1)
        pivot_rest = np.sqrt(np.maximum(self.square - pivot_squares, 0))
        products = vectors @ self.pivots.T + rest[:, None] * pivot_rest
        return np.sqrt(np.maximum((squares + rest**2)[:, None] + self.square - 2 * products, 0))

    def file(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ring of each vector and its distance from the pivot."""
        every = self.distances(vectors, level=True)
        nearest = every.argmin(axis=1)
        away = every[np.arange(len(vectors)), nearest]
        ring = (away[:, None] > self.edges[nearest]).sum(axis=1)
        return nearest * (self.edges.shape[1] + 1) + ring, away

    def limits(self, query: np.ndarray) -> np.ndarray:
        """The highest score that each ring can hold, with room for rounding."""
        away = self.distances(query[None], level=False)[0][self.cells // (self.edges.shape[1] + 1)]
        gap = np.maximum(np.maximum(away - self.high, self.low - away), 0)
        limit = ((query**2).sum() + self.square - gap**2) / 2
        return limit + 1e-6 * (abs(limit) + self.square + 1)


def _whole(scale: float):
    return lambda vectors: np.floor(vectors * scale) + 0.0  # no negative zero


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return queries @ vectors.T


def _sample_rings(sample: np.ndarray, count: int, square: float) -> Rings:
    pivots = sample[np.linspace(0, len(sample) - 1, min(PIVOTS, len(sample))).astype(int)]
    each = max(1, min(MOST_RINGS, -(-count // RING_VECTORS)) // len(pivots))
    rings = Rings(pivots, np.zeros((len(pivots), 0)), square)
    nearest, away = rings.file(sample)
    shares = np.linspace(0, 1, each + 1)[1:-1]
    edges = [np.quantile(away[nearest == nth], shares) if (nearest == nth).any() else shares for nth in range(len(pivots))]
    return Rings(pivots, np.array(edges).reshape(len(pivots), -1), square)


def largest_products(
    table: DataFrame,
    is_query: Column,
    top: int = 5,
    scale: float = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``top`` largest inner products of each query row with other rows: (query_id, rank, vec_id, score).

    Components x become the integers floor(``scale`` * x); ``score`` is exact
    while products stay below 2**53.  ``is_query`` is a condition on the column
    ``id``.  Ties go to the smaller id.

    Rows with a null id, and vectors that are null or hold null or non-finite
    components, take no part; zero vectors do.  Rows with the same id never
    find one another.
    """
    spark = table.sparkSession
    vectors, queries, askers = prepared(table, is_query, _whole(scale), top, id_column, vector_column)
    sample = vectors.orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE_VECTORS).select("vector").toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([pa.array((matrix(batch.column(0)) ** 2).sum(axis=1))], names=["square"])

    count, square = vectors.select("vector").mapInArrow(lengths, "square double").agg(F.count(F.lit(1)), F.max("square")).first()
    rings = _sample_rings(matrix(sample["vector"]), count, square)
    plain = spark.sparkContext.broadcast(rings)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells, away = plain.value.file(matrix(batch.column(0)))
                yield pa.record_batch([pa.array(cells), pa.array(away), *batch.columns], names=["cell", "away", "vector", "ids"])

    filed = vectors.select("vector", "ids").mapInArrow(file, "cell long, away double, vector binary, ids array<long>")
    filed = materialize(filed, "rings")
    bounds = filed.groupBy("cell").agg(F.min("away").alias("low"), F.max("away").alias("high")).orderBy("cell").toArrow()
    rings = Rings(rings.pivots, rings.edges, square, *(bounds[c].to_numpy() for c in ("cell", "low", "high")))
    bounded = spark.sparkContext.broadcast(rings)

    def probe(first: bool):
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                beat = batch.column(2).to_pylist()
                for query, vector, least in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), beat):
                    limits = bounded.value.limits(np.frombuffer(vector))
                    order = np.argsort(-limits, kind="stable")
                    later = order[FIRST_RINGS:]
                    chosen = order[:FIRST_RINGS] if first else later if least is None else later[limits[later] >= least]
                    cells = pa.array(bounded.value.cells[chosen])
                    rest = [pa.array([query] * len(chosen), pa.int64()), pa.array([vector] * len(chosen), pa.binary())]
                    yield pa.record_batch([cells, *rest, pa.nulls(len(chosen), pa.list_(pa.int64()))], names=["cell", "query", "vector", "ids"])

        return look

    def search(asked: DataFrame, first: bool) -> DataFrame:
        probes = asked.select("query", "vector", "least").mapInArrow(probe(first), CELL_SCHEMA)
        return search_cells(filed, probes, _products, top + 1)

    near = materialize(search(queries.withColumn("least", F.lit(None).cast("double")), True), "first-rings")
    worst = F.when(F.size("found") > top, -F.element_at("found", -1)["order"]).alias("least")
    rest = search(queries.join(best_of(near, top + 1).select("query", worst), "query", "left"), False)
    return ranked(best_of(near.unionByName(rest), top + 1), askers, top, "long")
