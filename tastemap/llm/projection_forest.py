"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree splits the vectors in half again and again, along a random direction
for each level and at the median of a sample.  A query walks all trees
together: one priority queue holds the branches it has not taken, those whose
splits it lies closest to first, and leaves come out of it in that order.
The vectors in these leaves are the candidates; their cosines are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm.vectors import CELL_SCHEMA, best_of, matrix, prepared, ranked, search_cells

TREES = 4
LEAF_VECTORS = 512
#: Vectors that the splits are fitted on, chosen by a hash.
SAMPLE_VECTORS = 16_384
#: Share of all leaves of the forest that a query looks into.
VISITED = 0.4


@dataclass
class Forest:
    """Directions (tree, level, dimension) and split points (tree, node) in heap order from node 1."""

    directions: np.ndarray
    splits: np.ndarray

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        heights = np.einsum("nd,tld->ntl", vectors, self.directions)
        nodes = np.ones((len(vectors), len(self.splits)), np.int64)
        trees = np.arange(len(self.splits))
        for level in range(self.depth):
            nodes = 2 * nodes + (heights[:, :, level] > self.splits[trees, nodes])
        return nodes - (1 << self.depth)

    def visit(self, vector: np.ndarray, leaves: int) -> list[tuple[int, int]]:
        """The first ``leaves`` (tree, leaf) that the shared priority queue yields for a query."""
        heights, splits, found = (self.directions @ vector).tolist(), self.splits, []
        waiting = [(0.0, tree, 1, 0) for tree in range(len(splits))]
        while waiting and len(found) < leaves:
            away, tree, node, level = heapq.heappop(waiting)
            while level < self.depth:
                gap = heights[tree][level] - splits[tree, node]
                near = 2 * node + (gap > 0)
                heapq.heappush(waiting, (away + gap * gap, tree, near ^ 1, level + 1))
                node, level = near, level + 1
            found.append((tree, node - (1 << self.depth)))
        return found


def grow(sample: np.ndarray, count: int, trees: int = TREES, leaf: int = LEAF_VECTORS, seed: int = 1) -> Forest:
    """A forest for ``count`` vectors; below the sample's resolution, empty nodes split where their parent did."""
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / leaf))))
    directions = np.random.default_rng(seed).normal(size=(trees, depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=2, keepdims=True)
    splits = np.zeros((trees, 1 << depth))
    for tree in range(trees):
        members = {1: np.arange(len(sample))}
        for level in range(depth):
            heights = sample @ directions[tree, level]
            deeper = {}
            for node in range(1 << level, 2 << level):
                own = members[node]
                splits[tree, node] = np.median(heights[own]) if len(own) else np.median(heights)
                above = heights[own] > splits[tree, node]
                deeper[2 * node], deeper[2 * node + 1] = own[~above], own[above]
            members = deeper
    return Forest(directions, splits)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines of the original vectors, in double precision."""
    return queries @ vectors.T / np.linalg.norm(queries, axis=1)[:, None] / np.linalg.norm(vectors, axis=1)


def nearest_neighbours(
    table: DataFrame,
    is_query: Column,
    top: int = 5,
    visited: float = VISITED,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """About the ``top`` most similar other rows of each query row: (query_id, rank, vec_id, score).

    ``is_query`` is a condition on the column ``id``.  ``score`` is the cosine;
    ties go to the smaller id.  Every vector is indexed; the splits are fitted
    on a bounded sample.  ``visited`` trades recall for time.

    Rows with a null id, and vectors that are null, zero or hold null or
    non-finite components, take no part.  Copies of a vector are found by their
    ids like others.  Rows with the same id never find one another.
    """
    rows = table.where(F.exists(F.col(f"`{vector_column}`").cast("array<double>"), lambda x: x != 0))
    vectors, queries, askers = prepared(rows, is_query, lambda x: x, top, id_column, vector_column)
    sample = vectors.orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE_VECTORS).select("vector").toArrow()
    if not sample.num_rows:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    forest = grow(_unit(matrix(sample["vector"])), vectors.count())
    leaves = max(TREES, round(visited * TREES * (1 << forest.depth)))
    shared = table.sparkSession.sparkContext.broadcast(forest)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = shared.value.leaves(_unit(matrix(batch.column(0))))
                for tree in range(TREES):
                    none = pa.nulls(batch.num_rows, pa.int64())
                    cells = pa.array(found[:, tree] * TREES + tree)
                    yield pa.record_batch([cells, none, batch.column(0), batch.column(1)], names=["cell", "query", "vector", "ids"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = shared.value.visit(_unit(matrix(pa.array([vector.as_py()])))[0], leaves)
                cells = pa.array([leaf * TREES + tree for tree, leaf in found], pa.int64())
                rest = [pa.array([query] * len(found)), pa.array([vector.as_py()] * len(found)), pa.nulls(len(found), pa.list_(pa.int64()))]
                yield pa.record_batch([cells, *rest], names=["cell", "query", "vector", "ids"])

    indexed = vectors.select("vector", "ids").mapInArrow(index, CELL_SCHEMA)
    probes = queries.select("query", "vector").mapInArrow(probe, CELL_SCHEMA)
    found = best_of(search_cells(indexed, probes, _cosines, top + 1), top + 1)
    return ranked(found, askers, top, "double")
