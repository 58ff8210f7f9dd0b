"""Vector searches against all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemap.llm import pivot_index, projection_forest

SCHEMA = "vec_id long, embedding array<float>, query string"


def _table(spark, count=600, hot=150):
    """Random vectors, many copies of one, and rows that take no part in a search."""
    values = np.random.default_rng(1).normal(size=(count, 12)).astype(np.float32)
    values[:hot] = values[0]
    odd = [(9000, None), (9010, [0.0] * 12), (9020, [None] * 12), (9030, [float("nan")] * 12), (9040, []), (9050, [1.0]), (None, [1.0] * 12)]
    rows = [(n, v.tolist(), "x") for n, v in enumerate(values)] + [(n, v, None) for n, v in odd]
    return spark.createDataFrame(rows + rows[200:203], SCHEMA), values.astype(np.float64)


def _found(result):
    found = {}
    for r in result.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    return found


def test_exact_products_match_all_pairs(spark):
    table, values = _table(spark)
    whole = np.floor(256 * values)
    ids = [*range(len(values)), 9010]
    whole = np.concatenate((whole, np.zeros((1, 12))))
    got = _found(pivot_index.largest_products(table, F.col("id") % 10 == 0))
    assert set(got) == {n for n in ids if n % 10 == 0}
    for query, rows in got.items():
        scores = whole @ whole[ids.index(query)]
        best = sorted((-score, n) for n, score in zip(ids, scores) if n != query)[:5]
        assert rows == [(rank, n, int(-score)) for rank, (score, n) in enumerate(best, 1)]


def test_forest_finds_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(projection_forest, "LEAF_VECTORS", 32)
    table, values = _table(spark)
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    got = _found(projection_forest.nearest_neighbours(table, F.col("id") % 10 == 0))
    assert set(got) == set(range(0, len(values), 10))
    hits = 0
    for query, rows in got.items():
        cosines = unit @ unit[query]
        best = sorted((-round(score, 12), n) for n, score in enumerate(cosines) if n != query)[:5]
        assert len({n for _, n, _ in rows}) == 5
        hits += len({n for _, n in best} & {n for _, n, _ in rows})
        assert [rank for rank, _, _ in rows] == [1, 2, 3, 4, 5]
        assert all(score == pytest.approx(cosines[n], abs=1e-12) for _, n, score in rows)
    assert hits >= 0.9 * 5 * len(got)


def test_few_or_no_vectors(spark):
    for search in (pivot_index.largest_products, projection_forest.nearest_neighbours):
        assert search(spark.createDataFrame([], SCHEMA), F.col("id") >= 0).count() == 0
        two = spark.createDataFrame([(1, [1.0, 0.0], None), (2, [0.5, 0.5], None)], SCHEMA)
        assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in search(two, F.col("id") >= 0).collect()) == [(1, 1, 2), (2, 1, 1)]
