"""Recommendations against scoring every pair, on small chunks and packs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import scale
from tastemap.operators import recommend as R
from tastemap.plans.recommend import recommend_businesses

FACTORS = "kind string, id string, factors array<float>"


def _made_up(n_users=150, n_items=230, seed=1):
    """Factors with lengths from 0 to about 9, and ratings of which some users have very many."""
    rng = np.random.default_rng(seed)
    factors = [("user", f"u{n}", (rng.normal(size=3) * (n > 0)).tolist()) for n in range(n_users)]
    factors += [("business", f"b{n}", (rng.normal(size=3) * rng.exponential()).tolist()) for n in range(n_items)]
    rated = [(f"u{n}", f"b{i}", 3.0) for n in range(n_users) for i in rng.permutation(n_items)[: [3, 30, n_items - 4, n_items][n % 4 if n < 12 else 0]]]
    return factors, rated


def _all_pairs(factors, rated, top):
    users = {key: np.array(x, np.float32).astype(float) for kind, key, x in factors if kind == "user"}
    items = {key: np.array(x, np.float32).astype(float) for kind, key, x in factors if kind == "business"}
    seen = {(user, item) for user, item, _ in rated}
    best = {}
    for user, x in users.items():
        scores = sorted((-float(x @ y), item) for item, y in items.items() if (user, item) not in seen)
        best[user] = [-score for score, _ in scores[:top]]
    return {user: scores for user, scores in best.items() if scores}


@pytest.mark.parametrize("chunk", [7, 20, 512])
def test_the_best_of_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(R, "PACK", 16)
    monkeypatch.setattr(R, "PACKS_PER_COPY", 3)
    factors, rated = _made_up()
    ratings = spark.createDataFrame(rated, "user_id string, business_id string, stars double")
    got = R.recommend(ratings, spark.createDataFrame(factors, FACTORS), chunk=chunk).orderBy("user_id", "rank").collect()
    by_user, seen = {}, {(user, item) for user, item, _ in rated}
    for row in got:
        assert (row["user_id"], row["business_id"]) not in seen
        assert row["prediction"] == pytest.approx(np.dot(row["user_factors"], row["business_factors"]), abs=1e-6)
        by_user.setdefault(row["user_id"], []).append(row)
    want = _all_pairs(factors, rated, 10)
    assert by_user.keys() == want.keys()
    for user, rows in by_user.items():
        assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
        assert len({row["business_id"] for row in rows}) == len(rows)
        assert [row["prediction"] for row in rows] == pytest.approx(want[user], abs=1e-9)


def test_most_users_stop_early(spark):
    factors, _ = _made_up(seed=2)
    items = R.chunked_businesses(spark.createDataFrame(factors, FACTORS), 10)
    users = spark.createDataFrame([(key, x, 2, 2) for kind, key, x in factors if kind == "user"], "user_id string, vector array<float>, rated long, rated_first long")
    looked_into = R.with_last_chunk(users, items, 3).agg(F.sum(F.col("last") + 1)).first()[0]
    assert looked_into < 0.7 * 150 * 23


def test_every_user_of_the_tables_gets_unrated_businesses(spark):
    folder = scale("sf0.001")
    train = spark.read.parquet(f"{folder}/train_ratings.parquet").dropna(subset=["user_id", "business_id", "stars"])
    pairs = {tuple(row) for row in train.select("user_id", "business_id").distinct().collect()}
    users, items = ({pair[n] for pair in pairs} for n in (0, 1))
    rows = recommend_businesses(spark, folder).collect()
    vectors = {row["business_id"]: row["business_factors"] for row in rows}
    rated = {user: sum(pair[0] == user for pair in pairs) for user in users}
    assert len(rows) == sum(min(10, len(items) - n) for n in rated.values())
    assert not pairs & {(row["user_id"], row["business_id"]) for row in rows}
    for row in rows:
        if row["rank"] == 10:
            others = [item for item in vectors if (row["user_id"], item) not in pairs]
            better = sum(np.dot(row["user_factors"], vectors[item]) > row["prediction"] + 1e-4 for item in others)
            assert better < 10


def test_without_ratings(spark):
    none = spark.createDataFrame([], "user_id string, business_id string, stars double")
    assert R.recommend(none, spark.createDataFrame([], FACTORS)).count() == 0
