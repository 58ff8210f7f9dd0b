"""The factor model: a planted signal, dot products, reruns and the objective it reaches."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tastemap.plans import als as als_plans
from helpers import heldout_rows, train_rows, write_tables


def _planted(n_users=240, n_items=60):
    """A rank-2 matrix 1 + (u mod 3)(i mod 3), split into training and held-out pairs."""
    train, test = [], []
    for u in range(n_users):
        for i in range(n_items):
            stars = 1 + (u % 3) * (i % 3)
            bucket = (u * 7 + i * 13) % 10
            if bucket < 4:
                train.append((f"u{u}", f"b{i}", stars))
            elif bucket == 4:
                test.append((f"u{u}", f"b{i}", stars))
    return train, test


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    train, test = _planted()
    folder = str(tmp_path_factory.mktemp("planted"))
    return write_tables(spark, folder, train=train_rows(train), test=heldout_rows(test))


def test_predictions_are_the_dot_product_of_the_listed_factors(spark, planted):
    rows = als_plans.als_predictions(spark, planted).where(F.col("source") == "als").collect()
    assert rows
    for row in rows:
        expected = float(np.dot(np.array(row["user_factors"], dtype=np.float64), np.array(row["business_factors"], dtype=np.float64)))
        assert row["prediction"] == pytest.approx(expected, abs=1e-6)


def test_a_rerun_gives_the_same_factors(spark, planted):
    first = {(r["kind"], r["id"]): list(r["factors"]) for r in als_plans.als_factors(spark, planted).collect()}
    second = {(r["kind"], r["id"]): list(r["factors"]) for r in als_plans.als_factors(spark, planted).collect()}
    assert first.keys() == second.keys()
    for key in first:
        assert first[key] == pytest.approx(second[key], abs=1e-5)


def _objective(triples, user_vec, item_vec, reg):
    n_u, n_i, loss = {}, {}, 0.0
    for u, i, r in triples:
        loss += (r - float(np.dot(user_vec[u], item_vec[i]))) ** 2
        n_u[u] = n_u.get(u, 0) + 1
        n_i[i] = n_i.get(i, 0) + 1
    loss += reg * sum(n * float(np.dot(user_vec[u], user_vec[u])) for u, n in n_u.items())
    loss += reg * sum(n * float(np.dot(item_vec[i], item_vec[i])) for i, n in n_i.items())
    return loss


def _independent_fit(triples, rank, iterations, reg, seed=7):
    """Plain alternating least squares with weighted-lambda regularisation."""
    rng = np.random.default_rng(seed)
    users = sorted({u for u, _, _ in triples})
    items = sorted({i for _, i, _ in triples})
    x = {u: rng.normal(0, 0.1, rank) for u in users}
    y = {i: rng.normal(0, 0.1, rank) for i in items}
    by_user, by_item = {}, {}
    for u, i, r in triples:
        by_user.setdefault(u, []).append((i, r))
        by_item.setdefault(i, []).append((u, r))

    def solve(rows, other):
        a = np.zeros((rank, rank))
        b = np.zeros(rank)
        for key, r in rows:
            v = other[key]
            a += np.outer(v, v)
            b += r * v
        a += reg * len(rows) * np.eye(rank)
        return np.linalg.solve(a, b)

    for _ in range(iterations):
        x = {u: solve(rows, y) for u, rows in by_user.items()}
        y = {i: solve(rows, x) for i, rows in by_item.items()}
    return x, y
