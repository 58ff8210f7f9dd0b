"""Splits by time, offsets, blends and folded-in users, each against a direct computation."""

from __future__ import annotations

import numpy as np
import pytest

from helpers import assert_same_rows, duck, duck_rows, scale, spark_rows, train_rows, write_tables
from tastemap.plans import fold_in, holdout
from tastemap.sources import tables

RATINGS = "user_id string, business_id string, stars double"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_matches_reference_sql(spark, folder):
    got = spark_rows(holdout.holdout_split_job(spark, scale(folder)))
    assert got
    assert_same_rows(got, duck_rows(duck(scale(folder)), holdout.HOLDOUT_SPLIT_JOB_SQL))


def test_split_of_one_moment_and_of_nothing(spark, scratch_dir):
    same = [(user, item, stars, None if user == "u0" else at, late, by) for (user, item, stars, _, late, by), at in zip(
        train_rows([(f"u{n}", "b", 3) for n in range(9)]), [train_rows([("", "", 1)])[0][3]] * 9)]
    folder = write_tables(spark, f"{scratch_dir}/same", train=same)
    assert {row["part"] for row in holdout.holdout_split_job(spark, folder).collect()} == {"train"}
    assert holdout.holdout_split_job(spark, write_tables(spark, f"{scratch_dir}/none", train=[])).count() == 0


def test_only_ratings_of_uploaders_are_compared_with_uploads(spark, scratch_dir, monkeypatch):
    ratings = spark.createDataFrame([("u1", "b1", 5.0), ("u2", "b1", 2.0)], RATINGS)
    uploads = spark.createDataFrame([(1, 1, "u1", "b1", 3.0)], f"file_id bigint, line_no int, {RATINGS}")
    tables.replace_table(spark.createDataFrame([("business", "b1", [1.0, 0.5])], "kind string, id string, factors array<float>"), scratch_dir)
    compared, changed_ratings = [], fold_in.refresh.changed_ratings

    def noted(old, new):
        compared.extend(row["user_id"] for row in old.collect())
        return changed_ratings(old, new)

    monkeypatch.setattr(fold_in.refresh, "changed_ratings", noted)
    folded = fold_in.fold_in_table(ratings, uploads, scratch_dir).collect()
    assert [(row["user_id"], row["stars"]) for row in folded] == [("u1", 3.0)]
    assert compared == ["u1"]


def test_the_same_uploads_again_change_nothing(spark, scratch_dir):
    ratings = spark.createDataFrame([("u1", "b1", 5.0), ("u2", "b2", 2.0)], RATINGS)
    uploads = spark.createDataFrame(
        [(1, 2, "u1", "b2", 1.0), (1, 3, "u1", "b2", 4.0), (1, 4, "u3", "b1", 3.0), (1, 5, "u4", "unknown", 3.0)],
        f"file_id long, line_no int, {RATINGS}",
    )
    vectors = [("business", "b1", [1.0, 0.5]), ("business", "b2", [0.5, 2.0]), ("user", "u2", [9.0, 9.0])]
    tables.replace_table(spark.createDataFrame(vectors, "kind string, id string, factors array<float>"), scratch_dir)
    first = spark_rows(fold_in.fold_in_table(ratings, uploads, scratch_dir))
    assert {(row[0], row[1], row[2]) for row in first} == {("u1", "b1", 5.0), ("u1", "b2", 4.0), ("u3", "b1", 3.0)}
    once = spark_rows(tables.current_table(spark, scratch_dir))
    assert_same_rows(spark_rows(fold_in.fold_in_table(ratings, uploads, scratch_dir)), first)
    assert_same_rows(spark_rows(tables.current_table(spark, scratch_dir)), once)
    assert ("user", "u2", (9.0, 9.0)) in {(kind, name, tuple(vector)) for kind, name, vector in once}
