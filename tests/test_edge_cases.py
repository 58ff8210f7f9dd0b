"""CSV typing, duplicates, the ID hash, bounds, round trips and empty inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tastemap.functions.expressions import bounded, poly31_hash
from tastemap.operators import ids, ordering, routing
from tastemap.operators import ratings as R
from tastemap.plans import ids as id_plans, ratings as rating_plans
from tastemap.plans import routing as routing_plans
from tastemap.sources import tables
from helpers import TRAIN_SCHEMA, heldout_rows, scale, train_rows, write_tables


def _csv(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_current_table_is_replaced_by_versions(spark, scratch_dir):
    path = os.path.join(scratch_dir, "current")
    for last in (1, 2):
        folder = write_tables(spark, os.path.join(scratch_dir, f"data{last}"), train=train_rows([("u1", "a", last)]))
        assert rating_plans.latest_ratings(spark, folder, path).first()["stars"] == last
    os.makedirs(os.path.join(path, "version=3"))  # as a write leaves it that was stopped
    assert tables.current_table(spark, path).first()["stars"] == 2


def test_chunks_hold_every_rating_once(spark, tmp_path):
    train = train_rows([(f"u{n}", "hot", 4) for n in range(300)] + [("u1", "b", 2)])
    ratings = R.training_set(spark.createDataFrame(train, TRAIN_SCHEMA))
    chunks = R.chunked_profiles(ratings, chunk_rows=50).collect()
    assert max(r["n"] for r in chunks) < 100
    users = [e["user_id"] for r in chunks if r["business_id"] == "hot" for e in r["ratings"]]
    assert sorted(users) == sorted(f"u{n}" for n in range(300))
    folder = write_tables(spark, str(tmp_path), train=train)
    assert rating_plans.business_profile_chunks(spark, folder).count() == 2


def test_latest_copy_wins(spark):
    rows = train_rows([("u1", "a", 1), ("u1", "a", 5), ("u2", "a", 3), ("u2", "a", 3)])
    train = spark.createDataFrame(rows, TRAIN_SCHEMA)
    got = {(r["user_id"], r["business_id"]): r["stars"] for r in R.training_set(train).collect()}
    assert got == {("u1", "a"): 5.0, ("u2", "a"): 3.0}


def test_ties_on_ingestion_time_go_to_the_higher_stars(spark):
    first = train_rows([("u1", "a", 2)])[0]
    rows = [first, ("u1", "a", 4.0, None, first[4], "ios")]
    train = spark.createDataFrame(rows, TRAIN_SCHEMA)
    assert R.training_set(train).first()["stars"] == 4.0


POLY31 = {"": 7, "a": 314, "u1": 10403, "zzzzzzz": -469748525, "\U0001F600": 1779626, "Aa": 8839, "BB": 8839}


def test_poly31_known_values(spark):
    frame = spark.createDataFrame([(k,) for k in POLY31], "id string")
    got = {r["id"]: r["h"] for r in frame.select("id", poly31_hash(F.col("id")).alias("h")).collect()}
    assert got == POLY31


def _poly31(text: str) -> int:
    h = 7
    units = text.encode("utf-16-be")
    for k in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[k:k + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_poly31_matches_a_direct_computation_on_every_id(spark):
    hashed = id_plans.poly31_id_hash(spark, scale("odd")).collect()
    assert hashed
    for row in hashed:
        assert row["hash"] == _poly31(row["id"]), row["id"]


def test_poly31_collisions_and_dense_indexes(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path),
        train=train_rows([("Aa", "x", 4), ("BB", "x", 2)]),
        test=heldout_rows([("Aa", "x", 4)]),
    )
    collisions = id_plans.poly31_collisions(spark, folder).collect()
    assert [(r["kind"], r["hash"], list(r["ids"]), r["n"]) for r in collisions] == [("user", 8839, ["Aa", "BB"], 2)]
    dictionary = {(r["kind"], r["id"]): r["idx"] for r in id_plans.dense_id_dictionary(spark, folder).collect()}
    assert dictionary[("user", "Aa")] != dictionary[("user", "BB")]


def test_positions_are_dense_across_many_partitions(spark):
    frame = spark.range(0, 1000).select(F.format_string("id%04d", F.col("id")).alias("k"))
    numbered = ordering.positions(frame, ["k"], num_partitions=7).collect()
    assert sorted(r["position"] for r in numbered) == list(range(1, 1001))
    assert all(r["position"] == int(r["k"][2:]) + 1 for r in numbered)


def test_unscored_rows_keep_repeats(spark):
    ratings = spark.createDataFrame([("u1", "a", 4.0)], "user_id string, business_id string, stars double")
    test = spark.createDataFrame([("u1", "a"), ("u1", "a"), ("u2", "a"), ("u2", "a")], "user_id string, business_id string")
    got = sorted(tuple(r) for r in routing.unscored_rows(test, ratings).collect())
    assert got == [("u2", "a"), ("u2", "a")]


def test_bound_reflects_caps_and_keeps_null(spark):
    frame = spark.createDataFrame([(-7.0,), (-2.0,), (0.5,), (6.0,), (None,)], "p double")
    assert [r[0] for r in frame.select(bounded(F.col("p"))).collect()] == [5.0, 2.0, 0.5, 5.0, None]


def test_stars_off_the_scale_are_flagged_not_dropped_from_means(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path),
        train=train_rows([("u1", "a", 50), ("u1", "b", 0), ("u2", "a", None), (None, "a", 3)]),
        test=heldout_rows([("u1", "c", None)]),
    )
    reasons = sorted(r["reason"] for r in rating_plans.validate_ratings(spark, folder).collect())
    assert reasons == ["null_id", "null_stars", "null_stars", "stars_out_of_range", "stars_out_of_range"]
    assert routing_plans.cold_start_predictions(spark, folder).first()["prediction"] == 25.0


def test_dense_dictionary_is_ranked_by_code_point(spark):
    ratings = spark.createDataFrame([("b", "x", 1.0), ("B", "x", 1.0), ("a ", "y", 1.0)], "user_id string, business_id string, stars double")
    test = spark.createDataFrame([("a", "z")], "user_id string, business_id string")
    got = {(r["kind"], r["id"]): r["idx"] for r in ids.dense_dictionary(ratings, test).collect()}
    assert [k[1] for k, _ in sorted(((k, v) for k, v in got.items() if k[0] == "user"), key=lambda kv: kv[1])] == ["B", "a", "a ", "b"]
    assert sorted(v for k, v in got.items() if k[0] == "business") == [0, 1, 2]
