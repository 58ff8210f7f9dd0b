"""Laws the item-based model keeps, and the shape of its physical plans."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tastemap.operators import item_cf, pairs, predict, routing
from tastemap.operators import ratings as R
from tastemap.plans import evaluation
from tastemap.plans import item_cf as item_cf_plans
from tastemap.plans.common import stored_training
from tastemap.sources import tables
from helpers import assert_same_rows, heldout_rows, scale, spark_rows, train_rows, write_tables


def _inputs(spark, folder):
    ratings = stored_training(spark, folder)
    test = tables.test_ratings(spark, folder)
    routed = routing.route_pairs(R.distinct_requests(test), ratings)
    warm = predict.warm_requests(routed)
    return ratings, warm, test


def test_salting_and_keys_do_not_change_pair_statistics(spark):
    ratings, warm, _ = _inputs(spark, scale("sf0.01"))
    targets = warm.select(R.ITEM)
    plain = item_cf.pair_statistics(
        item_cf.co_rating_rows(ratings, targets, rows_per_salt=10**9), sums=True
    )
    salted = item_cf.pair_statistics(
        item_cf.co_rating_rows(ratings, targets, rows_per_salt=3, max_broadcast_heavy=0), sums=True
    )
    assert_same_rows(spark_rows(salted), spark_rows(plain))
    hashed = item_cf.pair_statistics(
        item_cf.co_rating_rows(ratings, targets, item_cf.hashed_key, rows_per_salt=5), sums=True
    )
    assert hashed.count() == plain.count()


def test_pairs_are_counted_where_they_are_listed(spark):
    ratings, _, _ = _inputs(spark, scale("sf0.01"))
    numbers = item_cf.number_businesses(ratings)
    numbered = item_cf.numbered_ratings(ratings, numbers)
    counted = item_cf.count_pairs(numbered, rows_per_salt=3, pairs_per_task=1000)
    counted.write.format("noop").mode("overwrite").save()
    text = _plan(counted)
    assert "Exchange" not in text[: text.index("Generate explode(_others")]

    by_number = numbered.withColumnRenamed("_number", R.ITEM)
    listed = item_cf.co_rating_rows(by_number, by_number.select(R.ITEM)).where("_ki >= _kj")
    assert_same_rows(spark_rows(counted), spark_rows(item_cf.pair_statistics(listed)))


def _made_up(spark, folder):
    """Ratings made up for the test: 40 users who rated 1 to 14 of 25 businesses, and two requests of each."""
    rated = [(f"u{u}", f"b{(u * k + k * k) % 25}", 1 + (u + k * u) % 9 / 2) for u in range(40) for k in range(1 + u % 14)]
    asked = [(f"u{u}", f"b{(7 * u + k) % 27}", 3) for u in range(42) for k in range(2)]
    return _inputs(spark, write_tables(spark, folder, train=train_rows(rated), test=heldout_rows(asked)))


def test_requests_are_answered_where_pairs_are_counted(spark, scratch_dir):
    ratings, warm, _ = _made_up(spark, scratch_dir)
    found = item_cf.look_up_pairs(warm, ratings, pairs_per_task=200)
    text = _plan(found.rows)
    assert "Exchange" not in text[: text.index("MapInArrow")]
    assert "Join" not in text[: text.index("MapInArrow")]

    counted = item_cf.pair_statistics(item_cf.co_rating_rows(ratings, warm.select(R.ITEM)))
    pearson = item_cf.with_business_ids(item_cf.pearson_terms(counted)).select(*item_cf.PAIR, "n", "pearson")
    wanted = item_cf.neighbor_candidates(warm, ratings).join(pearson, item_cf.PAIR, "left")
    columns = [*R.KEYS, item_cf.NEIGHBOR, "rating", "n", "pearson"]
    assert_same_rows(spark_rows(found.named().select(*columns)), spark_rows(wanted.select(*columns)))


def test_long_lists_are_dealt_out_and_counted_in_turns(spark, scratch_dir, monkeypatch):
    ratings, warm, _ = _made_up(spark, scratch_dir)
    whole = spark_rows(item_cf.needed_statistics(warm, ratings))
    none = pa.nulls(3, pa.list_(pa.int32()))
    batch = pa.record_batch({"numbers": pa.array([[3, 1], [2], [1, 2, 3]]), "asks": none})
    monkeypatch.setattr(pairs, "DEALT_AT_ONCE", 4)
    assert [some.num_rows for some in pairs._bounded(batch, 2)] == [2, 1]
    monkeypatch.setattr(pairs, "LISTED", 2)
    counts = pairs._Counts(True)
    row = {
        "seen": np.array([3, 2]), "numbers": np.array([0, 1, 2, 0, 2]), "stars": np.array([1.0, 2, 3, 4, 5]),
        "copies": np.ones(5, int), "askers": np.array([1]), "requests": np.array([7]), "own": np.array([1]),
        "weights": np.array([4]),
    }
    looked_up = pairs._work_off(row, 0, 1, counts)
    counts.settle()
    assert counts.keys.tolist() == [0, 1 << 32, 1 << 32 | 1, 2 << 32, 2 << 32 | 1, 2 << 32 | 2]
    assert counts.values[0].tolist() == [2, 1, 1, 2, 1, 2]
    assert counts.values[3].tolist() == [17, 2, 4, 23, 6, 34]
    assert sorted(looked_up[2].tolist()) == [0, 2]
    assert whole == spark_rows(item_cf.needed_statistics(warm, ratings, pairs_per_task=100))


def test_what_parts_see_is_packed_into_few_bytes():
    rng = np.random.default_rng(5)
    seen = rng.integers(1, 60, 2000)
    columns = {
        "seen": seen, "numbers": np.concatenate([np.sort(rng.choice(40_000, n, replace=False)) for n in seen]),
        "stars": rng.integers(1, 6, seen.sum()).astype(float), "copies": np.ones(seen.sum(), int),
        "askers": np.array([3]), "requests": np.array([1 << 40]), "own": np.array([7]), "weights": np.array([-4]),
    }
    packed = pairs._packed(columns.values())
    assert len(packed) < 3 * seen.sum()
    unpacked = pairs._unpacked(pa.py_buffer(packed))
    assert all(np.array_equal(unpacked[name], column) for name, column in columns.items())


def test_requests_that_are_ratings_are_found_without_another_look_at_the_ratings(spark, scratch_dir):
    ratings, warm, _ = _made_up(spark, scratch_dir)
    found = item_cf.look_up_pairs(warm, ratings, unrated=True)
    known = warm.join(ratings, R.KEYS).select(*R.KEYS, R.STARS)
    assert known.count() > 0
    assert_same_rows(spark_rows(found.rated), spark_rows(known))
    listed = found.named().select(*R.KEYS).distinct()
    assert_same_rows(spark_rows(listed), spark_rows(warm.join(ratings, R.KEYS, "left_anti").select(*R.KEYS)))
    assert not {*ratings.inputFiles()} & {*found.rated.inputFiles(), *found.rows.inputFiles()}


def test_salting_does_not_change_neighbor_candidates(spark):
    ratings, warm, _ = _inputs(spark, scale("sf0.01"))
    plain = item_cf.neighbor_candidates(warm, ratings, pairs_per_task=10**12)
    salted = item_cf.neighbor_candidates(warm, ratings, pairs_per_task=4, max_broadcast_heavy=0)
    assert_same_rows(spark_rows(salted), spark_rows(plain))


def test_predictions_do_not_depend_on_partitioning(spark):
    ratings, _, test = _inputs(spark, scale("sf0.01"))
    requests = R.distinct_requests(test)
    base = predict.item_cf_predictions(ratings, requests, "pearson")
    shuffled = predict.item_cf_predictions(
        ratings.repartition(13, "business_id"), requests.repartition(3), "pearson"
    )
    assert_same_rows(spark_rows(shuffled), spark_rows(base))


def test_one_prediction_per_request(spark):
    ratings, _, test = _inputs(spark, scale("odd"))
    requests = R.distinct_requests(test)
    for mode in predict.MODES:
        predictions = predict.item_cf_predictions(ratings, requests, mode)
        assert predictions.count() == requests.count()
        assert predictions.select(*R.KEYS).distinct().count() == requests.count()
        assert predictions.where(F.col("prediction").isNull() | F.isnan("prediction")).count() == 0


def test_pearson_is_symmetric_and_bounded(spark):
    pearson = item_cf_plans.item_pearson(spark, scale("sf0.01"))
    assert pearson.where((F.col("pearson") < -1 - 1e-12) | (F.col("pearson") > 1 + 1e-12)).count() == 0
    mirrored = pearson.select(
        F.col("neighbor_id").alias("business_id"),
        F.col("business_id").alias("neighbor_id"),
        F.col("pearson").alias("mirror"),
    )
    both = pearson.join(mirrored, ["business_id", "neighbor_id"]).where(F.col("pearson").isNotNull())
    assert both.count() > 0
    assert both.where(F.abs(F.col("pearson") - F.col("mirror")) > 1e-12).count() == 0


def test_band_counts_add_up_to_the_rows(spark):
    folder = scale("odd")
    report = evaluation.item_cf_report(spark, folder).first().asDict()
    bands = ("band_0_1", "band_1_2", "band_2_3", "band_3_4", "band_above_4", "exactly_4")
    assert sum(report[b] for b in bands) == report["rows"]
    histogram = evaluation.error_histogram(spark, folder).collect()
    assert sum(r["n"] for r in histogram) == report["rows"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_and_no_cartesian_product(spark):
    ratings, _, test = _inputs(spark, scale("sf0.001"))
    for mode in predict.MODES:
        text = _plan(predict.item_cf_predictions(ratings, R.distinct_requests(test), mode))
        for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert operator not in text, operator


def test_scans_read_only_the_needed_columns(spark):
    folder = scale("sf0.001")
    plan = _plan(evaluation.item_cf_report(spark, folder))
    assert "origin" not in plan
    assert "rated_at" not in plan


def test_neighbor_contributions_add_up_to_the_raw_prediction(spark):
    folder = scale("sf0.01")
    parts = item_cf_plans.item_cf_neighbor_contributions(spark, folder)
    totals = parts.groupBy("user_id", "business_id").agg(
        F.sum("contribution").alias("total"), F.sum("share").alias("shares")
    )
    raw = item_cf_plans.weighted_predictions(spark, folder)
    joined = totals.join(raw, ["user_id", "business_id"])
    assert joined.count() == raw.count()
    assert joined.where(F.abs(F.col("total") - F.col("raw")) > 1e-9).count() == 0
    assert joined.where(F.abs(F.col("shares") - 1.0) > 1e-9).count() == 0


def test_salted_join_shuffles_on_user_and_salt_without_broadcasts(spark):
    ratings, warm, _ = _inputs(spark, scale("sf0.01"))
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = item_cf.co_rating_rows(ratings, warm.select(R.ITEM), rows_per_salt=8, max_broadcast_heavy=0)
        rows.write.format("noop").mode("overwrite").save()
        text = _plan(rows)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin [user_id" in text and "_salt" in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_chunked_profiles_hold_the_same_entries_in_bounded_rows(spark):
    ratings = stored_training(spark, scale("sf0.01"))
    chunked = R.chunked_profiles(ratings, R.ITEM, chunk_rows=100)
    whole = R.business_profiles(ratings)
    flat_chunks = chunked.select("business_id", F.explode("ratings").alias("e"))
    flat_whole = whole.select("business_id", F.explode("ratings").alias("e"))
    assert_same_rows(spark_rows(flat_chunks), spark_rows(flat_whole))
    biggest = whole.agg(F.max("n")).first()[0]
    assert biggest > 100
    assert chunked.agg(F.max("n")).first()[0] < biggest
