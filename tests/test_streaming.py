"""Streams split into several files and micro-batches, stopped and resumed, against batch results."""

from __future__ import annotations

import os
import shutil
import time

from pyspark.sql import functions as F

from tastemap.operators import predict
from tastemap.operators import ratings as R
from tastemap.plans import evaluation, ratings
from tastemap.plans.common import stored_training
from tastemap.streaming import ratings as stream_ratings
from tastemap.streaming import daily, scoring
from tastemap.streaming.common import committed_epochs, read_epochs, stream_table
from helpers import assert_same_rows, duck, duck_rows, scale, spark_rows


def _split(spark, source: str, target_dir: str, order, parts: int) -> list[str]:
    """Write ``source`` as ``parts`` Parquet files in ``order``; return their paths in order."""
    staging = f"{target_dir}-staging"
    spark.read.parquet(source).repartitionByRange(parts, *order).write.mode("overwrite").parquet(staging)
    return sorted(
        os.path.join(staging, name) for name in os.listdir(staging) if name.endswith(".parquet")
    )


def _feed(files: list[str], table_dir: str) -> None:
    """Copy ``files`` so that a stream reads them in order, which it takes from their times in milliseconds."""
    os.makedirs(table_dir, exist_ok=True)
    now = time.time()
    for n, path in enumerate(files):
        target = os.path.join(table_dir, os.path.basename(path))
        shutil.copy(path, target)
        os.utime(target, (now, now - 0.01 * (len(files) - n)))


def test_rating_stream_resumes_and_matches_batch(spark, scratch_dir):
    folder = scale("sf0.01")
    stream_folder = os.path.join(scratch_dir, "data")
    table_dir = os.path.join(stream_folder, "train_ratings.parquet")
    parts = _split(spark, f"{folder}/train_ratings.parquet", table_dir, ["ingested_at"], 6)
    run_dir = os.path.join(scratch_dir, "run")

    _feed(parts[:3], table_dir)
    stream = stream_table(spark, stream_folder, "train_ratings", max_files_per_trigger=1)
    stream_ratings.run_rating_stream(spark, stream, run_dir, compact_every=2)
    _feed(parts[3:], table_dir)
    stream = stream_table(spark, stream_folder, "train_ratings", max_files_per_trigger=1)
    stream_ratings.run_rating_stream(spark, stream, run_dir, compact_every=2)

    epochs = {name for name in os.listdir(os.path.join(run_dir, "ratings")) if name.startswith("epoch_id=")}
    assert len(epochs) >= 6
    assert committed_epochs(spark, os.path.join(run_dir, "ratings_snapshots")) == [1, 3, 5]
    assert_same_rows(
        spark_rows(stream_ratings.current_ratings(spark, run_dir)),
        spark_rows(ratings.latest_ratings(spark, folder)),
    )
    assert_same_rows(
        spark_rows(stream_ratings.running_means(spark, run_dir, R.USER)),
        spark_rows(ratings.user_means(spark, folder)),
    )
    assert_same_rows(
        spark_rows(stream_ratings.running_means(spark, run_dir, R.ITEM)),
        spark_rows(ratings.business_means(spark, folder)),
    )


def test_scoring_streams_match_the_batch_job(spark, scratch_dir):
    folder = scale("sf0.01")
    stream_folder = os.path.join(scratch_dir, "data")
    table_dir = os.path.join(stream_folder, "test_ratings.parquet")
    parts = _split(spark, f"{folder}/test_ratings.parquet", table_dir, ["rated_at"], 4)
    training = stored_training(spark, folder)

    run_dir = os.path.join(scratch_dir, "scores")
    errors = os.path.join(scratch_dir, "errors")
    _feed(parts[:2], table_dir)
    scoring.run_request_scoring(spark, training, stream_table(spark, stream_folder, "test_ratings", 1), run_dir)
    scoring.run_error_stream(spark, training, stream_table(spark, stream_folder, "test_ratings", 1), errors)
    _feed(parts[2:], table_dir)
    scoring.run_request_scoring(spark, training, stream_table(spark, stream_folder, "test_ratings", 1), run_dir)
    scoring.run_error_stream(spark, training, stream_table(spark, stream_folder, "test_ratings", 1), errors)

    streamed = read_epochs(spark, f"{run_dir}/predictions")
    assert streamed.count() == streamed.select("user_id", "business_id").distinct().count()
    batch = predict.item_cf_predictions(training, R.distinct_requests(spark.read.parquet(f"{folder}/test_ratings.parquet")))
    assert_same_rows(spark_rows(streamed), spark_rows(batch))

    assert_same_rows(
        spark_rows(scoring.summed_report(spark, errors)),
        spark_rows(evaluation.item_cf_report(spark, folder)),
    )


def test_daily_figures_are_published_once(spark, scratch_dir):
    folder = scale("odd")
    stream_folder = os.path.join(scratch_dir, "data")
    table_dir = os.path.join(stream_folder, "train_ratings.parquet")
    parts = _split(spark, f"{folder}/train_ratings.parquet", table_dir, ["ingested_at"], 5)
    # A file can end between two copies of a row, and copies may come again in the next file.
    last = spark.read.parquet(parts[2]).orderBy(F.desc("ingested_at")).limit(3)
    last.coalesce(1).write.parquet(f"{scratch_dir}/again")
    again = [os.path.join(scratch_dir, "again", name) for name in os.listdir(f"{scratch_dir}/again") if name.endswith(".parquet")]
    run_dir = os.path.join(scratch_dir, "run")

    _feed(parts[:3], table_dir)
    daily.run_daily_stream(spark, stream_table(spark, stream_folder, "train_ratings", 1), run_dir)
    early = {row[:3] for row in spark_rows(read_epochs(spark, f"{run_dir}/published"))}
    assert early
    _feed([*again, *parts[3:]], table_dir)
    daily.run_daily_stream(spark, stream_table(spark, stream_folder, "train_ratings", 1), run_dir)
    daily.publish_rest(spark, run_dir)

    published = spark_rows(read_epochs(spark, f"{run_dir}/published"))
    assert early <= {row[:3] for row in published}
    assert len({row[0] for row in published}) == len(published)
    figures = spark_rows(daily.daily_figures(spark, run_dir))
    assert_same_rows(figures, duck_rows(duck(folder), daily.STREAM_DAILY_RATINGS_SQL))
    undated = read_epochs(spark, f"{run_dir}/late").where("undated").count()
    distinct = spark.read.parquet(f"{folder}/train_ratings.parquet").distinct().count()
    assert undated + sum(row[1] + row[3] for row in figures) == distinct
