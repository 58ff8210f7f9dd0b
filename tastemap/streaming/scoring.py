"""Held-out ratings as a stream: scoring requests and a running error report.

The training set is read whole and stored once as Parquet for the run; each
micro-batch is scored against it with the item-based model (``as_written``),
whose prediction for a pair depends only on the training set and the pair.

* ``stream_score_requests``: a streaming ``dropDuplicates`` on the pair (JVM
  state) lets every pair through once; each batch's new pairs are scored and
  appended to the predictions epoch table.
* ``stream_error_histogram``: each batch's rows with stars are scored and
  reduced to one row of partial sums (rows, band counts, sum of err^2); the
  report is the sum over the epochs, with the RMSE from the summed squares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import evaluation as E
from tastemap.operators import predict
from tastemap.operators import ratings as R
from tastemap.sources import tables
from tastemap.storage import run_folder
from tastemap.streaming.common import (
    create_empty,
    read_epochs,
    run_until_caught_up,
    stream_table,
    write_epoch,
)

PREDICTIONS_SCHEMA = "user_id string, business_id string, prediction double, source string"
PARTIAL_SCHEMA = (
    "rows bigint, band_0_1 bigint, band_1_2 bigint, band_2_3 bigint, band_3_4 bigint, "
    "band_above_4 bigint, exactly_4 bigint, sum_sq double"
)
COUNT_COLUMNS = ["rows", "band_0_1", "band_1_2", "band_2_3", "band_3_4", "band_above_4", "exactly_4"]


def stored_training_set(spark: SparkSession, folder: str, run_dir: str) -> DataFrame:
    """The deduplicated training set, written once for the run and read back."""
    path = f"{run_dir}/training"
    R.training_set(tables.train_ratings(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_request_scoring(
    spark: SparkSession, training: DataFrame, stream: DataFrame, run_dir: str
) -> None:
    """Score each distinct streamed pair once; predictions go to an epoch table."""
    predictions = f"{run_dir}/predictions"
    create_empty(spark, predictions, PREDICTIONS_SCHEMA)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        scored = predict.item_cf_predictions(training, batch.select(*R.KEYS), "as_written")
        write_epoch(scored, predictions, epoch_id)

    new_pairs = stream.select(*R.KEYS).dropDuplicates(R.KEYS)
    run_until_caught_up(new_pairs, handle, f"{run_dir}/checkpoint", output_mode="append")


def run_error_stream(
    spark: SparkSession, training: DataFrame, stream: DataFrame, run_dir: str
) -> None:
    """Score each streamed row with stars; per-batch partial sums go to an epoch table."""
    partials = f"{run_dir}/partials"
    create_empty(spark, partials, PARTIAL_SCHEMA)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = R.evaluated_rows(batch).persist()
        predictions = predict.item_cf_predictions(training, rows.select(*R.KEYS), "as_written")
        write_epoch(E.error_sums(E.join_actuals(rows, predictions)), partials, epoch_id)
        rows.unpersist()

    run_until_caught_up(stream, handle, f"{run_dir}/checkpoint", output_mode="append")


def summed_report(spark: SparkSession, run_dir: str) -> DataFrame:
    """The error report from the partial sums of all epochs."""
    parts = read_epochs(spark, f"{run_dir}/partials")
    totals = parts.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNT_COLUMNS],
        F.sum("sum_sq").alias("sum_sq"),
    )
    return E.report_from_sums(totals)


def stream_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the test table and return the predictions appended, one per distinct pair."""
    run_dir = run_folder(spark, "score_stream")
    training = stored_training_set(spark, folder, run_dir)
    run_request_scoring(spark, training, stream_table(spark, folder, "test_ratings"), run_dir)
    return read_epochs(spark, f"{run_dir}/predictions")


def stream_error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the test table and return the running error report at the end."""
    run_dir = run_folder(spark, "error_stream")
    training = stored_training_set(spark, folder, run_dir)
    run_error_stream(spark, training, stream_table(spark, folder, "test_ratings"), run_dir)
    return summed_report(spark, run_dir)
