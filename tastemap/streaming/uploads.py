"""Uploaded rating files as a stream of lines, in any order and across batches.

A line can only be classified once its file's header (line 1) is known,
because later copies of the header are skipped.  Each micro-batch n

* records the headers it brings in the ``headers`` epoch table;
* joins its lines, and the lines still waiting from earlier batches, to all
  headers known so far (an equi-join on file_id, so a large file is spread
  over tasks like any join key, never gathered into one group);
* keeps the lines whose header has not arrived as the ``pending`` snapshot of
  epoch n, which batch n + 1 reads;
* parses and validates the resolved lines with the same column expressions as
  the batch ingest and writes accepted ratings and rejected lines.

Every output of epoch n is written to ``epoch_id=n`` with overwrite, and epoch
n reads only what epochs up to n wrote (its own headers included), so
replaying an epoch after a restart reproduces and replaces its own output:
every line is loaded or quarantined exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import uploads
from tastemap.storage import run_folder
from tastemap.streaming.common import (
    create_empty,
    read_epochs,
    run_until_caught_up,
    stream_table,
    write_epoch,
)

LINE_SCHEMA = "file_id bigint, line_no int, line string"
HEADER_SCHEMA = "file_id bigint, _header string"
ACCEPTED_SCHEMA = "file_id bigint, line_no int, user_id string, business_id string, stars double"
REJECTED_SCHEMA = "file_id bigint, line_no int, line string, reason string"


def _before(spark: SparkSession, table: str, epoch_id: int) -> DataFrame:
    """The rows of an epoch table written by epochs before ``epoch_id``."""
    return spark.read.parquet(table).where(F.col("epoch_id") < epoch_id).drop("epoch_id")


def _epoch(spark: SparkSession, table: str, epoch_id: int) -> DataFrame:
    return spark.read.parquet(table).where(F.col("epoch_id") == epoch_id).drop("epoch_id")


def run_upload_stream(spark: SparkSession, stream: DataFrame, run_dir: str) -> None:
    """Ingest until caught up: accepted ratings and rejects as epoch tables under ``run_dir``."""
    accepted, rejected = f"{run_dir}/ratings", f"{run_dir}/rejects"
    headers, pending = f"{run_dir}/headers", f"{run_dir}/pending"
    create_empty(spark, accepted, ACCEPTED_SCHEMA)
    create_empty(spark, rejected, REJECTED_SCHEMA)
    create_empty(spark, headers, HEADER_SCHEMA)
    create_empty(spark, pending, LINE_SCHEMA)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        lines = batch.select(
            F.col("file_id").cast("bigint"), F.col("line_no").cast("int"), "line"
        ).persist()
        new_headers = lines.where(F.col("line_no") == 1).select(
            "file_id", uploads.strip_cr(F.col("line")).alias("_header")
        )
        write_epoch(new_headers, headers, epoch_id)
        known = (
            _before(spark, headers, epoch_id + 1)
            .groupBy("file_id")
            .agg(F.min("_header").alias("_header"))
        )
        # Epochs run one after another and each writes its snapshot, so the
        # previous snapshot is that of epoch n - 1 (the empty epoch -1 at first).
        waiting = _epoch(spark, pending, epoch_id - 1)
        candidates = lines.unionByName(waiting).dropDuplicates(["file_id", "line_no"])
        write_epoch(candidates.join(known, "file_id", "left_anti"), pending, epoch_id)
        resolved = candidates.join(known, "file_id", "inner")
        classified = uploads.classify_resolved(resolved).persist()
        write_epoch(uploads.accepted_ratings(classified), accepted, epoch_id)
        write_epoch(uploads.rejected_lines(classified), rejected, epoch_id)
        classified.unpersist()
        lines.unpersist()

    run_until_caught_up(stream, handle, f"{run_dir}/checkpoint", output_mode="append")


def _run(spark: SparkSession, folder: str) -> str:
    run_dir = run_folder(spark, "upload_stream")
    run_upload_stream(spark, stream_table(spark, folder, "upload_lines"), run_dir)
    return run_dir


def stream_upload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the uploaded lines and return the accepted ratings loaded."""
    return read_epochs(spark, f"{_run(spark, folder)}/ratings")


def stream_upload_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the uploaded lines and return the quarantined lines."""
    return read_epochs(spark, f"{_run(spark, folder)}/rejects")
