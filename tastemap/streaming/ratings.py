"""Training ratings as a stream: the current-rating upsert and running means.

Rows arrive in ingestion order, some long after they were rated; none is
dropped as late, so there is no watermark and the per-pair state lives as
long as the pair.  A streaming aggregation, ``max(struct(ingested_at, stars))``
per (user_id, business_id) in update mode, keeps the current rating of every
pair in the state store (JVM, one state row per pair) and hands each
micro-batch the pairs it updated.  The batch appends them to the ``ratings``
epoch table.

Every ``compact_every`` epochs the stream writes snapshots:

* ``ratings_snapshots``  - the current rating per pair (the previous snapshot
  merged with the epochs since, latest row per pair);
* ``user_sums`` and ``business_sums`` - per key, the count and the sum of the
  current stars in that ratings snapshot (aggregations with partial
  aggregation, so the hot business is no burden).

Readers take the latest snapshot and fold in the pairs updated since: the
current table is their latest row per pair, and the means add, for each
changed pair, 1 to the count if it is new and (new stars - replaced stars) to
the sum.  A re-rating therefore replaces, never adds to, the pair's stars.
Work per micro-batch is proportional to the batch; a read touches one
snapshot and the epochs after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import ratings as R
from tastemap.storage import run_folder
from tastemap.streaming.common import (
    committed_epochs,
    compacted,
    create_empty,
    run_until_caught_up,
    stream_table,
    write_epoch,
)

RATINGS_SCHEMA = "user_id string, business_id string, stars double, ingested_at timestamp_ntz"
SUMS_SCHEMA = "{key} string, n bigint, total double"
COMPACT_EVERY = 10
SUM_TABLES = {R.USER: "user_sums", R.ITEM: "business_sums"}


def rating_updates(stream: DataFrame) -> DataFrame:
    """The current rating of every pair a micro-batch touches (stateful, in the JVM)."""
    complete = stream.where(
        F.col(R.USER).isNotNull() & F.col(R.ITEM).isNotNull() & F.col(R.STARS).isNotNull()
    )
    latest = complete.groupBy(R.USER, R.ITEM).agg(
        F.max(F.struct(F.col("ingested_at").alias("t"), F.col(R.STARS).alias("s"))).alias("m")
    )
    return latest.select(R.USER, R.ITEM, F.col("m.s").alias(R.STARS), F.col("m.t").alias("ingested_at"))


def _sums(ratings: DataFrame, key: str) -> DataFrame:
    return ratings.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(R.STARS).alias("total")
    )


def run_rating_stream(
    spark: SparkSession, stream: DataFrame, run_dir: str, compact_every: int = COMPACT_EVERY
) -> None:
    """Run the upsert stream until caught up; outputs go to epoch tables under ``run_dir``."""
    log, snapshots = f"{run_dir}/ratings", f"{run_dir}/ratings_snapshots"
    create_empty(spark, log, RATINGS_SCHEMA)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, log, epoch_id)
        if (epoch_id + 1) % compact_every:
            return
        current = compacted(
            spark, log, snapshots, R.latest_ratings, upto=epoch_id, snapshot_before=epoch_id
        )
        write_epoch(current, snapshots, epoch_id)
        snapshot = spark.read.parquet(snapshots).where(F.col("epoch_id") == epoch_id)
        for key, table in SUM_TABLES.items():
            write_epoch(_sums(snapshot, key), f"{run_dir}/{table}", epoch_id)

    run_until_caught_up(rating_updates(stream), handle, f"{run_dir}/checkpoint")


def current_ratings(spark: SparkSession, run_dir: str) -> DataFrame:
    """The current rating per pair: the latest snapshot merged with the epochs since."""
    return compacted(spark, f"{run_dir}/ratings", f"{run_dir}/ratings_snapshots", R.latest_ratings)


def running_means(spark: SparkSession, run_dir: str, key: str) -> DataFrame:
    """n and mean stars per user (``key`` user_id) or business (business_id).

    The latest sums snapshot plus the changes of the pairs updated after it.
    """
    table = f"{run_dir}/{SUM_TABLES[key]}"
    taken = committed_epochs(spark, table)
    updates = spark.read.parquet(f"{run_dir}/ratings")
    if taken:
        base = taken[-1]
        sums = spark.read.parquet(table).where(F.col("epoch_id") == base).drop("epoch_id")
        replaced = (
            spark.read.parquet(f"{run_dir}/ratings_snapshots")
            .where(F.col("epoch_id") == base)
            .select(R.USER, R.ITEM, F.col(R.STARS).alias("_old"))
        )
        updates = updates.where(F.col("epoch_id") > base)
    else:
        sums = spark.createDataFrame([], SUMS_SCHEMA.format(key=key))
        replaced = spark.createDataFrame([], "user_id string, business_id string, _old double")
    changed = R.latest_ratings(updates.drop("epoch_id")).join(replaced, R.KEYS, "left")
    deltas = changed.groupBy(key).agg(
        F.count_if(F.col("_old").isNull()).alias("n"),
        F.sum(F.col(R.STARS) - F.coalesce(F.col("_old"), F.lit(0.0))).alias("total"),
    )
    merged = sums.unionByName(deltas).groupBy(key).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    return merged.where(F.col("n") > 0).select(
        key, F.col("n").cast("bigint"), (F.col("total") / F.col("n")).alias("mean_stars")
    )


def _run(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> str:
    run_dir = run_folder(spark, "rating_stream")
    stream = stream_table(spark, folder, "train_ratings", max_files_per_trigger)
    run_rating_stream(spark, stream, run_dir)
    return run_dir


def stream_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the training table and return the current ratings table it maintains."""
    return current_ratings(spark, _run(spark, folder))


def stream_user_means(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the training table and return the user means it maintains."""
    return running_means(spark, _run(spark, folder), R.USER)


def stream_business_means(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the training table and return the business means it maintains."""
    return running_means(spark, _run(spark, folder), R.ITEM)
