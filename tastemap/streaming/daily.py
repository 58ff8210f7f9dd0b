"""Daily rating figures from the stream of training rows, each published once and never changed.

Rows arrive in order of ``ingested_at``, often days after they were rated.  A row may be 7 days
late; its day is therefore complete once rows ingested 7 days after the day's end
arrive.  The clock of the stream is the latest ``ingested_at`` seen, less a
``slack`` by which rows may come out of order.  Each micro-batch

* drops copies of rows seen before, which can only be among those within the slack;
* writes rows that are too late, or have no ``rated_at``, to the ``late`` epoch table;
* sums up the others by day in the ``partials`` epoch table;
* publishes the days that the clock has passed.

Epoch n reads only what earlier epochs and itself wrote and replaces its own
output, so a replay after a stop neither loses nor repeats a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators.ratings import STARS
from tastemap.storage import run_folder
from tastemap.streaming.common import committed_epochs, create_empty, read_epochs, run_until_caught_up, stream_table, write_epoch

#: Days a row may arrive after it was rated and still count.
ALLOWED_DAYS = 7
SUMS = "day date, ratings bigint, starred bigint, total double"
PUBLISHED = "day date, ratings bigint, mean_stars double"


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("ratings", "starred", "total")])


def _publish(spark: SparkSession, run_dir: str, epoch_id: int, complete) -> None:
    """Publish the days for which ``complete`` holds and that no earlier epoch has published."""
    earlier = spark.read.parquet(f"{run_dir}/published").where(F.col("epoch_id") < epoch_id).select("day")
    sums = spark.read.parquet(f"{run_dir}/partials").where(F.col("epoch_id") <= epoch_id)
    days = _sums(sums.where(complete).join(earlier, "day", "left_anti"))
    write_epoch(days.select("day", "ratings", F.try_divide("total", "starred").alias("mean_stars")), f"{run_dir}/published", epoch_id)


def run_daily_stream(spark: SparkSession, stream: DataFrame, run_dir: str, slack: str = "1 day") -> None:
    """Process the rows available now; a later call with the same ``run_dir`` goes on from there."""
    late_schema = f"{', '.join(f'{name} {kind}' for name, kind in stream.dtypes)}, undated boolean"
    for table, schema in (("partials", SUMS), ("published", PUBLISHED), ("late", late_schema), ("recent", stream.schema)):
        create_empty(spark, f"{run_dir}/{table}", schema)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        seen = spark.read.parquet(f"{run_dir}/recent/epoch_id={epoch_id - 1}").select(batch.columns)
        rows = batch.subtract(seen).persist()
        clock = rows.select("ingested_at").unionByName(seen.select("ingested_at")).agg(F.max("ingested_at") - F.expr(f"INTERVAL {slack}")).first()[0]
        passed = F.lit(clock).cast("timestamp_ntz")
        write_epoch(rows.unionByName(seen).where(F.col("ingested_at") >= passed), f"{run_dir}/recent", epoch_id)
        undated = F.col("rated_at").isNull()
        late = undated | (F.col("ingested_at") > F.col("rated_at") + F.expr(f"INTERVAL {ALLOWED_DAYS} DAYS"))
        write_epoch(rows.where(late).withColumn("undated", undated), f"{run_dir}/late", epoch_id)
        one = rows.where(~late).select(
            F.to_date("rated_at").alias("day"),
            F.lit(1).alias("ratings"),
            F.col(STARS).isNotNull().cast("int").alias("starred"),
            F.col(STARS).alias("total"),
        )
        write_epoch(_sums(one), f"{run_dir}/partials", epoch_id)
        _publish(spark, run_dir, epoch_id, F.date_add("day", ALLOWED_DAYS + 1).cast("timestamp_ntz") < passed)
        rows.unpersist()

    run_until_caught_up(stream, handle, f"{run_dir}/checkpoint", output_mode="append")


def publish_rest(spark: SparkSession, run_dir: str) -> None:
    """Publish the days still open, once no more rows will come."""
    last = committed_epochs(spark, f"{run_dir}/partials")[-1]
    _publish(spark, run_dir, last + 1, F.lit(True))


def daily_figures(spark: SparkSession, run_dir: str) -> DataFrame:
    """day, ratings and mean_stars as published, and the rows of that day that came too late so far."""
    late = read_epochs(spark, f"{run_dir}/late").where(~F.col("undated"))
    counts = late.groupBy(F.to_date("rated_at").alias("day")).agg(F.count(F.lit(1)).alias("late"))
    both = read_epochs(spark, f"{run_dir}/published").join(counts, "day", "full")
    return both.fillna(0, ["ratings", "late"]).select("day", "ratings", "mean_stars", "late")


def stream_daily_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the training table to its end and return the figures of every day."""
    run_dir = run_folder(spark, "daily_stream")
    run_daily_stream(spark, stream_table(spark, folder, "train_ratings"), run_dir)
    publish_rest(spark, run_dir)
    return daily_figures(spark, run_dir)


STREAM_DAILY_RATINGS_SQL = """
SELECT CAST(rated_at AS DATE) AS day, count_if(NOT late) AS ratings,
       avg(CASE WHEN NOT late THEN stars END) AS mean_stars, count_if(late) AS late
FROM (
  SELECT DISTINCT *, ingested_at > rated_at + INTERVAL 7 DAYS AS late FROM train_ratings WHERE rated_at IS NOT NULL
) GROUP BY ALL
"""
