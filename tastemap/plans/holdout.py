"""The two input files of the prediction jobs, made from one export of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import holdout
from tastemap.sources import files, tables
from tastemap.storage import materialize, run_folder


def write_split(ratings: DataFrame, output_dir: str) -> None:
    """Write the parts of ``split_by_time`` as ``train.csv`` and ``test.csv``, which the jobs read."""
    for part in ("train", "test"):
        files.write_ratings_csv(ratings.where(ratings["part"] == part).drop("part"), f"{output_dir}/{part}.csv")


def holdout_split_job(spark: SparkSession, folder: str, output_dir: str | None = None) -> DataFrame:
    """The training ratings of ``folder`` split by time, both parts written as CSV files.

    The files go to ``output_dir``, by default a fresh folder of this run.
    Returns every rating with the ``part`` it is in.
    """
    dated = materialize(holdout.dated_ratings(tables.train_ratings(spark, folder)), "dated-ratings")
    split = materialize(holdout.split_by_time(dated), "split-ratings")
    write_split(split, output_dir or run_folder(spark, "holdout"))
    return split


HOLDOUT_SPLIT_JOB_SQL = """
WITH ratings AS (
  SELECT user_id, business_id, stars, rated_at FROM train_ratings
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY user_id, business_id ORDER BY ingested_at DESC, stars DESC, rated_at DESC NULLS LAST) = 1
),
so_far AS (
  SELECT rated_at, count(*) OVER (ORDER BY rated_at) AS n, count(*) OVER () AS total
  FROM ratings WHERE rated_at IS NOT NULL
),
cut AS (SELECT min(rated_at) AS last_old FROM so_far WHERE 5 * n >= 4 * total)
SELECT user_id, business_id, stars, rated_at,
       CASE WHEN rated_at > (SELECT last_old FROM cut) THEN 'test' ELSE 'train' END AS part
FROM ratings
"""
