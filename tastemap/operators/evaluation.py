"""Scoring predictions against held-out ratings.

Evaluated rows are the held-out rows that carry stars, repeats counted; each
is matched to its pair's single prediction, so a pair repeated k times gives
k rows.  ``err = |stars - prediction|``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.expressions import (
    BAND_LABELS,
    BAND_LABELS_LEGACY,
    abs_error,
    error_band,
)
from tastemap.operators.ratings import ITEM, KEYS, STARS, USER, evaluated_rows

REPORT_COLUMNS = [
    "rows",
    "band_0_1",
    "band_1_2",
    "band_2_3",
    "band_3_4",
    "band_above_4",
    "exactly_4",
    "rmse",
]


def join_actuals(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each evaluated test row with its pair's prediction (inner equi-join on both IDs)."""
    return evaluated_rows(test).join(
        predictions.select(USER, ITEM, F.col("prediction").cast("double")), KEYS, "inner"
    )


def error_bands(scored: DataFrame, top_inclusive: bool = True) -> DataFrame:
    """Add err and band (1..5; see ``error_band``) to scored rows."""
    err = abs_error(F.col(STARS), F.col("prediction"))
    with_err = scored.withColumn("err", err)
    return with_err.withColumn("band", error_band(F.col("err"), top_inclusive))


def band_table(spark: SparkSession, top_inclusive: bool = True) -> DataFrame:
    """The five bands and their printed labels, a fixed five-row lookup."""
    labels = BAND_LABELS if top_inclusive else BAND_LABELS_LEGACY
    return spark.createDataFrame(labels, "band int, label string")


def error_histogram(scored: DataFrame, top_inclusive: bool = True) -> DataFrame:
    """Rows per band, all five bands present (0 when empty)."""
    banded = error_bands(scored, top_inclusive)
    counts = banded.where(F.col("band").isNotNull()).groupBy("band").agg(
        F.count(F.lit(1)).alias("n")
    )
    bands = band_table(scored.sparkSession, top_inclusive)
    return (
        bands.join(F.broadcast(counts), "band", "left")
        .select("band", "label", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    )


def error_sums(scored: DataFrame) -> DataFrame:
    """One row of additive error totals: rows, band counts, exactly_4 and sum_sq.

    The top band is ``err > 4`` as in the printed report; ``exactly_4`` keeps
    the rows that report drops, so the counts add up to ``rows``.  Totals of
    several parts add up to the totals of the whole.
    """
    err = abs_error(F.col(STARS), F.col("prediction"))
    e = F.col("_err")
    return scored.select(err.alias("_err")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(e < 1).alias("band_0_1"),
        F.count_if((e >= 1) & (e < 2)).alias("band_1_2"),
        F.count_if((e >= 2) & (e < 3)).alias("band_2_3"),
        F.count_if((e >= 3) & (e < 4)).alias("band_3_4"),
        F.count_if(e > 4).alias("band_above_4"),
        F.count_if(e == 4).alias("exactly_4"),
        F.sum(e * e).alias("sum_sq"),
    )


def report_from_sums(sums: DataFrame) -> DataFrame:
    """The error report from error totals: the counts and rmse = sqrt(sum_sq / rows)."""
    counts = [c for c in REPORT_COLUMNS if c != "rmse"]
    return sums.select(
        *[F.col(c).cast("bigint").alias(c) for c in counts],
        F.when(F.col("rows") > 0, F.sqrt(F.col("sum_sq") / F.col("rows"))).alias("rmse"),
    )


def error_report(scored: DataFrame) -> DataFrame:
    """One row: evaluated rows, the five band counts, errors of exactly 4 and the RMSE.

    A single global aggregation with map-side partial aggregation.
    """
    return report_from_sums(error_sums(scored))


def rmse(scored: DataFrame) -> DataFrame:
    """One row: evaluated rows and the root mean squared error (null when no rows)."""
    err = abs_error(F.col(STARS), F.col("prediction"))
    return scored.select(err.alias("_err")).agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(F.col("_err") * F.col("_err"))).alias("rmse")
    )


def grouped_error(scored: DataFrame, by: list[str]) -> DataFrame:
    """rows, mean absolute error and RMSE per group of ``by``."""
    err = abs_error(F.col(STARS), F.col("prediction"))
    return scored.withColumn("_err", err).groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("_err").alias("mean_abs_err"),
        F.sqrt(F.avg(F.col("_err") * F.col("_err"))).alias("rmse"),
    )


def error_cube(scored: DataFrame, dimensions: list[str]) -> DataFrame:
    """rows, means and RMSE for every combination of ``dimensions``, each kept or left out (``all``), in one pass."""
    err = F.col(STARS) - F.col("prediction")
    cube = scored.cube(*dimensions).agg(
        *[F.when(F.grouping(name) == 1, F.lit("all")).otherwise(F.col(name)).alias(f"_{name}") for name in dimensions],
        F.count(F.lit(1)).alias("rows"),
        F.avg(STARS).alias("mean_stars"),
        F.avg("prediction").alias("mean_prediction"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )
    named = [F.col(f"_{name}").alias(name) for name in dimensions]
    return cube.where(F.col("rows") > 0).select(*named, "rows", "mean_stars", "mean_prediction", "rmse")
