"""Plans that score the item-based predictions: bands, histograms, RMSE, order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import evaluation as E
from tastemap.operators import ordering, predict
from tastemap.operators import ratings as R
from tastemap.operators.routing import route_pairs
from tastemap.plans.common import ITEM_CF_CTES, inputs, stored_training
from tastemap.plans.routing import REPORT_SELECT


def _predictions(spark: SparkSession, folder: str, mode: str = "as_written"):
    _, test = inputs(spark, folder)
    ratings = stored_training(spark, folder)
    return predict.item_cf_predictions(ratings, R.distinct_requests(test), mode), test


def join_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Each evaluated test row with its pair's item-based prediction."""
    predictions, test = _predictions(spark, folder)
    return E.join_actuals(test, predictions)


JOIN_ACTUALS_SQL = ITEM_CF_CTES + """
SELECT user_id, business_id, stars, prediction FROM scored
"""


def error_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute error and band per evaluated row; errors of 4 or more in band 5."""
    predictions, test = _predictions(spark, folder)
    return E.error_bands(E.join_actuals(test, predictions), top_inclusive=True)


BANDS_SQL = """
SELECT user_id, business_id, stars, prediction, err,
       CAST(CASE WHEN err < 1 THEN 1 WHEN err < 2 THEN 2 WHEN err < 3 THEN 3
                 WHEN err < 4 THEN 4 WHEN {top} THEN 5 END AS INTEGER) AS band
FROM (SELECT *, abs(stars - prediction) AS err FROM scored) s
"""

ERROR_BANDS_SQL = ITEM_CF_CTES + BANDS_SQL.format(top="err >= 4")


def error_bands_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Bands as the legacy printed report assigns them: an error of exactly 4 gets none."""
    predictions, test = _predictions(spark, folder)
    return E.error_bands(E.join_actuals(test, predictions), top_inclusive=False)


ERROR_BANDS_REFERENCE_SQL = ITEM_CF_CTES + BANDS_SQL.format(top="err > 4")


def error_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per error band, the top band holding errors of 4 or more."""
    predictions, test = _predictions(spark, folder)
    return E.error_histogram(E.join_actuals(test, predictions), top_inclusive=True)


HISTOGRAM_SQL = """,
bands AS (SELECT * FROM (VALUES (1, '>=0 and <1'), (2, '>=1 and <2'), (3, '>=2 and <3'),
                                (4, '>=3 and <4'), (5, '{label}')) v(band, label)),
banded AS (
  SELECT CASE WHEN err < 1 THEN 1 WHEN err < 2 THEN 2 WHEN err < 3 THEN 3
              WHEN err < 4 THEN 4 WHEN {top} THEN 5 END AS band
  FROM (SELECT abs(stars - prediction) AS err FROM scored) s
)
SELECT CAST(b.band AS INTEGER) AS band, b.label, CAST(count(x.band) AS BIGINT) AS n
FROM bands b LEFT JOIN banded x USING (band) GROUP BY b.band, b.label
"""

ERROR_HISTOGRAM_SQL = ITEM_CF_CTES + HISTOGRAM_SQL.format(label=">=4", top="err >= 4")


def error_histogram_reference(spark: SparkSession, folder: str) -> DataFrame:
    """The histogram as the legacy report prints it: top band above 4, exactly 4 uncounted."""
    predictions, test = _predictions(spark, folder)
    return E.error_histogram(E.join_actuals(test, predictions), top_inclusive=False)


ERROR_HISTOGRAM_REFERENCE_SQL = ITEM_CF_CTES + HISTOGRAM_SQL.format(label=">4", top="err > 4")


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluated rows and RMSE of the item-based predictions, fallbacks included."""
    predictions, test = _predictions(spark, folder)
    return E.rmse(E.join_actuals(test, predictions))


RMSE_SQL = ITEM_CF_CTES + """
SELECT count(*) AS "rows", sqrt(avg((stars - prediction) * (stars - prediction))) AS rmse
FROM scored
"""


def item_cf_report(spark: SparkSession, folder: str) -> DataFrame:
    """Band counts, errors of exactly 4 and RMSE of the item-based job as run."""
    predictions, test = _predictions(spark, folder)
    return E.error_report(E.join_actuals(test, predictions))


ITEM_CF_REPORT_SQL = ITEM_CF_CTES + REPORT_SELECT + """
FROM (SELECT abs(stars - prediction) AS err FROM scored) s
"""


def item_cf_pearson_report(spark: SparkSession, folder: str) -> DataFrame:
    """Band counts, errors of exactly 4 and RMSE of the documented Pearson job."""
    predictions, test = _predictions(spark, folder, "pearson")
    return E.error_report(E.join_actuals(test, predictions))


ITEM_CF_PEARSON_REPORT_SQL = ITEM_CF_CTES + REPORT_SELECT + """
FROM (SELECT abs(t.stars - p.prediction) AS err
      FROM test_ratings t JOIN item_cf_pearson p USING (user_id, business_id)
      WHERE t.stars IS NOT NULL) s
"""


def sorted_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Item-based predictions with their 1-based position in (user_id, business_id) order."""
    predictions, _ = _predictions(spark, folder)
    ordered = ordering.positions(
        predictions.select(R.USER, R.ITEM, "prediction"), [R.USER, R.ITEM]
    )
    return ordered.select("position", R.USER, R.ITEM, "prediction")


SORTED_PREDICTIONS_SQL = ITEM_CF_CTES + """
SELECT row_number() OVER (ORDER BY user_id, business_id) AS position,
       user_id, business_id, prediction
FROM item_cf
"""


def error_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the item-based predictions by cold-start route, month and the user's channel, at every level.

    A dimension that a level leaves out reads ``all``.  The channel is that of the user's last
    ingested training row.
    """
    train, test = inputs(spark, folder)
    ratings = stored_training(spark, folder)
    requests = R.distinct_requests(test)
    routes = route_pairs(requests, ratings).select(*R.KEYS, "route")
    predictions = predict.item_cf_predictions(ratings, requests).drop("source")
    last = train.groupBy(R.USER, "ingested_at").agg(F.min("origin").alias("origin"))
    channels = last.groupBy(R.USER).agg(F.max_by("origin", "ingested_at").alias("channel"))
    rows = test.where(F.col(R.STARS).isNotNull()).select(*R.KEYS, R.STARS, F.date_format("rated_at", "yyyy-MM").alias("month"))
    scored = rows.join(predictions, R.KEYS).join(routes, R.KEYS).join(channels, R.USER, "left")
    return E.error_cube(scored.fillna("unknown", ["channel"]), ["route", "month", "channel"])


ERROR_CUBE_SQL = ITEM_CF_CTES + """,
channels AS (
  SELECT user_id, arg_min(origin, (-epoch_us(ingested_at), origin)) AS channel FROM train_ratings GROUP BY user_id
)
SELECT coalesce(route, 'all') AS route, coalesce(month, 'all') AS month, coalesce(channel, 'all') AS channel,
       count(*) AS rows, avg(stars) AS mean_stars, avg(prediction) AS mean_prediction,
       sqrt(avg((stars - prediction) ** 2)) AS rmse
FROM (
  SELECT r.route, strftime(t.rated_at, '%Y-%m') AS month, coalesce(c.channel, 'unknown') AS channel, t.stars, p.prediction
  FROM test_ratings t JOIN item_cf p USING (user_id, business_id) JOIN routed r USING (user_id, business_id)
  LEFT JOIN channels c USING (user_id) WHERE t.stars IS NOT NULL
) GROUP BY CUBE (route, month, channel) HAVING count(*) > 0
"""
