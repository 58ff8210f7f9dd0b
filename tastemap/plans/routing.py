"""Plans of the cold-start routes and the mean baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import evaluation as E
from tastemap.operators import ratings as R
from tastemap.operators import routing
from tastemap.plans.common import ROUTED_CTE, TRAIN_CTE, inputs, with_ctes

REPORT_SELECT = """
SELECT count(*) AS "rows",
       count_if(err < 1) AS band_0_1, count_if(err >= 1 AND err < 2) AS band_1_2,
       count_if(err >= 2 AND err < 3) AS band_2_3, count_if(err >= 3 AND err < 4) AS band_3_4,
       count_if(err > 4) AS band_above_4, count_if(err = 4) AS exactly_4,
       sqrt(avg(err * err)) AS rmse
"""


def _routed(spark: SparkSession, folder: str):
    train, test = inputs(spark, folder)
    ratings = R.training_set(train)
    return routing.route_pairs(R.distinct_requests(test), ratings), ratings, test


def route_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct test pair with its route: warm, new_item, new_user or new_both."""
    routed, _, _ = _routed(spark, folder)
    return routed.select(R.USER, R.ITEM, "route")


ROUTE_PAIRS_SQL = with_ctes(TRAIN_CTE, ROUTED_CTE) + """
SELECT user_id, business_id, route FROM routed
"""


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs and test rows per route, all four routes present."""
    routed, _, test = _routed(spark, folder)
    all_routes = spark.createDataFrame([(r,) for r in routing.ROUTES], "route string")
    return routing.route_counts(routed, R.request_pairs(test), all_routes)


ROUTE_COUNTS_SQL = with_ctes(TRAIN_CTE, ROUTED_CTE) + """,
all_routes AS (SELECT * FROM (VALUES ('warm'), ('new_item'), ('new_user'), ('new_both')) v(route)),
per_pair AS (
  SELECT r.route, count(*) AS n_rows
  FROM routed r JOIN test_ratings t USING (user_id, business_id)
  GROUP BY r.route, r.user_id, r.business_id
)
SELECT a.route, CAST(count(p.route) AS BIGINT) AS n_pairs,
       CAST(coalesce(sum(p.n_rows), 0) AS BIGINT) AS n_rows
FROM all_routes a LEFT JOIN per_pair p USING (route)
GROUP BY a.route
"""


def cold_start_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Fallback predictions for the pairs that are not warm."""
    routed, _, _ = _routed(spark, folder)
    return routing.cold_start_predictions(routed)


COLD_START_PREDICTIONS_SQL = with_ctes(TRAIN_CTE, ROUTED_CTE) + """
SELECT user_id, business_id, prediction, source FROM fallback WHERE route <> 'warm'
"""


def mean_baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The fallback rule applied to every distinct test pair."""
    routed, _, _ = _routed(spark, folder)
    return routing.mean_baseline_predictions(routed)


MEAN_BASELINE_PREDICTIONS_SQL = with_ctes(TRAIN_CTE, ROUTED_CTE) + """
SELECT user_id, business_id, prediction, source FROM fallback
"""


def mean_baseline_report(spark: SparkSession, folder: str) -> DataFrame:
    """Band counts and RMSE of the mean baseline over the evaluated test rows."""
    routed, _, test = _routed(spark, folder)
    predictions = routing.mean_baseline_predictions(routed)
    return E.error_report(E.join_actuals(test, predictions))


MEAN_BASELINE_REPORT_SQL = with_ctes(TRAIN_CTE, ROUTED_CTE) + REPORT_SELECT + """
FROM (SELECT abs(t.stars - f.prediction) AS err
      FROM test_ratings t JOIN fallback f USING (user_id, business_id)
      WHERE t.stars IS NOT NULL) s
"""


def report_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Mean-baseline rows and RMSE per route, all four routes present."""
    routed, _, test = _routed(spark, folder)
    prediction, _ = routing.fallback_prediction()
    predictions = routed.select(R.USER, R.ITEM, "route", prediction.alias("prediction"))
    scored = R.evaluated_rows(test).join(predictions, R.KEYS, "inner")
    per_route = E.grouped_error(scored, ["route"])
    all_routes = spark.createDataFrame([(r,) for r in routing.ROUTES], "route string")
    return all_routes.join(per_route, "route", "left").select(
        "route",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "rmse",
    )


REPORT_BY_ROUTE_SQL = with_ctes(TRAIN_CTE, ROUTED_CTE) + """,
all_routes AS (SELECT * FROM (VALUES ('warm'), ('new_item'), ('new_user'), ('new_both')) v(route)),
scored AS (
  SELECT f.route, abs(t.stars - f.prediction) AS err
  FROM test_ratings t JOIN fallback f USING (user_id, business_id)
  WHERE t.stars IS NOT NULL
)
SELECT a.route, CAST(count(s.err) AS BIGINT) AS "rows", sqrt(avg(s.err * s.err)) AS rmse
FROM all_routes a LEFT JOIN scored s USING (route)
GROUP BY a.route
"""


def known_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Test pairs that are training pairs, with the training stars."""
    _, ratings, test = _routed(spark, folder)
    return routing.known_ratings(R.distinct_requests(test), ratings)


KNOWN_RATINGS_SQL = with_ctes(TRAIN_CTE) + """
SELECT r.user_id, r.business_id, t.stars AS train_stars
FROM (SELECT DISTINCT user_id, business_id FROM test_ratings) r
JOIN train t USING (user_id, business_id)
"""


def unscored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every test row whose user or business the training set lacks; copies kept."""
    train, test = inputs(spark, folder)
    return routing.unscored_rows(test, R.training_set(train))


UNSCORED_PAIRS_SQL = with_ctes(TRAIN_CTE) + """
SELECT user_id, business_id FROM test_ratings t
WHERE NOT EXISTS (SELECT 1 FROM train a WHERE a.user_id = t.user_id)
   OR NOT EXISTS (SELECT 1 FROM train b WHERE b.business_id = t.business_id)
"""
