"""Plans over the rating tables alone: projection, upsert, audit, means, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import ratings as R
from tastemap.plans.common import TRAIN_CTE, inputs, training, with_ctes
from tastemap.sources import tables
from tastemap.storage import run_folder


def project_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The first three training columns by position, typed; incomplete rows left out."""
    return R.project_ratings(tables.train_ratings(spark, folder))


PROJECT_RATINGS_SQL = """
SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(business_id AS VARCHAR) AS business_id,
       CAST(stars AS DOUBLE) AS stars
FROM train_ratings
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
"""


def latest_ratings(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """The current rating per pair: latest ingested_at, ties to the higher stars.

    The result is written as the current ratings table at ``table`` (by default
    a fresh table of this run), replacing any older version, and read back.
    """
    path = table or f"{run_folder(spark, 'current_ratings')}/table"
    return tables.replace_table(R.latest_ratings(tables.train_ratings(spark, folder)), path)


LATEST_RATINGS_SQL = """
SELECT user_id, business_id, stars, ingested_at FROM (
  SELECT user_id, business_id, stars, ingested_at,
         row_number() OVER (PARTITION BY user_id, business_id
                            ORDER BY ingested_at DESC, stars DESC) AS rn
  FROM train_ratings
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
) ranked WHERE rn = 1
"""


def duplicate_rating_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs rated more than once, how their copies differ, and the current stars."""
    return R.duplicate_rating_audit(tables.train_ratings(spark, folder))


DUPLICATE_RATING_AUDIT_SQL = """
WITH rows_ AS (
  SELECT * FROM train_ratings WHERE user_id IS NOT NULL AND business_id IS NOT NULL
), whole AS (
  SELECT user_id, business_id, stars, rated_at, ingested_at, origin, count(*) AS copies
  FROM rows_ GROUP BY ALL
), latest AS (
  SELECT user_id, business_id, stars AS latest_stars FROM (
    SELECT user_id, business_id, stars,
           row_number() OVER (PARTITION BY user_id, business_id
                              ORDER BY ingested_at DESC, stars DESC) AS rn
    FROM rows_ WHERE stars IS NOT NULL) r WHERE rn = 1
)
SELECT w.user_id, w.business_id, CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_identical,
       CAST(count(DISTINCT stars) AS BIGINT) AS n_stars,
       any_value(l.latest_stars) AS latest_stars
FROM whole w LEFT JOIN latest l USING (user_id, business_id)
GROUP BY w.user_id, w.business_id
HAVING sum(copies) > 1
"""


def validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test rows unusable as ratings, with the first reason that applies."""
    train, test = inputs(spark, folder)
    return R.validate_ratings(train, test)


VALIDATE_RATINGS_SQL = """
WITH both_ AS (
  SELECT 'train_ratings' AS "table", user_id, business_id, stars FROM train_ratings
  UNION ALL
  SELECT 'test_ratings', user_id, business_id, stars FROM test_ratings
), flagged AS (
  SELECT *, CASE WHEN user_id IS NULL OR business_id IS NULL THEN 'null_id'
                 WHEN stars IS NULL THEN 'null_stars'
                 WHEN stars < 1 OR stars > 5 THEN 'stars_out_of_range' END AS reason
  FROM both_
)
SELECT * FROM flagged WHERE reason IS NOT NULL
"""


def request_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct test pairs and how many test rows carry each."""
    return R.request_pairs(tables.test_ratings(spark, folder))


REQUEST_PAIRS_SQL = """
SELECT user_id, business_id, count(*) AS n_rows FROM test_ratings GROUP BY user_id, business_id
"""


def user_means(spark: SparkSession, folder: str) -> DataFrame:
    """n and mean stars per training user."""
    return R.user_means(training(spark, folder))


USER_MEANS_SQL = with_ctes(TRAIN_CTE) + """
SELECT user_id, count(*) AS n, avg(stars) AS mean_stars FROM train GROUP BY user_id
"""


def business_means(spark: SparkSession, folder: str) -> DataFrame:
    """n and mean stars per training business."""
    return R.business_means(training(spark, folder))


BUSINESS_MEANS_SQL = with_ctes(TRAIN_CTE) + """
SELECT business_id, count(*) AS n, avg(stars) AS mean_stars FROM train GROUP BY business_id
"""


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the businesses rated and the stars given, in code-point order."""
    return R.user_profiles(training(spark, folder))


USER_PROFILES_SQL = with_ctes(TRAIN_CTE) + """
SELECT user_id,
       list({'business_id': business_id, 'stars': stars} ORDER BY business_id) AS ratings,
       count(*) AS n
FROM train GROUP BY user_id
"""


def business_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per business, who rated it and the stars given, in code-point order."""
    return R.business_profiles(training(spark, folder))


BUSINESS_PROFILES_SQL = with_ctes(TRAIN_CTE) + """
SELECT business_id,
       list({'user_id': user_id, 'stars': stars} ORDER BY user_id) AS ratings,
       count(*) AS n
FROM train GROUP BY business_id
"""


def business_profile_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The business profiles in rows of about 10,000 ratings, so that no business fills one huge row."""
    return R.chunked_profiles(training(spark, folder))
