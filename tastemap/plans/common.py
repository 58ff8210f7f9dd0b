"""Shared inputs of the plans, and the SQL pieces the reference queries reuse.

Every plan is a function of ``(spark, folder)``, where ``folder`` holds the
``train_ratings``, ``test_ratings`` and ``upload_lines`` tables.

The ``*_CTE`` strings are common table expressions in plain SQL (valid in
DuckDB) that state what a plan computes independently of Spark; the test
suite runs them over the same tables and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import ratings as R
from tastemap.sources import tables
from tastemap.storage import materialize


def inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(train_ratings, test_ratings) as read from ``folder``."""
    return tables.train_ratings(spark, folder), tables.test_ratings(spark, folder)


def training(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated training set of ``folder``."""
    return R.training_set(tables.train_ratings(spark, folder))


def stored_training(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated training set, written once for this run and read back.

    The model plans read the training set six or more times (means, routes,
    candidates, both sides of the co-rating join, the heavy-user check), mostly
    by user, so users are kept together.
    """
    return materialize(R.training_set(R.by_user(tables.train_ratings(spark, folder))), "training")


# The training set: complete rows, one per pair, the latest ingested (ties: higher stars).
TRAIN_CTE = """
train AS (
  SELECT user_id, business_id, stars FROM (
    SELECT user_id, business_id, stars,
           row_number() OVER (PARTITION BY user_id, business_id
                              ORDER BY ingested_at DESC, stars DESC) AS rn
    FROM train_ratings
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
  ) ranked WHERE rn = 1
)"""

# Requests, means and routes.  Needs TRAIN_CTE before it.
ROUTED_CTE = """
requests AS (SELECT DISTINCT user_id, business_id FROM test_ratings),
users AS (SELECT user_id, avg(stars) AS user_mean FROM train GROUP BY user_id),
items AS (SELECT business_id, avg(stars) AS item_mean FROM train GROUP BY business_id),
routed AS (
  SELECT r.user_id, r.business_id, u.user_mean, i.item_mean,
         CASE WHEN u.user_mean IS NOT NULL AND i.item_mean IS NOT NULL THEN 'warm'
              WHEN u.user_mean IS NOT NULL THEN 'new_item'
              WHEN i.item_mean IS NOT NULL THEN 'new_user'
              ELSE 'new_both' END AS route
  FROM requests r LEFT JOIN users u USING (user_id) LEFT JOIN items i USING (business_id)
),
fallback AS (
  SELECT user_id, business_id, route,
         CAST(coalesce(user_mean, item_mean, 2.5) AS DOUBLE) AS prediction,
         CASE WHEN user_mean IS NOT NULL THEN 'user_mean'
              WHEN item_mean IS NOT NULL THEN 'item_mean'
              ELSE 'default' END AS source
  FROM routed
)"""

# Neighbour candidates of the warm requests and the co-rating statistics of
# the pairs they need.  Needs TRAIN_CTE and ROUTED_CTE before it.
CANDIDATES_CTE = """
candidates AS (
  SELECT w.user_id, w.business_id, w.user_mean,
         t.business_id AS neighbor_id, t.stars AS rating,
         EXISTS (SELECT 1 FROM train k
                 WHERE k.user_id = w.user_id AND k.business_id = w.business_id) AS is_training_pair
  FROM routed w JOIN train t ON t.user_id = w.user_id
  WHERE w.route = 'warm'
),
needed AS (SELECT DISTINCT business_id, neighbor_id FROM candidates),
pair_stats AS (
  SELECT p.business_id, p.neighbor_id, count(*) AS n,
         sum(a.stars) AS sum_x, sum(b.stars) AS sum_y, sum(a.stars * b.stars) AS sum_xy,
         sum(a.stars * a.stars) AS sum_xx, sum(b.stars * b.stars) AS sum_yy
  FROM needed p
  JOIN train a ON a.business_id = p.business_id
  JOIN train b ON b.user_id = a.user_id AND b.business_id = p.neighbor_id
  GROUP BY p.business_id, p.neighbor_id
),
pair_terms AS (
  SELECT *, (n * sum_xy - sum_x * sum_y) AS c,
         (n * sum_xx - sum_x * sum_x) * (n * sum_yy - sum_y * sum_y) AS dxdy
  FROM pair_stats
),
weighted AS (
  SELECT c.*, s.n, s.dxdy,
         CASE WHEN s.dxdy > 0 THEN s.c / sqrt(s.dxdy) END AS pearson,
         CASE WHEN s.n IS NOT NULL THEN 1
              ELSE CAST(floor(c.user_mean + 0.5) AS BIGINT) END AS overlap_weight,
         CASE WHEN s.n IS NULL THEN 1
              WHEN NOT s.dxdy > 0 THEN CAST(floor(c.user_mean + 0.5) AS BIGINT)
              ELSE CAST(floor(s.c / sqrt(s.dxdy) + 0.5) AS BIGINT) END AS pearson_weight
  FROM candidates c LEFT JOIN pair_terms s USING (business_id, neighbor_id)
)"""

# Item-based predictions in both modes.  Needs the three CTEs above.
ITEM_CF_CTE = """
overlap_sums AS (
  SELECT user_id, business_id, sum(rating * overlap_weight) AS num,
         CAST(sum(abs(overlap_weight)) AS DOUBLE) AS den,
         arg_min(rating, (-overlap_weight, neighbor_id)) AS top_rating
  FROM weighted GROUP BY user_id, business_id
),
pearson_sums AS (
  SELECT user_id, business_id, sum(rating * pearson_weight) AS num,
         CAST(sum(abs(pearson_weight)) AS DOUBLE) AS den,
         arg_min(rating, (-pearson_weight, neighbor_id)) AS top_rating
  FROM weighted WHERE NOT is_training_pair GROUP BY user_id, business_id
),
item_cf AS (
  SELECT user_id, business_id,
         CAST(least(abs(CASE WHEN den > 0 THEN num / den ELSE top_rating END), 5.0) AS DOUBLE)
           AS prediction,
         CASE WHEN den > 0 THEN 'neighbors' ELSE 'most_similar' END AS source
  FROM overlap_sums
  UNION ALL
  SELECT user_id, business_id, prediction, source FROM fallback WHERE route <> 'warm'
),
item_cf_pearson AS (
  SELECT user_id, business_id,
         CAST(least(abs(CASE WHEN den > 0 THEN num / den ELSE top_rating END), 5.0) AS DOUBLE)
           AS prediction,
         CASE WHEN den > 0 THEN 'neighbors' ELSE 'most_similar' END AS source
  FROM pearson_sums
  UNION ALL
  SELECT r.user_id, r.business_id, t.stars, 'known'
  FROM routed r JOIN train t USING (user_id, business_id) WHERE r.route = 'warm'
  UNION ALL
  SELECT user_id, business_id, prediction, source FROM fallback WHERE route <> 'warm'
),
scored AS (
  SELECT e.user_id, e.business_id, e.stars, p.prediction
  FROM test_ratings e JOIN item_cf p USING (user_id, business_id)
  WHERE e.stars IS NOT NULL
)"""


def with_ctes(*ctes: str) -> str:
    """``WITH`` followed by the given common table expressions."""
    return "WITH " + ",".join(ctes) + "\n"


ITEM_CF_CTES = with_ctes(TRAIN_CTE, ROUTED_CTE, CANDIDATES_CTE, ITEM_CF_CTE)
