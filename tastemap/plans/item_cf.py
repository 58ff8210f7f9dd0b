"""Plans of the item-based model's intermediate tables and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastemap.functions.expressions import bounded
from tastemap.operators import evaluation as E
from tastemap.operators import item_cf
from tastemap.operators import predict
from tastemap.operators import ratings as R
from tastemap.operators import routing
from tastemap.plans.common import (
    CANDIDATES_CTE,
    ITEM_CF_CTES,
    ROUTED_CTE,
    TRAIN_CTE,
    inputs,
    stored_training,
    with_ctes,
)

CANDIDATE_CTES = with_ctes(TRAIN_CTE, ROUTED_CTE, CANDIDATES_CTE)
WEIGHT_COLUMNS = [R.USER, R.ITEM, item_cf.NEIGHBOR, "rating", "weight"]


def _setup(spark: SparkSession, folder: str):
    _, test = inputs(spark, folder)
    ratings = stored_training(spark, folder)
    routed = routing.route_pairs(R.distinct_requests(test), ratings)
    return ratings, routed, test


def _candidates(spark: SparkSession, folder: str):
    ratings, routed, _ = _setup(spark, folder)
    warm = predict.warm_requests(routed)
    return ratings, warm, item_cf.neighbor_candidates(warm, ratings)


def neighbor_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every business the user of a warm request rated, with the user's stars for it."""
    _, _, candidates = _candidates(spark, folder)
    return candidates.select(R.USER, R.ITEM, item_cf.NEIGHBOR, "rating")


NEIGHBOR_CANDIDATES_SQL = CANDIDATE_CTES + """
SELECT user_id, business_id, neighbor_id, rating FROM candidates
"""


def co_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """For each needed business pair, the users who rated both, with both stars."""
    ratings, warm, candidates = _candidates(spark, folder)
    rows = item_cf.co_rating_rows(ratings, warm.select(R.ITEM))
    needed = item_cf.needed_pair_keys(candidates)
    return item_cf.with_business_ids(rows.join(needed, item_cf.PAIR_KEYS, "left_semi"))


CO_RATINGS_SQL = CANDIDATE_CTES + """
SELECT p.business_id, p.neighbor_id, a.user_id, a.stars AS stars_i, b.stars AS stars_j
FROM needed p
JOIN train a ON a.business_id = p.business_id
JOIN train b ON b.user_id = a.user_id AND b.business_id = p.neighbor_id
"""


def _needed_stats(spark: SparkSession, folder: str) -> DataFrame:
    ratings, routed, _ = _setup(spark, folder)
    return item_cf.needed_statistics(predict.warm_requests(routed), ratings)


def item_pair_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Co-rater count and star sums per needed business pair with co-raters."""
    return _needed_stats(spark, folder)


ITEM_PAIR_STATS_SQL = CANDIDATE_CTES + """
SELECT business_id, neighbor_id, n, sum_x, sum_y, sum_xy, sum_xx, sum_yy FROM pair_stats
"""


def item_pearson(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation per needed business pair with co-raters (null at zero variance)."""
    terms = item_cf.pearson_terms(_needed_stats(spark, folder))
    return terms.select(*item_cf.PAIR, "n", "pearson")


ITEM_PEARSON_SQL = CANDIDATE_CTES + """
SELECT business_id, neighbor_id, n, CASE WHEN dxdy > 0 THEN c / sqrt(dxdy) END AS pearson
FROM pair_terms
"""


def overlap_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour weights as the legacy item-based job computes them, for every warm request."""
    ratings, routed, _ = _setup(spark, folder)
    weighted = predict.weighted_candidates(routed, ratings, "as_written")
    return weighted.named().select(*WEIGHT_COLUMNS)


OVERLAP_WEIGHTS_SQL = CANDIDATE_CTES + """
SELECT user_id, business_id, neighbor_id, rating, overlap_weight AS weight FROM weighted
"""


def pearson_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbour weights as documented, for warm requests that are not training pairs."""
    ratings, routed, _ = _setup(spark, folder)
    weighted = predict.weighted_candidates(routed, ratings, "pearson")
    return weighted.named().select(*WEIGHT_COLUMNS)


PEARSON_WEIGHTS_SQL = CANDIDATE_CTES + """
SELECT user_id, business_id, neighbor_id, rating, pearson_weight AS weight
FROM weighted WHERE NOT is_training_pair
"""


def weighted_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """num, den and raw = num / den per warm request under overlap weights."""
    ratings, routed, _ = _setup(spark, folder)
    weighted = predict.weighted_candidates(routed, ratings, "as_written")
    return item_cf.weighted_sums(weighted)


WEIGHTED_PREDICTIONS_SQL = CANDIDATE_CTES + """
SELECT user_id, business_id, sum(rating * overlap_weight) AS num,
       CAST(sum(abs(overlap_weight)) AS DOUBLE) AS den,
       CASE WHEN sum(abs(overlap_weight)) <> 0
            THEN sum(rating * overlap_weight) / sum(abs(overlap_weight)) END AS raw
FROM weighted GROUP BY user_id, business_id
"""


def most_similar_rating(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-weight neighbour under Pearson weights, per request that is not a training pair."""
    ratings, routed, _ = _setup(spark, folder)
    weighted = predict.weighted_candidates(routed, ratings, "pearson")
    return item_cf.top_neighbor(weighted.named())


MOST_SIMILAR_RATING_SQL = CANDIDATE_CTES + """
SELECT user_id, business_id,
       arg_min(neighbor_id, (-pearson_weight, neighbor_id)) AS neighbor_id,
       max(pearson_weight) AS weight,
       arg_min(rating, (-pearson_weight, neighbor_id)) AS rating
FROM weighted WHERE NOT is_training_pair
GROUP BY user_id, business_id
"""


def bound_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw Pearson-weighted predictions and their bound min(|raw|, 5); null stays null."""
    ratings, routed, _ = _setup(spark, folder)
    weighted = predict.weighted_candidates(routed, ratings, "pearson")
    sums = item_cf.weighted_sums(weighted)
    return sums.select(R.USER, R.ITEM, "raw", bounded(F.col("raw")).alias("bounded"))


BOUND_PREDICTIONS_SQL = CANDIDATE_CTES + """
SELECT user_id, business_id, raw,
       CASE WHEN raw IS NOT NULL THEN CAST(least(abs(raw), 5.0) AS DOUBLE) END AS bounded FROM (
  SELECT user_id, business_id,
         CASE WHEN sum(abs(pearson_weight)) <> 0
              THEN sum(rating * pearson_weight) / sum(abs(pearson_weight)) END AS raw
  FROM weighted WHERE NOT is_training_pair
  GROUP BY user_id, business_id) s
"""


def neighbor_candidate_census(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates by whether their Pearson weight is defined; all three categories present."""
    ratings, routed, _ = _setup(spark, folder)
    looked_up = item_cf.look_up_pairs(predict.warm_requests(routed), ratings).rows
    category = (
        F.when(F.col("n").isNull(), F.lit("no_co_rater"))
        .when(F.col("pearson").isNotNull(), F.lit("defined"))
        .otherwise(F.lit("zero_variance"))
    )
    counts = looked_up.groupBy(category.alias("category")).agg(F.count(F.lit(1)).alias("n"))
    categories = spark.createDataFrame(
        [("no_co_rater",), ("zero_variance",), ("defined",)], "category string"
    )
    return categories.join(F.broadcast(counts), "category", "left").select(
        "category", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


NEIGHBOR_CANDIDATE_CENSUS_SQL = CANDIDATE_CTES + """,
categories AS (SELECT * FROM (VALUES ('no_co_rater'), ('zero_variance'), ('defined')) v(category)),
labelled AS (
  SELECT CASE WHEN n IS NULL THEN 'no_co_rater' WHEN dxdy > 0 THEN 'defined'
              ELSE 'zero_variance' END AS category
  FROM weighted
)
SELECT c.category, CAST(count(l.category) AS BIGINT) AS n
FROM categories c LEFT JOIN labelled l USING (category) GROUP BY c.category
"""


def _both_modes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    _, test = inputs(spark, folder)
    ratings = stored_training(spark, folder)
    requests = R.distinct_requests(test)
    as_written = predict.item_cf_predictions(ratings, requests, "as_written")
    pearson = predict.item_cf_predictions(ratings, requests, "pearson")
    return (
        as_written.withColumn("mode", F.lit("as_written"))
        .unionByName(pearson.withColumn("mode", F.lit("pearson"))),
        test,
    )


def item_cf_source_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs served by each prediction rule, per item-based mode."""
    both, _ = _both_modes(spark, folder)
    return both.groupBy("mode", "source").agg(F.count(F.lit(1)).alias("n"))


ITEM_CF_SOURCE_COUNTS_SQL = ITEM_CF_CTES + """
SELECT 'as_written' AS mode, source, count(*) AS n FROM item_cf GROUP BY source
UNION ALL
SELECT 'pearson', source, count(*) FROM item_cf_pearson GROUP BY source
"""


def rmse_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, mean absolute error and RMSE per mode and prediction rule."""
    both, test = _both_modes(spark, folder)
    scored = R.evaluated_rows(test).join(
        both.select(R.USER, R.ITEM, "prediction", "source", "mode"), R.KEYS, "inner"
    )
    return E.grouped_error(scored, ["mode", "source"])


RMSE_BY_SOURCE_SQL = ITEM_CF_CTES + """,
both_ AS (
  SELECT 'as_written' AS mode, * FROM item_cf
  UNION ALL
  SELECT 'pearson', * FROM item_cf_pearson
), errs AS (
  SELECT b.mode, b.source, abs(t.stars - b.prediction) AS err
  FROM test_ratings t JOIN both_ b USING (user_id, business_id)
  WHERE t.stars IS NOT NULL
)
SELECT mode, source, count(*) AS "rows", avg(err) AS mean_abs_err,
       sqrt(avg(err * err)) AS rmse
FROM errs GROUP BY mode, source
"""


def co_rating_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per training user: ratings, target ratings, self-join rows emitted, and salts.

    The co-rating self-join emits, for each user, their ratings of businesses
    that warm requests target times all their ratings; users above the salting
    threshold are split over ``salts`` tasks.  This shows where that work lands.
    """
    ratings, warm, _ = _candidates(spark, folder)
    targets = warm.select(R.ITEM).distinct().withColumn("_target", F.lit(1))
    flagged = ratings.join(targets, R.ITEM, "left")
    per_user = flagged.groupBy(R.USER).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count(F.col("_target")).alias("n_target_ratings"),
    )
    threshold = item_cf.ROWS_PER_SALT
    salts = F.when(
        F.col("n_ratings") > threshold, F.ceil(F.col("n_ratings") / F.lit(threshold))
    ).otherwise(F.lit(1))
    return per_user.select(
        R.USER,
        F.col("n_ratings").cast("bigint"),
        F.col("n_target_ratings").cast("bigint"),
        (F.col("n_ratings") * F.col("n_target_ratings")).cast("bigint").alias("pair_rows"),
        salts.cast("int").alias("salts"),
    )


CO_RATING_LOAD_SQL = with_ctes(TRAIN_CTE, ROUTED_CTE) + f""",
targets AS (SELECT DISTINCT business_id FROM routed WHERE route = 'warm'),
per_user AS (
  SELECT t.user_id, count(*) AS n_ratings, count(g.business_id) AS n_target_ratings
  FROM train t LEFT JOIN targets g USING (business_id)
  GROUP BY t.user_id
)
SELECT user_id, n_ratings, n_target_ratings, n_ratings * n_target_ratings AS pair_rows,
       CAST(CASE WHEN n_ratings > {item_cf.ROWS_PER_SALT}
                 THEN ceil(n_ratings / {item_cf.ROWS_PER_SALT}) ELSE 1 END AS INTEGER) AS salts
FROM per_user
"""


def item_cf_neighbor_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Each neighbour's part in a warm request's overlap-weighted prediction.

    Per candidate: its rating and weight, ``share = |w| / sum(|w|)`` and
    ``contribution = r * w / sum(|w|)``; the contributions of a request add up
    to its raw prediction.  Both are null when the denominator is 0.
    """
    ratings, routed, _ = _setup(spark, folder)
    weighted = predict.weighted_candidates(routed, ratings, "as_written")
    den = F.sum(F.abs(F.col("weight"))).over(Window.partitionBy(item_cf.REQUEST)).cast("double")
    joined = weighted._replace(rows=weighted.rows.withColumn("den", den)).named()
    return joined.select(
        *WEIGHT_COLUMNS,
        F.try_divide(F.abs(F.col("weight")).cast("double"), F.col("den")).alias("share"),
        F.try_divide(F.col("rating") * F.col("weight"), F.col("den")).alias("contribution"),
    )


ITEM_CF_NEIGHBOR_CONTRIBUTIONS_SQL = CANDIDATE_CTES + """,
dens AS (
  SELECT user_id, business_id, CAST(sum(abs(overlap_weight)) AS DOUBLE) AS den
  FROM weighted GROUP BY user_id, business_id
)
SELECT w.user_id, w.business_id, w.neighbor_id, w.rating, w.overlap_weight AS weight,
       CASE WHEN d.den <> 0 THEN abs(w.overlap_weight) / d.den END AS share,
       CASE WHEN d.den <> 0 THEN w.rating * w.overlap_weight / d.den END AS contribution
FROM weighted w JOIN dens d USING (user_id, business_id)
"""


def similar_businesses(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """For each business, the ``top`` others whose common raters agree with it most.

    The correlation over the common raters is shrunk by n / (n + 10), so a few
    raters count for little; only positive similarities are listed.
    """
    ratings = stored_training(spark, folder)
    return item_cf.most_similar(ratings, top)


SIMILAR_BUSINESSES_SQL = with_ctes(TRAIN_CTE) + """,
stats AS (
  SELECT a.business_id, b.business_id AS neighbor_id, count(*) AS n,
         count(*) * sum(a.stars * b.stars) - sum(a.stars) * sum(b.stars) AS c,
         (count(*) * sum(a.stars * a.stars) - sum(a.stars) * sum(a.stars))
           * (count(*) * sum(b.stars * b.stars) - sum(b.stars) * sum(b.stars)) AS dxdy
  FROM train a JOIN train b ON a.user_id = b.user_id AND a.business_id <> b.business_id
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY business_id
                               ORDER BY round(similarity, 9) DESC, n DESC, neighbor_id) AS rank
  FROM (SELECT business_id, neighbor_id, n, c / sqrt(dxdy) * n / (n + 10) AS similarity
        FROM stats WHERE dxdy > 0) positive
  WHERE similarity > 0
)
SELECT business_id, CAST(rank AS INTEGER) AS rank, neighbor_id, n, similarity FROM ranked WHERE rank <= 10
"""
