"""Cold-start routing and the mean fallback.

A request (user, business) is *warm* when the training set knows both, and
only warm requests reach a model.  The others fall back to the user's mean
(``new_item``: the business is unseen), else the business's mean
(``new_user``: the user is unseen), else a default of 2.5 (``new_both``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators.ratings import ITEM, KEYS, STARS, USER, business_means, user_means

DEFAULT_RATING = 2.5
ROUTES = ["warm", "new_item", "new_user", "new_both"]


def route_pairs(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Requests with their route, the user's mean and the business's mean.

    Two left joins to the per-user and per-business aggregates.  The hot
    business is one probe key; AQE's skew-join split or a runtime broadcast of
    the business aggregate keeps it from landing in one task.
    """
    users = user_means(ratings).select(USER, F.col("mean_stars").alias("user_mean"))
    items = business_means(ratings).select(ITEM, F.col("mean_stars").alias("item_mean"))
    joined = (
        requests.join(users, USER, "left")
        .join(items, ITEM, "left")
        .withColumn("_known_user", F.col("user_mean").isNotNull())
        .withColumn("_known_item", F.col("item_mean").isNotNull())
    )
    route = (
        F.when(F.col("_known_user") & F.col("_known_item"), F.lit("warm"))
        .when(F.col("_known_user"), F.lit("new_item"))
        .when(F.col("_known_item"), F.lit("new_user"))
        .otherwise(F.lit("new_both"))
    )
    return joined.withColumn("route", route).drop("_known_user", "_known_item")


def fallback_prediction(default: float = DEFAULT_RATING):
    """(prediction, source) columns of the mean fallback over a routed frame."""
    prediction = F.coalesce(F.col("user_mean"), F.col("item_mean"), F.lit(float(default)))
    source = (
        F.when(F.col("user_mean").isNotNull(), F.lit("user_mean"))
        .when(F.col("item_mean").isNotNull(), F.lit("item_mean"))
        .otherwise(F.lit("default"))
    )
    return prediction.cast("double"), source


def cold_start_predictions(routed: DataFrame, default: float = DEFAULT_RATING) -> DataFrame:
    """Fallback predictions for the requests that are not warm."""
    prediction, source = fallback_prediction(default)
    return routed.where(F.col("route") != "warm").select(
        USER, ITEM, prediction.alias("prediction"), source.alias("source")
    )


def mean_baseline_predictions(routed: DataFrame, default: float = DEFAULT_RATING) -> DataFrame:
    """The fallback rule applied to every request, warm or not."""
    prediction, source = fallback_prediction(default)
    return routed.select(USER, ITEM, prediction.alias("prediction"), source.alias("source"))


def known_ratings(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Requests that are themselves training pairs, with the training stars."""
    return requests.select(*KEYS).join(
        ratings.select(USER, ITEM, F.col(STARS).alias("train_stars")), KEYS, "inner"
    )


def unscored_rows(test: DataFrame, ratings: DataFrame) -> DataFrame:
    """Test rows a factor model cannot score: the user or the business is unseen.

    Two anti-joins against the known users and businesses; every copy of an
    unscorable row stays and no copy of a scorable one appears.
    """
    rows = test.select(*KEYS)
    users = ratings.select(USER).distinct()
    items = ratings.select(ITEM).distinct()
    new_user = rows.join(users, USER, "left_anti")
    known_user = rows.join(users, USER, "left_semi")
    new_item = known_user.join(items, ITEM, "left_anti")
    return new_user.unionByName(new_item)


def route_counts(routed: DataFrame, request_rows: DataFrame, all_routes: DataFrame) -> DataFrame:
    """Requests and test rows per route; ``all_routes`` lists every route once."""
    per_route = (
        routed.join(request_rows, KEYS, "inner")
        .groupBy("route")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("n_rows").alias("n_rows"))
    )
    return all_routes.join(per_route, "route", "left").select(
        "route",
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )
