"""Plans of the factor model: factors, scored requests, reports and the settings sweep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.functions.expressions import poly31_hash
from tastemap.operators import als
from tastemap.operators import evaluation as E
from tastemap.operators import ids
from tastemap.operators import ratings as R
from tastemap.operators import routing
from tastemap.plans.common import inputs, stored_training
from tastemap.storage import materialize, shared_folder

FACTOR_SCHEMA = "kind string, id string, factors array<float>"


def _encode(ratings: DataFrame):
    """The dictionary and the encoded ratings, written once because a fit reads them more than once."""
    dictionary = ids.dense_dictionary(ratings)
    return dictionary, materialize(ids.encode_ratings(ratings, dictionary), "encoded-ratings")


def fitted_factors(
    ratings: DataFrame,
    settings: als.FactorSettings = als.FactorSettings(),
    model_path: str | None = None,
) -> DataFrame:
    """kind, id, factors for every training user and business (empty without ratings).

    With ``model_path``, factors already saved there for the same ratings and
    settings are loaded instead of fitted.
    """
    if ratings.isEmpty():
        return ratings.sparkSession.createDataFrame([], FACTOR_SCHEMA)

    def fit() -> DataFrame:
        dictionary, encoded = _encode(ratings)
        return als.factor_table(als.fit_factors(encoded, settings), dictionary)

    return als.saved_factors(ratings, settings, model_path, fit) if model_path else fit()


def factor_predictions(
    ratings: DataFrame,
    test: DataFrame,
    settings: als.FactorSettings = als.FactorSettings(),
    model_path: str | None = None,
) -> DataFrame:
    """One prediction per distinct test pair: dot product when warm, else the fallback."""
    factors = fitted_factors(ratings, settings, model_path)
    routed = routing.route_pairs(R.distinct_requests(test), ratings)
    return als.score_requests(routed, factors)


def als_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Rank-2 factors (20 rounds, reg 0.25, seed 42) of every training user and business.

    They are saved in the shared folder, where a rerun on the same ratings finds them.
    """
    return fitted_factors(stored_training(spark, folder), model_path=shared_folder(spark, "factors"))


def als_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct test pair with its factors (when warm), prediction and source."""
    _, test = inputs(spark, folder)
    return factor_predictions(stored_training(spark, folder), test)


def als_report(spark: SparkSession, folder: str) -> DataFrame:
    """Band counts and RMSE of the factor model's predictions over the evaluated rows."""
    _, test = inputs(spark, folder)
    predictions = factor_predictions(stored_training(spark, folder), test)
    return E.error_report(E.join_actuals(test, predictions))


def als_tuning_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE (with the cold-start fallback) of each factor-model setting tried."""
    _, test = inputs(spark, folder)
    ratings = stored_training(spark, folder)
    routed = routing.route_pairs(R.distinct_requests(test), ratings)
    rows = []
    for rank, iterations, reg in als.TUNING_GRID:
        settings = als.FactorSettings(rank=rank, iterations=iterations, reg=reg)
        predictions = als.score_requests(routed, fitted_factors(ratings, settings))
        scored = E.rmse(E.join_actuals(test, predictions))
        rows.append(
            scored.select(
                F.lit(rank).alias("rank"),
                F.lit(iterations).alias("iterations"),
                F.lit(float(reg)).alias("reg"),
                "rows",
                "rmse",
            )
        )
    result = rows[0]
    for row in rows[1:]:
        result = result.unionByName(row)
    return result


def hashed_id_predictions(
    ratings: DataFrame,
    test: DataFrame,
    settings: als.FactorSettings = als.FactorSettings(),
    on_collision: str = "merge",
) -> DataFrame:
    """The factor model with the 32-bit polynomial hash as user and business numbers.

    IDs whose hashes collide are one user (or business) to the model and to the
    means, exactly as in the legacy job (``on_collision="merge"``); with
    ``on_collision="raise"`` a collision among the IDs is an error instead.
    Requests keep their own string IDs.
    """
    spark = ratings.sparkSession
    if on_collision not in ("merge", "raise"):
        raise ValueError("on_collision is 'merge' or 'raise'")
    if on_collision == "raise":
        collisions = ids.hash_collisions(ids.hashed_ids(ids.id_universe(ratings, test)))
        found = collisions.limit(1).collect()
        if found:
            raise ValueError(f"IDs share a 32-bit hash: {list(found[0]['ids'])}")

    def hashed(df: DataFrame) -> DataFrame:
        return df.withColumn("_user", poly31_hash(F.col(R.USER))).withColumn(
            "_item", poly31_hash(F.col(R.ITEM))
        )

    # A hash takes many steps for each ID, and both the means and the fit read the hashed ratings.
    train_h = materialize(hashed(ratings).select("_user", "_item", R.STARS), "hashed-ratings")
    # The hashes, as text, stand in for the IDs in routing and scoring.
    as_ids = train_h.select(
        F.col("_user").cast("string").alias(R.USER),
        F.col("_item").cast("string").alias(R.ITEM),
        R.STARS,
    )
    requests = hashed(R.distinct_requests(test)).select(
        F.col(R.USER).alias("_orig_user"),
        F.col(R.ITEM).alias("_orig_item"),
        F.col("_user").cast("string").alias(R.USER),
        F.col("_item").cast("string").alias(R.ITEM),
    )
    encoded = train_h.select(
        F.col("_user").alias("user_idx"), F.col("_item").alias("business_idx"), R.STARS
    )
    if encoded.isEmpty():
        factors = spark.createDataFrame([], FACTOR_SCHEMA)
    else:
        model = als.fit_factors(encoded, settings)
        factors = model.userFactors.select(
            F.lit("user").alias("kind"), F.col("id").cast("string").alias("id"),
            F.col("features").alias("factors"),
        ).unionByName(
            model.itemFactors.select(
                F.lit("business").alias("kind"), F.col("id").cast("string").alias("id"),
                F.col("features").alias("factors"),
            )
        )
    routed = routing.route_pairs(requests, as_ids)
    scored = als.score_requests(routed, factors, extra=["_orig_user", "_orig_item"])
    return scored.select(
        F.col("_orig_user").alias(R.USER),
        F.col("_orig_item").alias(R.ITEM),
        "prediction",
        "source",
    )
