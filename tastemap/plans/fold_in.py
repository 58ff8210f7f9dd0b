"""Up-to-date factor vectors for everyone who uploads ratings, without a new fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import fold_in, refresh
from tastemap.operators.als import FactorSettings
from tastemap.operators.ratings import USER
from tastemap.plans.als import fitted_factors
from tastemap.plans.common import stored_training
from tastemap.plans.uploads import ingest_rating_uploads
from tastemap.sources import tables
from tastemap.storage import materialize, run_folder, shared_folder


def fold_in_table(
    ratings: DataFrame, uploads: DataFrame, factors_table: str, settings: FactorSettings = FactorSettings()
) -> DataFrame:
    """Give the users of ``uploads`` new vectors in the table of factors, leaving all others as they are.

    Returns their ratings, uploads merged in, with the vectors of both sides:
    user_id, business_id, stars, user_factors, business_factors.  Ratings of
    businesses without a vector don't count.  The same uploads again give the
    same vectors.
    """
    factors = tables.current_table(ratings.sparkSession, factors_table)
    old = materialize(ratings.join(uploads.select(USER).distinct(), USER, "left_semi"), "uploaders-ratings")
    theirs = refresh.with_changes(old, refresh.changed_ratings(old, uploads))
    rated = materialize(fold_in.rated_vectors(theirs, factors), "rated-vectors")
    users = materialize(fold_in.fold_in(rated, settings.rank, settings.reg), "folded-in")
    tables.replace_table(fold_in.with_user_factors(factors, users), factors_table)
    return rated.join(users, USER).select(USER, "business_id", "stars", "user_factors", "business_factors")


def fold_in_uploads(spark: SparkSession, folder: str, factors_table: str | None = None) -> DataFrame:
    """The uploaders of ``folder`` folded into the factors fitted to its training ratings.

    The table of factors is written at ``factors_table``, by default in a fresh
    folder of this run: first as fitted, then with the uploaders' vectors.
    """
    ratings = stored_training(spark, folder)
    path = factors_table or f"{run_folder(spark, 'fold_in')}/factors"
    tables.replace_table(fitted_factors(ratings, model_path=shared_folder(spark, "factors")), path)
    return fold_in_table(ratings, ingest_rating_uploads(spark, folder), path)
