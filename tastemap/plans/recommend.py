"""Recommendations from the fitted factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators.recommend import recommend
from tastemap.plans.als import fitted_factors
from tastemap.plans.common import stored_training
from tastemap.sources.tables import replace_table
from tastemap.storage import run_folder, shared_folder


def recommend_businesses(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Ten businesses for every training user: those unrated with the highest predictions.

    The factors are saved in the shared folder, as those of ``als_factors``.  The
    recommendations are written as the table at ``table`` (by default a fresh
    one of this run), replacing any older version, and read back.
    """
    ratings = stored_training(spark, folder)
    factors = fitted_factors(ratings, model_path=shared_folder(spark, "factors"))
    path = table or f"{run_folder(spark, 'recommendations')}/table"
    return replace_table(recommend(ratings, factors), path)
