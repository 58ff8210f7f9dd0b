"""Factor vectors of users with new ratings, from the fitted vectors of businesses.

With the businesses' vectors y held as they are, the best vector x of a user
minimises ``sum (stars - x . y)^2 + reg * n * |x|^2`` over the user's n ratings.
That is one small system of equations for each user, whose sums are made in one
aggregation, so a user with very many ratings is no burden to any task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators.ratings import ITEM, STARS, USER


def rated_vectors(ratings: DataFrame, factors: DataFrame) -> DataFrame:
    """``ratings`` of businesses that have a vector, with ``business_factors``."""
    vectors = factors.where(F.col("kind") == "business").select(
        F.col("id").alias(ITEM), F.col("factors").alias("business_factors")
    )
    return ratings.join(vectors, ITEM).select(USER, ITEM, STARS, "business_factors")


def fold_in(rated: DataFrame, rank: int, reg: float) -> DataFrame:
    """user_id and ``user_factors`` for every user of ``rated`` (see ``rated_vectors``)."""
    part = [F.col("business_factors")[k].cast("double") for k in range(rank)]
    products = [F.sum(part[j] * part[k]) for j in range(rank) for k in range(rank)]
    sums = rated.groupBy(USER).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*products).alias("products"),
        F.array(*[F.sum(F.col(STARS) * value) for value in part]).alias("towards"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for users in batches:
            if users.empty:
                continue
            left = np.stack(users["products"]).reshape(-1, rank, rank)
            left = left + reg * users["n"].to_numpy()[:, None, None] * np.eye(rank)
            found = np.linalg.solve(left, np.stack(users["towards"])[:, :, None])[:, :, 0]
            yield pd.DataFrame({USER: users[USER], "user_factors": list(found.astype(np.float32))})

    return sums.mapInPandas(solve, f"{USER} string, user_factors array<float>")


def with_user_factors(factors: DataFrame, users: DataFrame) -> DataFrame:
    """The factor table (kind, id, factors) with the vectors of ``users`` in place of their older ones."""
    new = users.select(F.lit("user").alias("kind"), F.col(USER).alias("id"), F.col("user_factors").alias("factors"))
    return factors.join(new, ["kind", "id"], "left_anti").unionByName(new)
