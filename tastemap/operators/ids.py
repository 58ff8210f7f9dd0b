"""String IDs <-> 32-bit integers for the factor model.

The default is a dense dictionary: each kind's distinct IDs numbered 0..n-1 in
code-point order, built with a distributed range sort (``ordering``).  The
legacy job's 32-bit polynomial hash is kept for parity; it merges IDs that
collide, which ``hash_collisions`` finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.functions.expressions import poly31_hash
from tastemap.operators.item_cf import MAX_BROADCAST_BUSINESSES
from tastemap.operators.ordering import dense_index
from tastemap.operators.ratings import ITEM, STARS, USER

KINDS = (("user", USER), ("business", ITEM))


def id_universe(ratings: DataFrame, test: DataFrame) -> DataFrame:
    """kind, id: the distinct user and business IDs of the ratings and the test rows."""
    parts = []
    for kind, column in KINDS:
        ids = ratings.select(F.col(column).alias("id")).unionByName(
            test.select(F.col(column).alias("id"))
        )
        parts.append(ids.where(F.col("id").isNotNull()).distinct().withColumn("kind", F.lit(kind)))
    return parts[0].unionByName(parts[1]).select("kind", "id")


def dense_dictionary(ratings: DataFrame, test: DataFrame | None = None) -> DataFrame:
    """kind, id, idx: each kind's IDs ranked 0..n-1 in code-point order.

    IDs of ``test`` rows are numbered along with those of the ratings.
    """
    parts = []
    for kind, column in KINDS:
        ids = ratings.select(F.col(column).alias("id"))
        if test is not None:
            ids = ids.unionByName(test.select(F.col(column).alias("id")))
        ranked = dense_index(ids.where(F.col("id").isNotNull()), "id")
        parts.append(ranked.withColumn("kind", F.lit(kind)))
    return parts[0].unionByName(parts[1]).select("kind", "id", "idx")


def kind_index(dictionary: DataFrame, kind: str, column: str, name: str) -> DataFrame:
    """The dictionary of one kind as (``column``, ``name``) for joins."""
    return dictionary.where(F.col("kind") == kind).select(
        F.col("id").alias(column), F.col("idx").alias(name)
    )


def encode_ratings(ratings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """user_idx, business_idx, stars: both IDs replaced through two equi-joins.

    Unless there are too many businesses, theirs are broadcast, so the ratings
    are shuffled by user only, without the businesses' string IDs.
    """
    users = kind_index(dictionary, "user", USER, "user_idx")
    items = kind_index(dictionary, "business", ITEM, "business_idx")
    few = items.count() <= MAX_BROADCAST_BUSINESSES
    numbered = ratings.join(F.broadcast(items) if few else items, ITEM, "inner").select(USER, "business_idx", STARS)
    return numbered.join(users, USER, "inner").select("user_idx", "business_idx", STARS)


def attach_indexes(pairs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Pairs with user_idx and business_idx added; the string IDs are kept as given."""
    users = kind_index(dictionary, "user", USER, "user_idx")
    items = kind_index(dictionary, "business", ITEM, "business_idx")
    return pairs.join(users, USER, "left").join(items, ITEM, "left")


def decode_indexes(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Pairs of indexes (user_idx, business_idx) mapped back to the string IDs."""
    users = kind_index(dictionary, "user", USER, "user_idx")
    items = kind_index(dictionary, "business", ITEM, "business_idx")
    return encoded.join(users, "user_idx", "inner").join(items, "business_idx", "inner")


def hashed_ids(universe: DataFrame) -> DataFrame:
    """kind, id, hash: the polynomial hash of every ID."""
    return universe.withColumn("hash", poly31_hash(F.col("id")))


def hash_collisions(hashed: DataFrame) -> DataFrame:
    """kind, hash, ids, n for each hash shared by two or more distinct IDs of a kind.

    Hashes are counted first; only the colliding IDs are gathered into lists.
    """
    shared = (
        hashed.groupBy("kind", "hash")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("kind", "hash")
    )
    colliding = hashed.join(shared, ["kind", "hash"], "left_semi")
    grouped = colliding.groupBy("kind", "hash").agg(
        F.sort_array(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("n")
    )
    return grouped.select("kind", "hash", "ids", F.col("n").cast("bigint"))
