"""The best unrated businesses of every user by the factor model, without scoring all pairs.

Businesses are sorted by the length of their factor vectors and cut into
chunks.  No prediction exceeds the product of the two vectors' lengths, so once
a user's tenth-best prediction is above that bound for a chunk, neither it nor
any later chunk can hold a better business.  The first chunk, of a fixed size,
gives every user a floor for the tenth-best prediction and with it the last
chunk to look into.  Users who stop at the same place are packed together and
multiplied with one chunk at a time, as matrices.

Businesses a user has rated are not known to these tasks.  A task returns as many
more candidates as the user has ratings, and a join takes the rated ones out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.operators.ordering import positions
from tastemap.operators.ratings import ITEM, KEYS, USER
from tastemap.storage import materialize

#: Businesses in a chunk, and users that are multiplied with it at once.
CHUNK, PACK = 512, 1024
#: Packs of users that meet one copy of a chunk.
PACKS_PER_COPY = 1000
#: Chunks are summed up in bands, each longer than the one before by this factor, so there are few.
BAND_GROWTH = 1.25

RECOMMENDATIONS = (
    f"{USER} string, rank int, {ITEM} string, prediction double, user_factors array<float>, business_factors array<float>"
)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.array(vectors.to_pylist(), np.float64).reshape(len(vectors), -1)


def chunked_businesses(factors: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """business_id, vector, length and chunk, from the longest vector on; stored."""
    length = F.sqrt(F.aggregate("factors", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    items = factors.where(F.col("kind") == "business").select(
        F.col("id").alias(ITEM), F.col("factors").alias("vector"), length.alias("length"), (-length).alias("_order")
    )
    ranked = positions(items, ["_order", ITEM], name="_rank", start=0).drop("_order")
    return materialize(ranked.withColumn("chunk", (F.col("_rank") / chunk).cast("int")).drop("_rank"), "business-chunks")


def with_last_chunk(users: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """``users`` (user_id, vector, rated, rated_first) with the floor of their ``top``-best prediction and the last chunk they need.

    ``rated_first`` counts the ratings of businesses in the first chunk.
    """
    band = F.floor(F.log(F.col("chunk") + 1.0) / math.log(BAND_GROWTH))
    bands = items.groupBy(band.alias("band")).agg(F.max("length"), F.max("chunk")).orderBy("band").collect()
    longest, last = np.array([row[1] for row in bands]), np.array([row[2] for row in bands])
    first = np.array([row["vector"] for row in items.where("chunk = 0").select("vector").collect()], np.float64)

    def bounded(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            vectors = _matrix(batch.column("vector"))
            scores = -np.sort(-(vectors @ first.T), axis=1) if len(vectors) else np.zeros((0, len(first)))
            place = batch.column("rated_first").to_numpy() + top - 1
            floor = np.where(place < len(first), scores[np.arange(len(vectors)), np.minimum(place, len(first) - 1)], -np.inf)
            size = np.sqrt((vectors**2).sum(axis=1)) if len(vectors) else floor
            needed = (size[:, None] * longest > floor[:, None]).sum(axis=1)
            columns = [batch.column(c) for c in (USER, "vector", "rated")]
            yield pa.record_batch([*columns, pa.array(floor), pa.array(last[np.maximum(needed, 1) - 1], pa.int32())], [USER, "vector", "rated", "floor", "last"])

    return users.mapInArrow(bounded, f"{USER} string, vector array<float>, rated long, floor double, last int")


def _best(top: int):
    """For rows of a pack of users and a chunk of businesses: the candidates of each user."""

    def best(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for users, items in zip(batch.column("users"), batch.column("items")):
                users, items = users.values, items.values
                scores = _matrix(users.field("vector")) @ _matrix(items.field("vector")).T
                open_ = scores >= users.field("floor").to_numpy()[:, None]
                allowed = users.field("rated").to_numpy() + top
                for row in np.flatnonzero(open_.sum(axis=1) > allowed):
                    open_[row, np.argsort(-scores[row], kind="stable")[allowed[row] :]] = False
                user, item = np.nonzero(open_)
                columns = {
                    USER: users.field(USER).take(pa.array(user)),
                    ITEM: items.field(ITEM).take(pa.array(item)),
                    "prediction": pa.array(scores[user, item]),
                    "user_factors": users.field("vector").take(pa.array(user)),
                    "business_factors": items.field("vector").take(pa.array(item)),
                }
                yield pa.record_batch(columns)

    return best


def candidates(users: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """For each user of ``with_last_chunk`` every business that may be among the ``top`` best, and some more."""
    spark = users.sparkSession
    # One row for each place to stop, of which there are as many as bands.
    stops = [(row["last"], math.ceil(row["count"] / PACK)) for row in users.groupBy("last").count().collect()]
    copies = math.ceil(sum(packs for _, packs in stops) / PACKS_PER_COPY)
    packed = users.join(F.broadcast(spark.createDataFrame(stops, "last int, packs int")), "last")
    pack = F.pmod(F.xxhash64(USER), F.col("packs")).alias("pack")
    packs = packed.groupBy("last", pack).agg(F.collect_list(F.struct(USER, "vector", "rated", "floor")).alias("users"))
    copy = F.pmod(F.xxhash64("last", "pack"), F.lit(copies)).alias("copy")
    wanted = packs.select("users", copy, F.explode(F.sequence(F.lit(0), "last")).alias("chunk"))
    chunks = items.groupBy("chunk").agg(F.collect_list(F.struct(ITEM, "vector")).alias("items"))
    offered = chunks.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    matched = wanted.join(offered, ["chunk", "copy"]).select("users", "items")
    columns = f"{USER} string, {ITEM} string, prediction double, user_factors array<float>, business_factors array<float>"
    return matched.mapInArrow(_best(top), columns)


def recommend(ratings: DataFrame, factors: DataFrame, top: int = 10, chunk: int = CHUNK) -> DataFrame:
    """Per user the ``top`` unrated businesses with the highest predictions, best first (ties: smaller ID).

    ``factors`` has kind, id and factors of every user and business in
    ``ratings``, the deduplicated training set.  Users who have rated every
    business have no row; those with fewer than ``top`` unrated ones have them all.
    """
    items = chunked_businesses(factors, chunk)
    if items.isEmpty():
        return ratings.sparkSession.createDataFrame([], RECOMMENDATIONS)
    first = items.where("chunk = 0").select(ITEM, F.lit(1).alias("_first"))
    counts = ratings.join(F.broadcast(first), ITEM, "left").groupBy(USER).agg(
        F.count(F.lit(1)).alias("rated"), F.count("_first").alias("rated_first")
    )
    vectors = factors.where(F.col("kind") == "user").select(F.col("id").alias(USER), F.col("factors").alias("vector"))
    users = materialize(with_last_chunk(vectors.join(counts, USER), items, top), "user-floors")
    unrated = candidates(users, items, top).join(ratings.select(*KEYS), KEYS, "left_anti")
    order = Window.partitionBy(USER).orderBy(F.desc("prediction"), ITEM)
    ranked = unrated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(USER, "rank", ITEM, "prediction", "user_factors", "business_factors")
