"""Rating tables: projection, the current-rating upsert, profiles and means.

The *training set* every model uses is ``latest_ratings``: rows with a user,
a business and stars, one per (user_id, business_id), the one ingested last
(ties: the higher stars).  IDs are exact strings; case, white space and
Unicode all count, so nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER = "user_id"
ITEM = "business_id"
STARS = "stars"
KEYS = [USER, ITEM]


def project_ratings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Take the first three columns (or ``columns``) as user, business and stars.

    Header names and further columns are ignored.  IDs become strings and stars
    a double; rows with a null among the three are left out.  Repeated rows stay.
    """
    first = columns or df.columns[:3]
    if len(first) != 3:
        raise ValueError("a ratings table needs three columns: user, item, rating")
    typed = df.select(
        F.col(first[0]).cast("string").alias(USER),
        F.col(first[1]).cast("string").alias(ITEM),
        F.col(first[2]).cast("double").alias(STARS),
    )
    return typed.where(_complete(typed))


def _complete(df: DataFrame) -> Column:
    return F.col(USER).isNotNull() & F.col(ITEM).isNotNull() & F.col(STARS).isNotNull()


def latest_ratings(train: DataFrame, order_by: str = "ingested_at") -> DataFrame:
    """One row per (user_id, business_id): the last one by ``order_by``, ties to higher stars.

    A single aggregation of ``max(struct(order_by, stars))``; the key is the pair,
    so the hot business spreads over all its raters.
    """
    latest = (
        train.where(_complete(train))
        .groupBy(*KEYS)
        .agg(F.max(F.struct(F.col(order_by).alias("t"), F.col(STARS).alias("s"))).alias("m"))
    )
    return latest.select(
        USER, ITEM, F.col("m.s").alias(STARS), F.col("m.t").alias(order_by)
    )


def training_set(train: DataFrame) -> DataFrame:
    """The deduplicated training ratings: user_id, business_id, stars."""
    return latest_ratings(train).select(USER, ITEM, STARS)


def by_user(train: DataFrame) -> DataFrame:
    """The complete training rows with all of a user's in one partition.

    Tables made and written from them keep users together, so that sums per
    user are nearly done before they are shuffled.
    """
    return train.where(_complete(train)).select(*KEYS, STARS, "ingested_at").repartition(USER)


def counted_ratings(train: DataFrame) -> DataFrame:
    """The deduplicated training ratings with ``copies``, the number of complete rows of the pair."""
    latest = F.max(F.struct(F.col("ingested_at").alias("t"), F.col(STARS).alias("s")))
    counted = train.where(_complete(train)).groupBy(*KEYS).agg(latest.alias("m"), F.count(F.lit(1)).alias("copies"))
    return counted.select(*KEYS, F.col("m.s").alias(STARS), "copies")


def all_copies(train: DataFrame) -> DataFrame:
    """Every complete training row, repeated copies included."""
    return train.where(_complete(train)).select(USER, ITEM, STARS)


def request_pairs(test: DataFrame) -> DataFrame:
    """The distinct (user_id, business_id) pairs to predict, with how many rows carry each."""
    return test.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_requests(test: DataFrame) -> DataFrame:
    return test.select(*KEYS).distinct()


def evaluated_rows(test: DataFrame) -> DataFrame:
    """Held-out rows that carry stars; repeated rows are all kept."""
    return test.where(F.col(STARS).isNotNull()).select(USER, ITEM, STARS)


def user_means(ratings: DataFrame) -> DataFrame:
    """n and mean stars per user; out-of-range stars are averaged as given."""
    return ratings.groupBy(USER).agg(
        F.count(F.lit(1)).alias("n"), F.avg(STARS).alias("mean_stars")
    )


def business_means(ratings: DataFrame) -> DataFrame:
    """n and mean stars per business.  Partial aggregation absorbs the hot business."""
    return ratings.groupBy(ITEM).agg(
        F.count(F.lit(1)).alias("n"), F.avg(STARS).alias("mean_stars")
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """One row per user: its (business_id, stars) entries in code-point order, and n."""
    entries = F.sort_array(F.collect_list(F.struct(F.col(ITEM), F.col(STARS))))
    return ratings.groupBy(USER).agg(entries.alias("ratings"), F.count(F.lit(1)).alias("n"))


def business_profiles(ratings: DataFrame) -> DataFrame:
    """One row per business: its (user_id, stars) entries in code-point order, and n."""
    entries = F.sort_array(F.collect_list(F.struct(F.col(USER), F.col(STARS))))
    return ratings.groupBy(ITEM).agg(entries.alias("ratings"), F.count(F.lit(1)).alias("n"))


def validate_ratings(train: DataFrame, test: DataFrame) -> DataFrame:
    """Rows unusable as ratings, with the first reason that applies.

    Reasons: ``null_id`` (user or business missing), ``null_stars``,
    ``stars_out_of_range`` (below 1 or above 5; half stars are valid).
    """

    def flagged(df: DataFrame, table: str) -> DataFrame:
        stars = F.col(STARS)
        reason = (
            F.when(F.col(USER).isNull() | F.col(ITEM).isNull(), F.lit("null_id"))
            .when(stars.isNull(), F.lit("null_stars"))
            .when((stars < 1) | (stars > 5), F.lit("stars_out_of_range"))
        )
        return df.select(
            F.lit(table).alias("table"), USER, ITEM, STARS, reason.alias("reason")
        ).where(F.col("reason").isNotNull())

    return flagged(train, "train_ratings").unionByName(flagged(test, "test_ratings"))


def duplicate_rating_audit(train: DataFrame) -> DataFrame:
    """Pairs rated more than once: row count, identical copies, distinct stars, current stars.

    Two aggregations: one over whole rows (nulls group together), one per pair.
    """
    rows = train.where(F.col(USER).isNotNull() & F.col(ITEM).isNotNull())
    whole = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    latest = F.max(
        F.when(
            F.col(STARS).isNotNull(),
            F.struct(F.col("ingested_at").alias("t"), F.col(STARS).alias("s")),
        )
    )
    per_pair = whole.groupBy(*KEYS).agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_distinct(F.col(STARS)).alias("n_stars"),
        latest.alias("latest"),
    )
    return per_pair.where(F.col("n_rows") > 1).select(
        USER,
        ITEM,
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_identical"),
        F.col("n_stars").cast("bigint").alias("n_stars"),
        F.col("latest.s").alias("latest_stars"),
    )


def chunked_profiles(ratings: DataFrame, key: str = ITEM, chunk_rows: int = 10_000) -> DataFrame:
    """Profiles split into bounded chunks: key, chunk, ratings, n.

    The same entries as ``business_profiles`` (``key`` business_id) or
    ``user_profiles`` (``key`` user_id), but a key with more than
    ``chunk_rows`` ratings is spread over ``ceil(n / chunk_rows)`` chunks by a
    hash of the other ID, so the hot business becomes many rows of about
    ``chunk_rows`` entries instead of one huge row.  Entries are in code-point
    order within a chunk.
    """
    other = USER if key == ITEM else ITEM
    counts = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    chunks = F.greatest(F.ceil(F.col("_n") / F.lit(chunk_rows)), F.lit(1))
    spread = ratings.join(counts, key, "inner").withColumn(
        "chunk", F.pmod(F.xxhash64(F.col(other)), chunks).cast("int")
    )
    entries = F.sort_array(F.collect_list(F.struct(F.col(other), F.col(STARS))))
    return spread.groupBy(key, "chunk").agg(entries.alias("ratings"), F.count(F.lit(1)).alias("n"))
