"""Item-based collaborative filtering as joins and aggregations.

For a warm request (u, i) the neighbours j are every business u rated (i too,
if rated), with r_j u's stars for j.  C(i, j) are the users who rated both i
and j, and m is u's mean stars.  Two weightings exist:

* ``overlap``: w_j = 1 when C(i, j) is non-empty, else round(m).  This is what
  the legacy item-based job computes.
* ``pearson``: w_j = 1 when C(i, j) is empty, round(m) when either item has
  zero variance over C(i, j), else the rounded Pearson correlation.  This is
  what the legacy job's documentation describes.

The prediction is ``p = sum(r_j * w_j) / sum(|w_j|)`` (ratings are not
mean-centred), or, when the denominator is 0, the rating of the neighbour with
the largest weight (ties: smallest neighbour ID).  It is bounded by
``min(|p|, 5)``.  Rounding is half-up: ``floor(x + 0.5)``.

Scale: businesses are numbered from the most to the least rated, and a pair of
them is counted where its less rated business is, so popular businesses don't
pile up in one task.  A user's ratings travel there as short lists of numbers;
the pairs in them are listed and counted only on arrival and are never shuffled
themselves (``count_pairs``).  Requests travel along with their user's ratings
and are answered where the pairs are counted (``look_up_pairs``).
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.expressions import bounded, round_half_up
from tastemap.operators.ordering import positions
from tastemap.operators.pairs import look_up
from tastemap.operators.ratings import ITEM, KEYS, STARS, USER
from tastemap.storage import materialize

NEIGHBOR = "neighbor_id"
PAIR = [ITEM, NEIGHBOR]
# Internal keys of a business pair: the IDs themselves, their hashes or their numbers.
PAIR_KEYS = ["_ki", "_kj"]
NUMBER = "_number"
REQUEST = "_request"
# How often the training table has a rating, where copies matter.
COPIES = "copies"

# Users with more ratings than this have their co-rating pairs split over
# several tasks; each salt then emits about ROWS_PER_SALT * degree rows.
ROWS_PER_SALT = 512
# The table of such heavy users is broadcast only up to this many rows.
MAX_BROADCAST_HEAVY_USERS = 200_000
# Users whose requests times ratings exceed this get their candidates split.
PAIRS_PER_TASK = 1 << 20
# Pairs of businesses that a task counts to answer requests.
LOOKED_UP_PER_TASK = 1 << 22
# The numbers of businesses are broadcast only up to this many rows.
MAX_BROADCAST_BUSINESSES = 1_000_000


def neighbor_candidates(
    warm: DataFrame,
    ratings: DataFrame,
    pairs_per_task: int = PAIRS_PER_TASK,
    max_broadcast_heavy: int = MAX_BROADCAST_HEAVY_USERS,
) -> DataFrame:
    """Expand each warm request into every business its user rated.

    ``warm`` carries user_id and business_id (and any extra columns, such as the
    user's mean).  The result adds neighbor_id and rating.  No top-k cut.
    """
    neighbors = ratings.select(
        USER, F.col(ITEM).alias(NEIGHBOR), F.col(STARS).alias("rating")
    )
    return expand_to_neighbors(warm, neighbors, pairs_per_task, max_broadcast_heavy)


def expand_to_neighbors(
    warm: DataFrame,
    neighbors: DataFrame,
    pairs_per_task: int = PAIRS_PER_TASK,
    max_broadcast_heavy: int = MAX_BROADCAST_HEAVY_USERS,
    spread_by: str = ITEM,
) -> DataFrame:
    """Join warm requests to per-user neighbour rows (user_id, neighbor_id, rating).

    One user's output is their request count times their neighbour count, so a
    user whose product exceeds ``pairs_per_task`` has their requests split over
    up to ``ceil(product / pairs_per_task)`` salts (see ``salted_user_join``).
    """
    requests = warm.groupBy(USER).agg(F.count(F.lit(1)).alias("_left"))
    degree = neighbors.groupBy(USER).agg(F.count(F.lit(1)).alias("_right"))
    product = F.col("_left") * F.col("_right")
    heavy = (
        requests.join(degree, USER, "inner")
        .where(product > pairs_per_task)
        .select(
            USER,
            F.least(F.col("_left"), F.ceil(product / F.lit(pairs_per_task)))
            .cast("int")
            .alias("_salts"),
        )
    )
    return salted_user_join(warm, neighbors, heavy, F.col(spread_by), max_broadcast_heavy)


def salted_user_join(
    left: DataFrame,
    right: DataFrame,
    heavy: DataFrame,
    spread_by: Column,
    max_broadcast_heavy: int = MAX_BROADCAST_HEAVY_USERS,
) -> DataFrame:
    """Inner join on user_id whose heavy users are split over several tasks.

    ``heavy`` lists user_id and ``_salts`` for the users whose output is too
    large for one task.  Their ``left`` rows are spread over the salts by a
    hash of ``spread_by``; their ``right`` rows are copied once per salt; the
    join is then on (user_id, salt).  Every other user has one salt.  The
    heavy table is broadcast only when its row count, checked first, is at
    most ``max_broadcast_heavy``; otherwise it is shuffle-joined.
    """
    n_heavy = heavy.count()
    if n_heavy == 0:
        return left.join(right, USER, "inner")
    side = F.broadcast(heavy) if n_heavy <= max_broadcast_heavy else heavy
    salts = F.coalesce(F.col("_salts"), F.lit(1))
    salted_left = (
        left.join(side, USER, "left")
        .withColumn("_salt", F.pmod(F.xxhash64(spread_by), salts).cast("int"))
        .drop("_salts")
    )
    copied_right = (
        right.join(side, USER, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
        .drop("_salts")
    )
    return salted_left.join(copied_right, [USER, "_salt"], "inner").drop("_salt")


def needed_pairs(candidates: DataFrame) -> DataFrame:
    """The distinct (business_id, neighbor_id) pairs the candidates look up."""
    return candidates.select(*PAIR).distinct()


def needed_pair_keys(candidates: DataFrame) -> DataFrame:
    """The needed pairs as string pair keys (_ki, _kj)."""
    return needed_pairs(candidates).select(
        F.col(ITEM).alias("_ki"), F.col(NEIGHBOR).alias("_kj")
    )


def identity_key(column: Column) -> Column:
    return column


def hashed_key(column: Column) -> Column:
    return F.xxhash64(column)


def heavy_users(ratings: DataFrame, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Users whose rating count exceeds ``rows_per_salt``, with their salt count."""
    degree = ratings.groupBy(USER).agg(F.count(F.lit(1)).alias("_deg"))
    return degree.where(F.col("_deg") > rows_per_salt).select(
        USER, F.ceil(F.col("_deg") / F.lit(rows_per_salt)).cast("int").alias("_salts")
    )


def co_rating_rows(
    ratings: DataFrame,
    targets: DataFrame,
    key: Callable[[Column], Column] = identity_key,
    rows_per_salt: int = ROWS_PER_SALT,
    max_broadcast_heavy: int = MAX_BROADCAST_HEAVY_USERS,
) -> DataFrame:
    """For every user who rated a target business i and any business j: both stars.

    Returns _ki and _kj (the keys of i and j under ``key``), user_id, stars_i
    and stars_j.  ``targets`` lists the business IDs that can be an i.

    The self-join is keyed on the user.  Its output for one user is the product
    of that user's target ratings and all their ratings, so heavy users are
    salted: their target rows are spread over ``ceil(degree / rows_per_salt)``
    salts by a hash of the business, and their other rows are copied once per
    salt (``salted_user_join``).
    """
    left = ratings.join(targets.select(ITEM).distinct(), ITEM, "left_semi").select(
        USER, key(F.col(ITEM)).alias("_ki"), F.col(STARS).alias("stars_i")
    )
    right = ratings.select(USER, key(F.col(ITEM)).alias("_kj"), F.col(STARS).alias("stars_j"))
    heavy = heavy_users(ratings, rows_per_salt)
    joined = salted_user_join(left, right, heavy, F.col("_ki"), max_broadcast_heavy)
    return joined.select("_ki", "_kj", USER, "stars_i", "stars_j")


def with_business_ids(keyed: DataFrame) -> DataFrame:
    """Name the pair keys business_id and neighbor_id (for string keys)."""
    return keyed.withColumnRenamed("_ki", ITEM).withColumnRenamed("_kj", NEIGHBOR)


def pair_statistics(co_rows: DataFrame, sums: bool = True, *more: Column) -> DataFrame:
    """Per pair key (_ki, _kj): n co-raters and the sums a Pearson weight needs.

    With ``sums=False`` only n is computed, which is all overlap weights use.
    ``more`` are further aggregates.
    """
    x, y = F.col("stars_i"), F.col("stars_j")
    aggs = [F.count(x).alias("n")]
    if sums:
        aggs += [
            F.sum(x).alias("sum_x"),
            F.sum(y).alias("sum_y"),
            F.sum(x * y).alias("sum_xy"),
            F.sum(x * x).alias("sum_xx"),
            F.sum(y * y).alias("sum_yy"),
        ]
    return co_rows.groupBy(*PAIR_KEYS).agg(*aggs, *more)


def number_businesses(ratings: DataFrame) -> DataFrame:
    """business_id and its number (int), 0 being the most rated business."""
    rated = ratings.groupBy(ITEM).agg((-F.count(F.lit(1))).alias("_order"))
    numbers = positions(rated, ["_order", ITEM], NUMBER, start=0).select(ITEM, F.col(NUMBER).cast("int"))
    return F.broadcast(numbers) if numbers.count() <= MAX_BROADCAST_BUSINESSES else numbers


def numbered_ratings(ratings: DataFrame, numbers: DataFrame) -> DataFrame:
    """user_id, number and stars of all ratings, written once."""
    return materialize(ratings.join(numbers, ITEM).select(USER, NUMBER, STARS), "numbered-ratings")


def count_pairs(
    numbered: DataFrame,
    asked: DataFrame | None = None,
    sums: bool = True,
    rows_per_salt: int = ROWS_PER_SALT,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """``pair_statistics`` of the businesses numbered _ki >= _kj, so that _ki is the less rated one.

    ``asked`` lists pairs as (_ki, _kj, _way); only these are then returned,
    each once, with all its ways combined by a bitwise or.

    Every rating sends its business the numbers of the user's more popular
    businesses, in one list for each number of stars.  The lists are dealt out
    by _ki, so that all pairs of a business are counted where they are listed.
    """
    stars = F.col(STARS) if sums else F.lit(1.0)
    left = numbered.select(USER, F.col(NUMBER).alias("_ki"), stars.alias("stars_i"))
    lists = numbered.groupBy(USER, stars.alias("stars_j")).agg(F.collect_list(NUMBER).alias("_others"))
    met = salted_user_join(left, lists, heavy_users(numbered, rows_per_salt), F.col("_ki"))
    popular = F.filter("_others", lambda number: number <= F.col("_ki"))
    rows = met.select("_ki", "stars_i", "stars_j", popular.alias("_others"), F.lit(0).alias("_way"))
    if asked is not None:
        none = F.lit(None).cast("double")
        rows = rows.unionByName(
            asked.select(
                "_ki", none.alias("stars_i"), none.alias("stars_j"), F.array("_kj").alias("_others"), "_way"
            )
        )
    degree = numbered.groupBy(USER).agg(F.count(F.lit(1)).alias("_n"))
    pairs = degree.agg(F.sum(F.col("_n") * (F.col("_n") + 1) / 2)).first()[0] or 0
    dealt = rows.repartition(int(pairs // pairs_per_task) + 1, "_ki")
    listed = dealt.select("_ki", F.explode("_others").alias("_kj"), "stars_i", "stars_j", "_way")
    if asked is None:
        return pair_statistics(listed, sums)
    counted = pair_statistics(listed, sums, F.bit_or("_way").alias("_way"))
    return counted.where((F.col("n") > 0) & (F.col("_way") > 0))


def pearson_terms(stats: DataFrame) -> DataFrame:
    """Add c, dx, dy and pearson (null when dx * dy = 0) to pair statistics.

    c = n*sum_xy - sum_x*sum_y, dx = n*sum_xx - sum_x**2, dy = n*sum_yy - sum_y**2,
    pearson = c / sqrt(dx * dy).  Held as doubles with a single square root, this
    is exact for whole and half stars at any realistic co-rater count.
    """
    n = F.col("n").cast("double")
    c = n * F.col("sum_xy") - F.col("sum_x") * F.col("sum_y")
    dx = n * F.col("sum_xx") - F.col("sum_x") * F.col("sum_x")
    dy = n * F.col("sum_yy") - F.col("sum_y") * F.col("sum_y")
    return (
        stats.withColumn("c", c)
        .withColumn("dxdy", dx * dy)
        .withColumn(
            "pearson",
            F.when(F.col("dxdy") > 0, F.col("c") / F.sqrt(F.col("dxdy"))),
        )
    )


def overlap_weight():
    """w = 1 when the two businesses share a rater, else round(user mean)."""
    return F.when(F.col("n").isNotNull(), F.lit(1).cast("bigint")).otherwise(F.col("mean_weight"))


def pearson_weight():
    """w = 1 without co-raters, round(user mean) at zero variance, else round(pearson)."""
    return (
        F.when(F.col("n").isNull(), F.lit(1).cast("bigint"))
        .when(F.col("pearson").isNull(), F.col("mean_weight"))
        .otherwise(round_half_up(F.col("pearson")))
    )


class Candidates(NamedTuple):
    """Neighbour candidates by number, and the tables that hold the IDs behind the numbers."""

    #: _request, _number (of the neighbour), rating and what was found out about the pair
    rows: DataFrame
    #: _request, user_id, business_id
    requests: DataFrame
    #: business_id, _number
    numbers: DataFrame
    #: user_id, business_id and stars of the requests that are ratings themselves
    rated: DataFrame

    def named(self) -> DataFrame:
        """The rows with user_id, business_id and neighbor_id in place of the numbers."""
        neighbors = self.numbers.withColumnRenamed(ITEM, NEIGHBOR)
        # The neighbours' IDs come last, so that only numbers are shuffled to the requests.
        return self.rows.join(self.requests, REQUEST).join(neighbors, NUMBER).drop(NUMBER, REQUEST)


def asked_pairs(candidates: DataFrame) -> DataFrame:
    """Candidates with the keys of their pair; _way is 1 if the requested business is _ki, 2 if it is _kj, 3 if both."""
    own, other = F.col("_own"), F.col(NUMBER)
    way = F.when(own > other, 1).when(own < other, 2).otherwise(3)
    return candidates.select(
        "*", F.greatest(own, other).alias("_ki"), F.least(own, other).alias("_kj"), way.alias("_way")
    )


def _profiles(ratings: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per user, the numbers, stars and copies of the rated businesses, written once."""
    copies = F.col(COPIES) if COPIES in ratings.columns else F.lit(1)
    rated = ratings.join(numbers, ITEM).groupBy(USER).agg(
        F.collect_list(NUMBER).alias("numbers"),
        F.collect_list(STARS).alias("stars"),
        F.collect_list(copies.cast("int")).alias("copies"),
    )
    return materialize(rated, "profiles")


def _look_up(
    profiles: DataFrame, asking: DataFrame, sums: bool, once: bool, pairs_per_task: int, unrated: bool = False
) -> DataFrame:
    n = F.size("numbers").cast("double")
    pairs = profiles.agg(F.sum(n * (n + 1) / 2)).first()[0] or 0
    asks = asking.groupBy(USER).agg(F.collect_list(F.struct(REQUEST, "_own", "mean_weight")).alias("asks"))
    asked = profiles.join(asks, USER, "left")
    if unrated:
        asked = asked.withColumn("asks", F.filter("asks", lambda ask: ~F.array_contains("numbers", ask["_own"])))
    return look_up(asked, int(pairs // pairs_per_task) + 1, sums, once)


def _rated_requests(asking: DataFrame, profiles: DataFrame) -> DataFrame:
    """The numbered requests whose user has rated the business, with the stars."""
    place = F.array_position("numbers", F.col("_own"))
    return asking.join(profiles, USER).where(place > 0).select(*KEYS, F.get("stars", place.cast("int") - 1).alias(STARS))


def _numbered_requests(requests: DataFrame, numbers: DataFrame) -> DataFrame:
    """The warm requests with a number of their own and that of their business, written once."""
    numbered = requests.join(numbers, ITEM).select(
        F.monotonically_increasing_id().alias(REQUEST),
        *KEYS,
        F.col(NUMBER).alias("_own"),
        round_half_up(F.col("user_mean")).alias("mean_weight"),
    )
    return materialize(numbered, "requests")


def look_up_pairs(
    requests: DataFrame,
    ratings: DataFrame,
    sums: bool = True,
    pairs_per_task: int = LOOKED_UP_PER_TASK,
    unrated: bool = False,
) -> Candidates:
    """Every business the users of warm ``requests`` rated, with n and, if ``sums``, pearson of the pair.

    ``requests`` has user_id, business_id and user_mean, whose rounded value is
    returned as ``mean_weight``.  n is null without co-raters.  If ``ratings``
    has a column ``copies``, a business is listed that many times.  With
    ``unrated``, requests that are ratings themselves are only listed as such.
    """
    numbers = number_businesses(ratings)
    asking, profiles = _numbered_requests(requests, numbers), _profiles(ratings, numbers)
    found = _look_up(profiles, asking, sums, False, pairs_per_task, unrated)
    columns = [REQUEST, NUMBER, "rating", "mean_weight", "n"]
    rows = pearson_terms(found).select(*columns, "pearson") if sums else found.select(*columns)
    return Candidates(rows, asking.select(REQUEST, *KEYS), numbers, _rated_requests(asking, profiles))


def needed_statistics(
    requests: DataFrame, ratings: DataFrame, pairs_per_task: int = LOOKED_UP_PER_TASK
) -> DataFrame:
    """business_id, neighbor_id and ``pair_statistics`` of each pair that the warm requests look up, if it has co-raters."""
    numbers = number_businesses(ratings)
    found = _look_up(_profiles(ratings, numbers), _numbered_requests(requests, numbers), True, True, pairs_per_task)
    named = found.join(numbers.withColumnRenamed(ITEM, NEIGHBOR), NUMBER).drop(NUMBER)
    named = named.join(numbers.withColumnRenamed(NUMBER, "_own"), "_own")
    return named.select(*PAIR, "n", "sum_x", "sum_y", "sum_xy", "sum_xx", "sum_yy")


def most_similar(ratings: DataFrame, top: int) -> DataFrame:
    """business_id, rank, neighbor_id, n, similarity: the ``top`` others with the highest pearson * n / (n + 10).

    Similarities equal to 9 decimals rank by n, then neighbor_id.  Each pair is
    counted once and then ranked for both of its businesses.
    """
    numbers = number_businesses(ratings)
    terms = pearson_terms(count_pairs(numbered_ratings(ratings, numbers)).where(F.col("_ki") != F.col("_kj")))
    similarity = F.col("pearson") * F.col("n") / (F.col("n") + 10)
    pairs = terms.select(*PAIR_KEYS, "n", similarity.alias("similarity")).where(F.col("similarity") > 0)
    sides = F.array(*(F.struct(F.col(a).alias("_own"), F.col(b).alias(NUMBER)) for a, b in (PAIR_KEYS, PAIR_KEYS[::-1])))
    both = pairs.select(F.inline(sides), "n", "similarity")
    order = [F.desc(F.round("similarity", 9)), F.desc("n")]
    # Only those that can still be among the first, ties included, get their IDs.
    near = both.withColumn("_place", F.rank().over(Window.partitionBy("_own").orderBy(*order))).where(F.col("_place") <= top)
    named = near.join(numbers.withColumnRenamed(ITEM, NEIGHBOR), NUMBER).drop(NUMBER)
    best = Window.partitionBy("_own").orderBy(*order, NEIGHBOR)
    ranked = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(numbers.withColumnRenamed(NUMBER, "_own"), "_own").select(
        ITEM, "rank", NEIGHBOR, "n", "similarity"
    )


def weigh_candidates(candidates: Candidates, mode: str) -> Candidates:
    """The candidates with a bigint ``weight`` from what was found out about their pair."""
    weights = {"overlap": overlap_weight, "pearson": pearson_weight}
    if mode not in weights:
        raise ValueError(f"unknown weighting {mode!r}; use 'overlap' or 'pearson'")
    rows = candidates.rows.select(REQUEST, NUMBER, "rating", weights[mode]().alias("weight"))
    return candidates._replace(rows=rows)


def weighted_sums(weighted: Candidates) -> DataFrame:
    """Per request: num = sum(r * w), den = sum(|w|), raw = num / den (null when den = 0)."""
    sums = weighted.rows.groupBy(REQUEST).agg(
        F.sum(F.col("rating") * F.col("weight")).alias("num"),
        F.sum(F.abs(F.col("weight"))).cast("double").alias("den"),
    )
    named = sums.join(weighted.requests, REQUEST).select(*KEYS, "num", "den")
    return named.withColumn("raw", F.try_divide(F.col("num"), F.col("den")))


def top_neighbor(weighted: DataFrame) -> DataFrame:
    """Per request, the candidate with the largest weight (ties: smallest neighbor_id)."""
    best = weighted.groupBy(*KEYS).agg(
        F.min(
            F.struct(
                (-F.col("weight")).alias("neg_w"),
                F.col(NEIGHBOR).alias("j"),
                F.col("rating").alias("r"),
            )
        ).alias("best")
    )
    return best.select(
        *KEYS,
        F.col("best.j").alias(NEIGHBOR),
        (-F.col("best.neg_w")).cast("bigint").alias("weight"),
        F.col("best.r").alias("rating"),
    )


def first_rating(ratings: DataFrame) -> DataFrame:
    """Per user: the stars of the business with the smallest ID the user rated."""
    first = ratings.groupBy(USER).agg(
        F.min(F.struct(F.col(ITEM).alias("j"), F.col(STARS).alias("r"))).alias("_first")
    )
    return first.select(USER, F.col("_first.r").alias("_first_rating"))


def predict_from_weights(weighted: Candidates, ratings: DataFrame, cap: float = 5.0) -> DataFrame:
    """Bounded prediction and source (``neighbors`` or ``most_similar``) per request.

    The arg-max fallback applies when ``sum(|w|) = 0``, that is when every
    weight is 0: all neighbours tie, so the smallest neighbour ID wins, and
    the neighbours of (u, i) are all the businesses u rated.  The fallback is
    therefore u's rating of the smallest-ID business u rated, a per-user
    aggregate of ``ratings`` joined to the per-request sums; the weighted
    candidates are aggregated once, in a hash aggregation.
    """
    sums = weighted_sums(weighted)
    joined = sums.join(first_rating(ratings), USER, "left")
    raw = F.when(F.col("den") > 0, F.col("raw")).otherwise(F.col("_first_rating"))
    source = F.when(F.col("den") > 0, F.lit("neighbors")).otherwise(F.lit("most_similar"))
    return joined.select(
        *KEYS, bounded(raw, cap).alias("prediction"), source.alias("source")
    )
