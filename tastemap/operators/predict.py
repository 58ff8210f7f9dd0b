"""Whole prediction plans: one prediction per requested pair.

``item_cf_predictions`` is the item-based model with its fallbacks, in two
modes:

* ``as_written``: overlap weights; training pairs get no special case.
* ``pearson``: Pearson weights; a request that is already a training pair gets
  its training stars (source ``known``).

``source`` records the rule behind every prediction: ``neighbors``,
``most_similar``, ``known``, ``user_mean``, ``item_mean`` or ``default``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.operators import item_cf
from tastemap.operators import ratings as R
from tastemap.operators.ratings import ITEM, KEYS, STARS, USER
from tastemap.operators.routing import DEFAULT_RATING, cold_start_predictions, route_pairs
from tastemap.storage import materialize

MODES = ("as_written", "pearson")
PREDICTION_COLUMNS = [USER, ITEM, "prediction", "source"]


def warm_requests(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route") == "warm").select(USER, ITEM, "user_mean")


def weighted_candidates(
    routed: DataFrame, ratings: DataFrame, mode: str, include_training_pairs: bool | None = None
) -> item_cf.Candidates:
    """Candidates of the model requests with their bigint weight.

    ``include_training_pairs`` overrides whether requests that are training
    pairs are weighed (by default: yes in ``as_written``, no in ``pearson``).
    """
    if include_training_pairs is None:
        include_training_pairs = mode != "pearson"
    weighting = "pearson" if mode == "pearson" else "overlap"
    looked_up = item_cf.look_up_pairs(
        warm_requests(routed), ratings, weighting == "pearson", unrated=not include_training_pairs
    )
    return item_cf.weigh_candidates(looked_up, weighting)


def item_cf_predictions(
    ratings: DataFrame,
    requests: DataFrame,
    mode: str = "as_written",
    cap: float = 5.0,
    default: float = DEFAULT_RATING,
) -> DataFrame:
    """Item-based predictions for the distinct ``requests`` pairs.

    ``ratings`` is the deduplicated training set (user_id, business_id, stars).
    """
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; use one of {MODES}")
    routed = route_pairs(requests.select(*KEYS).distinct(), ratings)
    parts = [cold_start_predictions(routed, default)]
    weighted = weighted_candidates(routed, ratings, mode)
    if mode == "pearson":
        parts.append(
            weighted.rated.select(
                *KEYS, F.col(STARS).alias("prediction"), F.lit("known").alias("source")
            )
        )
    parts.append(item_cf.predict_from_weights(weighted, ratings, cap))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select(*PREDICTION_COLUMNS)


def item_cf_predictions_all_copies(
    copies: DataFrame,
    requests: DataFrame,
    cap: float = 5.0,
    default: float = DEFAULT_RATING,
) -> DataFrame:
    """The ``as_written`` model with repeated training pairs handled as in the legacy job.

    ``copies`` is the raw training table (incomplete rows are left out).
    Every copy counts in the user and business means and in the neighbour
    list (a business rated twice is weighed twice), while the rating looked up
    for a neighbour is the latest copy's.
    """
    rows = R.all_copies(copies)
    latest = materialize(R.counted_ratings(R.by_user(copies)), "training")
    routed = route_pairs(requests.select(*KEYS).distinct(), rows)
    candidates = item_cf.look_up_pairs(warm_requests(routed), latest, sums=False)
    weighted = item_cf.weigh_candidates(candidates, "overlap")
    model = item_cf.predict_from_weights(weighted, latest, cap)
    cold = cold_start_predictions(routed, default)
    return model.unionByName(cold).select(*PREDICTION_COLUMNS)
