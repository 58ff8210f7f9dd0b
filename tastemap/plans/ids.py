"""Plans of the ID dictionaries and the polynomial ID hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import ids
from tastemap.operators import ratings as R
from tastemap.plans.common import TRAIN_CTE, inputs, with_ctes


def _universe_inputs(spark: SparkSession, folder: str):
    train, test = inputs(spark, folder)
    complete = R.all_copies(train)
    return complete, test


def dense_id_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """kind, id, idx: user and business IDs numbered densely in code-point order."""
    complete, test = _universe_inputs(spark, folder)
    return ids.dense_dictionary(complete, test)


IDS_CTE = """
ids AS (
  SELECT DISTINCT 'user' AS kind, user_id AS id FROM (
    SELECT user_id FROM train_ratings
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
    UNION ALL SELECT user_id FROM test_ratings) u WHERE id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'business', business_id FROM (
    SELECT business_id FROM train_ratings
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
    UNION ALL SELECT business_id FROM test_ratings) b WHERE business_id IS NOT NULL
),
dictionary AS (
  SELECT kind, id, CAST(row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS INTEGER) AS idx
  FROM ids
)"""

DENSE_ID_DICTIONARY_SQL = with_ctes(IDS_CTE) + """
SELECT kind, id, idx FROM dictionary
"""


def encode_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The training set with both IDs replaced by their dictionary indexes."""
    complete, test = _universe_inputs(spark, folder)
    dictionary = ids.dense_dictionary(complete, test)
    train, _ = inputs(spark, folder)
    return ids.encode_ratings(R.training_set(train), dictionary)


ENCODE_RATINGS_SQL = with_ctes(TRAIN_CTE, IDS_CTE) + """
SELECT u.idx AS user_idx, b.idx AS business_idx, t.stars
FROM train t
JOIN dictionary u ON u.kind = 'user' AND u.id = t.user_id
JOIN dictionary b ON b.kind = 'business' AND b.id = t.business_id
"""


def decode_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct test pair encoded and decoded again, with its indexes."""
    complete, test = _universe_inputs(spark, folder)
    dictionary = ids.dense_dictionary(complete, test)
    encoded = ids.attach_indexes(R.distinct_requests(test), dictionary).select(
        "user_idx", "business_idx"
    )
    return ids.decode_indexes(encoded, dictionary).select(
        R.USER, R.ITEM, "user_idx", "business_idx"
    )


DECODE_IDS_SQL = with_ctes(IDS_CTE) + """
SELECT r.user_id, r.business_id, u.idx AS user_idx, b.idx AS business_idx
FROM (SELECT DISTINCT user_id, business_id FROM test_ratings) r
JOIN dictionary u ON u.kind = 'user' AND u.id = r.user_id
JOIN dictionary b ON b.kind = 'business' AND b.id = r.business_id
"""


def poly31_id_hash(spark: SparkSession, folder: str) -> DataFrame:
    """kind, id, hash: the legacy job's 32-bit polynomial hash of every ID."""
    complete, test = _universe_inputs(spark, folder)
    return ids.hashed_ids(ids.id_universe(complete, test))


def poly31_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes that two or more distinct IDs of one kind share."""
    complete, test = _universe_inputs(spark, folder)
    return ids.hash_collisions(ids.hashed_ids(ids.id_universe(complete, test)))

