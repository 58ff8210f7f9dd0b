"""A hand-built table that reaches every prediction rule, with values worked out by hand.

Training stars (blank = unrated); the IDs are made up for the test:

    user   a  b  c  d  e
    u1     1  1  5
    u2     2  3  3
    u3     3  2  1
    u4        4     5  2
    u5           5

Correlations over co-raters: (a, b) = 0.5, (a, c) = -1, (b, c) = -0.5, which
round half-up to 1, -1 and 0.  (d, b) has one co-rater (zero variance);
(a, d), (a, e) and (d, c) have none.
"""

from __future__ import annotations

import os
from fractions import Fraction

import pytest

from tastemap.plans import evaluation, item_cf
from helpers import heldout_rows, train_rows, write_tables

TRAIN = [
    ("u1", "a", 1), ("u1", "b", 1), ("u1", "c", 5),
    ("u2", "a", 2), ("u2", "b", 3), ("u2", "c", 3),
    ("u3", "a", 3), ("u3", "b", 2), ("u3", "c", 1),
    ("u4", "b", 4), ("u4", "d", 5), ("u4", "e", 2),
    ("u5", "c", 5),
]
TEST = [
    ("u1", "d", 3), ("u10", "c", 1), ("u2", "a", 2), ("u4", "a", 5), ("u5", "a", 4),
    ("u5", "b", 2), ("u5", "z", 1), ("u9", "a", 2), ("u9", "z", 4),
]
# (user, business) -> (as_written prediction, pearson prediction, pearson source)
EXPECTED = {
    ("u1", "d"): (Fraction(13, 5), 2, "neighbors"),
    ("u10", "c"): (Fraction(7, 2), Fraction(7, 2), "item_mean"),
    ("u2", "a"): (Fraction(8, 3), 2, "known"),
    ("u4", "a"): (Fraction(32, 9), Fraction(11, 3), "neighbors"),
    ("u5", "a"): (5, 5, "neighbors"),
    ("u5", "b"): (5, 5, "most_similar"),
    ("u5", "z"): (5, 5, "user_mean"),
    ("u9", "a"): (2, 2, "item_mean"),
    ("u9", "z"): (Fraction(5, 2), Fraction(5, 2), "default"),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("hand"))
    return write_tables(spark, path, train=train_rows(TRAIN), test=heldout_rows(TEST))


def _predictions(df):
    return {(r["user_id"], r["business_id"]): (r["prediction"], r["source"]) for r in df.collect()}


def test_reports(spark, folder):
    written = evaluation.item_cf_report(spark, folder).first().asDict()
    assert written["rmse"] == pytest.approx(2.032810, abs=1e-6)
    assert [written[k] for k in ("band_0_1", "band_1_2", "band_2_3", "band_3_4", "exactly_4", "band_above_4")] == [3, 3, 1, 1, 1, 0]
    assert written["rows"] == 9
    pearson = evaluation.item_cf_pearson_report(spark, folder).first().asDict()
    assert pearson["rmse"] == pytest.approx(2.035184, abs=1e-6)
    assert [pearson[k] for k in ("band_0_1", "band_1_2", "band_2_3", "band_3_4", "exactly_4", "band_above_4")] == [2, 4, 1, 1, 1, 0]


def test_error_of_exactly_four_under_both_band_rules(spark, folder):
    inclusive = {r["band"]: r["n"] for r in evaluation.error_histogram(spark, folder).collect()}
    reference = {r["band"]: r["n"] for r in evaluation.error_histogram_reference(spark, folder).collect()}
    assert inclusive == {1: 3, 2: 3, 3: 1, 4: 1, 5: 1}
    assert reference == {1: 3, 2: 3, 3: 1, 4: 1, 5: 0}
    bands = {(r["user_id"], r["business_id"]): r["band"] for r in evaluation.error_bands_reference(spark, folder).collect()}
    assert bands[("u5", "z")] is None


def test_pearson_correlations(spark, folder):
    got = {(r["business_id"], r["neighbor_id"]): r["pearson"] for r in item_cf.item_pearson(spark, folder).collect()}
    assert got[("a", "b")] == pytest.approx(0.5)
    assert got[("a", "c")] == pytest.approx(-1.0)
    assert got[("b", "c")] == pytest.approx(-0.5)
    assert got[("d", "b")] is None
    assert ("a", "d") not in got


def test_pearson_weights_round_half_up(spark, folder):
    weights = {
        (r["user_id"], r["business_id"], r["neighbor_id"]): r["weight"]
        for r in item_cf.pearson_weights(spark, folder).collect()
    }
    assert weights[("u4", "a", "b")] == 1
    assert weights[("u5", "a", "c")] == -1
    assert weights[("u5", "b", "c")] == 0
    # training pairs are not weighed in the documented mode
    assert not any(k[:2] == ("u2", "a") for k in weights)
