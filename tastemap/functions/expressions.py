"""Scalar column expressions.

Everything here is a composition of built-in functions, so it stays inside
whole-stage code generation.  Spark 4 runs in ANSI mode, where integer overflow
and division by zero raise; the expressions use ``pmod`` and ``try_divide``
where the classic JVM arithmetic would wrap or give NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band number -> printed label.  The top band holds errors of 4 or more.
BAND_LABELS = [
    (1, ">=0 and <1"),
    (2, ">=1 and <2"),
    (3, ">=2 and <3"),
    (4, ">=3 and <4"),
    (5, ">=4"),
]

# The labels of the legacy printed report, whose top band is errors above 4.
BAND_LABELS_LEGACY = [
    (1, ">=0 and <1"),
    (2, ">=1 and <2"),
    (3, ">=2 and <3"),
    (4, ">=3 and <4"),
    (5, ">4"),
]


def round_half_up(value: Column) -> Column:
    """Round to the nearest whole number with halves going up, as a bigint.

    ``floor(x + 0.5)``: 2.5 -> 3, 0.5 -> 1, -0.5 -> 0 (Spark's ``round`` gives -1).
    """
    return F.floor(value + F.lit(0.5)).cast("bigint")


def bounded(prediction: Column, cap: float = 5.0) -> Column:
    """Reflect a negative prediction and cap it at ``cap``; null stays null."""
    return F.when(prediction.isNotNull(), F.least(F.abs(prediction), F.lit(float(cap))))


def abs_error(actual: Column, predicted: Column) -> Column:
    return F.abs(actual - predicted)


def error_band(err: Column, top_inclusive: bool = True) -> Column:
    """One-star error band 1..5 of an absolute error.

    With ``top_inclusive`` the top band is ``err >= 4``; without it the top band
    is ``err > 4`` and an error of exactly 4 gets no band (null), as in the
    legacy printed report.
    """
    top = err >= 4 if top_inclusive else err > 4
    return (
        F.when(err.isNull() | F.isnan(err), F.lit(None))
        .when(err < 1, F.lit(1))
        .when(err < 2, F.lit(2))
        .when(err < 3, F.lit(3))
        .when(err < 4, F.lit(4))
        .when(top, F.lit(5))
        .cast("int")
    )


_TWO_32 = 4294967296
_TWO_31 = 2147483648


def poly31_hash(text: Column) -> Column:
    """The 32-bit polynomial string hash ``h = 7; h = 31*h + c`` with wrapping.

    ``c`` runs over the UTF-16 code units of the string, so a character outside
    the Basic Multilingual Plane contributes its two surrogates.  The running
    value is kept modulo 2**32 in a bigint and shifted to a signed int at the end.
    """
    units = F.regexp_extract_all(F.hex(F.encode(text, "UTF-16BE")), F.lit("(.{4})"), 1)
    unsigned = F.aggregate(
        units,
        F.lit(7).cast("bigint"),
        lambda acc, unit: F.pmod(
            acc * F.lit(31) + F.conv(unit, 16, 10).cast("bigint"), F.lit(_TWO_32)
        ),
    )
    return (
        F.when(unsigned >= F.lit(_TWO_31), unsigned - F.lit(_TWO_32))
        .otherwise(unsigned)
        .cast("int")
    )
