"""Column expressions shared by the operators; all are built-in Spark functions."""

from tastemap.functions.expressions import (
    BAND_LABELS,
    BAND_LABELS_LEGACY,
    abs_error,
    bounded,
    error_band,
    poly31_hash,
    round_half_up,
)

__all__ = [
    "BAND_LABELS",
    "BAND_LABELS_LEGACY",
    "abs_error",
    "bounded",
    "error_band",
    "poly31_hash",
    "round_half_up",
]
