"""Scalar column expressions used inside the operators."""

from claimfreq.functions.columns import (
    EXACT,
    EXPOSURE_FLOOR,
    RATE_FLOOR,
    claim_indicator,
    exact,
    finite_or_null,
    guarded,
    nan_to_null,
    rate,
    two_sided_p,
    uniform,
)

__all__ = [
    "EXACT",
    "EXPOSURE_FLOOR",
    "RATE_FLOOR",
    "claim_indicator",
    "exact",
    "finite_or_null",
    "guarded",
    "nan_to_null",
    "rate",
    "two_sided_p",
    "uniform",
]
