"""Column expressions shared by the operators.

All helpers return JVM-side Column expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floors used when turning counts into rates and rates back into counts.
EXPOSURE_FLOOR = 1e-9
RATE_FLOOR = 1e-12

# Exact accumulation type for exposure and claim counts. Twelve integer digits
# hold a sum over 10^12 policy-years; ten decimals hold any exposure written
# with up to ten decimals exactly, so running sums never drift across an edge.
EXACT = "decimal(24,10)"

_MASK_52 = (1 << 52) - 1


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values (infinities included) pass through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def finite_or_null(c: str | Column) -> Column:
    """NULL for NaN and +/-infinity."""
    c = col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def guarded(expr: Column, *inputs: str | Column) -> Column:
    """`expr`, or NULL when any input is NULL (so floors never invent numbers)."""
    cond = None
    for i in inputs:
        test = col(i).isNull()
        cond = test if cond is None else (cond | test)
    return expr if cond is None else F.when(~cond, expr)


def rate(count: str | Column, exposure: str | Column, floor: float | None = RATE_FLOOR) -> Column:
    """count / max(exposure, 1e-9), floored at `floor`; NULL if an input is NULL."""
    r = col(count) / F.greatest(col(exposure), F.lit(EXPOSURE_FLOOR))
    if floor is not None:
        r = F.greatest(r, F.lit(floor))
    return guarded(r, count, exposure)


def claim_indicator(count: str | Column) -> Column:
    """1 when the claim count is positive, else 0 (NULL stays NULL)."""
    c = col(count)
    return F.when(c.isNull(), F.lit(None).cast("int")).when(c > 0, 1).otherwise(0)


def uniform(seed: int, *keys: str | Column) -> Column:
    """A reproducible U[0, 1) draw from a hash of (seed, keys).

    The draw depends only on the row's keys, never on partitioning or task
    order, so recomputation after a lost executor gives the same value.
    """
    h = F.xxhash64(F.lit(int(seed)), *[col(k) for k in keys])
    return h.bitwiseAND(F.lit(_MASK_52)).cast("double") / F.lit(float(1 << 52))


def exact(c: str | Column) -> Column:
    return col(c).cast(EXACT)


def two_sided_p(z: float) -> float:
    """Two-sided normal p-value erfc(|z| / sqrt 2); NaN stays NaN."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))
