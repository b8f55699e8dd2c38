"""Null-safe numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null so that every later aggregate skips it."""
    return F.when(~F.isnan(c), c)


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, or ``default`` when the divisor is zero or null."""
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return r if default is None else F.coalesce(r, F.lit(float(default)))


def clip(c: Column, lo: float | None, hi: float | None) -> Column:
    """Clip to [lo, hi]; null stays null (unlike least/greatest, which would return a bound)."""
    out = c
    if lo is not None:
        out = F.when(c < F.lit(float(lo)), F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(c > F.lit(float(hi)), F.lit(float(hi))).otherwise(out)
    return out.cast("double")


def round_half_even(c: Column, scale: int = 2) -> Column:
    return F.bround(c, scale)
