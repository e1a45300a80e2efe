"""Guarded ratios and changes.

Ratios are computed as doubles from exact decimal sums: the numerator and
denominator are cast to double first and then divided, so every engine that
follows IEEE arithmetic gets the same bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _d(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("double")


def guarded_ratio(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """numerator / denominator * scale, or 0 when the denominator is not positive."""
    den = _d(denominator)
    ratio = _d(numerator) / den
    if scale != 1.0:
        ratio = ratio * F.lit(float(scale))
    return F.when(den > 0, ratio).otherwise(F.lit(0.0))


def nullable_ratio(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """numerator / denominator * scale, or null when the denominator is not positive."""
    den = _d(denominator)
    ratio = _d(numerator) / den
    if scale != 1.0:
        ratio = ratio * F.lit(float(scale))
    return F.when(den > 0, ratio)


def growth_pct(current: Column | str, prior: Column | str) -> Column:
    """Year-over-year growth in percent; 0 (not null) when the base is not positive."""
    cur = F.col(current) if isinstance(current, str) else current
    pri = F.col(prior) if isinstance(prior, str) else prior
    return guarded_ratio(cur - pri, pri, 100.0)


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """Day-over-day change in percent; null on a zero or missing base."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    den = _d(prev)
    return F.when(den != 0, _d(cur - prev) / den * F.lit(100.0))


def round_share(ratio_pct: Column, digits: int = 2) -> Column:
    """Half-even rounding of a double percentage, done on an exact decimal copy."""
    return F.bround(ratio_pct.cast("decimal(28,12)"), digits).cast("double")
