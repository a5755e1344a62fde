"""Ratios, percent changes and rounding that never divide by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL (never inf or NaN)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ctr(likes="likes", views="views") -> Column:
    """Click-through rate of the feed: likes per view."""
    return ratio(likes, views)


def pct_change(cur, base) -> Column:
    """``(cur - base) / base * 100``, NULL when an operand is NULL or the base is 0."""
    cur, base = _col(cur).cast("double"), _col(base).cast("double")
    return F.try_divide(cur - base, base) * F.lit(100.0)


def round_half_even(x, digits: int) -> Column:
    """Scale, round half to even, unscale: ``0.125 -> 0.12``, ``2.675 -> 2.68``."""
    scale = float(10**digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def relative_deviation(cur, prev) -> Column:
    """``|1 - cur / prev|``, NULL when ``prev`` is 0 or NULL."""
    return F.abs(F.lit(1.0) - ratio(cur, prev))
