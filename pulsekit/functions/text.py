"""Number and date formatting for notification texts, with ``n/a`` for missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsekit.functions.numeric import round_half_even

MISSING = "n/a"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def or_missing(text: Column) -> Column:
    return F.coalesce(text, F.lit(MISSING))


def grouped_int(x) -> Column:
    """Integer with comma thousands separators: ``12,345``."""
    return or_missing(F.format_number(F.rint(_col(x).cast("double")), 0))


def _decimal(value: Column, digits: int) -> Column:
    """``value`` with ``digits`` places, halves to even; NULL stays NULL (``format_string``
    would print a NULL argument as the text ``null`` cut to the precision)."""
    return F.when(value.isNotNull(), F.format_string(f"%.{digits}f", round_half_even(value, digits)))


def fixed(x, digits: int) -> Column:
    """Plain decimal with ``digits`` places and no grouping (``4185.00``), halves to even."""
    return or_missing(_decimal(_col(x).cast("double"), digits))


def percent(x, digits: int = 2, already_percent: bool = True) -> Column:
    """A percentage with ``digits`` places and a sign: ``-16.67%``.

    ``already_percent`` says whether ``x`` is in percent (16.67) or a fraction (0.1667).
    """
    value = _col(x).cast("double")
    if not already_percent:
        value = value * F.lit(100.0)
    return or_missing(F.concat(_decimal(value, digits), F.lit("%")))


def long_date(d) -> Column:
    """Day, English month name and year: ``30 April 2025``."""
    return or_missing(F.date_format(_col(d), "d MMMM yyyy"))


def iso_date(d) -> Column:
    return or_missing(F.date_format(_col(d), "yyyy-MM-dd"))
