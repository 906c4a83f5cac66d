"""Exact money arithmetic and UTC calendar labels.

Means and percentages are rounded once, half away from zero, from exact integers:
for a ratio a / b the rounded value is sign(a*b) * floor((2|a| + |b|) / (2|b|)).
Spark's decimal ``avg`` rounds to six places first and decimal division may drop
scale, either of which can move a result by a cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _unscaled(value: Column, scale: int) -> Column:
    """A number with ``scale`` decimal places as an integral decimal of its smallest units."""
    return (value.cast("decimal(38,%d)" % scale) * F.lit(10 ** scale)).cast(_WIDE)


def round_ratio(numerator: Column, denominator: Column, scale: int = 2,
                numerator_scale: int = 2, denominator_scale: int = 0,
                factor: int = 1) -> Column:
    """``factor * numerator / denominator``, rounded half away from zero to ``scale`` places.

    ``numerator_scale`` and ``denominator_scale`` are the decimal places of the inputs.
    NULL when either side is NULL or the denominator is zero. Returns ``decimal(38, scale)``.
    """
    shift = scale + denominator_scale - numerator_scale
    if shift < 0:
        raise ValueError("result scale is smaller than the operands need")
    a = (_unscaled(numerator, numerator_scale) * F.lit(factor * 10 ** shift)).cast(_WIDE)
    b = _unscaled(denominator, denominator_scale)
    b = F.when(b != 0, b)
    magnitude = (F.abs(a) * 2 + F.abs(b)).cast(_WIDE)
    quotient = F.call_function("div", magnitude, (F.abs(b) * 2).cast(_WIDE)).cast(_WIDE)
    signed = F.when((a < 0) != (b < 0), -quotient).otherwise(quotient)
    return (signed.cast("decimal(38,%d)" % scale) / F.lit(10 ** scale)).cast("decimal(38,%d)" % scale)


def mean_money(total: Column, count: Column) -> Column:
    """A money sum divided by a count, rounded once to cents."""
    return round_ratio(total, count, scale=2, numerator_scale=2, denominator_scale=0)


def growth_percentage(current: Column, previous: Column) -> Column:
    """100 * (current - previous) / previous to two places; NULL when previous is NULL or 0."""
    return round_ratio(current - previous, previous, scale=2, numerator_scale=2,
                       denominator_scale=2, factor=100)


def utc_wall_clock(ts: Column) -> Column:
    """An instant as its UTC wall-clock time (``timestamp_ntz``), whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_text(ts: Column, pattern: str) -> Column:
    """Format an instant in UTC, e.g. ``yyyy-MM`` for a month or ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(utc_wall_clock(ts), pattern)


def utc_month(ts: Column) -> Column:
    """The UTC calendar month of an instant as 'yyyy-MM'."""
    return utc_text(ts, "yyyy-MM")
