"""Ratio helpers that round using decimal arithmetic to avoid floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quotient(total: Column, count: Column) -> Column:
    """Return ``total / count`` to 15 decimal places, enough to avoid false rounding ties for counts below 10^14."""
    return F.try_divide(total.try_cast("decimal(24,1)"), count.cast("decimal(14,0)"))


def rounded_ratio(total: Column, count: Column, data_type: str) -> Column:
    """Round ``total / count`` half up to the given decimal type. Return null on overflow or division by zero."""
    return _quotient(total, count).try_cast(data_type)


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format a ratio like ``1,250%``, rounding half to even. Return ``0%`` if the denominator is 0 or null."""
    percent = F.coalesce(
        F.bround(_quotient(numerator * 100, denominator), 0).cast("bigint"), F.lit(0)
    )
    return F.concat(F.format_number(percent, 0), F.lit("%"))


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def fraction_sort_keys(numerator: str, denominator: str) -> list[Column]:
    """Return sort keys that order non-negative fractions exactly, for denominators below 10^12."""
    return [
        F.expr(f"{numerator} DIV {denominator}"),
        F.expr(
            f"CAST({numerator} % {denominator} AS DECIMAL(38,25)) / CAST({denominator} AS DECIMAL(13,0))"
        ),
    ]


def sum_money(column: str | Column) -> Column:
    """Sum amounts as decimal(20,4), returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(20,4)")
