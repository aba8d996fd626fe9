"""Helpers for business days (``yyyyMMdd`` strings) and arrival timestamps, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Days = Sequence[str] | None
"""The business days that a job processes. ``None`` means all days."""


def is_day(text: str) -> bool:
    """Return whether the string is a valid date in ``yyyyMMdd`` format."""
    try:
        return bool(
            re.fullmatch("[0-9]{8}", text)
            and date(int(text[:4]), int(text[4:6]), int(text[6:]))
        )
    except ValueError:
        return False


def day_date(column: str = "dt") -> Column:
    """Parse a ``yyyyMMdd`` business day as a date, returning null if it is invalid."""
    iso_date = f"concat_ws('-', substring({column}, 1, 4), substring({column}, 5, 2), substring({column}, 7, 2))"
    return F.expr(
        rf"CASE WHEN {column} RLIKE r'^(?!0000)\d{{8}}\z' THEN try_cast({iso_date} AS DATE) END"
    )


def format_business_day(column: str | Column) -> Column:
    """Format a date or a UTC ``TIMESTAMP_NTZ`` as a ``yyyyMMdd`` business day."""
    return F.replace(F.to_date(column).cast("string"), F.lit("-"))


def ntz_to_timestamp(column: str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to a ``TIMESTAMP``."""
    since_epoch = (
        f"CAST({column} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS INTERVAL SECOND)"
    )
    return F.expr(f"timestamp_seconds(CAST({since_epoch} AS DECIMAL(18,6)))")


def timestamp_to_ntz(column: str) -> Column:
    """Convert a ``TIMESTAMP`` to a UTC ``TIMESTAMP_NTZ``."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * unix_micros({column})"
    )


def filter_by_days(df: DataFrame, days: Days) -> DataFrame:
    """Filter to rows whose ``dt`` is in ``days``, or return all rows if ``days`` is ``None``."""
    return df if days is None else df.filter(F.col("dt").isin(list(days)))
