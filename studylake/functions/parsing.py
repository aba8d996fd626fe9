"""Strict parsers that convert raw string fields to typed values. Malformed input never fails a job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Spark returns very small and very large JSON numbers in scientific notation, so accept that too.
_DECIMAL = r"^-?\d+(\.\d+)?(E-?\d{1,3})?\z"
MONEY_TYPE = DecimalType(10, 4)
SCORE_TYPE = DecimalType(4, 1)
_TIME = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_OCTET = r"(?:[01]?\d?\d|2[0-4]\d|25[0-5])"
_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def text(*columns: str) -> Column:
    """Return the first non-null value among the columns, unmodified."""
    return F.expr(f"coalesce({', '.join(columns)})")


def non_empty_text(column: str) -> Column:
    """Convert empty strings to null."""
    return F.expr(f"CASE WHEN {column} <> '' THEN {column} END")


def optional_integer(column: str) -> Column:
    """Parse digits with an optional minus sign as a bigint, returning null for anything else."""
    # A cast alone would accept a plus sign and surrounding whitespace. Checking the first and last
    # characters rejects both at a fraction of the cost of a regex.
    format_check = f"{column} >= '-' AND {column} < ':' AND instr('0123456789', substring({column}, -1)) > 0"
    return F.expr(f"CASE WHEN {format_check} THEN try_cast({column} AS BIGINT) END")


def integer(column: str) -> Column:
    """Like :func:`optional_integer`, but return 0 instead of null."""
    return F.coalesce(optional_integer(column), F.lit(0))


def _parse_decimal(column: str, data_type: DecimalType) -> Column:
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_DECIMAL}' THEN try_cast({column} AS {data_type.simpleString()}) END"
    )


def money(column: str) -> Column:
    """Parse an amount as decimal(10,4), rounding half up. Return null on malformed input or overflow."""
    return _parse_decimal(column, MONEY_TYPE)


def score(column: str) -> Column:
    """Parse a score as decimal(4,1), rounding half up. Return null on malformed input or overflow."""
    return _parse_decimal(column, SCORE_TYPE)


def score_or_zero(column: str) -> Column:
    """Like :func:`score`, but return 0 instead of null."""
    return F.coalesce(score(column), F.expr("CAST(0 AS DECIMAL(4,1))"))


def utc_time(column: str) -> Column:
    """Parse a UTC timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null for anything else."""
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_TIME}' THEN try_cast(concat({column}, 'Z') AS TIMESTAMP) END"
    )


def flag(column: str) -> Column:
    """Parse a boolean flag that is true only for the exact string ``1``."""
    return F.col(column) == "1"


def ipv4_number(column: str) -> Column:
    """Convert a dotted IPv4 address to its unsigned 32-bit value, returning null if it is invalid."""
    octets = [
        F.substring_index(F.substring_index(column, ".", n), ".", -1).cast("bigint")
        for n in (1, 2, 3, 4)
    ]
    return F.when(
        F.col(column).rlike(_IPV4), reduce(lambda acc, octet: acc * 256 + octet, octets)
    )
