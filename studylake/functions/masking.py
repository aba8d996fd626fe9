"""PII masking, applied before member profiles are stored."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders for the masked part of each value.
NAME_MASK = "xx"
PASSWORD_MASK = "******"
PHONE_MASK = "*****"
PHONE_LENGTH = 11


def mask_name(column: str) -> Column:
    """Mask all but the first character of a name."""
    return F.concat(F.substring(column, 1, 1), F.lit(NAME_MASK))


def mask_password(column: str) -> Column:
    """Return a constant mask, so the output doesn't reveal whether a password was present."""
    return F.lit(PASSWORD_MASK)


def mask_phone(column: str) -> Column:
    """Mask a phone number except for characters 1-3 and 8-11. Numbers under 11 characters are fully masked."""
    length = F.length(column)
    partially_masked = F.concat(
        F.substring(column, 1, 3), F.lit(PHONE_MASK), F.substring(column, 8, 4)
    )
    return F.when(length >= PHONE_LENGTH, partially_masked).when(
        length < PHONE_LENGTH, "*" * PHONE_LENGTH
    )
