"""Map codes, scores and raw titles to display labels for reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report labels for the codes sent by the sign-up forms and apps.
REGISTRATION_SOURCES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}
PLATFORMS = {"1": "PC", "2": "APP"}
# Score bands. Upper bounds are inclusive, and the first band also includes 0.
SCORE_BANDS = ((0, 20), (20, 40), (40, 60), (60, 80), (80, 100))


def map_code_to_name(
    column: str, names_by_code: Mapping[str, str], default: str
) -> Column:
    """Map a code to its name by exact match, falling back to ``default`` for unknown or null codes."""
    lookup = F.create_map(
        *[F.lit(part) for entry in names_by_code.items() for part in entry]
    )
    return F.coalesce(F.try_element_at(lookup, column), F.lit(default))


def registration_source_name(column: str) -> Column:
    """Map a registration source code to its channel name."""
    return map_code_to_name(column, REGISTRATION_SOURCES, "other")


def platform_name(column: str) -> Column:
    """Map a sign-up message's platform code to its name."""
    return map_code_to_name(column, PLATFORMS, "Other")


def score_segment(column: str) -> Column:
    """Bin a score into a band such as ``60-80``, returning null for scores outside 0 to 100."""
    score = F.col(column)
    segment = F.when(score < SCORE_BANDS[0][0], None)
    for low, high in SCORE_BANDS:
        segment = segment.when(score <= high, f"{low}-{high}")
    return segment


def strip_numbering(column: str) -> Column:
    """Strip leading digits and all dots from a title."""
    return F.replace(F.ltrim(column, F.lit("0123456789")), F.lit("."))
