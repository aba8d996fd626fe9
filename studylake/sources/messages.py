"""Payload parsing and validation for the four topics, shared by batch jobs, streaming jobs and the quarantine.

Each parser takes the columns to return: payload fields or message metadata such as ``arrived_at``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.sources.lines import IS_RECORD, parse_valid_json, parse_json, parse_tabs
from studylake.sources.schemas import (
    PAGE_VIEW,
    PRACTICE_ANSWER,
    REGISTRATION,
    VIDEO_PLAY,
    Schema,
)
from studylake.sources.topics import LEARN_TOPIC, PAGE_TOPIC, QUIZ_TOPIC, REGISTER_TOPIC

PAGE_PATH = ("last_page_id", "page_id", "next_page_id")
_PRACTICE_IDS = ("userid", "courseid", "pointid")
# Whole seconds from ts to te. Falls back to decimal arithmetic only if the difference would overflow bigint.
_PLAY_SECONDS_SQL = (
    "coalesce(try_subtract(te, ts) DIV 1000, (CAST(te AS DECIMAL(20,0)) - ts) DIV 1000)"
)


class _PayloadFormat(NamedTuple):
    """A topic's payload parser and schema, with a validation predicate over the ``checked`` fields."""

    parse: Callable[[DataFrame, str, Schema, Sequence[str]], DataFrame]
    schema: Schema
    checked: Sequence[str] = ()
    is_valid: str = "true"

    def read(self, messages: DataFrame, columns: Sequence[str]) -> DataFrame:
        return self.parse(messages, "payload", self.schema, [*columns, *self.checked])

    def usable(self, messages: DataFrame, columns: Sequence[str]) -> DataFrame:
        return self.read(messages, columns).filter(f"{IS_RECORD} AND {self.is_valid}")


_PAYLOAD_FORMATS = {
    REGISTER_TOPIC: _PayloadFormat(parse_tabs, REGISTRATION),
    QUIZ_TOPIC: _PayloadFormat(
        parse_tabs,
        PRACTICE_ANSWER,
        _PRACTICE_IDS,
        " AND ".join(f"{name} IS NOT NULL" for name in _PRACTICE_IDS),
    ),
    PAGE_TOPIC: _PayloadFormat(
        parse_json,
        PAGE_VIEW,
        PAGE_PATH,
        " AND ".join(f"{name} <> ''" for name in PAGE_PATH),
    ),
    LEARN_TOPIC: _PayloadFormat(
        parse_json,
        VIDEO_PLAY,
        ("ts", "te", "ps", "pe"),
        "ts <= te AND 0 <= ps AND ps <= pe",
    ),
}


def parse_registrations(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse ``REGISTRATION`` records from messages with three tab-separated fields."""
    return _PAYLOAD_FORMATS[REGISTER_TOPIC].usable(messages, columns).select(*columns)


def parse_practice_answers(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse ``PRACTICE_ANSWER`` records: six tab-separated fields, of which the first three must be integers."""
    return _PAYLOAD_FORMATS[QUIZ_TOPIC].usable(messages, columns).select(*columns)


def page_views(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse ``PAGE_VIEW`` records, keeping those with non-empty previous, current and next page IDs."""
    return _PAYLOAD_FORMATS[PAGE_TOPIC].usable(messages, columns).select(*columns)


def plays(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse ``VIDEO_PLAY`` records with valid time and position ranges. The duration is available as ``seconds``."""
    plays_df = _PAYLOAD_FORMATS[LEARN_TOPIC].usable(
        messages, [name for name in columns if name != "seconds"]
    )
    return plays_df.withColumn("seconds", F.expr(_PLAY_SECONDS_SQL)).select(*columns)


def device_links(messages: DataFrame) -> DataFrame:
    """Return ``uid`` and ``device_id`` from page records where both are non-empty, even if page IDs are missing."""
    return parse_valid_json(
        messages, "payload", PAGE_VIEW, ["uid", "device_id"]
    ).filter("uid <> '' AND device_id <> ''")


def with_outcome(topic: str, messages: DataFrame) -> DataFrame:
    """Add a validation ``outcome`` to each message: ``null``, ``malformed``, ``invalid`` or ``ok`` (used by jobs)."""
    payload_format = _PAYLOAD_FORMATS[topic]
    outcome = (
        F.when(F.isnull("payload"), "null")
        .when(~F.col(IS_RECORD), "malformed")
        .when(F.expr(payload_format.is_valid), "ok")
        .otherwise("invalid")
    )
    return payload_format.read(messages, messages.columns).select(
        *messages.columns, outcome.alias("outcome")
    )
