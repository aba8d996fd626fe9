"""Sessionization of video plays: a learner's session ends after more than 30 minutes of inactivity.

Sessions are represented as *spans*: one row per learner, time range and video. This keeps the distinct video count
exact when a late-arriving play merges two sessions, without storing a list of videos.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from studylake.operators.intervals import with_range_start
from studylake.sources.messages import plays

SESSION_GAP_MILLIS = 30 * 60 * 1000
SESSION_KEY = ["uid", "session_start", "session_end"]
SPAN_KEY = [*SESSION_KEY, "cwareid", "videoid"]
# Plays that start in the same time slot always share a session, so sessionization needs one row per learner and slot.
_SLOT_SQL = f"DIV {SESSION_GAP_MILLIS // 2} AS slot"
_MAX_BIGINT = 2**63 - 1
_DAY_MILLIS = 86_400_000
_MAX_PERIODS = 16


def _sum_play_metrics() -> list[Column]:
    return [F.sum("plays").alias("plays"), F.sum("totaltime").alias("totaltime")]


def build_play_spans(messages: DataFrame) -> DataFrame:
    """Aggregate new play events into spans, without merging them into sessions."""
    play_events = plays(messages, "uid", "cwareid", "videoid", "ts", "te", "seconds")
    spans = play_events.groupBy(
        "uid", "cwareid", "videoid", F.expr(f"ts {_SLOT_SQL}")
    ).agg(
        F.min("ts").alias("session_start"),
        F.max("te").alias("session_end"),
        F.count("*").alias("plays"),
        F.sum("seconds").alias("totaltime"),
    )
    return spans.drop("slot")


def get_affected_periods(new_spans: DataFrame) -> list[tuple[int, int]]:
    """Merge a batch's daily time ranges into at most ``_MAX_PERIODS`` covering periods, split at the largest gaps."""
    by_day = new_spans.groupBy(F.expr(f"session_start DIV {_DAY_MILLIS}")).agg(
        F.min("session_start"), F.max("session_end")
    )
    ranges = sorted(row[1:] for row in by_day.collect())
    max_ends = list(accumulate((end for _, end in ranges), max))
    split_indices = sorted(
        range(1, len(ranges)), key=lambda i: max_ends[i - 1] - ranges[i][0]
    )[: _MAX_PERIODS - 1]
    return [
        (ranges[start][0], max_ends[end - 1])
        for start, end in pairwise(sorted({0, *split_indices, len(ranges)}))
    ]


def find_mergeable_spans(stored: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return the stored spans close enough in time to the same learner's new spans to be merge candidates.

    Literal bounds for each affected period enable Parquet predicate pushdown, so a play with a bad timestamp doesn't
    force the batch to scan everything between that timestamp and the present.
    """
    learner_bounds = new_spans.groupBy(F.col("uid").alias("learner")).agg(
        F.expr(
            f"CAST(min(session_start) AS DECIMAL(20,0)) - {SESSION_GAP_MILLIS} AS earliest"
        ),
        F.expr(
            f"CAST(max(session_end) AS DECIMAL(20,0)) + {SESSION_GAP_MILLIS} AS latest"
        ),
    )
    join_condition = F.expr(
        "uid = learner AND session_end >= earliest AND session_start <= latest"
    )
    period_filters = (
        (F.col("session_end") >= max(start - SESSION_GAP_MILLIS, -_MAX_BIGINT - 1))
        & (F.col("session_start") <= min(end + SESSION_GAP_MILLIS, _MAX_BIGINT))
        for start, end in get_affected_periods(new_spans)
    )
    return stored.filter(reduce(or_, period_filters, F.lit(False))).join(
        learner_bounds, join_condition, "left_semi"
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Assign each span its session's start and end, and aggregate by session and video. Scans ``spans`` twice."""
    slotted_spans = spans.selectExpr("*", f"session_start {_SLOT_SQL}")
    slot_bounds = slotted_spans.groupBy("uid", "slot").agg(
        F.min("session_start").alias("first"), F.max("session_end").alias("last")
    )
    sessions = with_range_start(
        slot_bounds, ["uid"], "first", "last", SESSION_GAP_MILLIS
    ).select(
        "uid",
        "slot",
        F.col("range_start").alias("session_start"),
        F.max("last")
        .over(Window.partitionBy("uid", "range_start"))
        .alias("session_end"),
    )
    return (
        slotted_spans.drop("session_start", "session_end")
        .join(sessions, ["uid", "slot"])
        .groupBy(*SPAN_KEY)
        .agg(*_sum_play_metrics())
    )


def span_changes(stored: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Compute the deltas to append to the stored spans: merged spans, plus negated rows retracting those they replace."""
    retractions = stored.selectExpr(
        *SPAN_KEY, "-plays AS plays", "-totaltime AS totaltime"
    )
    deltas = merge_spans(stored.unionByName(new_spans)).unionByName(retractions)
    return (
        deltas.groupBy(*SPAN_KEY)
        .agg(
            *_sum_play_metrics(), F.sum(F.sign("plays").cast("bigint")).alias("videos")
        )
        .filter("plays <> 0")
    )


def session_changes(span_deltas: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`span_changes` into deltas to append to the session table."""
    return span_deltas.groupBy(*SESSION_KEY).agg(
        *_sum_play_metrics(), F.sum("videos").alias("videos")
    )
