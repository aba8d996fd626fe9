"""Merge integer intervals and measure their overlap.

``max_preceding_end`` and ``with_range_start`` sort each key's rows in a single task. Callers first aggregate to one row
per key and position, or prune with ``group_nested``, so partition size depends on the position range, not data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def max_preceding_end(keys: Sequence[str], start: str, end: str) -> Column:
    """Return the maximum end of the preceding intervals with the same key, or null for the first interval."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(start, end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(end).over(preceding_window)


def with_range_start(
    df: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: int = 0
) -> DataFrame:
    """Add ``reached`` (see :func:`max_preceding_end`) and ``range_start``, the start of the row's merged range.

    Intervals are merged if they overlap, touch or are at most ``max_gap`` apart.
    """
    is_new_range = f"reached IS NULL OR ({start} > reached AND coalesce(try_subtract({start}, reached) > {max_gap}, true))"
    window = (
        Window.partitionBy(*keys)
        .orderBy(start, end)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_max_end = df.withColumn("reached", max_preceding_end(keys, start, end))
    return with_max_end.withColumn(
        "range_start",
        F.max(F.expr(f"CASE WHEN {is_new_range} THEN {start} END")).over(window),
    )


def group_nested(
    df: DataFrame, keys: Sequence[str], start: str, end: str, block_size: int
) -> GroupedData:
    """Group each interval with the later intervals nested in it, which don't affect the union.

    Each group ends at ``outer_end``. Only intervals that start in the same block of ``block_size`` positions are
    compared, so a hot key is split across many tasks.
    """
    window = (
        Window.partitionBy(*keys, "block")
        .orderBy(start, end)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_block = df.withColumn("block", F.expr(f"{start} DIV {block_size}"))
    return with_block.withColumn("outer_end", F.max(end).over(window)).groupBy(
        *keys, "block", "outer_end"
    )


def overlap_peaks(
    df: DataFrame, keys: Sequence[str], start: str, end: str, width: int
) -> DataFrame:
    """Return ``starts``, ``peak`` and ``peak_at`` for each ``slot`` of ``width`` positions in which intervals start.

    Intervals are non-negative and end-exclusive. ``peak`` is the maximum concurrency at any start in the slot, and
    ``peak_at`` is the earliest such start. The running count is computed within each slot and then offset by the
    net change of all preceding slots, so a task sorts only one slot, or one row per slot.
    """
    events = df.selectExpr(
        *keys, f"stack(2, {start}, 1, 1, {end}, -1, 0) AS (position, change, starts)"
    )
    positions = events.groupBy(*keys, "position").agg(
        F.sum("change").alias("change"), F.sum("starts").alias("starts")
    )
    slot_window = (
        Window.partitionBy(*keys, "slot")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    slots = (
        positions.withColumn("slot", F.expr(f"position DIV {width}"))
        .withColumn("open", F.sum("change").over(slot_window))
        .groupBy(*keys, "slot")
        .agg(
            F.sum("change").alias("change"),
            F.sum("starts").alias("starts"),
            F.expr(
                "max(struct(open, -position AS earliness)) FILTER (WHERE starts > 0) AS best"
            ),
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_offset = slots.withColumn(
        "carried", F.coalesce(F.sum("change").over(preceding_window), F.lit(0))
    )
    return with_offset.filter("starts > 0").selectExpr(
        *keys,
        "slot",
        "starts",
        "carried + best.open AS peak",
        "-best.earliness AS peak_at",
    )
