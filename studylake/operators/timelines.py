"""Time series with at most one row per key and day or second: SCD Type 2 histories, balances and as-of totals.

The time range bounds the number of rows per key, so window partitions stay small regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sentinel end date that marks the current version.
OPEN_END_DATE = "9999-12-31"
_SECONDS_PER_SLOT_BITS = 16


def build_scd2_history(
    daily_df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Build an SCD2 history with ``end_time`` and a running ``amount_col`` from one row per key and ``start_time``."""
    window = Window.partitionBy(*keys).orderBy("start_time")
    return daily_df.withColumns(
        {
            amount_col: F.sum(amount_col)
            .over(window)
            .cast(daily_df.schema[amount_col].dataType),
            "end_time": F.lead("start_time", 1, OPEN_END_DATE).over(window),
        }
    )


def upsert_scd2_history(
    history: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    since: str,
) -> DataFrame:
    """Upsert daily ``updates`` into an SCD2 history. No update may start before ``since``.

    Each update is inserted or replaces the version with the same start, and its amount propagates to all later
    versions. Daily amounts are overwritten rather than incremented, so the upsert is idempotent. Versions that ended
    before ``since`` pass through without a shuffle.
    """
    existing = (
        history.filter(F.col("end_time") >= since)
        .drop("end_time")
        .withColumn("_is_new", F.lit(False))
    )
    combined = existing.unionByName(updates.withColumn("_is_new", F.lit(True)))
    window = Window.partitionBy(*keys).orderBy("start_time", "_is_new")
    existing_total = F.when(~F.col("_is_new"), F.col(amount_col))
    previous_total = F.last(existing_total, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deltas = combined.withColumns(
        {
            "_own_amount": F.coalesce(
                existing_total - previous_total, F.col(amount_col)
            ),
            "_is_replaced": F.lead("start_time")
            .over(window)
            .eqNullSafe(F.col("start_time")),
        }
    )
    deduplicated = deltas.filter("NOT _is_replaced").withColumn(
        amount_col, F.col("_own_amount").cast(combined.schema[amount_col].dataType)
    )
    rebuilt = build_scd2_history(deduplicated, keys, amount_col).select(
        *history.columns
    )
    return history.filter(F.col("end_time") < since).unionByName(rebuilt)


def daily_balances(
    changes: DataFrame,
    keys: Sequence[str],
    day_col: str,
    calendar: Sequence[str],
    balances: dict[str, str],
) -> DataFrame:
    """Return forward-filled balances per key and calendar day, starting at the key's first change.

    ``changes`` has one row per key and day with a change. Its other columns are numeric deltas, which are 0 on
    filled days. ``balances`` maps each new balance column to the delta column that it accumulates.
    """
    window = Window.partitionBy(*keys).orderBy(day_col)
    running_sums = {
        name: F.sum(delta_col).over(window) for name, delta_col in balances.items()
    }
    with_balances = changes.withColumns(
        running_sums | {"_next": F.lead(day_col).over(window)}
    ).withColumnRenamed(day_col, "_changed")
    days = F.lit(list(calendar)).cast("array<string>")
    effective_days = F.filter(
        days,
        lambda d: (d >= F.col("_changed")) & (F.isnull("_next") | (d < F.col("_next"))),
    )
    delta_cols = [name for name in changes.columns if name not in (*keys, day_col)]
    daily_deltas = {
        name: F.when(F.col(day_col) == F.col("_changed"), F.col(name)).otherwise(0)
        for name in delta_cols
    }
    return (
        with_balances.withColumn(day_col, F.explode(effective_days))
        .withColumns(daily_deltas)
        .drop("_changed", "_next")
    )


def exclusive_running_totals(
    df: DataFrame, keys: Sequence[str], second_col: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Sum ``amount_cols`` over all strictly earlier seconds, for each key and ``second_col`` value in ``df``.

    Running sums are computed within slots of about 18 hours and then offset by the totals of all preceding slots, so
    a task sorts only one slot, or one row per slot, regardless of key skew.
    """
    sums = [F.sum(name).alias(name) for name in amount_cols]
    per_second = (
        df.groupBy(*keys, second_col)
        .agg(*sums)
        .withColumn("_slot", F.shiftright(second_col, _SECONDS_PER_SLOT_BITS))
    )
    slot_window = Window.partitionBy(*keys, "_slot").orderBy(second_col)
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    per_slot = per_second.groupBy(*keys, "_slot").agg(*sums)
    offsets = per_slot.select(
        *keys,
        "_slot",
        *[
            (F.sum(c).over(key_window) - F.col(c)).alias(f"_before_{c}")
            for c in amount_cols
        ],
    )
    totals = [
        (F.col(f"_before_{c}") + F.sum(c).over(slot_window) - F.col(c)).alias(c)
        for c in amount_cols
    ]
    return per_second.join(offsets, [*keys, "_slot"]).select(*keys, second_col, *totals)
