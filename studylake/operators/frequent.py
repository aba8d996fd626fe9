"""Find frequent values (heavy hitters) in a single pass, without shuffling the input rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# This sketch size bounds the count error at 0.03% of the rows, regardless of input order.
_MAX_TRACKED_ITEMS = 10_000
_MERGE_GROUPS = 64
MIN_SUPPORTED_SHARE = 0.001


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return ``value``, estimated count ``num`` and ``share`` of non-null values with about ``min_share`` or more.

    Each task builds a frequent-items sketch, and the sketches are merged in two stages. The result has at most
    ``1 / min_share`` rows.
    """
    if min_share < MIN_SUPPORTED_SHARE:
        raise ValueError(
            f"shares below {MIN_SUPPORTED_SHARE} are too close to the sketch's error"
        )
    values = df.select(value.alias("value")).filter("value IS NOT NULL")
    sketches = values.groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    ).agg(
        F.expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_ITEMS}) AS sketch"),
        F.count("*").alias("total"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS}), {ceil(1 / min_share)})"
    # Group by a constant so that an empty input, which has no sketch to merge, returns no rows.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"{top_k_sql} AS top"), F.sum("total").alias("total")
    )
    return (
        merged.select("total", F.inline("top"))
        .filter(F.col("count") >= F.col("total") * min_share)
        .selectExpr("item AS value", "count AS num", "count / total AS share")
    )
