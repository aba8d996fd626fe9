"""Pre-aggregate a table by several grouping sets in one pass, so that reports can reuse the counts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.storage.scratch import materialized

# The number of source rows that a pre-aggregated row represents.
ROW_COUNT_COLUMN = "_tallied_rows"


@contextmanager
def tallies(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], **measures: Column
) -> Iterator[list[DataFrame]]:
    """Yield a list with one aggregate per grouping set, holding its keys, ``ROW_COUNT_COLUMN`` and the ``measures``.

    The grouping sets must be distinct. Map-side partial aggregation means that a hot group shuffles only one row per
    task. The aggregates stay materialized for the duration of the ``with`` block.
    """
    keys = list(
        dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    )
    aggregated = df.groupingSets(grouping_sets, *keys).agg(
        F.count("*").alias(ROW_COUNT_COLUMN),
        *[measure.alias(name) for name, measure in measures.items()],
        *[F.grouping(key).alias(f"_without_{key}") for key in keys],
    )
    with materialized(aggregated) as materialized_df:

        def select_grouping_set(grouping_set: Sequence[str]) -> DataFrame:
            condition = " AND ".join(
                f"_without_{key} = {int(key not in grouping_set)}" for key in keys
            )
            return materialized_df.filter(condition).select(
                *grouping_set, ROW_COUNT_COLUMN, *measures
            )

        yield [select_grouping_set(grouping_set) for grouping_set in grouping_sets]


def is_preaggregated(df: DataFrame) -> bool:
    return ROW_COUNT_COLUMN in df.columns


def count_where(df: DataFrame, condition: str = "true") -> Column:
    """Return an aggregate that counts source rows matching ``condition``, whether ``df`` is raw or pre-aggregated."""
    return F.expr(
        f"sum(if({condition}, {ROW_COUNT_COLUMN}, 0))"
        if is_preaggregated(df)
        else f"count_if({condition})"
    )


def weighted_sum(df: DataFrame, column: str) -> Column:
    """Return an aggregate that sums ``column`` over source rows, whether ``df`` is raw or pre-aggregated by it."""
    return F.sum(
        F.col(column) * F.col(ROW_COUNT_COLUMN) if is_preaggregated(df) else column
    )
