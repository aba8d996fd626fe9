"""Rank rows so that ties get the same rank.

Any number of rows may tie, so a window over the rows could send most of a table to one task. Instead, only each
group's distinct values are ranked, and the ranks are joined back. The input is read twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylake.operators.joins import lookup_join


def top_n_with_ties(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    limit: int,
    *,
    highest: bool,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Return all rows with one of their group's ``limit`` highest or lowest non-null values, with dense rank ``rk``.

    If given, the values are read from ``tally``, a smaller pre-aggregated table with the same keys and values.
    """
    window = Window.partitionBy(*keys).orderBy(
        F.desc(value_col) if highest else F.asc(value_col)
    )
    values = (
        (df if tally is None else tally)
        .select(*keys, value_col)
        .filter(f"{value_col} IS NOT NULL")
        .distinct()
    )
    ranks = values.withColumn("rk", F.dense_rank().over(window)).filter(
        f"rk <= {limit}"
    )
    return lookup_join(df, ranks, [*keys, value_col])


def with_rank_and_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``rk``, the descending rank with gaps in the group, and ``beats``, the fraction of its rows ranked lower."""
    window = Window.partitionBy(*keys)
    running_count = F.sum("count").over(window.orderBy(F.desc(value_col)))
    group_size = F.sum("count").over(window)
    ranks = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumns(
            {
                "rk": running_count - F.col("count") + 1,
                "beats": (group_size - running_count) / group_size,
            }
        )
    )
    return lookup_join(df, ranks.drop("count"), [*keys, value_col])
