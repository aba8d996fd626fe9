"""Attribute each position to the first interval that covers it, without collecting all intervals of a key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.operators.joins import Lookup
from studylake.storage.scratch import materialize

BLOCK_SIZE = 240
MAX_SPLITS = 400


def first_coverage(
    intervals: DataFrame,
    keys: Sequence[str],
    max_end: int,
    block_size: int = BLOCK_SIZE,
    max_splits: int = MAX_SPLITS,
) -> DataFrame:
    """Assign each position of a key to the minimum ``owner`` covering it and return the ``covered`` count per owner.

    ``intervals`` have an ``owner`` and span ``[low, high)``, between 0 and ``max_end``. They are split at block
    boundaries, and identical fragments are deduplicated to the minimum owner. A block therefore holds at most
    ``block_size * (block_size + 1) / 2`` fragments, regardless of key skew.

    Positions beyond the first ``max_splits`` blocks are split into coarse blocks first. A coarse block with no partial
    fragments is resolved immediately and the rest are subdivided, which limits the fan-out of very long intervals.
    """
    width = coarse_start = block_size * max_splits
    fragments = intervals.select(*keys, "owner", "low", "high")
    resolved = []
    if max_end > coarse_start:
        while width * max_splits < max_end:
            width *= max_splits
        coarse = fragments.withColumn("low", F.greatest("low", F.lit(coarse_start)))
        while width > block_size:
            coarse = materialize(_split_into_blocks(coarse, keys, width))
            partial_blocks = Lookup.of(
                coarse.filter(f"high - low < {width}").select(*keys, "block").distinct()
            )
            full_blocks = partial_blocks.join_to(
                coarse, [*keys, "block"], "left_anti", stored=coarse
            )
            resolved.append(full_blocks.selectExpr("owner", "high - low AS length"))
            coarse = partial_blocks.join_to(
                coarse, [*keys, "block"], "left_semi", stored=coarse
            ).drop("block")
            width //= max_splits
        fragments = fragments.withColumn(
            "high", F.least("high", F.lit(coarse_start))
        ).unionByName(coarse)
    segments = reduce(
        DataFrame.unionByName,
        resolved,
        _assign_segment_owners(_split_into_blocks(fragments, keys, block_size), keys),
    )
    return segments.groupBy("owner").agg(F.sum("length").alias("covered"))


def _split_into_blocks(
    intervals: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Split intervals into blocks of ``width`` positions, keeping the minimum owner of each distinct fragment."""
    block_ids = F.explode(F.expr(f"sequence(low DIV {width}, (high - 1) DIV {width})"))
    block_start = F.col("block") * width
    low = F.greatest("low", block_start)
    high = block_start + F.least(F.col("high") - block_start, F.lit(width))
    clipped = (
        intervals.filter("low < high")
        .withColumn("block", block_ids)
        .withColumns({"low": low, "high": high})
    )
    return clipped.groupBy(*keys, "block", "low", "high").agg(
        F.min("owner").alias("owner")
    )


def _assign_segment_owners(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``owner`` and ``length`` of each covered segment between consecutive endpoints in a block."""
    blocks = fragments.groupBy(*keys, "block").agg(
        F.expr("sort_array(collect_list(struct(owner, low, high))) AS pieces")
    )
    segments = blocks.selectExpr(
        "pieces", "sort_array(array_union(pieces.low, pieces.high)) AS cuts"
    ).selectExpr(
        """inline(transform(cuts, (cut, i) -> struct(
               get(filter(pieces, piece -> piece.low <= cut AND cut < piece.high), 0).owner AS owner,
               get(cuts, i + 1) - cut AS length)))"""
    )
    return segments.filter("owner IS NOT NULL")
