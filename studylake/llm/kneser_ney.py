"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998) over arbitrary symbols, trained with Spark.

Counting takes one shuffle per order, from the highest order down. Each distinct n-gram adds one to the continuation
count of its suffix, and its own count to the statistics of its context. N-grams are pre-aggregated within each task
and then sharded by their own hash, so frequent words and contexts don't cause skew. No pruning is applied.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.llm.arrays import (
    hash_rows,
    splitmix64,
    downcast_unsigned,
    offsets_to_parent_indices,
    run_offsets,
    argsort_hashes,
    totals,
)
from studylake.llm.mapped import ArrayFiles, HashTable, TableFile
from studylake.llm.shards import BLOCKS_SCHEMA, Records, Shards
from studylake.llm.tasks import working_tables

START_SYMBOL = 1
"""Reserved start-of-sequence symbol. Callers must not use it for anything else."""

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# An n-gram's count, then its context statistics: the sum of its successors' counts, and how many are 1, 2, and 3+.
_NUM_STATISTICS = 5


def ngrams(symbols: np.ndarray, offsets: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each symbol of a ragged array, as one column per position from first to last."""
    positions = np.arange(len(symbols)) + (order - 1) * offsets_to_parent_indices(
        offsets
    )
    padded = np.full(
        len(symbols) + (order - 1) * len(offsets), START_SYMBOL, symbols.dtype
    )
    padded[order - 1 :][positions] = symbols
    return [padded[shift:][positions] for shift in range(order - 1)] + [symbols]


def _hashes(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Hash (model, *symbols) keys. Symbols are hashed in reverse, so an n-gram's hash extends that of its suffix."""
    return hash_rows([keys[0], *keys[:0:-1]])


def partition_counts(
    shards: Shards, keys: Sequence[np.ndarray], counts: Sequence[np.ndarray | None]
) -> dict[str, Any]:
    """Sum counts by (model, *symbols) within a task and partition them by shard. A ``None`` column means all zeros."""
    hashes = _hashes(keys)
    # The sort only needs to group equal n-grams. Sorting by first symbol also makes that column compress very well.
    leading_symbols = keys[min(1, len(keys) - 1)].astype(np.uint64)
    spare_bits = np.uint64(63 - int(leading_symbols.max(initial=0)).bit_length())
    sort_indices = argsort_hashes(
        (leading_symbols << spare_bits)
        | (hashes >> np.uint64(44) << (spare_bits - np.uint64(20)))
    )
    hashes = hashes[sort_indices]
    runs = run_offsets(hashes)
    first_indices = sort_indices[runs[:-1]]
    sums = [
        (
            np.zeros(len(first_indices), np.uint8)
            if c is None
            else downcast_unsigned(totals(c[sort_indices], runs))
        )
        for c in counts
    ]
    return shards.deal(
        shards.of(hashes[runs[:-1]]), [*(key[first_indices] for key in keys), *sums]
    )


def _count_shard(
    shards: Shards, length: int, file: TableFile, _: int, records: Records
) -> Iterator[dict[str, Any]]:
    """Aggregate and store one shard of n-grams, then yield its lower-order contributions and counts of counts."""
    keys = records[: length + 1]
    counts = records[length + 1 :]
    hashes = _hashes(keys)
    sort_indices = argsort_hashes(hashes)
    hashes = hashes[sort_indices]
    runs = run_offsets(hashes)
    sums = [downcast_unsigned(totals(column[sort_indices], runs)) for column in counts]
    file.add(hashes[runs[:-1]], sums)

    observed = np.flatnonzero(sums[0])
    count, first_indices = sums[0][observed], sort_indices[runs[observed]]
    model, *symbols = (key[first_indices] for key in keys)
    del hashes, sort_indices, runs, observed, first_indices
    yield partition_counts(
        shards,
        [model, *symbols[1:]],
        [np.ones(len(count), np.uint8), None, None, None, None],
    )
    yield partition_counts(
        shards, [model, *symbols[:-1]], [None, count, count == 1, count == 2, count > 2]
    )
    is_rare = count <= 4
    yield {
        "spectrum": [
            np.bincount(
                model[is_rare].astype(np.int64) * 4
                + count[is_rare].astype(np.int64)
                - 1
            ).tolist()
        ]
    }


def discounts(spectrum: Sequence[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2, and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(spectrum):
        return _FALLBACK_DISCOUNTS
    ratio = spectrum[0] / (spectrum[0] + 2 * spectrum[1])
    estimates = tuple(
        count - (count + 1) * ratio * spectrum[count] / spectrum[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class KneserNey:
    """One or more models of the same order. ``tables[n]`` and ``discounts[n][model]`` apply to n-grams of length n."""

    tables: tuple[HashTable, ...]
    discounts: tuple[tuple[tuple[float, ...], ...], ...]

    @property
    def order(self) -> int:
        return len(self.tables) - 1

    @classmethod
    def estimate(
        cls, blocks: DataFrame, shards: Shards, order: int, n_models: int = 1
    ) -> KneserNey:
        """Build the tables from blocks of highest-order n-gram counts produced by :func:`partition_counts`."""
        spark, splits, tables, discounts_by_order = (
            blocks.sparkSession,
            [blocks],
            [],
            [],
        )
        with working_tables() as store:
            for length in range(order, -1, -1):
                table = HashTable(
                    ArrayFiles.create(spark),
                    shards,
                    1 if length == order else _NUM_STATISTICS,
                )
                kernel, schema = (
                    partial(_count_shard, shards, length),
                    f"{BLOCKS_SCHEMA}, spectrum array<bigint>",
                )
                counts_df = reduce(
                    DataFrame.union,
                    [store(table.fill(split, kernel, schema)) for split in splits],
                )
                spectrum_aggs = [
                    F.coalesce(F.sum(F.get("spectrum", i)), F.lit(0))
                    for i in range(4 * n_models)
                ]
                spectrum = (
                    counts_df.filter("spectrum IS NOT NULL").agg(*spectrum_aggs).first()
                )
                tables.insert(0, table.finished(counts_df))
                discounts_by_order.insert(
                    0,
                    tuple(
                        discounts(spectrum[4 * model : 4 * model + 4])
                        for model in range(n_models)
                    ),
                )
                # The blocks are already on disk. Shuffling half at a time needs only 50% extra disk space.
                splits = shards.halves(counts_df.select("cell", "block"))
        return cls(tuple(tables), tuple(discounts_by_order))

    def probabilities(
        self,
        ngram_columns: Sequence[np.ndarray],
        model: int = 0,
        vocab_size: int | None = None,
    ) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context. Runs on executors.

        The base distribution is uniform over ``vocab_size`` symbols. This defaults to the number of distinct symbols
        seen in training, plus one for out-of-vocabulary symbols.
        """
        suffix_hashes = context_hashes = splitmix64(np.array([model]))
        stats, context_indices = self.tables[0].lookup(context_hashes)
        probability = 1 / (vocab_size or stats[0, 2:].sum() + 1)
        for length in range(1, self.order + 1):
            discount = np.array([0, *self.discounts[length][model]])
            # An unseen context leaves the lower-order estimate unchanged.
            context_total = np.maximum(stats[:, 1], 1)[context_indices]
            backoff_mass = np.where(stats[:, 1] > 0, stats[:, 2:] @ discount[1:], 1)[
                context_indices
            ]
            query_hashes = suffix_hashes = splitmix64(
                suffix_hashes + ngram_columns[-length]
            )
            if length < self.order:
                context_hashes = splitmix64(context_hashes + ngram_columns[-length - 1])
                # In running text, most contexts equal the previous n-gram and can reuse its lookup.
                unmatched_positions = np.flatnonzero(
                    context_hashes != np.roll(suffix_hashes, 1)
                )
                query_hashes = np.concatenate(
                    [suffix_hashes, context_hashes[unmatched_positions]]
                )
            stats, inverse = self.tables[length].lookup(query_hashes)
            suffix_indices, unmatched_indices = np.split(inverse, [len(suffix_hashes)])
            discounted_counts = (
                stats[:, 0] - discount[np.minimum(stats[:, 0], 3).astype(np.int64)]
            )
            probability = (
                discounted_counts[suffix_indices] + backoff_mass * probability
            ) / context_total
            if length < self.order:
                context_indices = np.roll(suffix_indices, 1)
                context_indices[unmatched_positions] = unmatched_indices
        return probability
