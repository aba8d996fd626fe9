"""Quality rules and metrics: each text is evaluated once, and policies read only the resulting failure bitmask.

A stored metrics table can be used to evaluate other policies and the impact of each rule without rescanning the text.
Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.llm.arrays import (
    coverage_mask,
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    argsort_hashes,
    totals,
)
from studylake.llm.tasks import kernel_column, text_column
from studylake.llm.text import Words, span_hashes

_SYMBOLS = b"#*$%&|<>"
_SENTENCE_ENDS = b".!?\"')"
_BULLETS = b"-*+"
_REPEAT_WINDOW = 3

METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that the text has twice or more",
    "n_lines": "lines with a word",
    "n_alpha_words": "words with an ASCII letter or a character beyond ASCII",
    "n_capitals": "letters A-Z",
    "n_digits": "digits 0-9",
    "n_ended_lines": "lines that end like a sentence",
    "n_bullet_lines": "lines that start with a list mark",
}


@dataclass(frozen=True)
class Rule:
    """A rule that fails when its SQL predicate on the metrics is true. Stored metrics tables depend on its ``bit``."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repetitive", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "n_symbols > 0.1 * n_words"),
    Rule(3, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule(4, "few_alpha_words", "n_alpha_words < 0.7 * n_words"),
    Rule(5, "repeated_lines", "n_dup_lines > 0.5 * n_lines"),
    Rule(6, "shouting", "n_capitals > 0.5 * word_chars"),
    Rule(7, "mostly_digits", "n_digits > 0.3 * word_chars"),
    Rule(8, "bullet_list", "n_bullet_lines > 0.9 * n_lines"),
    Rule(9, "unfinished_lines", "n_ended_lines < 0.5 * n_lines"),
    Rule(10, "somewhat_repetitive", "n_repeat_words > 0.2 * n_words"),
)


def rule_mask(*names: str, rules: Sequence[Rule] = RULES) -> int:
    bits = {rule.name: rule.bit for rule in rules}
    return sum({1 << bits[name] for name in names})


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``minor`` rules.

    Published versions are immutable: add a new version to change the criteria.
    """

    version: str
    fatal: int
    minor: int = 0
    tolerated: int = 1

    def keeps(self, failures: Column) -> Column:
        minor_failure_count = F.bit_count(failures.bitwiseAND(self.minor))
        return (failures.bitwiseAND(self.fatal) == 0) & (
            minor_failure_count <= self.tolerated
        )


BASE = Policy("base-1", rule_mask("too_short", "repetitive"))
STANDARD = Policy(
    "standard-1",
    BASE.fatal
    | rule_mask(
        "many_symbols",
        "odd_word_length",
        "few_alpha_words",
        "repeated_lines",
        "shouting",
    ),
    minor=rule_mask(
        "mostly_digits", "bullet_list", "unfinished_lines", "somewhat_repetitive"
    ),
)
STRICT = Policy("strict-1", STANDARD.fatal | STANDARD.minor)
POLICIES = (BASE, STANDARD, STRICT)


def _is_in(data: np.ndarray, characters: bytes) -> np.ndarray:
    return reduce(np.logical_or, (data == character for character in characters))


def _count_sparse_flags(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true flags in each offset range. Like ``totals``, but optimized for mostly false flags."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _flag_duplicates(
    hashes: np.ndarray, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of the hashes duplicated within a document: all occurrences, and all but the first."""
    keys = hashes ^ splitmix64(doc_indices)
    order = argsort_hashes(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0) + 1
    is_later_occurrence = np.zeros(len(keys), bool)
    is_later_occurrence[order[duplicate_positions]] = True
    is_repeated = is_later_occurrence.copy()
    is_repeated[order[duplicate_positions - 1]] = True
    return is_repeated, is_later_occurrence


def _compute_line_metrics(words: Words) -> dict[str, np.ndarray]:
    data = words.data
    newlines = np.flatnonzero(words.data == ord("\n"))
    doc_indices = offsets_to_parent_indices(words.offsets)
    line_indices = np.searchsorted(newlines, words.starts)
    line_offsets = run_offsets(line_indices, doc_indices)
    first_words = line_offsets[:-1]
    last_words = line_offsets[1:] - 1
    starts = np.maximum(
        np.insert(newlines + 1, 0, 0)[line_indices[first_words]],
        words.bounds[doc_indices[first_words]],
    )
    ends = np.minimum(
        np.append(newlines, len(data))[line_indices[first_words]],
        words.bounds[doc_indices[first_words] + 1],
    )
    offsets = np.searchsorted(first_words, words.offsets)
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": _count_sparse_flags(
            _flag_duplicates(span_hashes(data, starts, ends), doc_indices[first_words])[
                1
            ],
            offsets,
        ),
        "n_ended_lines": _count_sparse_flags(
            _is_in(data[words.ends[last_words] - 1], _SENTENCE_ENDS), offsets
        ),
        "n_bullet_lines": _count_sparse_flags(
            _is_in(data[words.starts[first_words]], _BULLETS), offsets
        ),
    }


def _compute_metrics(rows: pa.RecordBatch) -> dict[str, Any]:
    words = Words.split(rows["text"])
    data, bounds = words.data, words.bounds
    window_starts, window_offsets = words.windows(_REPEAT_WINDOW)
    repeat_starts = window_starts[
        _flag_duplicates(
            words.phrase_hashes(window_starts, _REPEAT_WINDOW),
            offsets_to_parent_indices(window_offsets),
        )[0]
    ]
    is_uppercase = (data >= ord("A")) & (data <= ord("Z"))
    letter_prefix_sums = lengths_to_offsets(
        is_uppercase | ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    )
    return _compute_line_metrics(words) | {
        "n_words": words.counts,
        "word_chars": totals(words.ends - words.starts, words.offsets)
        - _count_sparse_flags((data & 0xC0) == 0x80, bounds),
        "n_symbols": _count_sparse_flags(_is_in(data, _SYMBOLS), bounds),
        "n_repeat_words": _count_sparse_flags(
            coverage_mask(
                repeat_starts, repeat_starts + _REPEAT_WINDOW, len(words.starts)
            ),
            words.offsets,
        ),
        "n_alpha_words": totals(
            letter_prefix_sums[words.ends] > letter_prefix_sums[words.starts],
            words.offsets,
        ),
        "n_capitals": _count_sparse_flags(is_uppercase, bounds),
        "n_digits": _count_sparse_flags(
            (data >= ord("0")) & (data <= ord("9")), bounds
        ),
    }


def _with_quality_metrics(
    rows: DataFrame, rules: Sequence[Rule], *passthrough_cols: Column
) -> DataFrame:
    """Select ``passthrough_cols``, followed by the metric columns and the ``failures`` bitmask."""
    if len({rule.bit for rule in rules}) < len(rules) or not all(
        0 <= rule.bit < 63 for rule in rules
    ):
        raise ValueError("each rule needs a bit of its own between 0 and 62")
    schema = ", ".join(f"{name} bigint" for name in METRICS)
    metrics_df = rows.select(
        *passthrough_cols,
        kernel_column(
            rows.sparkSession, _compute_metrics, schema, text=text_column()
        ).alias("found"),
    )
    bitmask_sql = " | ".join(
        ["0L", *(f"if({rule.fails_if}, {1 << rule.bit}L, 0L)" for rule in rules)]
    )
    return (
        metrics_df.select("*", "found.*")
        .drop("found")
        .withColumn("failures", F.expr(bitmask_sql))
    )


def compute_quality_metrics(
    docs: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return ``doc_id``, the ``METRICS`` of the full ``text``, and ``failures`` for each row, without a shuffle.

    Null or empty text has 0 for every metric and fails only ``too_short``. Duplicate rows and rows with null ids are
    preserved, and other input columns are ignored.
    """
    return _with_quality_metrics(docs, rules, F.col("doc_id"))


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version to a metrics table."""
    return metrics_df.withColumns(
        {"kept": policy.keeps(F.col("failures")), "policy": F.lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = STANDARD, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return the rows that satisfy the policy, with all their columns, in one pass and without a shuffle."""
    return (
        _with_quality_metrics(docs, rules, F.struct("*").alias("row"))
        .filter(policy.keeps(F.col("failures")))
        .select("row.*")
    )


def compute_rule_ablations(
    metrics_df: DataFrame,
    policies: Sequence[Policy] = POLICIES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """For each ``policy`` and ``rule``, count the documents ``kept`` by the policy, those that ``failed`` the rule,
    and the documents and words ``regained`` by disabling the rule. Empty input returns no rows.
    """
    counts_by_bitmask = metrics_df.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    failures = F.col("failures")
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(rule.name).alias("rule"),
            policy.keeps(failures).alias("is_kept"),
            (failures.bitwiseAND(1 << rule.bit) != 0).alias("fails"),
            policy.keeps(failures.bitwiseAND(~(1 << rule.bit))).alias(
                "is_kept_without"
            ),
        )
        for policy in policies
        for rule in rules
    ]
    return (
        counts_by_bitmask.select("docs", "words", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            F.expr("sum(if(is_kept, docs, 0)) AS kept"),
            F.expr("sum(if(fails, docs, 0)) AS failed"),
            F.expr("sum(if(is_kept_without AND NOT is_kept, docs, 0)) AS regained"),
            F.expr(
                "sum(if(is_kept_without AND NOT is_kept, words, 0)) AS regained_words"
            ),
        )
    )
