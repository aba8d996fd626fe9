"""Test quality rules, policies and ablations on synthetic texts with one known defect each."""

from __future__ import annotations

from dataclasses import replace

import pytest

from studylake.llm import quality
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_only_text_changed,
    make_dataframe,
    random_words,
    text,
)

QUALITY_CASES = [
    (text(0, 50) + ".", []),
    (text(1, 49) + ".", ["too_short"]),
    (f"{text(2, 25)} {text(3, 50)} {text(2, 25)} .", ["somewhat_repetitive"]),
    (
        f"{text(2, 26)} {text(3, 50)} {text(2, 26)} .",
        ["repetitive", "somewhat_repetitive"],
    ),
    ("# ".join(random_words(4, 60)) + ".", ["many_symbols"]),
    (" ".join(word * 4 for word in random_words(5, 60)) + ".", ["odd_word_length"]),
    (" --- ".join(random_words(6, 60)) + ".", ["few_alpha_words"]),
    (".\nMore.\nAgain.\n".join(text(n, 9) for n in range(9)) + ".", ["repeated_lines"]),
    (text(7, 60).upper() + ".", ["shouting"]),
    ("1234 ".join(random_words(8, 60)) + ".", ["mostly_digits"]),
    (
        "\n".join(f"- {text(n, 9)}" for n in range(9)),
        ["bullet_list", "unfinished_lines"],
    ),
    (None, ["too_short"]),
]


@pytest.fixture(scope="module")
def ledger(spark):
    docs_df = make_dataframe(
        spark, [(n, row[0]) for n, row in enumerate(QUALITY_CASES)]
    )
    return spark.createDataFrame(quality.compute_quality_metrics(docs_df).toArrow())


def test_each_defect_sets_expected_failure_bits(ledger):
    assert to_sorted_tuples(ledger, "doc_id", "failures") == [
        (n, quality.rule_mask(*row[1])) for n, row in enumerate(QUALITY_CASES)
    ]


@pytest.mark.parametrize(
    ("policy", "kept"),
    [
        (quality.BASE, [0, 2, *range(4, 11)]),
        (quality.STANDARD, [0, 2, 9]),
        (quality.STRICT, [0]),
    ],
)
def test_policies_require_only_precomputed_metrics(ledger, policy, kept):
    decisions_df = quality.apply_policy(ledger, policy)
    assert to_sorted_tuples(decisions_df.filter("kept"), "doc_id", "policy") == [
        (n, policy.version) for n in kept
    ]


def test_ablations_match_policy_with_each_rule_disabled(ledger):
    policy = quality.STANDARD
    ablations = {
        row.rule: row
        for row in quality.compute_rule_ablations(ledger, [quality.STANDARD]).collect()
    }
    baseline_rows = (
        quality.apply_policy(ledger, policy).filter("kept").select("n_words").collect()
    )
    for rule in quality.RULES:
        ablated_policy = replace(
            policy,
            fatal=policy.fatal & ~(1 << rule.bit),
            minor=policy.minor & ~(1 << rule.bit),
        )
        ablated_rows = (
            quality.apply_policy(ledger, ablated_policy)
            .filter("kept")
            .select("n_words")
            .collect()
        )
        word_delta = sum(row.n_words for row in ablated_rows) - sum(
            row.n_words for row in baseline_rows
        )
        n_failed = sum(rule.name in failed_rules for _, failed_rules in QUALITY_CASES)
        assert tuple(ablations[rule.name])[2:] == (
            len(baseline_rows),
            n_failed,
            len(ablated_rows) - len(baseline_rows),
            word_delta,
        )
    assert quality.compute_rule_ablations(ledger.limit(0)).isEmpty()


def test_filter_preserves_columns_and_duplicate_rows(spark):
    docs_df = make_dataframe(spark, EDGE_CASE_DOCUMENTS)
    filtered_df = quality.filter_by_policy(docs_df)
    assert [doc_id for doc_id, in to_sorted_tuples(filtered_df, "doc_id")] == [
        None,
        904,
        906,
        906,
        907,
        907,
    ]
    assert_only_text_changed(docs_df, filtered_df)


def test_two_rules_cannot_share_a_bit(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.compute_quality_metrics(
            make_dataframe(spark, []),
            [*quality.RULES, quality.Rule(0, "again", "true")],
        )
