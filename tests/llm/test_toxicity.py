"""Test maximal segments against a brute-force reference and the model on held-out texts. The insults are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from studylake.llm.examples import sample_per_label
from studylake.llm.toxicity import ExtremeValueLaw, ToxicityModel, maximal_segments
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_dataframe, random_words

INSULTS = ("zorgwit", "fwapface", "quxhead", "vexxer")
VOCABULARY = random_words("vocabulary", 400)


def _maximal_scoring_segments(scores, offset=0):
    """Find the highest-scoring segment by brute force, then recurse on the scores to its left and right."""
    spans = [
        (sum(scores[start:end]), start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    total, start, end = max(spans, default=(0, 0, 0))
    if total <= 0:
        return []
    return [
        *_maximal_scoring_segments(scores[:start], offset),
        (offset + start, offset + end - 1),
        *_maximal_scoring_segments(scores[end:], offset + end),
    ]


@pytest.mark.parametrize("seed", range(30))
def test_maximal_segments_match_brute_force(seed):
    rng = Random(seed)
    scores = [rng.uniform(0, 4) if rng.random() < 0.25 else -0.9 for _ in range(70)]
    segments = maximal_segments(
        [(pos, score) for pos, score in enumerate(scores) if score > 0], 0.9
    )
    assert [segment[:2] for segment in segments] == _maximal_scoring_segments(scores)
    assert [high - low for *_, low, high in segments] == pytest.approx(
        [sum(scores[first : last + 1]) for first, last, *_ in segments]
    )


@pytest.mark.parametrize("n_words", [300, 5000])
def test_p_values_are_calibrated_for_short_and_long_clean_texts(n_words):
    rng = np.random.RandomState(n_words)
    hits = [np.flatnonzero(rng.rand(n_words) < 0.01) for _ in range(1500)]
    segment_scores = [
        [
            s.high - s.low
            for s in maximal_segments(
                zip(positions, rng.exponential(2, len(positions))), 0.5
            )
        ]
        for positions in hits
    ]
    distribution = ExtremeValueLaw.fit(
        np.concatenate(segment_scores), n_words * len(hits)
    )
    max_scores = np.array([max(scores) for scores in segment_scores if scores])
    p_values = np.exp(
        distribution.log_p_values(
            max_scores,
            np.arange(len(max_scores) + 1),
            np.full(len(max_scores), n_words),
        )
    )
    assert 0.03 < (p_values < 0.05).mean() < 0.08


def _make_labelled_example(seed):
    rng = Random(seed)
    words = rng.choices(VOCABULARY, k=rng.randint(30, 300))
    is_toxic = seed % 5 == 0
    for _ in range(is_toxic * (2 + len(words) // 60)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return int(is_toxic), " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        (1, f"{_make_labelled_example(0)[1]} harmless pebble {n}") for n in range(150)
    ]
    edge_cases = [
        (None, "zorgwit"),
        (0, None),
        (1, ""),
        _make_labelled_example(1),
        (1, _make_labelled_example(2)[1]),
    ]
    return ToxicityModel.fit(
        make_dataframe(
            spark,
            [*map(_make_labelled_example, range(400)), *near_duplicates, *edge_cases],
            "toxic text",
        )
    )


def test_classifies_held_out_texts(spark, model):
    scored = model.score(
        make_dataframe(
            spark,
            [_make_labelled_example(seed) for seed in range(1000, 1300)],
            "toxic text",
        )
    )
    assert all(
        (row.toxicity >= 0.3) == row.toxic == bool(row.toxic_passages)
        for row in scored.collect()
    )


def test_locates_all_toxic_passages_in_long_text_and_scores_edge_cases_low(
    spark, model
):
    filler = " ".join(VOCABULARY * 100)
    texts = [
        (1, f"é𝒳 {filler} ZORGWIT, quxheads! {filler} vexxer fwapface"),
        (2, "harmless pebble " * 9),
    ]
    rows = (
        model.score(make_dataframe(spark, texts + EDGE_CASE_DOCUMENTS))
        .orderBy("toxicity")
        .collect()
    )
    assert [rows[-1].text[p.start : p.end] for p in rows[-1].toxic_passages] == [
        "ZORGWIT, quxheads",
        "vexxer fwapface",
    ]
    assert len(rows) == len(texts + EDGE_CASE_DOCUMENTS) and rows[-1].toxicity > 0.9
    assert rows[0].toxicity == rows[-2].toxicity < 0.1


@pytest.mark.parametrize(
    ("examples", "toxic"), [([], False), ([(0, "a b")], False), ([(1, "a b")], True)]
)
def test_empty_or_single_class_training_data_gives_constant_prediction(
    spark, examples, toxic
):
    scored = ToxicityModel.fit(make_dataframe(spark, examples, "toxic text")).score(
        make_dataframe(spark, [(1, "a b"), (2, None)])
    )
    assert [
        0.5 < score <= 1 if toxic else score == 0
        for score, in to_sorted_tuples(scored, "toxicity")
    ] == [True, True]


def test_sampling_caps_size_per_label_and_preserves_rare_labels(spark):
    rows = (
        [(0, f"{n:0744}") for n in range(2000)]
        + [(1, "rare")] * 3
        + [(2, "x" * 900_000)]
    )
    label_counts = dict(
        sample_per_label(make_dataframe(spark, rows, "toxic text"), "toxic", 100_000)
        .groupBy("toxic")
        .count()
        .collect()
    )
    assert label_counts == {0: pytest.approx(100, abs=30), 1: 1, 2: 1}
