"""Test language identification on held-out texts in synthetic languages."""

from __future__ import annotations

from random import Random

import pytest

from studylake.llm.language_id import LanguageModels
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_dataframe, text

# The first two languages have identical letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "aa": "ka ti ro me su",
    "bb": "ak it or em us",
    "cc": "да не ко ли ты",
    "dd": "ka ti ro me zü",
}
LABELLED_COLUMNS = "doc_id text lang"


def _generate_text(language, seed, n_words=60):
    rng = Random(f"{language}{seed}")
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (n, _generate_text(language, n), language)
        for language in SYLLABLES
        for n in range(200)
    ]
    edge_cases = [
        (1, None, "aa"),
        (None, "", "bb"),
        (2, "unlabelled", None),
        rows[0],
        (3, "123", "no letters"),
    ]
    return LanguageModels.fit(
        make_dataframe(spark, rows + edge_cases, LABELLED_COLUMNS)
    )


def test_identifies_held_out_texts_with_low_rejection_rate(spark, models):
    rows = [
        (n, _generate_text(language, n).upper() + "!!1", language)
        for language in SYLLABLES
        for n in range(500, 550)
    ]
    predictions = models.identify(
        make_dataframe(spark, rows, LABELLED_COLUMNS)
    ).collect()
    assert all(
        row.best_language == row.lang and row.confidence > 0.99 for row in predictions
    )
    assert sum(row.language == row.lang for row in predictions) >= 0.97 * len(rows)


def test_single_word_confidence_is_calibrated(spark, models):
    rows = [
        (n, _generate_text(language, n, 1), language)
        for language in SYLLABLES
        for n in range(500, 800)
    ]
    predictions = models.identify(
        make_dataframe(spark, rows, LABELLED_COLUMNS)
    ).collect()
    accuracy = sum(row.best_language == row.lang for row in predictions) / len(
        predictions
    )
    assert accuracy < 0.95
    assert sum(row.confidence for row in predictions) / len(
        predictions
    ) == pytest.approx(accuracy, abs=0.05)


def test_rejects_unknown_languages_and_scores_full_text(spark, models):
    mostly_bb = f"{_generate_text('aa', 0, 5000)} {_generate_text('bb', 0, 90_000)}"
    rows = [(1, text("strange", 40)), (2, "漢字だけの文"), (3, mostly_bb)]
    predictions = (
        models.identify(make_dataframe(spark, rows)).orderBy("doc_id").collect()
    )
    assert [
        (row.language, row.best_language in models.languages) for row in predictions[:2]
    ] == [("und", True)] * 2
    assert predictions[2].best_language == "bb"


def test_best_language_is_undetermined_only_for_texts_without_letters(spark, models):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "12 ½ ... ́")]
    predictions = models.identify(make_dataframe(spark, rows)).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.best_language != "und")
            == (row.cross_entropy is not None)
            == has_letter
        )
        assert 0 < row.confidence <= 1 if has_letter else row.confidence == 0


@pytest.mark.parametrize(
    ("training", "expected"),
    [([], ("und", 0)), ([(1, "same", "y"), (2, "same", "x")], ("x", 0.5))],
    ids=["empty", "tie"],
)
def test_handles_empty_training_set_and_ties(spark, training, expected):
    predictions_df = LanguageModels.fit(
        make_dataframe(spark, training, LABELLED_COLUMNS)
    ).identify(make_dataframe(spark, [(1, "some")]))
    assert to_sorted_tuples(predictions_df, "best_language", "confidence") == [expected]
