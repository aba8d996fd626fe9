"""Test the sharded Kneser-Ney model against a dictionary-based reference implementation."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log10
from random import Random

import pytest

from studylake.llm.perplexity import WordModel
from studylake.llm.shards import Shards
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_dataframe,
    lower_ascii,
    split_words,
)


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, self.discounts[length] = Counter(counts.values()), [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                estimated = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[length] = (
                    [0, *estimated] if min(estimated) > 0 else self.discounts[length]
                )
            counts = Counter(ngram[1:] for ngram in counts)
        self.masses = {
            context: (
                sum(word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in word_counts.values()
                ),
            )
            for context, word_counts in self.followers.items()
        }

    def grams(self, text):
        tokens = (
            [" start"] * (self.order - 1) + split_words(lower_ascii(text)) + [" end"]
        )
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        total, backoff_mass = self.masses.get(ngram[:-1], (1, 1))
        count = self.followers.get(ngram[:-1], {}).get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + backoff_mass * self.probability(ngram[1:])
        ) / total


def _generate_markov_text(seed):
    """Generate text from a first-order Markov chain."""
    rng, word_ids = Random(seed), [0]
    for _ in range(80):
        word_ids.append((3 * word_ids[-1] + int(rng.paretovariate(1))) % 300)
    return " ".join(rng.choice("wW") + str(word_id) for word_id in word_ids)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    training = [(n, _generate_markov_text(n)) for n in range(60)] + EDGE_CASE_DOCUMENTS
    held_out = [(100 + n, _generate_markov_text(100 + n)) for n in range(5)] + [
        (200, "never seen w0 w1 ÜNÏ")
    ]
    shuffled = (201, " ".join(Random(0).sample(held_out[0][1].split(), 81)))
    reference = ReferenceModel([text for _, text in training], order)
    rows = (
        WordModel.fit(make_dataframe(spark, training), order)
        .score(make_dataframe(spark, [*training, *held_out, shuffled]))
        .collect()
    )
    assert len(rows) == len(training) + len(held_out) + 1
    for row in rows:
        ngrams = reference.grams(row.text)
        assert (row.n_tokens, row.n_known) == (
            len(ngrams),
            sum(ngram[-1] in reference.followers[()] for ngram in ngrams),
        )
        assert row.log10_probability == pytest.approx(
            sum(log10(reference.probability(ngram)) for ngram in ngrams)
        )
        assert row.perplexity == pytest.approx(
            10 ** (-row.log10_probability / len(ngrams))
        )

    context = reference.grams(training[0][1])[5][:-1]
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.followers[()], " new"]
    ) == pytest.approx(1)
    perplexity = {row.doc_id: row.perplexity for row in rows}
    assert (perplexity[201] > 5 * perplexity[100]) == (order > 1)


def test_scores_match_reference_with_large_corpus_sharding(spark, monkeypatch):
    monkeypatch.setattr(
        Shards, "for_text", lambda *_: Shards(5, hop_bits=3, bundle_bits=3)
    )
    docs = [(n, _generate_markov_text(n)) for n in range(65)]
    reference = ReferenceModel([text for _, text in docs[:60]], 2)
    model = WordModel.fit(make_dataframe(spark, docs[:60]), 2)
    assert model.vocabulary.files.count == model.ngrams.tables[2].files.count == 4
    expected = [
        (
            n,
            pytest.approx(
                sum(map(log10, map(reference.probability, reference.grams(text))))
            ),
        )
        for n, text in docs
    ]
    assert (
        to_sorted_tuples(
            model.score(make_dataframe(spark, docs)), "doc_id", "log10_probability"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("training", "known"),
    [([], 0), ([(1, None), (2, "")], 1)],
    ids=["no rows", "no words"],
)
def test_model_trained_on_empty_corpus_can_score(spark, training, known):
    scored_df = WordModel.fit(make_dataframe(spark, training)).score(
        make_dataframe(spark, [(1, "a b")])
    )
    reference = ReferenceModel([text for _, text in training], 3)
    expected = sum(
        log10(reference.probability(ngram)) for ngram in reference.grams("a b")
    )
    assert to_sorted_tuples(scored_df, "n_tokens", "n_known", "log10_probability") == [
        (3, known, pytest.approx(expected))
    ]
