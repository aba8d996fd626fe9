"""Test the prefix-filtered Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pytest

from studylake.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    compute_prefixes,
    similarity_classes,
)
from tests.brute_force import connected_components
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_only_text_changed,
    replace_words,
    make_dataframe,
    lower_ascii,
    random_words,
    split_words,
)

SMALL_TILES = JoinSettings(tile_shingles=1500, tile_sets=15)


def _make_corpus():
    rng = Random(9)
    base = random_words("base", 120)
    long_doc = random_words("chain", 400)
    base_variants = [
        replace_words(base, *rng.sample(range(120), n % 6), mark=n % 3)
        for n in range(90)
    ]
    suffix_variants = [
        replace_words(
            base[:100] + random_words("other end", 20), rng.randrange(120), mark=n
        )
        for n in range(25)
    ]
    sliding_windows = [long_doc[start : start + 100] for start in range(0, 300, 6)]
    # Variants of a template replace the same positions, each with its own unique words.
    templated = [
        replace_words(random_words(gap, 90), *range(40, 40 + gap), mark=f"{gap}.{n}")
        for gap in (1, 9)
        for n in range(3)
    ]
    # These variants don't match each other, but each matches the unmodified template.
    templated += [
        random_words("template", 90) + random_words(("filling", n), 15 * bool(n))
        for n in range(4)
    ]
    borderline = [
        random_words("limit", 14),
        random_words("limit", 12),
        random_words("below", 14),
        random_words("below", 11),
    ]
    small_alphabet = [rng.choices("abA", k=rng.randint(1, 30)) for _ in range(60)]
    texts = [
        *base_variants,
        *suffix_variants,
        *sliding_windows,
        *templated,
        *borderline,
        *small_alphabet,
        *[base] * 40,
    ]
    ids = rng.sample(range(800), len(texts))
    return [
        (doc_id, rng.choice([" ", "\n\t"]).join(words))
        for doc_id, words in zip(ids, texts)
    ] + EDGE_CASE_DOCUMENTS


def _brute_force_join(rows, settings):
    shingle_sets = []
    for words in (split_words(lower_ascii(text)) for _, text in rows):
        starts = range(max(len(words) - settings.shingle_words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + settings.shingle_words]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= settings.percent * (len(a) + len(b) - len(a & b))
    ]
    components = {
        row: component for component in connected_components(edges) for row in component
    }
    min_ids = [
        min({rows[j][0] for j in components.get(i, [i])} - {None}, default=None)
        for i in range(len(rows))
    ]
    return [
        (rows[i][0], len(shingle_sets[i]), min_ids[i], sum(i in edge for edge in edges))
        for i in range(len(rows))
    ]


@pytest.mark.parametrize(
    ("settings", "count_links"),
    [
        (JoinSettings(), True),
        (replace(SMALL_TILES, shingle_words=4, percent=85), True),
        (SMALL_TILES, False),
    ],
    ids=["whole hubs", "tiled hubs", "connections only"],
)
def test_components_and_edge_counts_match_brute_force(spark, settings, count_links):
    actual_df = similarity_classes(
        make_dataframe(spark, _make_corpus()), settings, count_links
    )
    expected = [
        row[: len(actual_df.columns)]
        for row in _brute_force_join(_make_corpus(), settings)
    ]
    assert sorted(to_sorted_tuples(actual_df), key=str) == sorted(expected, key=str)


def test_deduplication_keeps_one_row_per_component_and_all_columns(spark):
    words = random_words("kept", 200)
    rows = [
        (5, " ".join(words)),
        (3, " ".join(replace_words(words, 50))),
        (None, " ".join(words).upper()),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs_df = make_dataframe(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert [n for n, in to_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        None,
        -(2**63),
        3,
        *range(900, 908),
        907,
    ]
    assert_only_text_changed(docs_df, deduped_df)


def test_null_and_empty_texts_have_no_matches(spark):
    assert to_sorted_tuples(
        similarity_classes(make_dataframe(spark, [(1, None), (2, ""), (3, "")]))
    ) == [(n, 0, n, 0) for n in (1, 2, 3)]


def test_additional_prefix_orderings_prune_candidate_pairs():
    shingles_with_rare_overlap = np.concatenate(
        [[0, *range(100 * n + 1, 100 * n + 100)] for n in range(40)]
    )
    shingle_sets = shingles_with_rare_overlap, np.arange(41) * 100
    prefixes = [
        compute_prefixes(shingle_sets, np.full(40, 100), 80, order)[0].reshape(40, 21)
        for order in range(3)
    ]
    in_prefix = [(prefix == 0).any(axis=1) for prefix in prefixes]
    assert in_prefix[0].all()
    assert np.logical_and.reduce(in_prefix).sum() < 5
