"""Test benchmark decontamination against a brute-force comparison of every window with every item."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from studylake.llm.decontamination import WITH_EXCERPTS, BenchmarkIndex, MatchSettings
from studylake.llm.text import Words
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_only_text_changed,
    replace_words,
    make_dataframe,
    random_words,
    text,
)

COMMON_PREFIX = "which of the following is true".split()
BENCHMARK_ITEMS = [
    COMMON_PREFIX * (n % 2) + random_words(f"item {n}", 10 + 3 * n) for n in range(10)
] + [["ha", "ho"] * 6]


def _shingles(words):
    normalized = Words.normalized(pa.array([" ".join(words)]))
    return normalized.phrase_hashes(normalized.windows(2)[0], 2).tolist()


def _best_similarities(documents, settings):
    items = [_shingles(item) for item in BENCHMARK_ITEMS]
    doc_freq = Counter(shingle for item in items for shingle in set(item))

    def weight_shingles(shingles):
        weights = {
            s: 1 + sum(doc_freq[s] * 4**power < len(items) + 64 for power in (1, 2, 3))
            for s in shingles
        }
        return Counter(
            {
                shingle: count * weights[shingle]
                for shingle, count in Counter(shingles).items()
            }
        )

    def compute_simhash(bag):
        return [
            2 * sum(weight for s, weight in bag.items() if s >> bit & 1) > bag.total()
            for bit in range(64)
        ]

    best_by_pair = {}
    for doc_id, shingles in enumerate(map(_shingles, documents)):
        for item_id, item in enumerate(items):
            item_bag = weight_shingles(item)
            for start in range(max(1, len(shingles) - len(item) + 1)):
                window_bag = weight_shingles(shingles[start : start + len(item)])
                overlap = (window_bag & item_bag).total()
                union = (window_bag | item_bag).total()
                if 100 * overlap >= settings.percent * union:
                    if (
                        sum(
                            a != b
                            for a, b in zip(
                                compute_simhash(window_bag), compute_simhash(item_bag)
                            )
                        )
                        <= settings.radius
                    ):
                        best_by_pair[doc_id, item_id] = max(
                            best_by_pair.get((doc_id, item_id), 0), overlap / union
                        )
    return best_by_pair


@pytest.mark.parametrize(
    "settings",
    [MatchSettings(), MatchSettings(percent=50, radius=9, blocks=4, part_bytes=3000)],
)
def test_finds_all_windows_meeting_hamming_and_jaccard_thresholds(spark, settings):
    rng, documents = Random(3), []
    for n in range(66):
        item = BENCHMARK_ITEMS[n % len(BENCHMARK_ITEMS)]
        leak = replace_words(
            item, *rng.sample(range(len(item)), n // len(BENCHMARK_ITEMS))
        )
        documents.append(
            random_words(n, rng.randrange(15))
            + leak
            + random_words(-n, rng.randrange(15))
        )
    documents += [
        BENCHMARK_ITEMS[8][:-2],
        BENCHMARK_ITEMS[8][:20],
        BENCHMARK_ITEMS[8][20:],
        COMMON_PREFIX * 5,
    ]
    index = BenchmarkIndex.build(
        make_dataframe(
            spark, list(enumerate(map(" ".join, BENCHMARK_ITEMS))), "item_id text"
        ),
        settings,
    )
    actual = {}
    for row in index.mark(
        make_dataframe(spark, list(enumerate(map(" ".join, documents))))
    ).collect():
        for match in sorted(row.matches, key=lambda match: match.similarity):
            actual[row.doc_id, match.item_id] = match.similarity
    assert actual == _best_similarities(documents, settings)
    assert (
        all(actual[n, n] == 1 for n in range(len(BENCHMARK_ITEMS)))
        and 2 * len(BENCHMARK_ITEMS) < len(actual) < 66
    )


def test_recall_is_high_near_similarity_threshold(spark):
    def compute_max_similarity(words, item):
        item_bag = Counter(pairwise(item))
        doc_bigrams = list(pairwise(words))
        windows = (
            Counter(doc_bigrams[start : start + len(item) - 1])
            for start in range(len(words) - len(item) + 1)
        )
        return max(
            (window & item_bag).total() / (window | item_bag).total()
            for window in windows
        )

    rng = Random(8)
    # The items share no bigrams, so all bigrams have the same weight.
    items = [random_words(f"item {n}", rng.randrange(20, 70)) for n in range(600)]
    leaks = [
        replace_words(
            item, *rng.sample(range(len(item)), rng.randrange(len(item) // 9 + 1))
        )
        for item in items
    ]
    documents = [
        random_words(n, 5) + leak + random_words(-n, 5) for n, leak in enumerate(leaks)
    ]
    similarities = list(map(compute_max_similarity, documents, items))
    index = BenchmarkIndex.build(
        make_dataframe(spark, list(enumerate(map(" ".join, items))), "item_id text")
    )
    marked_df = index.mark(
        make_dataframe(spark, list(enumerate(map(" ".join, documents))))
    )
    actual = {
        doc_id
        for doc_id, in to_sorted_tuples(marked_df.filter("contaminated"), "doc_id")
    }
    expected, borderline = (
        {n for n, value in enumerate(similarities) if 0.7 <= value < upper_bound}
        for upper_bound in (2, 0.75)
    )
    assert actual <= expected and len(actual) >= 0.98 * len(expected)
    assert len(borderline) > 50 and len(actual & borderline) >= 0.9 * len(borderline)


def test_detects_half_item_excerpts_at_any_offset_but_not_quarters(spark):
    rng, documents = Random(5), []
    items = [random_words(f"item {n}", rng.randrange(16, 70)) for n in range(300)]
    for eighths in (2, 4, 6, 8):
        for n, item in enumerate(items):
            length = -(-len(item) * eighths // 8)
            start = rng.randint(0, len(item) - length)
            documents.append(
                (
                    1000 * eighths + n,
                    " ".join(
                        random_words(n, 80)
                        + item[start:][:length]
                        + random_words(-n, 80)
                    ),
                )
            )
    index = BenchmarkIndex.build(
        make_dataframe(spark, list(enumerate(map(" ".join, items))), "item_id text"),
        WITH_EXCERPTS,
    )
    rows = index.mark(make_dataframe(spark, documents)).filter("contaminated").collect()
    hit_counts = Counter(row.doc_id // 1000 for row in rows)
    assert (
        hit_counts[2] == 0
        and hit_counts[4] >= 0.98 * len(items)
        and hit_counts[6] == hit_counts[8] == len(items)
    )
    assert all(
        match.item_id == row.doc_id % 1000 for row in rows for match in row.matches
    )
    assert all(
        [match.similarity for match in row.matches] == [1]
        for row in rows
        if row.doc_id >= 8000
    )


def test_locates_matches_ignoring_case_and_punctuation_and_keeps_edge_case_rows(spark):
    item = " ".join(BENCHMARK_ITEMS[2])
    reformatted = " ,\n".join(BENCHMARK_ITEMS[2]).upper()
    items = [
        (7, item),
        (7, item),
        (None, text("unnamed", 12)),
        (8, None),
        (9, ""),
        (10, "one"),
    ]
    index = BenchmarkIndex.build(make_dataframe(spark, items, "item_id text"))
    contaminated_docs = [
        (1, f"é𝒳 “{reformatted}” and again {item}."),
        (2, f"{text('long', 200_000)} {text('unnamed', 12)}"),
    ]
    docs_df = make_dataframe(spark, contaminated_docs + EDGE_CASE_DOCUMENTS)
    rows = index.mark(docs_df).filter("contaminated").orderBy("doc_id").collect()
    assert [
        [(match.item_id, row.text[match.start : match.end]) for match in row.matches]
        for row in rows
    ] == [
        [(7, reformatted), (7, item)],
        [(None, text("unnamed", 12))],
    ]
    clean_df = index.drop_contaminated(docs_df)
    assert to_sorted_tuples(clean_df, "doc_id", "text") == to_sorted_tuples(
        make_dataframe(spark, EDGE_CASE_DOCUMENTS), "doc_id", "text"
    )
    assert_only_text_changed(docs_df, clean_df)


def test_empty_benchmark_matches_nothing(spark):
    index = BenchmarkIndex.build(make_dataframe(spark, [], "item_id text"))
    assert (
        to_sorted_tuples(
            index.mark(make_dataframe(spark, [(1, "a b c"), (2, None)])),
            "contaminated",
            "matches",
        )
        == [(False, [])] * 2
    )
