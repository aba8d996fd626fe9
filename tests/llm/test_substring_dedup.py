"""Test substring deduplication by graph compaction against brute-force window counts."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from studylake.llm import substring_dedup
from studylake.llm.substring_dedup import remove_repeated_spans
from tests.comparison import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_only_text_changed,
    replace_words,
    make_dataframe,
    random_words,
    text,
    split_words,
)

PASSAGE_SCHEMA = "passage bigint, copies bigint, text binary"


def _make_corpus(window):
    rng = Random(window)
    shared_words = random_words("shared", 150)
    excerpts = [
        shared_words[rng.randrange(60) : 150 - rng.randrange(60)] for _ in range(30)
    ]
    texts = [
        random_words(n, n % 7) + excerpt + random_words(-n, n % 5)
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        replace_words(random_words("family", 300), *rng.sample(range(300), 5), mark=n)
        for n in range(4)
    ]
    for size in (window - 1, window):
        texts += [
            random_words((size, n, "a"), 9)
            + random_words((size, "same"), size)
            + random_words((size, n, "b"), 9)
            for n in (1, 2)
        ]
    texts += [
        random_words("own", window) + ["between"] + random_words("own", window),
        ["la"] * (window + 1),
        ["lo"] * window,
    ]
    texts += [
        ["tick", "tock", "tack"] * 40,
        random_words("halves", 2 * window)[:window],
        random_words("halves", 2 * window)[window:],
    ]
    texts += [
        random_words("halves", 2 * window)[1:-1],
        *(rng.choices("ab", [9, 1], k=120) for _ in range(20)),
    ]
    return [
        (n, rng.choice([" ", " \n"]).join(words)) for n, words in enumerate(texts)
    ] + EDGE_CASE_DOCUMENTS


@pytest.mark.parametrize("window", [1, 6, 35])
def test_removes_exactly_the_words_in_repeated_windows(spark, window):
    def get_ngrams(words):
        return list(zip(*(words[shift:] for shift in range(window))))

    counts = Counter(
        ngram
        for _, content in _make_corpus(window)
        for ngram in get_ngrams(split_words(content))
    )
    docs = make_dataframe(
        spark, [(*row, row[1]) for row in _make_corpus(window)], "doc_id text original"
    )
    rows = remove_repeated_spans(docs, window).collect()
    assert Counter((row.doc_id, row.original) for row in rows) == Counter(
        _make_corpus(window)
    )
    for row in rows:
        words = split_words(row.original)
        removed = {
            pos + n
            for pos, ngram in enumerate(get_ngrams(words))
            if counts[ngram] > 1
            for n in range(window)
        }
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            removed
        )
        assert removed or row.text == row.original


def test_preserves_remaining_whitespace_and_other_columns(spark):
    passage = text(1, 35)
    docs = make_dataframe(
        spark,
        [
            (1, f"Title\n\nfirst  line\n{passage}\nlast\tline"),
            (2, f"{passage} é"),
            (3, " as is "),
        ],
    )
    deduplicated = remove_repeated_spans(docs, report=False)
    assert to_sorted_tuples(deduplicated, "doc_id", "text") == [
        (1, "Title\n\nfirst  line\nlast\tline"),
        (2, "é"),
        (3, " as is "),
    ]
    assert_only_text_changed(docs, deduplicated)


def test_paths_end_only_where_the_graph_branches(spark):
    words = random_words("path", 1000)
    texts = [words, ["x", *words, "y"], words[400:600]]
    passages = spark.createDataFrame(
        [(n, 1, " ".join(tokens).encode()) for n, tokens in enumerate(texts)],
        PASSAGE_SCHEMA,
    )
    edges = substring_dedup.find_repeated_edges(
        substring_dedup.build_edge_occurrences(passages, 10)
    )
    assert to_sorted_tuples(substring_dedup.compact_paths(edges), "n_edges") == [
        (191,),
        (400,),
        (400,),
    ]


def test_verify_spans_rejects_hash_collisions(spark):
    passages = spark.createDataFrame(
        [(1, 1, b"a b c d"), (2, 1, b"a  b x y"), (3, 2, b"p q r s")], PASSAGE_SCHEMA
    )
    spans_expr = (
        "transform(array(0, 2), start -> struct(start, start + 2 AS end)) AS spans"
    )
    verified = substring_dedup.verify_spans(
        passages.selectExpr("passage", spans_expr), passages
    )
    assert to_sorted_tuples(verified, "passage", "spans.start") == [
        (1, [0]),
        (2, [0]),
        (3, [0, 2]),
    ]
