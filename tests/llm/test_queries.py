"""Test the corpus queries and pipeline against reference SQL and on edge-case, empty and synthetic inputs."""

from __future__ import annotations

import re
import zlib
from html import unescape
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from studylake.llm import queries
from studylake.llm.__main__ import main
from studylake.llm.definitions import load_sql_definition
from tests.comparison import assert_same_table, prefetch_results, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    make_dataframe,
    random_words,
    text,
)

REFERENCE_BY_QUERY = {
    "url_verdicts": "site_rule_matches",
    "language_model_scores": "unigram_scores",
    "quality_verdicts": "text_measurements",
    "near_duplicate_classes": "similarity_classes",
    "repeated_span_removal": "words_outside_repeats",
}
QUERIES_WITHOUT_REFERENCE = [
    "benchmark_contamination",
    "page_main_texts",
    "toxicity_scores",
    "language_predictions",
    "packed_pieces",
]
QUERIES = {
    name: getattr(queries, name)
    for name in [*REFERENCE_BY_QUERY, *QUERIES_WITHOUT_REFERENCE]
} | {"pipeline": corpus_pipeline.run}


def _write_tables(spark, data_dir, documents=(), pages=(), benchmark=(), labels=()):
    docs_df = make_dataframe(
        spark,
        [(*row, ["en", None][n % 3 == 2]) for n, row in enumerate(documents)],
        "doc_id text lang",
    )
    tables = {
        "documents": docs_df.withColumn("n_chars", F.length("text").cast("bigint")),
        "pages": make_dataframe(spark, pages, "page_id url html"),
        "benchmark": make_dataframe(spark, benchmark, "item_id text"),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


def _prefetch_query_results(request, spark, data_dir):
    return prefetch_results(
        request, lambda name: (QUERIES[name](spark, str(data_dir)).toArrow(), data_dir)
    )


@pytest.fixture(scope="module")
def sample_results(request, spark, tables):
    yield from _prefetch_query_results(request, spark, tables / "sf0.01")


@pytest.fixture(scope="module")
def odd_results(request, spark, tmp_path_factory):
    pages = [
        (1, "HTTP://A.Example.NET/en/?q", "<p>a"),
        (1, "http://net/", None),
        (None, None, ""),
        (2, "net", "b"),
    ] * 2
    labels = [
        (904, 1),
        (904, 0),
        (906, 0),
        (906, 0),
        (900, 1),
        (901, None),
        (None, 1),
        (5, 1),
    ]
    benchmark = [(None, None), (1, text("same id", 20))] * 2
    data_dir = _write_tables(
        spark,
        tmp_path_factory.mktemp("odd"),
        EDGE_CASE_DOCUMENTS,
        pages,
        benchmark,
        labels,
    )
    yield from _prefetch_query_results(request, spark, data_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    yield from _prefetch_query_results(
        request, spark, _write_tables(spark, tmp_path_factory.mktemp("empty"))
    )


def _assert_matches_reference(name, result, data_dir):
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda value: zlib.crc32(value.encode()), ["VARCHAR"], "BIGINT"
        )
        for path in (
            Path(data_dir) / f"{name}.parquet" for name in ("documents", "pages")
        ):
            conn.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        expected = conn.sql(
            load_sql_definition(REFERENCE_BY_QUERY[name])
        ).to_arrow_table()
    assert_same_table(result.select(expected.column_names), expected)


def _read_rows_by_id(data_dir, table):
    return {
        next(iter(row.values())): row
        for row in pq.read_table(data_dir / f"{table}.parquet").to_pylist()
    }


@pytest.mark.parametrize("name", REFERENCE_BY_QUERY)
def test_sample_results_match_reference_sql(name, sample_results):
    _assert_matches_reference(name, *sample_results[name].result())


@pytest.mark.parametrize("name", ["benchmark_contamination"])
def test_contamination_results_equal_verbatim_benchmark_matches(name, sample_results):
    result, data_dir = sample_results[name].result()
    docs, items = (
        {n: row["text"].lower() for n, row in _read_rows_by_id(data_dir, t).items()}
        for t in ("documents", "benchmark")
    )
    expected = {
        (doc_id, item_id)
        for doc_id in docs
        for item_id in items
        if items[item_id] in docs[doc_id]
    }
    assert (
        expected
        and {(row["doc_id"], row["item_id"]) for row in result.to_pylist()} == expected
    )


@pytest.mark.parametrize("name", ["page_main_texts"])
def test_extracts_article_text_from_sample_pages(name, sample_results):
    result, data_dir = sample_results[name].result()
    pages = _read_rows_by_id(data_dir, "pages")
    assert result.num_rows == len(pages)
    for row in result.to_pylist():
        blocks = re.split(
            "<[^>]*>",
            re.search("(?s)<article>(.*)</article>", pages[row["page_id"]]["html"])[1],
        )
        assert row["text"].split("\n") == [
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        ]
        assert row["n_chars"] == len(row["text"])


@pytest.mark.parametrize(
    ("name", "table", "label", "prediction", "least"),
    [
        ("toxicity_scores", "labels", "toxic", "predicted", 0.92),
        ("language_predictions", "documents", "lang", "lang_pred", 0.99),
    ],
)
def test_held_out_accuracy(name, sample_results, table, label, prediction, least):
    result, data_dir = sample_results[name].result()
    ground_truth = _read_rows_by_id(data_dir, table)
    held_out = [
        row
        for row in result.to_pylist()
        if row["held_out"] and row["doc_id"] in ground_truth
    ]
    assert (
        np.mean(
            [row[prediction] == ground_truth[row["doc_id"]][label] for row in held_out]
        )
        >= least
    )


@pytest.mark.parametrize("name", ["packed_pieces"])
def test_checksums_match_token_ids(name, sample_results):
    result, data_dir = sample_results[name].result()
    docs = _read_rows_by_id(data_dir, "documents")
    tokenizer = Tokenizer.from_file(queries.pack_settings().tokenizer)
    encodings = tokenizer.encode_batch(
        [row["text"] for row in docs.values()], add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(docs, encodings)
    }
    assert sum(result["length"].to_pylist()) == sum(map(len, token_ids.values()))
    for row in result.to_pylist():
        assert row["ids_crc32"] == zlib.crc32(
            token_ids[row["doc_id"]][row["start"] :][: row["length"]]
        )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_edge_case_tables(name, odd_results):
    result, data_dir = odd_results[name].result()
    assert result.num_rows > 0
    if name in REFERENCE_BY_QUERY:
        _assert_matches_reference(name, result, data_dir)
    if name in ("toxicity_scores", "language_predictions"):
        assert [0 <= score <= 1 for score in result["score"].to_pylist()] == [
            True
        ] * len(EDGE_CASE_DOCUMENTS)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(name, empty_results):
    assert empty_results[name].result()[0].num_rows == 0


def test_cli_prints_help_and_writes_output(spark, tables, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "find-near-duplicates" in capsys.readouterr().out
    main(
        [
            "check-quality",
            "--input",
            str(tables / "sf0.001"),
            "--output",
            f"{tmp_path}/ledger",
        ]
    )
    _assert_matches_reference(
        "quality_verdicts",
        spark.read.parquet(f"{tmp_path}/ledger").toArrow(),
        tables / "sf0.001",
    )


def test_document_containing_benchmark_excerpt_is_reported_and_dropped(spark, tmp_path):
    item = random_words("item", 59)
    documents = [
        (1, " ".join(random_words(1, 80) + item[7:52] + random_words(-1, 80))),
        (2, text("clean", 200)),
    ]
    data_dir = str(
        _write_tables(spark, tmp_path, documents, benchmark=[(5, " ".join(item))])
    )
    matches_df = queries.benchmark_contamination(spark, data_dir)
    assert to_sorted_tuples(matches_df, "doc_id", "item_id", "similarity") == [
        (1, 5, 0.5)
    ]
    assert to_sorted_tuples(
        corpus_pipeline.drop_benchmark_leaks(
            spark, make_dataframe(spark, documents), data_dir
        ),
        "doc_id",
    ) == [(2,)]


def test_each_pipeline_stage_removes_expected_content(spark, tmp_path):
    original = random_words("original", 200)
    passage = text("passage", 60)
    item = text("item", 20)
    documents = [
        (1, text("clean", 80)),
        (2, "### ".join(random_words("junk", 80))),
        (3, " ".join(original)),
        (4, " ".join(replace_words(original, 100))),
        (5, f"{text(5, 60)} {passage}"),
        (6, f"{passage} {text(6, 60)}"),
        (7, passage),
        (8, f"{text(8, 60)} {item} {text(-8, 60)}"),
    ]
    data_dir = str(_write_tables(spark, tmp_path, documents, benchmark=[(1, item)]))
    input_df = docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage.append([doc_id for doc_id, in to_sorted_tuples(docs_df, "doc_id")])
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
    assert ids_by_stage == [
        [1, 3, 4, 5, 6, 7, 8],
        [1, 3, 5, 6, 7, 8],
        [1, 3, 5, 6, 8],
        [1, 3, 5, 6],
        [1, 3, 5, 6],
    ]
    expected_docs = [documents[0], documents[2], (5, text(5, 60)), (6, text(6, 60))]
    actual = to_sorted_tuples(
        spark.read.parquet(f"{data_dir}/decontamination"), "doc_id", "text", "n_chars"
    )
    assert actual == [(*row, len(row[1])) for row in expected_docs]
