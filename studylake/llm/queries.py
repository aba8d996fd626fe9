"""Corpus query entry points: each takes a session and an input folder, and applies one operator to a full table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.llm import quality
from studylake.llm.decontamination import WITH_EXCERPTS, BenchmarkIndex
from studylake.llm.jaccard_join import JoinSettings, similarity_classes
from studylake.llm.language_id import LanguageModels
from studylake.llm.packing import PackSettings, pack_pieces
from studylake.llm.perplexity import WordModel
from studylake.llm.site_style import extract_main_text
from studylake.llm.substring_dedup import remove_repeated_spans
from studylake.llm.toxicity import ToxicityModel
from studylake.llm.url_filter import (
    classify_urls,
    compile_site_rules,
    build_blocked_host_rules,
)
from studylake.operators.joins import Lookup

SITES = """
    SELECT * FROM VALUES
        ('block', 'net', '/'),
        ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/') AS sites (action, host, path)
"""
TOXICITY_THRESHOLD = 0.3


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def _is_in_fold(num_folds: int, fold: int) -> Column:
    """Test fold membership using the CRC32 of ``doc_id`` cast to string. A null id is treated as an empty string."""
    return (
        F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % num_folds
        == fold
    )


def pack_settings() -> PackSettings:
    """Return settings for packing 4,096-token sequences with the word-level tokenizer in ``TOKENIZER_DIR``."""
    return PackSettings(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by the longest matching site ``rule``, falling back to a host ``pattern``."""
    rules = compile_site_rules(spark.sql(SITES), priority=1).unionByName(
        build_blocked_host_rules(spark)
    )
    return classify_urls(
        _table(spark, folder, "pages", "page_id", "url"), rules
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "if(priority = 1, rule, NULL) AS rule",
        "verdict",
        "if(priority = 1, NULL, rule) AS pattern",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a word trigram model and a unigram baseline.

    Both are trained on 90% of the documents.
    """
    docs = _table(spark, folder, "documents", "doc_id", "text").withColumn(
        "held_out", _is_in_fold(10, 0)
    )
    model = WordModel.fit(docs.filter("NOT held_out"))
    return model.score(docs).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "unigram_log10_probability AS base_score",
        "log10_probability AS score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find spans that match a benchmark item or half of one, with their similarity. Clean documents are omitted."""
    index = BenchmarkIndex.build(
        _table(spark, folder, "benchmark", "item_id", "text"), WITH_EXCERPTS
    )
    return index.mark(_table(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", F.inline("matches")
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    pages = _table(spark, folder, "pages", "page_id", "url", "html")
    return extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic passages, training on 75% of the labels."""
    docs = _table(spark, folder, "documents", "doc_id", "text").withColumn(
        "held_out", _is_in_fold(4, 2)
    )
    labels = (
        _table(spark, folder, "labels", "doc_id", "toxic")
        .filter(~_is_in_fold(4, 2))
        .distinct()
    )
    train_docs = docs.filter("NOT held_out")
    model = ToxicityModel.fit(
        Lookup.of(labels).join_to(train_docs, ["doc_id"], stored=train_docs)
    )
    prediction_sql = f"int(toxicity >= {TOXICITY_THRESHOLD}) AS predicted"
    return model.score(docs).selectExpr(
        "doc_id", "held_out", "toxicity AS score", prediction_sql, "toxic_passages"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a confidence score, training on two thirds of the documents."""
    docs = _table(spark, folder, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", _is_in_fold(3, 1)
    )
    predictions = LanguageModels.fit(docs.filter("NOT held_out")).identify(
        docs.drop("lang")
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "best_language AS lang_pred",
        "confidence AS score",
        "cross_entropy",
        "rejected",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    pieces = pack_pieces(
        _table(spark, folder, "documents", "doc_id", "text"), pack_settings()
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask, and results under the base and standard policies."""
    metrics_df = quality.apply_policy(
        quality.compute_quality_metrics(
            _table(spark, folder, "documents", "doc_id", "text")
        )
    )
    base_failed = (~quality.BASE.keeps(F.col("failures"))).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return metrics_df.select(
        "doc_id", *metric_cols, base_failed, "kept", "failures", "policy"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph.

    An edge requires at least 85% Jaccard similarity of four-word shingles.
    """
    docs = _table(spark, folder, "documents", "doc_id", "text")
    return similarity_classes(docs, JoinSettings(shingle_words=4, percent=85))


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word repeats and return each document's word counts, removed spans and hash of the remaining words."""
    deduplicated_docs = remove_repeated_spans(
        _table(spark, folder, "documents", "doc_id", "text"), window=35
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated_docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "removed_spans",
    )
