"""Preprocess raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.llm.decontamination import WITH_EXCERPTS, BenchmarkIndex
from studylake.llm.jaccard_join import JoinSettings, drop_near_duplicates
from studylake.llm.packing import pack_pieces
from studylake.llm.quality import STANDARD, filter_by_policy
from studylake.llm.queries import pack_settings
from studylake.llm.substring_dedup import remove_repeated_spans
from studylake.llm.tasks import stored, working_tables
from studylake.session import build_session


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the standard quality policy. Null, empty and very short texts are dropped."""
    return filter_by_policy(docs, STANDARD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Clusters are linked by 80% Jaccard similarity of five-word shingles. Identical rows collapse to one.
    """
    return drop_near_duplicates(docs, JoinSettings(shingle_words=5, percent=80))


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans of 35 or more words, drop documents with no text, and recompute ``n_chars``."""
    deduped_df = remove_repeated_spans(docs, report=False).filter("text <> ''")
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a ``benchmark`` item. Null and empty texts are kept."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return BenchmarkIndex.build(benchmark, WITH_EXCERPTS).drop_contaminated(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and sequence position of each document chunk. A null text yields only the EOS token."""
    return pack_pieces(docs, pack_settings())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_spans),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *filter_stages, (_, final_stage) = STAGES
    with working_tables() as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="folder with the tables documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.input).write.parquet(args.output)
