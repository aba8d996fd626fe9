"""Score documents with a word n-gram model trained on a corpus.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended to each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.llm.arrays import downcast_unsigned, run_offsets, argsort_hashes, totals
from studylake.llm.kneser_ney import START_SYMBOL, KneserNey, partition_counts, ngrams
from studylake.llm.mapped import ArrayFiles, HashTable, TableFile
from studylake.llm.shards import BLOCKS_SCHEMA, PARTITION_CHUNK_BYTES, Records, Shards
from studylake.llm.tasks import (
    kernel_column,
    map_chunks,
    count_text_bytes,
    text_column,
    with_struct_fields,
    working_tables,
)
from studylake.llm.text import Words

UNIGRAM_PSEUDOCOUNT = 0.1
_END_HASH = 0


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts, lower_ascii=True)
    return np.insert(
        words.hashes, words.offsets[1:], _END_HASH
    ), words.offsets + np.arange(len(words.offsets))


def _partition_tokens(shards: Shards, rows: pa.RecordBatch) -> dict[str, Any]:
    tokens = np.sort(_tokenize(rows["text"])[0])
    runs = run_offsets(tokens)
    return shards.deal(shards.of(tokens[runs[:-1]]), [tokens[runs[:-1]], np.diff(runs)])


def _store_vocabulary(
    shards: Shards, file: TableFile, shard: int, records: Records
) -> Iterator[dict[str, Any]]:
    """Store each token's count and id. Frequent tokens get small ids, which keeps n-grams compact."""
    sort_indices = argsort_hashes(records[0].astype(np.uint64))
    tokens = records[0][sort_indices].astype(np.uint64)
    runs = run_offsets(tokens)
    counts = totals(records[1][sort_indices], runs)
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    token_ids = START_SYMBOL + 1 + shard + ranks * len(shards)
    file.add(
        tokens[runs[:-1]], [downcast_unsigned(counts), downcast_unsigned(token_ids)]
    )
    yield {"tokens": [counts.sum()], "types": [len(counts)]}


def _partition_ngrams(
    vocabulary: HashTable, order: int, rows: pa.RecordBatch
) -> dict[str, Any]:
    tokens, offsets = _tokenize(rows["text"])
    entries, inverse = vocabulary.lookup(tokens)
    ngram_columns = ngrams(downcast_unsigned(entries[:, 1])[inverse], offsets, order)
    return partition_counts(
        vocabulary.shards,
        [np.zeros(len(tokens), np.uint8), *ngram_columns],
        [np.ones(len(tokens), np.uint8)],
    )


@dataclass(frozen=True)
class WordModel:
    """An unpruned Kneser-Ney word model. Its tables are stored in the shared folder until the application ends."""

    vocabulary: HashTable
    ngrams: KneserNey
    train_tokens: int
    train_types: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 3) -> WordModel:
        """Train on the ``text`` column without deduplication. A null or empty text contributes only its end token."""
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = docs.sparkSession
        texts = docs.select(text_column())
        shards = Shards.for_text(spark, count_text_bytes(texts))
        # Sort deterministically so that a retried task produces the same chunks.
        texts = texts.sortWithinPartitions(F.xxhash64("text"))
        vocabulary = HashTable(ArrayFiles.create(spark), shards, width=2, key_bits=64)
        token_blocks = map_chunks(
            texts,
            partial(_partition_tokens, shards),
            BLOCKS_SCHEMA,
            chunk_bytes=PARTITION_CHUNK_BYTES,
        )
        with working_tables() as store:
            vocabulary_df = store(
                vocabulary.fill(
                    token_blocks,
                    partial(_store_vocabulary, shards),
                    "tokens bigint, types bigint",
                )
            )
            train_tokens, train_types = vocabulary_df.agg(
                F.sum("tokens"), F.sum("types")
            ).first()
            vocabulary = vocabulary.finished(vocabulary_df)
        ngram_blocks = map_chunks(
            texts,
            partial(_partition_ngrams, vocabulary, order),
            BLOCKS_SCHEMA,
            chunk_bytes=PARTITION_CHUNK_BYTES,
        )
        return cls(
            vocabulary,
            KneserNey.estimate(ngram_blocks, shards, order),
            train_tokens or 0,
            train_types or 0,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's full ``text``, without a shuffle. Adds or replaces these columns:

        - ``n_tokens`` and ``n_known``, the total and in-vocabulary token counts
        - ``log10_probability`` and ``perplexity`` under the model
        - ``unigram_log10_probability``, a unigram baseline with add-0.1 smoothing

        Null and empty texts are scored on the end token alone. With no training data, every probability is 1.
        """
        schema = (
            "n_tokens bigint, n_known bigint, log10_probability double, perplexity double, "
            "unigram_log10_probability double"
        )
        return with_struct_fields(
            docs,
            kernel_column(docs.sparkSession, self._score, schema, text=text_column()),
        )

    def _score(self, rows: pa.RecordBatch) -> dict[str, Any]:
        tokens, offsets = _tokenize(rows["text"])
        entries, inverse = self.vocabulary.lookup(tokens)
        counts, token_ids = entries.T
        ngram_columns = ngrams(
            downcast_unsigned(token_ids)[inverse], offsets, self.ngrams.order
        )
        log10_probs = totals(
            np.log10(self.ngrams.probabilities(ngram_columns)), offsets
        )
        unigram_probs = (counts + UNIGRAM_PSEUDOCOUNT) / (
            self.train_tokens + UNIGRAM_PSEUDOCOUNT * (self.train_types + 1)
        )
        return {
            "n_tokens": np.diff(offsets),
            "n_known": totals((counts > 0)[inverse], offsets),
            "log10_probability": log10_probs,
            "perplexity": 10 ** (-log10_probs / np.diff(offsets)),
            "unigram_log10_probability": totals(
                np.log10(unigram_probs)[inverse], offsets
            ),
        }
