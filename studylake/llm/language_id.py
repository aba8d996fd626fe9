"""Identify a text's language with one interpolated Kneser-Ney character model per language.

Each word is modelled as its lowercase letters plus an end-of-word marker; digits and punctuation are only delimiters.
The language with the lowest cross-entropy per character is predicted. A holdout set calibrates the confidence, and the
threshold above a language's mean cross-entropy at which a text is rejected as out of distribution.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.llm.arrays import (
    distinct,
    splitmix64,
    lengths_to_offsets,
    ranges,
    to_lists,
    totals,
)
from studylake.llm.examples import sample_per_label
from studylake.llm.kneser_ney import KneserNey, partition_counts, ngrams
from studylake.llm.shards import BLOCKS_SCHEMA, Shards
from studylake.llm.tasks import (
    kernel_column,
    map_chunks,
    text_column,
    with_struct_fields,
    working_tables,
)
from studylake.llm.text import Words, folding

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_WORD_END = ord(" ")
# All models back off to the same alphabet size, so that a language with a small alphabet has no advantage.
_ALPHABET = 1 << 16
_HOLDOUT_MODULUS = 10
_SEGMENT_WORD_COUNTS = 2 ** np.arange(9)
_MIN_SEGMENTS = 50
_TEMPERATURES = np.geomspace(1, 64, 25)


def _tokenize(texts: pa.Array) -> Words:
    return Words.normalized(texts, "LM")


def _extract_char_ngrams(
    words: Words, word_indices: np.ndarray, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the character n-grams of the selected words, with per-word offsets."""
    lengths = words.ends[word_indices] - words.starts[word_indices] + 1
    symbols = words.data.take(ranges(words.starts[word_indices], lengths), mode="clip")
    offsets = lengths_to_offsets(lengths)
    symbols[offsets[1:] - 1] = _WORD_END
    return ngrams(symbols, offsets, order), offsets


def _partition_ngrams(
    shards: Shards, order: int, rows: pa.RecordBatch
) -> dict[str, Any]:
    words = _tokenize(rows["text"])
    model_ids = np.repeat(rows["model"].to_numpy().astype(np.uint16), words.counts)
    word_indices, codes = distinct(words.hashes ^ splitmix64(model_ids))
    ngram_columns, offsets = _extract_char_ngrams(words, word_indices, order)
    lengths = np.diff(offsets)
    return partition_counts(
        shards,
        [np.repeat(model_ids[word_indices], lengths), *ngram_columns],
        [np.repeat(np.bincount(codes), lengths)],
    )


def _posteriors(bits: np.ndarray, temperature: float) -> np.ndarray:
    likelihoods = np.exp2((bits.min(axis=1, keepdims=True) - bits) / temperature)
    return likelihoods / likelihoods.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Calibration:
    """Parameters fitted on the holdout set. ``usual`` is each language's mean cross-entropy on its own texts.

    For a text of n characters, the variance is ``variance[0] + variance[1] / n``. Texts with a z-score above ``limit``
    are rejected. ``temperature`` softens the posterior, since characters aren't independent.
    """

    usual: tuple[float, ...]
    variance: tuple[float, float] = (1.0, 0.0)
    limit: float = np.inf
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        labels: np.ndarray,
        lengths: np.ndarray,
        bits: np.ndarray,
        false_rejection_rate: float,
    ) -> Calibration:
        n_languages = bits.shape[1]
        is_correct = bits.argmin(axis=1) == labels
        if is_correct.sum() < _MIN_SEGMENTS:
            return cls((np.inf,) * n_languages)
        label_probs = (
            _posteriors(bits, temperature)[np.arange(len(labels)), labels]
            for temperature in _TEMPERATURES
        )
        temperature = _TEMPERATURES[
            np.argmax([np.log(np.maximum(probs, 1e-3)).sum() for probs in label_probs])
        ]

        # Drop misclassified segments: most are foreign-language quotations and would inflate the rejection threshold.
        labels, lengths, bits = (
            labels[is_correct],
            lengths[is_correct],
            bits[is_correct].min(axis=1),
        )
        char_counts = np.bincount(labels, lengths, n_languages)
        mean_cross_entropy = np.bincount(labels, bits, n_languages) / np.maximum(
            char_counts, 1
        )
        # Languages without holdout data default to the highest observed mean cross-entropy.
        mean_cross_entropy[char_counts == 0] = mean_cross_entropy.max()
        residuals = bits / lengths - mean_cross_entropy[labels]
        # Scaling squared residuals by length makes them linear in length and keeps short segments from dominating.
        coefficients = np.linalg.lstsq(
            np.column_stack([lengths, np.ones(len(lengths))]),
            residuals**2 * lengths,
            rcond=None,
        )[0]
        fitted = cls(
            tuple(mean_cross_entropy),
            tuple(np.maximum(coefficients, 1e-3)),
            temperature=temperature,
        )
        return replace(
            fitted,
            limit=np.quantile(
                fitted.deviation(labels, lengths, bits), 1 - false_rejection_rate
            ),
        )

    def deviation(
        self, languages: np.ndarray, lengths: np.ndarray, bits: np.ndarray
    ) -> np.ndarray:
        stddev = np.sqrt(self.variance[0] + self.variance[1] / lengths)
        return (bits / lengths - np.take(self.usual, languages)) / stddev


@dataclass(frozen=True)
class LanguageModels:
    """Character models for ``languages``. Their tables are stored in the shared folder until the application ends."""

    languages: tuple[str, ...]
    characters: KneserNey
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        bytes_per_language: int = 16 << 20,
        max_calibration_segments: int = 50_000,
        false_rejection_rate: float = 0.005,
    ) -> LanguageModels:
        """Train on about ``bytes_per_language`` per language, sampled from rows with non-null ``text`` and ``lang``.

        Rows are deduplicated. A tenth of the sample is held out and split into segments of 1 to 256 words. Up to
        ``max_calibration_segments`` of them calibrate the threshold so that it rejects ``false_rejection_rate`` of the
        correctly classified segments. With too few segments, outlier rejection is disabled.
        """
        spark = docs.sparkSession
        labelled_df = docs.select(text_column(), text_column("lang")).dropna()
        with working_tables() as store:
            sample_df = store(sample_per_label(labelled_df, "lang", bytes_per_language))
            sizes = dict(
                sample_df.groupBy("lang")
                .agg(F.sum(F.octet_length("text")))
                .take(MAX_LANGUAGES + 1)
            )
            if len(sizes) > MAX_LANGUAGES:
                raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
            languages = tuple(sorted(sizes)) or (UNDETERMINED,)
            shards = Shards.for_text(spark, sum(sizes.values()))
            sample_df = sample_df.withColumn(
                "model", F.array_position(F.lit(list(languages)), F.col("lang")) - 1
            )
            is_holdout = ~F.col("is_first") & (
                F.pmod(F.hash("text"), F.lit(_HOLDOUT_MODULUS)) == 0
            )

            ngram_blocks = map_chunks(
                sample_df.filter(~is_holdout),
                partial(_partition_ngrams, shards, order),
                BLOCKS_SCHEMA,
            )
            models = cls(
                languages,
                KneserNey.estimate(ngram_blocks, shards, order, len(languages)),
                Calibration(()),
            )
            segments = map_chunks(
                sample_df.filter(is_holdout),
                models._measure_pieces,
                "piece array<double>",
            )
            segments = segments.orderBy(F.xxhash64("piece")).take(
                max_calibration_segments
            )
        segment_stats = np.array([row.piece for row in segments]).reshape(
            -1, 2 + len(languages)
        )
        labels = segment_stats[:, 0].astype(np.int64)
        lengths = segment_stats[:, 1]
        bits = segment_stats[:, 2:]
        return replace(
            models,
            calibration=Calibration.fit(labels, lengths, bits, false_rejection_rate),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each row's full ``text``, without a shuffle. Adds or replaces these columns:

        - ``best_language`` (ties broken alphabetically), its ``cross_entropy`` in bits, and its ``confidence``
        - ``rejected``: whether the confidence is below 0.5 or the text is an outlier for that language
        - ``language``: the best language, or ``und`` if it was rejected

        A text that is null or has no letters is rejected with best language ``und``, confidence 0 and a null
        cross-entropy. The same applies to every text if the training set was empty.
        """
        schema = "best_language string, cross_entropy double, confidence double, rejected boolean, language string"
        return with_struct_fields(
            docs,
            kernel_column(
                docs.sparkSession, self._identify, schema, text=text_column()
            ),
        )

    def _code_lengths(
        self, words: Words, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the character count and per-language negative log-likelihood, in bits, of each range of words."""
        word_indices, word_codes = distinct(words.hashes)
        ngram_columns, ngram_offsets = _extract_char_ngrams(
            words, word_indices, self.characters.order
        )
        ngram_indices, ngram_codes = distinct(
            reduce(lambda acc, symbol: splitmix64(acc) + symbol, ngram_columns)
        )
        ngram_columns, bits = [column[ngram_indices] for column in ngram_columns], []
        for model in range(len(self.languages)):
            ngram_bits = -np.log2(
                self.characters.probabilities(ngram_columns, model, _ALPHABET)
            )
            bits.append(
                totals(
                    totals(ngram_bits[ngram_codes], ngram_offsets)[word_codes], offsets
                )
            )
        return totals(words.ends - words.starts + 1, offsets), np.column_stack(bits)

    def _measure_pieces(self, rows: pa.RecordBatch) -> dict[str, Any]:
        words = _tokenize(rows["text"])
        cycle_positions = (
            ranges(np.zeros_like(words.counts), words.counts)
            % _SEGMENT_WORD_COUNTS.sum()
        )
        starts = np.flatnonzero(
            np.isin(cycle_positions, lengths_to_offsets(_SEGMENT_WORD_COUNTS))
        )
        labels = np.repeat(rows["model"].to_numpy(), words.counts)[starts]
        segment_stats = np.column_stack(
            [
                labels,
                *self._code_lengths(words, np.append(starts, len(cycle_positions))),
            ]
        )
        return {
            "piece": to_lists(
                segment_stats.ravel(),
                np.arange(len(segment_stats) + 1) * segment_stats.shape[1],
            )
        }

    def _identify(self, rows: pa.RecordBatch) -> dict[str, Any]:
        words = _tokenize(rows["text"])
        lengths, bits = self._code_lengths(words, words.offsets)
        lengths = np.maximum(lengths, 1)
        best_indices = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        best_languages = np.array(self.languages, object)[best_indices]
        has_letter = totals((folding("L") > 0)[words.data], words.bounds) > 0
        is_undetermined = ~has_letter | (self.languages == (UNDETERMINED,))
        confidence = np.where(
            is_undetermined,
            0,
            _posteriors(bits, self.calibration.temperature).max(axis=1),
        )
        is_rejected = (confidence < 0.5) | (
            self.calibration.deviation(best_indices, lengths, min_bits)
            > self.calibration.limit
        )
        return {
            "best_language": np.where(is_undetermined, UNDETERMINED, best_languages),
            "cross_entropy": pa.array(min_bits / lengths, mask=is_undetermined),
            "confidence": confidence,
            "rejected": is_rejected,
            "language": np.where(is_rejected, UNDETERMINED, best_languages),
        }
