"""Detect toxic passages and estimate the probability that a text is toxic, using document-level labels.

1. Score each word by its log-odds of appearing in a toxic text. Counts are smoothed with a mixture of two Dirichlet
   priors, one for neutral words and one for toxicity markers, so a positive score requires substantial evidence. Words
   that are too rare can be scored by their stem. All other words get a small negative score.
2. Find all maximal-scoring segments of a text in a linear scan (Ruzzo and Tompa, 1999).
3. In a clean text of n words, the top segment score follows an extreme value distribution (Karlin and Altschul, 1990):
   about ``rate * n * exp(-decay * s)`` segments reach score s. This gives each segment a p-value adjusted for text
   length. The log p-values are summed into the text's evidence, which a logistic curve calibrates to a probability.

The distribution and the calibration curve are fitted on leave-one-out scores of the training texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import lgamma
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.llm.arrays import (
    find,
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    argsort_hashes,
    to_lists,
    to_structs,
    totals,
)
from studylake.llm.examples import sample_per_label
from studylake.llm.tasks import (
    kernel_column,
    map_chunks,
    text_column,
    with_struct_fields,
    working_tables,
)
from studylake.llm.text import Words, span_hashes

_STEM_LENGTH = 5
# (toxic, clean) pseudo-counts for markers, and the total for neutral words, which is split by the corpus class ratio.
_MARKER_PRIOR = (2.0, 0.5)
_NEUTRAL_PRIOR_SIZE = 30.0
_MIN_PENALTY = 0.01
_NUM_MINHASHES = 8
_MIN_FIRST_SEEN_HASHES = 5


class Segment(NamedTuple):
    """A span from word ``first`` to word ``last`` over which the cumulative score rises from ``low`` to ``high``."""

    first: int
    last: int
    low: float
    high: float


def maximal_segments(
    hits: Iterable[tuple[int, float]], penalty: float
) -> list[Segment]:
    """Find all maximal-scoring segments of a text in linear time.

    ``hits`` contains (word index, positive score) pairs. All other words score ``-penalty``.
    """
    segments: list[Segment] = []
    # For each segment, the index of the nearest preceding segment with a lower starting score.
    prev_lower_idx: list[int] = []
    high, prev_word_idx = 0.0, -1
    for word_idx, score in hits:
        first = word_idx
        low = high - penalty * (word_idx - prev_word_idx - 1)
        high, prev_word_idx = low + score, word_idx
        while True:
            idx = len(segments) - 1
            while idx >= 0 and segments[idx].low >= low:
                idx = prev_lower_idx[idx]
            if idx < 0 or segments[idx].high >= high:
                break
            first = segments[idx].first
            low = segments[idx].low
            del segments[idx:], prev_lower_idx[idx:]
        segments.append(Segment(first, word_idx, low, high))
        prev_lower_idx.append(idx)
    return segments


def _hash_tokens(words: Words) -> np.ndarray:
    """Return a two-row array of word hashes and stem hashes."""
    stems = span_hashes(
        words.data, words.starts, np.minimum(words.ends, words.starts + _STEM_LENGTH)
    )
    return np.stack([words.hashes, stems])


def _log_evidence(
    toxic: np.ndarray, clean: np.ndarray, prior: tuple[float, float]
) -> np.ndarray:
    """Return the log marginal likelihood of each word's labels under a Dirichlet prior."""
    log_beta = np.vectorize(lambda a, b: lgamma(a) + lgamma(b) - lgamma(a + b), [float])
    return log_beta(toxic + prior[0], clean + prior[1]) - log_beta(*prior)


@dataclass(frozen=True)
class _Prior:
    toxic_share: float
    marker_share: float = 0.01

    @classmethod
    def fit(cls, toxic: np.ndarray, clean: np.ndarray, n_tokens: np.ndarray) -> _Prior:
        """Fit by expectation-maximization. ``n_tokens`` is the number of tokens with each (toxic, clean) count pair."""
        prior = cls((toxic @ n_tokens + 1) / ((toxic + clean) @ n_tokens + 2))
        log_factors = prior.log_bayes_factors(toxic, clean)
        for _ in range(200):
            prior = cls(
                prior.toxic_share,
                (prior.is_marker(log_factors) @ n_tokens + 1) / (n_tokens.sum() + 100),
            )
        return prior

    def log_bayes_factors(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        neutral_prior = (
            _NEUTRAL_PRIOR_SIZE * self.toxic_share,
            _NEUTRAL_PRIOR_SIZE * (1 - self.toxic_share),
        )
        return _log_evidence(toxic, clean, _MARKER_PRIOR) - _log_evidence(
            toxic, clean, neutral_prior
        )

    def is_marker(self, log_factors: np.ndarray) -> np.ndarray:
        return _sigmoid(
            log_factors + np.log(self.marker_share / (1 - self.marker_share))
        )

    def log_odds(self, toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
        """Return positive log-odds for tokens whose marker probability exceeds 0.5, and 0 for all others."""
        toxic = np.maximum(toxic, 0)
        clean = np.maximum(clean, 0)
        p_marker = self.is_marker(self.log_bayes_factors(toxic, clean))
        p_toxic_given_marker = (toxic + _MARKER_PRIOR[0]) / (
            toxic + clean + sum(_MARKER_PRIOR)
        )
        p_toxic = p_marker * p_toxic_given_marker + (1 - p_marker) * self.toxic_share
        return np.log(
            np.maximum(
                p_toxic / (1 - p_toxic) * (1 - self.toxic_share) / self.toxic_share, 1
            )
        ) * (p_marker > 0.5)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _count_tokens(rows: pa.RecordBatch) -> dict[str, Any]:
    """Compute each token's document frequency in the toxic and clean texts of a chunk."""
    words = Words.normalized(rows["text"])
    tokens = _hash_tokens(words).T.ravel()
    text_idx = np.repeat(offsets_to_parent_indices(words.offsets), 2)
    order = argsort_hashes(tokens)
    order = order[run_offsets(tokens[order], text_idx[order])[:-1]]
    runs = run_offsets(tokens[order])
    toxic = totals(rows["toxic"].to_numpy()[text_idx[order]], runs)
    return {
        "token": tokens[order[runs[:-1]]].view(np.int64),
        "toxic": toxic,
        "clean": np.diff(runs) - toxic,
    }


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the positive-scoring ``tokens``, and the ``penalty`` for all other words.

    The three rows of ``log_odds`` hold token scores with one clean text left out, with one toxic text left out, and
    with all texts included.
    """

    tokens: np.ndarray
    log_odds: np.ndarray
    penalty: float

    @classmethod
    def fit(cls, counts: DataFrame) -> Lexicon:
        toxic, clean, n_tokens = (
            np.array(counts.groupBy("toxic", "clean").count().collect(), np.int64)
            .reshape(-1, 3)
            .T
        )
        prior = _Prior.fit(toxic, clean, n_tokens)
        is_marker = prior.log_odds(toxic, clean) > 0
        neutral_rates = [
            ((count * n_tokens)[~is_marker].sum() + 1) / (count @ n_tokens + 1)
            for count in (clean, toxic)
        ]
        # This prefilter is approximate, but avoids collecting nearly all neutral tokens to the driver.
        min_toxic_ratio = (toxic / (toxic + clean))[is_marker].min(initial=np.inf)
        candidates = counts.filter(F.expr("toxic / (toxic + clean)") >= min_toxic_ratio)
        candidates = candidates.filter(
            F.col("toxic") >= int(toxic[is_marker].min(initial=toxic.max(initial=0)))
        )
        entries = np.array(
            candidates.select("token", "toxic", "clean").collect(), np.int64
        ).reshape(-1, 3)
        entries = entries[prior.log_odds(entries[:, 1], entries[:, 2]) > 0]
        hashes, toxic, clean = entries[np.argsort(entries[:, 0].astype(np.uint64))].T
        log_odds = [
            prior.log_odds(toxic, clean - 1),
            prior.log_odds(toxic - 1, clean),
            prior.log_odds(toxic, clean),
        ]
        return cls(
            hashes.astype(np.uint64),
            np.stack(log_odds),
            max(np.log(neutral_rates[0] / neutral_rates[1]), _MIN_PENALTY),
        )

    def segments(
        self, words: Words, held_out_labels: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return each segment's first word index, last word index and score, plus the per-text offsets.

        Pass the labels of training texts as ``held_out_labels`` to get their leave-one-out scores.
        """
        token_idx, is_known = (
            array.reshape(2, -1)
            for array in find(self.tokens, _hash_tokens(words).ravel())
        )
        hits = np.flatnonzero(is_known.any(axis=0))
        score_row = (
            -1
            if held_out_labels is None
            else held_out_labels[np.searchsorted(words.offsets, hits, "right") - 1]
        )
        scores = (
            self.log_odds[score_row, token_idx[:, hits] * is_known[:, hits]]
            * is_known[:, hits]
        ).max(axis=0)
        hits, scores = hits[scores > 0], scores[scores > 0].tolist()
        hit_offsets = np.searchsorted(hits, words.offsets)
        positions = (
            hits - words.offsets[offsets_to_parent_indices(hit_offsets)]
        ).tolist()
        text_segments = [
            maximal_segments(zip(positions[a:b], scores[a:b]), self.penalty)
            for a, b in pairwise(hit_offsets.tolist())
        ]
        offsets = lengths_to_offsets([len(segments) for segments in text_segments])
        first, last, low, high = (
            np.array([segment for segments in text_segments for segment in segments])
            .reshape(-1, 4)
            .T
        )
        text_starts = words.offsets[offsets_to_parent_indices(offsets)]
        return (
            text_starts + first.astype(np.int64),
            text_starts + last.astype(np.int64),
            high - low,
            offsets,
        )


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores.

    In ``n`` clean words, ``rate * n * exp(-decay * s)`` segments are expected to score ``least + s`` or more.
    """

    rate: float
    decay: float
    least: float

    @classmethod
    def fit(cls, clean_scores: np.ndarray, n_clean_words: int) -> ExtremeValueLaw:
        """Fit on all segments of clean texts. With few segments, decay stays near 1, its value for true log-odds."""
        min_score = clean_scores.min() if len(clean_scores) else 0.0
        decay = (len(clean_scores) + 10) / ((clean_scores - min_score).sum() + 10)
        return cls((len(clean_scores) + 1) / (n_clean_words + 1), decay, min_score)

    def log_p_values(
        self, scores: np.ndarray, offsets: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Return, per segment, the log probability that a clean text of equal length has one scoring as high."""
        log_expected = np.log(
            self.rate * n_words[offsets_to_parent_indices(offsets)]
        ) - self.decay * (scores - self.least)
        return np.minimum(
            log_expected, np.log(-np.expm1(-np.exp(np.maximum(log_expected, -30))))
        )


def _aggregate_evidence(log_p_values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.log1p(-totals(log_p_values, offsets))


@dataclass(frozen=True)
class Curve:
    """Logistic mapping from evidence to probability, with a ``floor`` for toxic texts that contain no markers."""

    floor: float = 0.0
    intercept: float = -np.inf
    slope: float = 0.0

    @classmethod
    def fit(
        cls, evidence: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
    ) -> Curve:
        """Fit by Newton's method on Platt-smoothed labels.

        Toxic texts are down-weighted to the extent that the floor explains them.
        """
        if not is_toxic.any():
            return cls()
        targets = np.where(
            is_toxic,
            (is_toxic.sum() + 1) / (is_toxic.sum() + 2),
            1 / ((~is_toxic).sum() + 2),
        )
        base_rate = np.average(targets, weights=weights)
        features = np.column_stack([np.ones(len(evidence)), evidence])
        coefs = np.zeros(2)
        floor = base_rate / 10
        for _ in range(200):
            fitted = _sigmoid(features @ coefs)
            adjusted_weights = weights * np.where(
                is_toxic, 1 - floor / (floor + (1 - floor) * fitted), 1
            )
            floor = max(1 - adjusted_weights.sum() / weights.sum(), 1e-9)
            hessian = (
                features.T * adjusted_weights * fitted * (1 - fitted)
            ) @ features + 1e-3 * np.eye(2)
            step = np.linalg.solve(
                hessian, features.T @ (adjusted_weights * (targets - fitted))
            )
            coefs += step / max(1, np.abs(step).max())
        return cls(floor, *coefs) if coefs[1] > 0 else cls(floor=base_rate)

    def __call__(self, evidence: np.ndarray) -> np.ndarray:
        return self.floor + (1 - self.floor) * _sigmoid(
            self.intercept + self.slope * evidence
        )


def _compute_minhashes(rows: pa.RecordBatch) -> dict[str, Any]:
    words = Words.normalized(rows["text"])
    starts, offsets = words.windows(3)
    shingles = words.phrase_hashes(starts, 3)
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    minhashes = np.tile(rows["example"].to_numpy().view(np.uint64), (_NUM_MINHASHES, 1))
    for seed in range(_NUM_MINHASHES):
        minhashes[seed, nonempty_idx] = np.minimum.reduceat(
            splitmix64(shingles + np.uint64(seed)), offsets[nonempty_idx]
        )
        minhashes[seed] += np.uint64(seed)
    return {
        "least": minhashes.ravel().view(np.int64),
        "example": np.tile(rows["example"].to_numpy(), _NUM_MINHASHES),
    }


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep texts that have the lowest example ID for most of their MinHash values.

    Near-duplicates would inflate the evidence for the words they contain.
    """
    examples = sample.withColumn("example", F.xxhash64("text"))
    minhashes = map_chunks(
        examples.select("example", "text"),
        _compute_minhashes,
        "least bigint, example bigint",
    )
    first_seen_counts = (
        minhashes.groupBy("least")
        .agg(F.min("example").alias("example"))
        .groupBy("example")
        .count()
    )
    return examples.join(
        first_seen_counts.filter(F.col("count") >= _MIN_FIRST_SEEN_HASHES),
        "example",
        "left_semi",
    )


def _leave_one_out_scores(lexicon: Lexicon, rows: pa.RecordBatch) -> dict[str, Any]:
    words = Words.normalized(rows["text"])
    *_, scores, offsets = lexicon.segments(words, rows["toxic"].to_numpy())
    return {
        "toxic": rows["toxic"],
        "rate": rows["rate"],
        "n_words": words.counts,
        "scores": to_lists(scores, offsets),
    }


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. The training sample bounds its size, so it is small enough to serialize with each task."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    curve: Curve

    @classmethod
    def fit(cls, examples: DataFrame, bytes_per_label: int = 48 << 20) -> ToxicityModel:
        """Train on the ``text`` and ``toxic`` (0 or 1) columns, sampling about ``bytes_per_label`` for each label.

        Unlabelled rows are dropped, null texts are treated as empty, and duplicates and near-duplicates count about
        once. A model trained without toxic texts predicts probability 0 for every text.
        """
        label = (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
        labelled = examples.select(
            F.coalesce(text_column(), F.lit("")).alias("text"), label
        ).dropna()
        with working_tables() as store:
            sample = store(
                _drop_near_duplicates(
                    store(sample_per_label(labelled, "toxic", bytes_per_label))
                )
            )
            counts = map_chunks(
                sample, _count_tokens, "token bigint, toxic bigint, clean bigint"
            ).groupBy("token")
            lexicon = Lexicon.fit(
                store(
                    counts.agg(
                        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
                    )
                )
            )
            schema = "toxic int, rate double, n_words bigint, scores array<double>"
            scored_rows = sorted(
                map_chunks(
                    sample, partial(_leave_one_out_scores, lexicon), schema
                ).collect()
            )
        is_toxic, sampling_rates, n_words = (
            np.array([row[:3] for row in scored_rows]).reshape(-1, 3).T
        )
        scores = np.array([score for row in scored_rows for score in row.scores])
        offsets = lengths_to_offsets([len(row.scores) for row in scored_rows])
        is_toxic = is_toxic > 0
        null_dist = ExtremeValueLaw.fit(
            scores[~is_toxic[offsets_to_parent_indices(offsets)]],
            n_words[~is_toxic].sum(),
        )
        evidence = _aggregate_evidence(
            null_dist.log_p_values(scores, offsets, n_words), offsets
        )
        return cls(
            lexicon, null_dist, Curve.fit(evidence, is_toxic, 1 / sampling_rates)
        )

    def score(self, docs: DataFrame, significance: float = 0.01) -> DataFrame:
        """Add ``toxicity`` (0 to 1) and ``toxic_passages`` to every row, replacing existing columns with those names.

        Each passage has a ``start`` and ``end`` in code points, a ``score``, and a ``p_value`` of at most
        ``significance``. Rows are scored independently on their full ``text``, without a shuffle. Null or empty texts
        get no passages and the baseline toxicity of a text without evidence.
        """
        passage_type = (
            "struct<start: bigint, end: bigint, score: double, p_value: double>"
        )
        schema = f"toxicity double, toxic_passages array<{passage_type}>"
        kernel = partial(self._score, significance)
        return with_struct_fields(
            docs, kernel_column(docs.sparkSession, kernel, schema, text=text_column())
        )

    def _score(self, significance: float, rows: pa.RecordBatch) -> dict[str, Any]:
        words = Words.normalized(rows["text"])
        first, last, scores, offsets = self.lexicon.segments(words)
        log_p_values = self.law.log_p_values(scores, offsets, words.counts)
        text_starts = words.bounds[offsets_to_parent_indices(offsets)]
        p_values = np.exp(log_p_values)
        starts = words.starts[first] - text_starts
        ends = words.ends[last] - text_starts
        passages = to_structs(start=starts, end=ends, score=scores, p_value=p_values)
        is_significant = p_values <= significance
        return {
            "toxicity": self.curve(_aggregate_evidence(log_p_values, offsets)),
            "toxic_passages": to_lists(
                passages.filter(is_significant),
                lengths_to_offsets(is_significant)[offsets],
            ),
        }
