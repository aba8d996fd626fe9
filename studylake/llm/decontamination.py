"""Detect benchmark contamination: exact or near-duplicate occurrences of full or partial items in documents.

Texts are compared as multisets of word shingles, ignoring case and punctuation. Shingles get an IDF weight from 1 to 4,
which down-weights boilerplate phrases shared by many benchmark items.

For each indexed item length, a sliding window over the document is fingerprinted with a weighted 64-bit SimHash.
Candidates are retrieved by multi-index hashing (Norouzi et al., 2012): fingerprints are split into blocks, and if two
are within Hamming distance ``radius``, at least one block is within ``radius // blocks``. The index stores each item
under all such variants of its blocks, so one lookup per block finds every item within the radius. Candidates are then
verified by exact weighted Jaccard similarity.

Tasks build the index in parts of bounded size, which workers memory-map. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.llm.arrays import (
    find,
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    to_lists,
    to_structs,
    totals,
)
from studylake.llm.mapped import FILES_SCHEMA, ArrayFiles
from studylake.llm.tasks import (
    kernel_column,
    map_chunks,
    map_groups,
    text_column,
    with_struct_fields,
    working_tables,
)
from studylake.llm.text import Words

FULL_WEIGHT = 4
_WEIGHT_BASE = 4
# Index overhead of one item's block variants, expressed as the equivalent number of bytes of text.
_BYTES_PER_ITEM = 1000
_SHINGLE_BATCH_SIZE = 1 << 16
# With this many evenly spaced half-length excerpts, any half of an item overlaps one of them by about 7/8 or more.
_EXCERPTS = 5
_MIN_EXCERPT_WORDS = 8
_MATCH_DTYPE = np.dtype(
    [
        ("row", "i8"),
        ("start", "i8"),
        ("end", "i8"),
        ("item_id", "i8"),
        ("unnamed", "?"),
        ("similarity", "f8"),
    ]
)

Arrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching document windows against benchmark items.

    A match requires a Hamming distance of at most ``radius`` and a similarity of at least ``percent``. At 70%
    similarity, fingerprints differ in about 12 +/- 3 bits, so the default radius gives 95% recall at the threshold and
    nearly full recall above it. A lower ``percent`` needs a larger radius.

    Items shorter than ``min_item_words`` are ignored because they match by chance. ``blocks`` and ``part_bytes`` (the
    amount of benchmark text per index part) only affect performance.

    With ``excerpts``, half-length excerpts of each item are matched too. Excerpts have at least eight words.
    """

    shingle_words: int = 2
    percent: int = 70
    radius: int = 17
    min_item_words: int = 5
    blocks: int = 6
    part_bytes: int = 8 << 20
    excerpts: bool = False

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_item_words
            and 0 < self.percent <= 100
            and 1 <= self.blocks <= 64
        ):
            raise ValueError(
                "an item needs a whole shingle; percent runs from 1 to 100 and blocks from 1 to 64"
            )

    def block_bits(self) -> list[range]:
        return [
            range(*bounds)
            for bounds in pairwise(
                64 * block // self.blocks for block in range(self.blocks + 1)
            )
        ]


WITH_EXCERPTS = MatchSettings(excerpts=True)


def compute_simhashes(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each window's SimHash, setting bits by strict weighted majority. Starts and ends must be ascending."""
    segment_lengths = np.minimum(np.append(starts[1:], ends[-1:]), ends) - starts
    positions = ranges(starts, segment_lengths)
    local_starts = lengths_to_offsets(segment_lengths)[:-1]
    fingerprints = np.empty((len(starts), 8), np.uint8)
    for byte, values in enumerate(shingles[positions].view(np.uint8).reshape(-1, 8).T):
        signs = 2 * np.unpackbits(values[:, None], axis=1).view(np.int8) - 1
        votes = np.zeros((len(positions) + 1, 8), np.int32)
        np.cumsum(signs * weights[positions, None], axis=0, out=votes[1:])
        fingerprints[:, byte] = np.packbits(
            votes[local_starts + ends - starts] > votes[local_starts]
        )
    return fingerprints.view(np.uint64).ravel()


def _bit_mask(bits: Iterable[int]) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def _block_keys(fingerprints: np.ndarray, sizes: np.ndarray, bits: range) -> np.ndarray:
    return (fingerprints & _bit_mask(bits)) ^ splitmix64(sizes * 64 + bits.start)


def _hash_shingles(
    words: Words, settings: MatchSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first_words, offsets = words.windows(settings.shingle_words)
    return (
        words.phrase_hashes(first_words, settings.shingle_words),
        first_words,
        offsets,
    )


def _shingle_items(settings: MatchSettings, batch: pa.RecordBatch) -> dict[str, Any]:
    words = Words.normalized(batch["text"])
    shingles, _, offsets = _hash_shingles(words, settings)
    has_min_words = words.counts >= settings.min_item_words
    return {
        "item_id": batch["item_id"].filter(has_min_words),
        "shingles": to_lists(shingles.view(np.int64), offsets).filter(has_min_words),
    }


def _lookup_weights(
    vocab: np.ndarray, vocab_weights: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    vocab_idx, in_vocab = find(vocab, shingles)
    weights = np.full(len(shingles), FULL_WEIGHT, np.int8)
    weights[in_vocab] = vocab_weights[vocab_idx[in_vocab]]
    return weights, in_vocab


def _compute_common_shingle_weights(
    items: DataFrame, n_items: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles weighted below ``FULL_WEIGHT`` and their IDF weights, rounded up.

    Each occurs in more than 1/64 of the items, so the collected result is bounded by 64 times the mean item length.
    """
    smoothed_total = n_items + _WEIGHT_BASE ** (FULL_WEIGHT - 1)
    terms = [
        f"int(count * {_WEIGHT_BASE**power} < {smoothed_total})"
        for power in range(1, FULL_WEIGHT)
    ]
    counts = (
        items.select(F.explode(F.array_distinct("shingles")).alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    common = counts.selectExpr("shingle", f"1 + {' + '.join(terms)} AS weight").filter(
        F.col("weight") < FULL_WEIGHT
    )
    shingles, weights = np.array(common.collect(), np.int64).reshape(-1, 2).T
    order = np.argsort(shingles.astype(np.uint64))
    return shingles.astype(np.uint64)[order], weights[order]


def _build_passage_spans(settings: MatchSettings, sizes: np.ndarray) -> np.ndarray:
    """Return the item index, shingle offset and size of each passage to index: full items in order, then excerpts."""
    items = np.arange(len(sizes))
    starts = lengths_to_offsets(sizes)[:-1]
    half_words = np.maximum(
        (sizes + settings.shingle_words) // 2,
        max(_MIN_EXCERPT_WORDS, settings.min_item_words),
    )
    half_sizes = half_words - settings.shingle_words + 1
    spans = [
        [items, starts + (sizes - half_sizes) * step // (_EXCERPTS - 1), half_sizes]
        for step in range(_EXCERPTS)
    ]
    excerpts = np.hstack(
        np.array(spans)[:, :, (half_sizes < sizes) & settings.excerpts]
    )
    return np.hstack([[items, starts, sizes], np.unique(excerpts, axis=1)])


def _write_index_part(
    files: ArrayFiles,
    settings: MatchSettings,
    idf_table: tuple[np.ndarray, np.ndarray],
    batch: pa.RecordBatch,
) -> dict[str, Any]:
    item_idx, starts, sizes = _build_passage_spans(
        settings, batch["shingles"].value_lengths().to_numpy().astype(np.int64)
    )
    shingles = (
        batch["shingles"].flatten().to_numpy().view(np.uint64)[ranges(starts, sizes)]
    )
    offsets = lengths_to_offsets(sizes)
    weights = _lookup_weights(*idf_table, shingles)[0]
    fingerprints = compute_simhashes(shingles, weights, offsets[:-1], offsets[1:])
    variants = []
    for bits in settings.block_bits():
        distances = range(settings.radius // settings.blocks + 1)
        flip_masks = np.array(
            [
                _bit_mask(flipped)
                for distance in distances
                for flipped in combinations(bits, distance)
            ]
        )
        variants.append(
            _block_keys(fingerprints[:, None] ^ flip_masks, sizes[:, None], bits)
        )
    keys = np.hstack(variants)
    order = np.argsort(keys, axis=None)
    entries, counts = np.unique(
        shingles ^ splitmix64(offsets_to_parent_indices(offsets)), return_counts=True
    )
    vocab = np.union1d(shingles, idf_table[0])
    part_id = batch["part"][0].as_py()
    arrays = {
        "item_ids": batch["item_id"].fill_null(0).to_numpy(),
        "unnamed": batch["item_id"].is_null().cast(pa.uint8()).to_numpy(),
        "wholes": item_idx,
        "sizes": np.unique(sizes),
        "fingerprints": fingerprints,
        "item_weights": totals(weights, offsets),
        "keys": keys.ravel()[order],
        "key_items": (order // keys.shape[1]).astype(np.int32),
        "entries": entries,
        "entry_counts": counts,
        "known": vocab,
        "known_weights": _lookup_weights(*idf_table, vocab)[0],
    }
    return files.write(part_id, arrays)


def find_within_hamming_radius(
    part: Arrays, settings: MatchSettings, fingerprints: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return all (fingerprint, passage) index pairs within Hamming distance ``radius``, for passages of ``size``."""
    n_items, pairs = len(part["fingerprints"]), []
    for bits in settings.block_bits():
        keys = _block_keys(fingerprints, np.array([size]), bits)
        start, end = (
            np.searchsorted(part["keys"], keys, side) for side in ("left", "right")
        )
        windows = np.repeat(np.arange(len(keys)), end - start)
        items = part["key_items"][ranges(start, end - start)]
        in_radius = (
            np.bitwise_count(fingerprints[windows] ^ part["fingerprints"][items])
            <= settings.radius
        )
        pairs.append(windows[in_radius] * n_items + items[in_radius])
    return np.divmod(np.unique(np.concatenate(pairs)), n_items)


def _overlap_and_union(
    part: Arrays,
    shingles: np.ndarray,
    weights: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    items: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    positions = ranges(starts, ends - starts)
    offsets = lengths_to_offsets(ends - starts)
    pair_idx = offsets_to_parent_indices(offsets)
    _, first_idx, counts = np.unique(
        shingles[positions] ^ splitmix64(pair_idx),
        return_index=True,
        return_counts=True,
    )
    idx, is_shared = find(
        part["entries"],
        shingles[positions[first_idx]] ^ splitmix64(items[pair_idx[first_idx]]),
    )
    shared = (
        np.minimum(counts, part["entry_counts"].take(idx, mode="clip"))
        * is_shared
        * weights[positions[first_idx]]
    )
    overlap = np.bincount(pair_idx[first_idx], shared, len(items))
    return (
        overlap,
        totals(weights[positions], offsets) + part["item_weights"][items] - overlap,
    )


def _iter_candidate_windows(
    cum_scores: np.ndarray, offsets: np.ndarray, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``size``-shingle windows with a non-negative total score. A shorter text is a single window."""
    counts = np.diff(offsets)
    short_doc_starts = offsets[:-1][(counts > 0) & (counts < size)]
    starts = np.union1d(
        np.flatnonzero(
            cum_scores[size:] >= cum_scores[: max(0, len(cum_scores) - size)]
        ),
        short_doc_starts,
    )
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(starts + size, offsets[doc_idx + 1])
    is_candidate = ((ends - starts == size) | (starts == offsets[doc_idx])) & (
        cum_scores[ends] >= cum_scores[starts]
    )
    starts = starts[is_candidate]
    ends = ends[is_candidate]
    batch_size = max(1, _SHINGLE_BATCH_SIZE // size)
    for i in range(0, len(starts), batch_size):
        yield starts[i : i + batch_size], ends[i : i + batch_size]


def _select_non_overlapping_matches(
    starts: np.ndarray, ends: np.ndarray, items: np.ndarray, similarities: np.ndarray
) -> list[int]:
    """Greedily select non-overlapping windows for each item, preferring the longest and then the most similar."""
    selected, covered = [], set()
    for window in np.lexsort((starts, -similarities, starts - ends)).tolist():
        item, span = int(items[window]), range(starts[window], ends[window])
        # Windows are visited longest first, so checking the two endpoints is enough to detect an overlap.
        if (item, span[0]) not in covered and (item, span[-1]) not in covered:
            selected.append(window)
            covered.update((item, position) for position in span)
    return selected


def _search_index_part(
    part: Arrays, settings: MatchSettings, shingles: np.ndarray, offsets: np.ndarray
) -> list[np.ndarray]:
    """Return the start, end, item index and similarity of each match against one index part."""
    weights, in_vocab = _lookup_weights(part["known"], part["known_weights"], shingles)
    # Skip fingerprinting windows with under `percent` of their weight in the benchmark: they can't pass verification.
    cum_scores = lengths_to_offsets(weights * (100 * in_vocab - settings.percent))
    matches = [(np.zeros(0, np.int64),) * 4]
    for size in part["sizes"].tolist():
        for starts, ends in _iter_candidate_windows(cum_scores, offsets, size):
            windows, items = find_within_hamming_radius(
                part, settings, compute_simhashes(shingles, weights, starts, ends), size
            )
            if len(items):
                overlap, union = _overlap_and_union(
                    part, shingles, weights, starts[windows], ends[windows], items
                )
                is_match = 100 * overlap >= settings.percent * union
                windows = windows[is_match]
                items = part["wholes"][items[is_match]]
            if len(items):
                overlap, union = _overlap_and_union(
                    part, shingles, weights, starts[windows], ends[windows], items
                )
                matches.append([starts[windows], ends[windows], items, overlap / union])
    columns = [np.concatenate(column) for column in zip(*matches)]
    selected = _select_non_overlapping_matches(*columns)
    return [column[selected] for column in columns]


@dataclass(frozen=True)
class BenchmarkIndex:
    """Index of a benchmark's fingerprints and shingles, stored in the shared directory until the application ends."""

    files: ArrayFiles
    settings: MatchSettings

    @classmethod
    def build(
        cls, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
    ) -> BenchmarkIndex:
        """Build an index from rows of ``text`` and an integer ``item_id``, which may be null or non-unique.

        Rows are deduplicated. Null, empty and too-short texts are skipped, and an empty index matches nothing.
        """
        rows = benchmark.select(F.col("item_id").cast("bigint"), text_column())
        files = ArrayFiles.create(benchmark.sparkSession)
        with working_tables() as store:
            schema = "item_id bigint, shingles array<bigint>"
            items = store(
                map_chunks(rows.distinct(), partial(_shingle_items, settings), schema)
            )
            n_items, n_shingles = items.agg(
                F.count("*"), F.sum(F.size("shingles"))
            ).first()
            n_excerpts = _EXCERPTS * settings.excerpts
            n_bytes = (8 + 4 * n_excerpts) * (n_shingles or 0) + _BYTES_PER_ITEM * (
                1 + n_excerpts
            ) * n_items
            n_parts = n_bytes // settings.part_bytes + 1
            parts = items.withColumn(
                "part", F.pmod(F.xxhash64("item_id", "shingles"), F.lit(n_parts))
            ).groupBy("part")
            write_part = partial(
                _write_index_part,
                files,
                settings,
                _compute_common_shingle_weights(items, n_items),
            )
            return cls(
                files.finished(store(map_groups(parts, write_part, FILES_SCHEMA))),
                settings,
            )

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add ``contaminated`` and ``matches`` columns, replacing any existing columns with those names.

        Each match has the ``item_id``, ``start`` and ``end`` code point offsets into ``text``, and the ``similarity``
        to the full item (about 0.5 for an excerpt). When overlapping windows match the same item, the longest is
        reported, with ties broken by highest similarity and then earliest start. Each row is evaluated independently
        on its full text. Null and empty texts never match.
        """
        return with_struct_fields(docs, self._findings(docs))

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Drop rows that match a benchmark item, preserving all columns."""
        return docs.filter(~self._findings(docs)["contaminated"])

    def _findings(self, docs: DataFrame) -> Column:
        match_type = (
            "struct<item_id: bigint, start: bigint, end: bigint, similarity: double>"
        )
        schema = f"contaminated boolean, matches array<{match_type}>"
        return kernel_column(
            docs.sparkSession, self._search, schema, text=text_column()
        )

    def _search(self, batch: pa.RecordBatch) -> dict[str, Any]:
        words = Words.normalized(batch["text"])
        shingles, first_words, offsets = _hash_shingles(words, self.settings)
        part_matches = [np.zeros(0, _MATCH_DTYPE)]
        for part in map(self.files.mapped, self.files.numbers()):
            starts, ends, items, similarities = _search_index_part(
                part, self.settings, shingles, offsets
            )
            row = np.searchsorted(offsets, starts, "right") - 1
            start = words.starts[first_words[starts]] - words.bounds[row]
            end = (
                words.ends[first_words[ends - 1] + self.settings.shingle_words - 1]
                - words.bounds[row]
            )
            columns = [
                row,
                start,
                end,
                part["item_ids"][items],
                part["unnamed"][items],
                similarities,
            ]
            part_matches.append(np.rec.fromarrays(columns, _MATCH_DTYPE))
        matches = np.sort(np.concatenate(part_matches))
        fields = {
            name: np.ascontiguousarray(matches[name]) for name in _MATCH_DTYPE.names
        }
        row_offsets = np.searchsorted(fields.pop("row"), np.arange(len(offsets)))
        item_ids = pa.array(fields.pop("item_id"), mask=fields.pop("unnamed"))
        match_lists = to_lists(to_structs(item_id=item_ids, **fields), row_offsets)
        return {"contaminated": np.diff(row_offsets) > 0, "matches": match_lists}
