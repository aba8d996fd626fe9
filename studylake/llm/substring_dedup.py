"""Remove long duplicate word spans by compacting their De Bruijn graph.

Words are split on ASCII whitespace and compared exactly. Each window of k words is an edge from its first k - 1 words
to its last k - 1.

1. Filter out windows that can't be duplicates. A window's anchor is its minimizer: the n-gram with the smallest hash.
   Equal windows have equal anchors, so counting anchors (about one per twelve words) leaves only candidate passages.
2. Count the windows of the candidate passages as edges.
3. Join repeated edges to their successors and compact each non-branching chain into a single path.
4. Map each path to every occurrence of its first edge and compare the words at those positions.
   Window hashes only generate candidates: a span is removed only if the same words are found at least twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from hashlib import blake2b
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylake.llm.arrays import (
    coverage_mask,
    find,
    from_lists,
    offsets_to_parent_indices,
    run_offsets,
    to_lists,
    to_structs,
    totals,
)
from studylake.llm.tasks import (
    ROW_KEY_TYPE,
    Store,
    kernel_column,
    map_chunks,
    row_key,
    unique_column_name,
    stored,
    text_column,
    with_struct_fields,
    working_tables,
)
from studylake.llm.text import Words
from studylake.operators.joins import salted_join

WINDOW_WORDS = 35
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _sliding_extreme(reducer: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``width`` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_anchor_candidates(words: Words, window: int) -> tuple[np.ndarray, int]:
    """Return the hashes of the candidate anchor n-grams and the number of n-grams per window."""
    ngram_size = window // 3 + 1
    return (
        words.phrase_hashes(np.arange(len(words.starts) - ngram_size + 1), ngram_size),
        window - ngram_size + 1,
    )


def _select_anchors(window: int, rows: pa.RecordBatch) -> dict[str, Any]:
    """Emit one row per n-gram occurrence that is the anchor of a window."""
    words = Words.split(rows["text"])
    hashes, width = _hash_anchor_candidates(words, window)
    window_starts, _ = words.windows(window)
    min_hashes = np.zeros(len(hashes) + width - 1, np.uint64)
    min_hashes[window_starts + width - 1] = _sliding_extreme(np.minimum, hashes, width)[
        window_starts
    ]
    anchor_indices = np.flatnonzero(
        hashes == _sliding_extreme(np.maximum, min_hashes, width)
    )
    row_indices = np.searchsorted(words.offsets, anchor_indices, "right") - 1
    return {
        "anchor": hashes[anchor_indices].view(np.int64),
        "owner": rows["owner"].take(row_indices),
    }


def _find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of each run of true values in a ragged array."""
    row_indices = offsets_to_parent_indices(offsets)
    runs = run_offsets(mask, row_indices)
    starts = runs[:-1][mask[runs[:-1]]]
    ends = runs[1:][mask[runs[:-1]]]
    return row_indices[starts], starts, ends


def _extract_passages(window: int, rows: pa.RecordBatch) -> dict[str, Any]:
    """Extract the text covered by each run of windows with non-unique anchors."""
    words = Words.split(rows["text"])
    window_starts, offsets = words.windows(window)
    anchors = _sliding_extreme(np.minimum, *_hash_anchor_candidates(words, window))[
        window_starts
    ]
    runs = run_offsets(anchors)
    _, is_unique = find(
        np.sort(rows["lone"].flatten().to_numpy().view(np.uint64)), anchors[runs[:-1]]
    )
    row_indices, starts, ends = _find_true_runs(
        np.repeat(~is_unique, np.diff(runs)), offsets
    )
    byte_ranges = zip(
        words.starts[window_starts[starts]],
        words.ends[window_starts[ends - 1] + window - 1],
    )
    return {
        "row_key": rows["row_key"].take(row_indices),
        "first_word": window_starts[starts] - words.offsets[row_indices],
        "text": [words.data[start:end].tobytes() for start, end in byte_ranges],
    }


def _find_candidate_passages(docs: DataFrame, window: int) -> DataFrame:
    df = docs.select(row_key().alias("row_key"), text_column()).withColumn(
        "owner", F.xxhash64("row_key")
    )
    anchors = map_chunks(
        df.select("owner", "text"),
        partial(_select_anchors, window),
        "anchor bigint, owner bigint",
    )
    # Selecting anchors that occur once avoids a join on the anchor, so frequent anchors never become hot keys.
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("places"), F.min("owner").alias("owner")
    )
    unique_anchors = (
        anchor_counts.filter("places = 1")
        .groupBy("owner")
        .agg(F.collect_list("anchor").alias("lone"))
    )
    schema = f"row_key {ROW_KEY_TYPE}, first_word int, text binary"
    passages = map_chunks(
        df.join(unique_anchors, "owner", "left"),
        partial(_extract_passages, window),
        schema,
    )
    return passages.withColumn("digest", F.unhex(F.sha2("text", 256)))


def _build_edges(window: int, rows: pa.RecordBatch) -> dict[str, Any]:
    """Pair each window with its successor. The last window of a passage gets a sentinel successor."""
    words = Words.split(rows["text"])
    window_starts, offsets = words.windows(window)
    edges = words.phrase_hashes(window_starts, window).view(np.int64)
    row_indices = offsets_to_parent_indices(offsets)
    successors = np.roll(edges, -1)
    successors[offsets[1:] - 1] = ~edges[offsets[1:] - 1]
    return {
        "edge": edges,
        "successor": successors,
        "passage": rows["passage"].take(row_indices),
        "start": window_starts - words.offsets[row_indices],
        "copies": rows["copies"].take(row_indices),
    }


def build_edge_occurrences(passages: DataFrame, window: int) -> DataFrame:
    """Return one row per window of each distinct ``passage``, given its ``text`` and number of ``copies``."""
    schema = "edge bigint, successor bigint, passage bigint, start int, copies bigint"
    return map_chunks(
        passages.select("passage", "copies", "text"),
        partial(_build_edges, window),
        schema,
    )


def find_repeated_edges(occurrences: DataFrame) -> DataFrame:
    """Return edges that occur at least twice, with their ``successor`` if it is the same for all occurrences.

    ``place`` is the ID of the edge's first occurrence, and ``witness`` is the passage that contains it. Occurrence
    IDs are consecutive within a passage.
    """
    return (
        occurrences.withColumn("place", F.monotonically_increasing_id())
        .groupBy("edge")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("places"),
            F.expr(
                "if(min(successor) = max(successor), min(successor), ~edge) AS successor"
            ),
            F.min("place").alias("place"),
            F.min_by("passage", "place").alias("witness"),
        )
        .filter("copies > 1")
        .drop("copies")
    )


def compact_paths(edges: DataFrame) -> DataFrame:
    """Return the first ``edge`` and ``n_edges`` of each maximal non-branching path of repeated edges.

    An edge is linked to its successor if their occurrence counts match, meaning no other edge enters or leaves the
    node between them. Edges unmatched on one side are path endpoints. Every occurrence traverses the full path, so its
    endpoints are consecutive among those of the ``witness`` passage, and a single join handles paths of any length.
    """
    predecessors = edges.selectExpr(
        "successor AS edge", "places", "place + 1 AS place", "witness AS ends_in"
    )
    successors = edges.selectExpr("edge", "places", "place", "witness AS starts_in")
    endpoints = predecessors.join(
        successors, ["edge", "places", "place"], "full"
    ).filter("ends_in IS NULL OR starts_in IS NULL")
    is_start = F.col("starts_in").isNotNull()
    passage_window = Window.partitionBy(F.coalesce("starts_in", "ends_in")).orderBy(
        "place", is_start
    )
    with_lengths = endpoints.withColumn(
        "n_edges", (F.lead("place").over(passage_window) - F.col("place")).cast("int")
    )
    return with_lengths.filter(is_start).select("edge", "n_edges")


def _span_digests(rows: pa.RecordBatch) -> dict[str, Any]:
    spans, offsets = from_lists(rows["spans"])
    row_indices = offsets_to_parent_indices(offsets)
    words = [text.split() for text in rows["text"].to_pylist()]
    positions = zip(
        row_indices.tolist(),
        spans.field("start").to_pylist(),
        spans.field("end").to_pylist(),
    )
    return {
        "content": [
            blake2b(b" ".join(words[row][start:end]), digest_size=16).digest()
            for row, start, end in positions
        ],
        "passage": rows["passage"].take(row_indices),
        "start": spans.field("start"),
        "copies": rows["copies"].take(row_indices),
    }


def verify_spans(candidates: DataFrame, passages: DataFrame) -> DataFrame:
    """Filter each ``passage``'s candidate ``spans`` to those whose words also occur at another position."""
    schema = "content binary, passage bigint, start int, copies bigint"
    digests = map_chunks(
        passages.select("passage", "copies", "text").join(candidates, "passage"),
        _span_digests,
        schema,
    )
    false_positives = (
        digests.groupBy("content")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("passage").alias("passage"),
            F.min("start").alias("start"),
        )
        .filter("copies = 1")
        .groupBy("passage")
        .agg(F.collect_list("start").alias("refuted"))
    )
    verified_expr = "filter(spans, span -> refuted IS NULL OR NOT array_contains(refuted, span.start))"
    return candidates.join(false_positives, "passage", "left").selectExpr(
        "passage", f"{verified_expr} AS spans"
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans. A passage's spans are never nested, so ordering by start also orders them by end."""
    starts = "filter(spans.start, (start, i) -> i = 0 OR start > get(spans, i - 1).end)"
    ends = "filter(spans.end, (end, i) -> i = size(spans) - 1 OR end < get(spans, i + 1).start)"
    return spans.withColumn(
        "spans",
        F.expr(f"zip_with({starts}, {ends}, (start, end) -> struct(start, end))"),
    )


def _find_repeated_spans(docs: DataFrame, window: int, store: Store) -> DataFrame:
    """Return the word ``spans`` to remove for each ``row_key``. Spans may overlap."""
    candidate_passages = store(_find_candidate_passages(docs, window))
    deduplicated = candidate_passages.groupBy("digest", "text").agg(
        F.count("*").alias("copies")
    )
    passages = store(
        deduplicated.withColumn("passage", F.monotonically_increasing_id())
    )

    occurrences = build_edge_occurrences(passages, window)
    paths = store(compact_paths(store(find_repeated_edges(occurrences))))
    span = F.struct(
        "start", (F.col("start") + F.col("n_edges") + (window - 1)).alias("end")
    )
    path_matches = salted_join(
        occurrences.select("edge", "passage", "start"), paths, ["edge"]
    )
    candidate_spans = store(
        path_matches.groupBy("passage").agg(
            F.sort_array(F.collect_list(span)).alias("spans")
        )
    )
    verified = _merge_overlapping_spans(verify_spans(candidate_spans, passages)).join(
        passages.select("passage", "digest"), "passage"
    )

    doc_spans_expr = "transform(spans, span -> struct(span.start + first_word AS start, span.end + first_word AS end))"
    doc_matches = salted_join(
        candidate_passages.select("digest", "row_key", "first_word"),
        verified,
        ["digest"],
    )
    return doc_matches.groupBy("row_key").agg(
        F.flatten(F.collect_set(F.expr(doc_spans_expr))).alias("spans")
    )


def _remove_spans(rows: pa.RecordBatch) -> dict[str, Any]:
    words = Words.split(rows["text"])
    spans, offsets = from_lists(rows["spans"])
    base = words.offsets[offsets_to_parent_indices(offsets)]
    is_removed = coverage_mask(
        base + spans.field("start").to_numpy(),
        base + spans.field("end").to_numpy(),
        len(words.starts),
    )
    row_indices, starts, ends = _find_true_runs(is_removed, words.offsets)
    span_offsets = np.searchsorted(row_indices, np.arange(len(words.offsets)))

    texts = rows["text"].cast(pa.binary()).to_pylist()
    byte_starts = words.starts[starts] - words.bounds[row_indices]
    byte_ends = words.ends[ends - 1] - words.bounds[row_indices]
    for row in np.unique(row_indices):
        row_slice = slice(span_offsets[row], span_offsets[row + 1])
        head, *rest = (
            texts[row][start:end]
            for start, end in zip(
                [0, *byte_ends[row_slice]], [*byte_starts[row_slice], None]
            )
        )
        texts[row] = b"".join([head, *(segment.lstrip() for segment in rest)]).strip()
    removed_spans = to_structs(
        start=starts - words.offsets[row_indices], end=ends - words.offsets[row_indices]
    )
    return {
        "text": pa.array(texts, pa.binary()).view(pa.string()),
        "n_words": words.counts,
        "n_removed": totals(ends - starts, span_offsets),
        "removed_spans": to_lists(removed_spans, span_offsets),
    }


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, report: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs at least twice from ``text``, preserving all rows.

    All occurrences are removed, even within a single text, so duplicate texts and rows of at least ``window`` words
    become empty. Duplicates are detected on the original input only. Modified texts are trimmed but otherwise keep
    their formatting. Other texts, including null, empty and short ones, are unchanged. ``doc_id`` may be null or
    non-unique.

    If ``report`` is true, add the columns ``n_words``, ``n_removed`` and ``removed_spans`` (half-open ranges of word
    indices), replacing any existing columns with those names.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    with working_tables() as store:
        repeated_spans = stored(_find_repeated_spans(docs, window, store))
    key_col = unique_column_name(docs, "_row_key")
    spans_col = unique_column_name(docs, "_spans")
    # The spans are much smaller than the texts, and a shuffle hash join avoids sorting the texts.
    joined = docs.join(
        repeated_spans.toDF(key_col, spans_col).hint("shuffle_hash"),
        row_key() == F.col(key_col),
        "left",
    )
    schema = "text string" + (
        f", n_words bigint, n_removed bigint, removed_spans {_SPANS_TYPE}"
        if report
        else ""
    )
    deduplicated = kernel_column(
        docs.sparkSession,
        _remove_spans,
        schema,
        text=text_column(),
        spans=F.col(spans_col),
    )
    return with_struct_fields(joined, deduplicated).drop(key_col, spans_col)
