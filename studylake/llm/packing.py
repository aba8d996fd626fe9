"""Pack documents into training sequences so that similar documents are adjacent.

Each document's token ids are feature-hashed into a vector and reduced to a few dimensions by a fixed random
projection. Documents are range-sorted by that point's Hilbert curve index, concatenated in that order, and split into
fixed-length sequences, so only the last sequence needs padding.

Token ids are binary columns of little-endian unsigned 32-bit integers, which ``numpy.frombuffer`` can read directly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylake.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
)
from studylake.llm.tasks import map_chunks, stored, text_column
from studylake.llm.tokenization import encoder

_VECTOR_SIZE = 512


@dataclass(frozen=True)
class PackSettings:
    """``tokenizer`` is the path to a tokenizer file on the driver. ``end_id`` is appended to every document."""

    tokenizer: str
    sequence_length: int = 4096
    end_id: int = 2
    pad_id: int = 0
    dimensions: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.sequence_length < 1 or not 1 <= self.dimensions <= 31:
            raise ValueError(
                "a sequence holds at least one token, and the curve has 1 to 31 dimensions"
            )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert curve index of each row of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = list(coordinates.T.astype(np.int64))
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    for level in levels:
        for i in range(len(axes)):
            is_set = axes[i] & level > 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axes[i]) & (level - 1))
            axes[i] = axes[i] ^ swap_mask
            axes[0] = axes[0] ^ np.where(is_set, level - 1, swap_mask)
    axes = np.bitwise_xor.accumulate(axes)
    axes ^= np.bitwise_xor.reduce(
        [np.where(axes[-1] & level, level - 1, 0) for level in [*levels, 1]]
    )
    keys = np.zeros(len(coordinates), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


def compute_document_hilbert_keys(
    ids: np.ndarray, offsets: np.ndarray, settings: PackSettings
) -> np.ndarray:
    """Compute each document's Hilbert key from its token ids, independently of other documents."""
    buckets = (
        splitmix64(np.arange(int(ids.max()) + 1)) % np.uint64(_VECTOR_SIZE)
    ).astype(np.int16)
    counts = np.bincount(
        offsets_to_parent_indices(offsets) * _VECTOR_SIZE + buckets[ids],
        minlength=(len(offsets) - 1) * _VECTOR_SIZE,
    )
    # Square-root scaling down-weights frequent tokens. Mean-centering leaves only the document-specific signal.
    vectors = np.sqrt(counts.reshape(-1, _VECTOR_SIZE))
    vectors -= vectors.mean(axis=1, keepdims=True)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    projections = vectors @ np.random.RandomState(settings.seed).standard_normal(
        (_VECTOR_SIZE, settings.dimensions)
    )
    # The projections are standard normal, so this logistic approximation of the CDF makes them nearly uniform.
    bits = min(62 // settings.dimensions, 20)
    return hilbert_keys(
        (((1 << bits) - 1) / (1 + np.exp(-1.7 * projections))).astype(np.int64), bits
    )


def _to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _tokenize(
    tokenizer_definition: Broadcast,
    settings: PackSettings,
    id_dtype: str,
    rows: pa.RecordBatch,
) -> dict[str, Any]:
    ids, offsets = encoder(tokenizer_definition.value).encode(rows["text"])
    ids = np.insert(ids.astype(id_dtype), offsets[1:], settings.end_id)
    offsets = offsets + np.arange(len(offsets))
    return {
        "doc_id": rows["doc_id"],
        "text_hash": rows["text_hash"],
        "curve_key": compute_document_hilbert_keys(ids, offsets, settings),
        "doc_tokens": np.diff(offsets),
        "ids": _to_binary(ids, offsets),
    }


def _compute_token_offsets(tokenized_df: DataFrame) -> DataFrame:
    """Compute the global token offset of each ``row`` in Hilbert order. Only keys and lengths are sorted."""
    sort_keys = ["curve_key", "text_hash", "doc_id", "row"]
    partitioned_df = stored(
        tokenized_df.drop("ids")
        .repartitionByRange(*sort_keys)
        .withColumn("range", F.spark_partition_id())
    )
    partition_sizes = partitioned_df.groupBy("range").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    # The unpartitioned window only sees one row per range partition.
    partition_offsets = partition_sizes.select(
        "range",
        (F.sum("tokens").over(Window.orderBy("range")) - F.col("tokens")).alias("base"),
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    position = (
        F.col("base")
        + F.sum("doc_tokens").over(cumulative_window)
        - F.col("doc_tokens")
    )
    return partitioned_df.join(F.broadcast(partition_offsets), "range").select(
        "row", position.alias("position")
    )


def _split_at_sequence_boundaries(
    length: int, id_dtype: str, rows: pa.RecordBatch
) -> dict[str, Any]:
    # Tokenization is complete, so release the worker's tokenizer and its word cache.
    encoder.cache_clear()
    doc_offsets = rows["position"].to_numpy()
    doc_lengths = rows["doc_tokens"].to_numpy()
    n_pieces = (doc_offsets + doc_lengths - 1) // length - doc_offsets // length + 1
    doc_indices = offsets_to_parent_indices(lengths_to_offsets(n_pieces))
    sequence_ids = ranges(doc_offsets // length, n_pieces)
    starts = np.maximum(sequence_ids * length, doc_offsets[doc_indices])
    lengths = (
        np.minimum(
            (sequence_ids + 1) * length, (doc_offsets + doc_lengths)[doc_indices]
        )
        - starts
    )
    ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), id_dtype).astype("<u4")
    return {
        "doc_id": rows["doc_id"].take(doc_indices),
        "start": starts - doc_offsets[doc_indices],
        "length": lengths,
        "ids": _to_binary(ids, lengths_to_offsets(lengths)),
        "doc_tokens": doc_lengths[doc_indices],
        "sequence_id": sequence_ids,
        "offset": starts % length,
        "curve_key": rows["curve_key"].take(doc_indices),
    }


def pack_pieces(docs: DataFrame, settings: PackSettings) -> DataFrame:
    """Tokenize documents and split them at sequence boundaries, returning one row per piece.

    Each piece holds ``length`` token ``ids``, taken from ``start`` in the document and placed at ``offset`` in
    ``sequence_id``, along with the document's ``doc_id``, ``doc_tokens`` and ``curve_key``. Sequence ids are
    consecutive from 0. The result is independent of partitioning and row order: Hilbert key ties are broken by text
    hash, then by id. A null or empty ``text`` yields only the end id. Duplicate rows and rows with null ids are all
    packed, and other columns are ignored.
    """
    tokenizer_definition = Path(settings.tokenizer).read_text(encoding="utf-8")
    id_dtype = (
        "<u2"
        if max(encoder(tokenizer_definition).largest_id, settings.end_id) < 1 << 16
        else "<u4"
    )
    kernel = partial(
        _tokenize,
        docs.sparkSession.sparkContext.broadcast(tokenizer_definition),
        settings,
        id_dtype,
    )
    input_df = docs.select(
        "doc_id", text_column(), F.xxhash64(text_column()).alias("text_hash")
    )
    doc_schema = f"doc_id {input_df.dtypes[0][1]}, doc_tokens bigint, curve_key bigint, ids binary"
    tokenized_df = map_chunks(input_df, kernel, f"{doc_schema}, text_hash bigint")
    tokenized_df = stored(
        tokenized_df.withColumn("row", F.monotonically_increasing_id())
    )
    # The offsets are tiny compared to the token ids, and a shuffle hash join avoids buffering the ids in a sort.
    positioned_df = tokenized_df.join(
        _compute_token_offsets(tokenized_df).hint("shuffle_hash"), "row"
    ).drop("row", "text_hash")
    schema = (
        f"{doc_schema}, start bigint, length bigint, sequence_id bigint, offset bigint"
    )
    return map_chunks(
        positioned_df,
        partial(_split_at_sequence_boundaries, settings.sequence_length, id_dtype),
        schema,
        sized_by="ids",
    )


def assemble_sequences(pieces: DataFrame, settings: PackSettings) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, its unpadded length ``n_tokens``, and its ``pieces``.

    Each sequence is padded to the full sequence length, unless its unpadded length is a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    padded_length = f"if(bit_count(n_tokens) = 1, n_tokens, {settings.sequence_length})"
    concatenated_ids = "aggregate(parts.ids, X'', (ids, more) -> ids || more)"
    padding = settings.pad_id.to_bytes(4, "little")
    return sequences.selectExpr(
        "sequence_id",
        f"rpad({concatenated_ids}, int(4 * {padded_length}), X'{padding.hex()}') AS ids",
        "n_tokens",
        "transform(parts, part -> struct(part.offset, part.doc_id, part.start, part.length)) AS pieces",
    )
