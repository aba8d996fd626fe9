"""Build each document's set of word shingles, pruned to those shared with at least one other document.

Most shingles occur in only one document. They count towards its set size, but can't be in an intersection. Shingles are
therefore shuffled to compute their corpus-wide document frequency, and only shared ones are kept. No text is shuffled.
"""

from __future__ import annotations

from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.llm.arrays import (
    splitmix64,
    downcast_unsigned,
    ranges,
    run_offsets,
    argsort_hashes,
    to_lists,
    to_structs,
    totals,
)
from studylake.llm.shards import (
    BLOCKS_SCHEMA,
    PARTITION_CHUNK_BYTES,
    Records,
    Shards,
    concat_blocks,
)
from studylake.llm.tasks import (
    ROW_KEY_TYPE,
    map_chunks,
    row_key,
    count_text_bytes,
    text_column,
)
from studylake.llm.text import Words

# Record layout: (kind, output_shard, row_id, key, check, count). A chunk's rows are reassembled in `output_shard`.
_COUNT_RECORD = 0  # Shingle `key` occurs in `count` rows of a chunk, first in `row_id`. Returned with the corpus total.
_MEMBER_RECORD = 1  # An additional row in the same chunk that contains the shingle.
_SIZE_RECORD = 2  # The row with row key (`key`, `check`) has `count` shingles.


def _distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (shingle hash, document index) pairs.

    A text with at least one but fewer than ``size`` words is treated as a single shingle.
    """
    words = Words.split(texts, lower_ascii=True)
    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    doc_indices = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    shingles = words.phrase_hashes(
        ranges(words.offsets[:-1], counts), np.minimum(words.counts, size)[doc_indices]
    )
    order = argsort_hashes(shingles)
    shingles = shingles[order]
    doc_indices = doc_indices[order]
    first_indices = run_offsets(shingles, doc_indices)[:-1]
    return shingles[first_indices], doc_indices[first_indices]


def _partition_shingles(
    shards: Shards, size: int, rows: pa.RecordBatch
) -> dict[str, Any]:
    """Partition a chunk's shingles into blocks, pre-aggregating counts so that frequent shingles don't cause skew."""
    shingles, doc_indices = _distinct_shingles(rows["text"], size)
    row_ids = rows["row"].to_numpy()
    output_shard = shards.of(splitmix64(row_ids[:1]))[0]

    def build_blocks(
        shard_ids: np.ndarray, *record: np.ndarray | int
    ) -> dict[str, Any]:
        shard_ids, *columns = np.broadcast_arrays(
            shard_ids, *(downcast_unsigned(np.asarray(field)) for field in record)
        )
        return shards.deal(shard_ids, columns)

    runs = run_offsets(shingles)
    first_indices = runs[:-1]
    duplicate_indices = np.delete(np.arange(len(shingles)), runs[:-1])
    id_hashes, text_hashes = (
        field.to_numpy().view(np.uint64) for field in rows["row_key"].flatten()
    )
    return concat_blocks(
        build_blocks(
            shards.of(shingles[first_indices]),
            _COUNT_RECORD,
            output_shard,
            row_ids[doc_indices[first_indices]],
            shingles[first_indices],
            0,
            np.diff(runs),
        ),
        build_blocks(
            output_shard,
            _MEMBER_RECORD,
            output_shard,
            row_ids[doc_indices[duplicate_indices]],
            shingles[duplicate_indices],
            0,
            0,
        ),
        build_blocks(
            output_shard,
            _SIZE_RECORD,
            output_shard,
            row_ids,
            id_hashes,
            text_hashes,
            np.bincount(doc_indices, minlength=len(row_ids)),
        ),
    )


def _count_shared_shingles(shards: Shards, _: int, records: Records) -> dict[str, Any]:
    """Count a shard's shingles, drop those unique to one document, and route other records to their output shards."""
    kind, output_shard, row_id, key, check, count = records
    count_indices = np.flatnonzero(kind == _COUNT_RECORD)
    count_indices = count_indices[argsort_hashes(key[count_indices].astype(np.uint64))]
    runs = run_offsets(key[count_indices])
    doc_frequency = np.repeat(totals(count[count_indices], runs), np.diff(runs))
    passthrough_indices = np.flatnonzero(kind != _COUNT_RECORD)
    output_indices = np.concatenate(
        [count_indices[doc_frequency > 1], passthrough_indices]
    )
    counts = np.concatenate(
        [doc_frequency[doc_frequency > 1], count[passthrough_indices].astype(np.int64)]
    )
    return shards.deal(
        output_shard[output_indices],
        [
            kind[output_indices],
            row_id[output_indices],
            key[output_indices],
            check[output_indices],
            counts,
        ],
    )


def _assemble_shingle_sets(_: int, records: Records) -> dict[str, Any]:
    kind, row_id, key, check, count = records
    key = key.astype(np.uint64, copy=False)
    check = check.astype(np.uint64, copy=False)
    size_indices = np.flatnonzero(kind == _SIZE_RECORD)
    shingle_indices = np.flatnonzero(kind != _SIZE_RECORD)
    size_indices = size_indices[np.argsort(row_id[size_indices])]
    shingle_indices = shingle_indices[argsort_hashes(key[shingle_indices])]
    runs = run_offsets(key[shingle_indices])
    doc_frequency = np.repeat(
        np.maximum.reduceat(count[shingle_indices], runs[:-1]), np.diff(runs)
    )
    doc_indices = downcast_unsigned(
        np.searchsorted(row_id[size_indices], row_id[shingle_indices])
    )
    order = np.lexsort((doc_frequency, doc_indices))
    offsets = np.searchsorted(doc_indices[order], np.arange(len(size_indices) + 1))
    return {
        "row_key": to_structs(
            id_hash=key[size_indices].view(np.int64),
            text_hash=check[size_indices].view(np.int64),
        ),
        "n_shingles": count[size_indices].astype(np.int64),
        "shared": to_lists(key[shingle_indices[order]].view(np.int64), offsets),
        "commonness": totals(np.frexp(doc_frequency[order].astype(float))[1], offsets),
    }


def find_shared_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    """For each row of ``docs``, return its ``row_key``, its shingle set size ``n_shingles``, and:

    - ``shared``: the 64-bit hashes of its shingles that occur in other rows, by ascending document frequency, then hash
    - ``commonness``: the sum of the bit lengths of their document frequencies
    """
    shards = Shards.for_text(docs.sparkSession, count_text_bytes(docs))
    # Sort so that row ids are deterministic across task retries.
    sorted_docs = docs.select(
        row_key().alias("row_key"), text_column()
    ).sortWithinPartitions(F.xxhash64("row_key"))
    indexed_docs = sorted_docs.withColumn("row", F.monotonically_increasing_id())
    shingle_blocks = map_chunks(
        indexed_docs,
        partial(_partition_shingles, shards, shingle_words),
        BLOCKS_SCHEMA,
        chunk_bytes=PARTITION_CHUNK_BYTES,
    )
    frequency_blocks = shards.reduce(
        shingle_blocks, partial(_count_shared_shingles, shards), BLOCKS_SCHEMA
    )
    schema = f"row_key {ROW_KEY_TYPE}, n_shingles bigint, shared array<bigint>, commonness bigint"
    return shards.reduce(frequency_blocks, _assemble_shingle_sets, schema)
