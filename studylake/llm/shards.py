"""Sharded group-by for workloads with one small record per word of the corpus.

Shuffling such a record as a Spark row costs several times its size. Instead, each map task packs all records for the
same shard into one compressed block, Spark shuffles the blocks, and each reduce task unpacks one shard at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from studylake.llm.arrays import (
    splitmix64,
    downcast_unsigned,
    lengths_to_offsets,
    run_offsets,
)
from studylake.llm.tasks import map_groups, map_tasks
from studylake.session import task_slots

BLOCKS_SCHEMA = "cell bigint, block binary"
# The amount of text partitioned at a time, and the maximum amount of input text per shard.
PARTITION_CHUNK_BYTES = 4 << 20
SHARD_TEXT_BYTES = 7 << 20
_MAX_TASKS = 1 << 17
# Target 32 bundles, capped at 16 shards each, at which point a bundle covers about as much text as an input split.
_TARGET_BUNDLE_COUNT_BITS = 5
_MAX_BUNDLE_SIZE_BITS = 4

Records = Sequence[np.ndarray]
"""Equal-length columns of non-negative integers."""


def _pack(records: Records, offsets: np.ndarray) -> list[bytes]:
    """Serialize each range of records into a block. Each byte plane of each column is compressed separately."""
    widths = [(int(column.max(initial=0)).bit_length() + 7) // 8 for column in records]
    planes = [
        (column >> 8 * byte).astype(np.uint8)
        for column, width in zip(records, widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for start, end in pairwise(offsets.tolist()):
        stream = compressor.compressobj(size=(end - start) * len(planes))
        parts = [(end - start).to_bytes(4, "little"), bytes([len(widths), *widths])]
        for plane in planes:
            parts += [
                stream.compress(plane[start:end]),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        blocks.append(b"".join([*parts, stream.flush()]))
    return blocks


def _unpack(blocks: list[bytes]) -> list[np.ndarray]:
    header_size = 5 + blocks[0][4]
    offsets = lengths_to_offsets(
        [int.from_bytes(block[:4], "little") for block in blocks]
    ).tolist()
    max_widths = np.max(
        [list(block[5:header_size]) for block in blocks], axis=0
    ).tolist()
    columns = [
        np.zeros(offsets[-1], np.min_scalar_type(256**width - 1))
        for width in max_widths
    ]
    column_planes = [
        column.view(np.uint8).reshape(len(column), -1).T for column in columns
    ]
    decompressor = zstandard.ZstdDecompressor()
    for block, (start, end) in zip(blocks, pairwise(offsets)):
        planes = iter(
            np.frombuffer(
                decompressor.decompress(block[header_size:]), np.uint8
            ).reshape(-1, end - start)
        )
        for target, width in zip(column_planes, block[5:header_size]):
            for byte in range(width):
                target[byte, start:end] = next(planes)
    return columns


@dataclass(frozen=True)
class Shards:
    """Partitions the 64-bit hash space into ``2 ** bits`` equal ranges.

    A task splits its records into at most ``2 ** hop_bits`` blocks. If there are more shards than that, records go
    through multiple shuffles, each narrowing their shard range, so that blocks stay large at any corpus size.

    A bundle is a group of ``2 ** bundle_bits`` adjacent shards, for output that is best stored in a few large parts.
    """

    bits: int
    hop_bits: int = 9
    bundle_bits: int = 0

    @classmethod
    def for_text(cls, spark: SparkSession, text_bytes: int) -> Shards:
        """Choose enough shards to use every core and limit each shard to about a million words."""
        min_shards = max(2, task_slots(spark), -(-text_bytes // SHARD_TEXT_BYTES))
        bits = (min_shards - 1).bit_length()
        return cls(
            bits,
            bundle_bits=min(
                max(0, bits - _TARGET_BUNDLE_COUNT_BITS), _MAX_BUNDLE_SIZE_BITS
            ),
        )

    @property
    def bundles(self) -> Shards:
        return Shards(self.bits - self.bundle_bits)

    def __len__(self) -> int:
        return 1 << self.bits

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return downcast_unsigned(hashes >> np.uint64(64 - self.bits))

    def deal(
        self, shard_ids: np.ndarray, records: Records, hop: int = 1
    ) -> dict[str, Any]:
        """Partition records by shard range into ``BLOCKS_SCHEMA`` rows for one shuffle hop. Runs inside a task."""
        remaining_bits = max(0, self.bits - hop * self.hop_bits)
        targets = downcast_unsigned(shard_ids.astype(np.int64) >> remaining_bits)
        order = np.argsort(targets, kind="stable")
        offsets = run_offsets(targets[order])
        # A range of N shards spans N cells. Derive the salt from the records so a retried task picks the same cell.
        salt = (
            int(splitmix64(shard_ids).sum()) % (1 << remaining_bits)
            if remaining_bits
            else 0
        )
        cells = (targets[order[offsets[:-1]]].astype(np.int64) << remaining_bits) + salt
        return {
            "cell": cells.tolist(),
            "block": _pack(
                [column[order] for column in (shard_ids, *records)], offsets
            ),
        }

    def reduce(
        self,
        blocks: DataFrame,
        kernel: Callable[[int, Records], Mapping[str, Any]],
        schema: str,
    ) -> DataFrame:
        """Apply ``kernel`` to each shard's id and records, and return its output rows. Empty shards are skipped."""

        def reduce_shard(batch: pa.RecordBatch) -> Mapping[str, Any]:
            return kernel(
                batch["cell"][0].as_py(), _unpack(batch["block"].to_pylist())[1:]
            )

        return map_groups(self._cells(self._addressed(blocks)), reduce_shard, schema)

    def reduce_bundles(
        self,
        blocks: DataFrame,
        kernel: Callable[
            [int, Iterator[tuple[int, Records]]], Iterator[Mapping[str, Any]]
        ],
        schema: str,
    ) -> DataFrame:
        """Apply the generator ``kernel`` to each bundle's id and shards, unpacking one shard at a time."""

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Mapping[str, Any]]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["cell"].to_pylist(), batch["block"])
            )
            for bundle_id, bundle_rows in groupby(
                rows, lambda row: row[0] >> self.bundle_bits
            ):
                packed = (
                    (shard_id, [block.as_py() for _, block in shard_rows])
                    for shard_id, shard_rows in groupby(bundle_rows, itemgetter(0))
                )
                yield from kernel(
                    bundle_id,
                    (
                        (shard_id, _unpack(shard_blocks)[1:])
                        for shard_id, shard_blocks in packed
                    ),
                )

        num_partitions = min(len(self.bundles), _MAX_TASKS)
        partition_id = (F.shiftright("cell", self.bundle_bits) % num_partitions).cast(
            "int"
        )
        sorted_blocks = (
            self._addressed(blocks)
            .repartitionById(num_partitions, partition_id)
            .sortWithinPartitions("cell")
        )
        return map_tasks(sorted_blocks, reduce_partition, schema)

    def halves(self, blocks: DataFrame) -> list[DataFrame]:
        """Split blocks into the lower and upper halves of the shard range, which can be reduced sequentially."""
        is_lower_half = F.col("cell") < len(self) // 2
        return [blocks.filter(is_lower_half), blocks.filter(~is_lower_half)]

    def _addressed(self, blocks: DataFrame) -> DataFrame:
        """Apply all shuffles except the last, after which each block's cell equals its shard id."""
        for hop in range(2, -(-self.bits // self.hop_bits) + 1):
            blocks = map_groups(
                self._cells(blocks), partial(self._forward, hop), BLOCKS_SCHEMA
            )
        return blocks

    def _cells(self, blocks: DataFrame) -> GroupedData:
        """Group blocks by cell, assigning cells to partitions round-robin. Hashing so few keys would cause skew."""
        num_partitions = min(len(self), _MAX_TASKS)
        assigned_blocks = blocks.withColumn(
            "task", (F.col("cell") % num_partitions).cast("int")
        )
        return assigned_blocks.repartitionById(num_partitions, "task").groupBy(
            "task", "cell"
        )

    def _forward(self, hop: int, batch: pa.RecordBatch) -> dict[str, Any]:
        shard_ids, *records = _unpack(batch["block"].to_pylist())
        return self.deal(shard_ids, records, hop)


def concat_blocks(*block_batches: Mapping[str, list]) -> dict[str, list]:
    """Concatenate the results of multiple :meth:`Shards.deal` calls."""
    return {
        name: [value for batch in block_batches for value in batch[name]]
        for name in ("cell", "block")
    }
