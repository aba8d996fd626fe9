"""Arrays that tasks write to the shared folder and that workers memory-map.

The data never passes through the driver, and all workers on a node share one copy in the page cache.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from studylake.llm.arrays import (
    distinct,
    hash_rows,
    downcast_unsigned,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    argsort_hashes,
    to_lists,
)
from studylake.llm.shards import Records, Shards
from studylake.storage.location import Location
from studylake.storage.scratch import scratch_folder

FILES_SCHEMA = "file int, content binary"
_LOCAL_SCHEME = "file:"
_KEYS_PER_BUCKET_BITS = 4


@lru_cache(maxsize=64)
def _list_files(folder: Path, expected_count: int) -> dict[int, Path]:
    files = {
        int(file.parent.name.removeprefix("file=")): file
        for file in folder.glob("file=*/part-*")
    }
    if len(files) != expected_count:
        raise FileNotFoundError(
            f"{folder} has {len(files)} of {expected_count} files; is it shared by all executors?"
        )
    return files


@lru_cache(maxsize=1 << 15)
def _memory_map_file(path: Path) -> dict[str, np.ndarray]:
    with pa.memory_map(str(path)) as file:
        batch = pa.ipc.open_stream(file).read_next_batch()
    return {
        name: batch[name].values.to_numpy(zero_copy_only=True)
        for name in batch.schema.names
    }


def _serialize(arrays: Mapping[str, np.ndarray], sink: pa.NativeFile) -> None:
    batch = pa.record_batch(
        {
            name: to_lists(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
    )
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)


def _write_contents(files_df: DataFrame, uri: str) -> None:
    """Write raw bytes using Spark's text format. The newline it appends falls after the end of the Arrow stream."""
    files_df.selectExpr("file", "string(content)").write.mode("append").partitionBy(
        "file"
    ).text(uri, compression="none")


@dataclass(frozen=True)
class ArrayFiles:
    """A folder of numbered Arrow files, each containing named arrays.

    If the shared folder is mounted, tasks write and memory-map the files in place. On any other file system, Spark
    writes the files and copies them to each executor, so Python needs no storage client or credentials.
    """

    uri: str
    count: int = 0

    @classmethod
    def create(cls, spark: SparkSession) -> ArrayFiles:
        """Create a scratch folder that lasts until the application ends."""
        return cls(scratch_folder(spark).uri)

    def write(self, file_id: int, arrays: Mapping[str, np.ndarray]) -> dict[str, list]:
        """Write one file from a task and return its ``FILES_SCHEMA`` row. The write is atomic and safe to retry."""
        if not self._is_mounted:
            _serialize(arrays, content := pa.BufferOutputStream())
            return {"file": [file_id], "content": [content.getvalue().to_pybytes()]}
        temp_path = self._local_folder / f"file={file_id}" / f"{uuid4().hex}.draft"
        temp_path.parent.mkdir(exist_ok=True)
        with pa.OSFile(str(temp_path), "wb") as file:
            _serialize(arrays, file)
        temp_path.replace(temp_path.with_name("part-0.arrows"))
        return {"file": [file_id], "content": [None]}

    def finished(self, materialized_df: DataFrame) -> ArrayFiles:
        """Finalize the files for reading, given a materialized DataFrame of the rows returned by :meth:`write`."""
        files_df = materialized_df.filter("file IS NOT NULL")
        if not self._is_mounted:
            _write_contents(files_df, self.uri)
        return replace(self, count=files_df.count()).attached(files_df.sparkSession)

    def attached(self, spark: SparkSession) -> ArrayFiles:
        """Make the finalized files available for an application's workers to memory-map."""
        if self.count and not self._is_mounted:
            spark.sparkContext.addFile(self.uri, recursive=True)
        return self

    def copy_into(self, parent: Location) -> str:
        """Copy the files to a new folder under ``parent`` with a Spark job, and return the folder name."""
        name = f"arrays-{uuid4().hex}"
        if self.count:
            files_df = parent.spark.read.format("binaryFile").load(
                self.uri, pathGlobFilter="part-*"
            )
            _write_contents(files_df, (parent / name).uri)
        return name

    @property
    def _is_mounted(self) -> bool:
        return self.uri.startswith(_LOCAL_SCHEME)

    @property
    def _local_folder(self) -> Path:
        name = self.uri.rpartition("/")[2]
        return Path(
            self.uri.removeprefix(_LOCAL_SCHEME)
            if self._is_mounted
            else SparkFiles.get(name)
        )

    def numbers(self) -> Collection[int]:
        return _list_files(self._local_folder, self.count).keys() if self.count else ()

    def mapped(self, file_id: int) -> dict[str, np.ndarray]:
        return _memory_map_file(_list_files(self._local_folder, self.count)[file_id])


@dataclass(frozen=True)
class HashTable:
    """Maps 64-bit hashes to rows of ``width`` counts, using one sorted array of hashes per bundle of shards.

    A directory maps a hash's leading bits to a bucket of about a dozen entries, so only the next ``key_bits`` are
    stored. The false positive rate is about 1 in 300 million with 32 bits, and zero with 64. Rows are
    dictionary-encoded. Lookups have a fixed cost per file accessed, which is why each file holds a whole bundle.
    """

    files: ArrayFiles
    shards: Shards
    width: int
    key_bits: int = 32

    def split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split each hash into its bucket index within the file and its stored key."""
        shifted_hashes = hashes << np.uint64(self.shards.bundles.bits)
        keys = (shifted_hashes << np.uint64(bucket_bits)) >> np.uint64(
            64 - self.key_bits
        )
        return (shifted_hashes >> np.uint64(64 - bucket_bits)).view(
            np.int64
        ), keys.astype(f"uint{self.key_bits}")

    def fill(
        self,
        blocks: DataFrame,
        kernel: Callable[[TableFile, int, Records], Iterator[Mapping[str, Any]]],
        schema: str,
    ) -> DataFrame:
        """Populate the files by running ``kernel`` on each shard. Return its output plus the ``FILES_SCHEMA`` rows."""

        def process_bundle(
            bundle: int, shards: Iterator[tuple[int, Records]]
        ) -> Iterator[Mapping[str, Any]]:
            file = TableFile(self)
            for shard, records in shards:
                yield from kernel(file, shard, records)
            yield self.files.write(bundle, file.arrays())

        return self.shards.reduce_bundles(
            blocks, process_bundle, f"{FILES_SCHEMA}, {schema}"
        )

    def finished(self, materialized_df: DataFrame) -> HashTable:
        return replace(self, files=self.files.finished(materialized_df))

    def lookup(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one row per distinct hash (zeros if missing), and each input hash's index into those rows."""
        sort_indices = argsort_hashes(hashes)
        sorted_hashes = hashes[sort_indices]
        runs = run_offsets(sorted_hashes)
        unique_hashes = sorted_hashes[runs[:-1]]
        inverse = np.empty(len(hashes), np.int64)
        inverse[sort_indices] = offsets_to_parent_indices(runs)
        rows = np.zeros((len(unique_hashes), self.width))
        bundles = self.shards.bundles.of(unique_hashes)
        file_ids = self.files.numbers()
        for start, end in pairwise(run_offsets(bundles).tolist()):
            if (bundle := int(bundles[start])) in file_ids:
                self._search(
                    self.files.mapped(bundle), unique_hashes[start:end], rows[start:end]
                )
        return rows, inverse

    def _search(
        self, arrays: Mapping[str, np.ndarray], hashes: np.ndarray, out: np.ndarray
    ) -> None:
        directory = arrays["directory"]
        stored_keys = arrays["keys"]
        buckets, keys = self.split(hashes, len(directory).bit_length() - 1)
        low = directory[buckets].astype(np.int64)
        high = directory[buckets + 1].astype(np.int64) - 1
        # Vectorized binary search across buckets: `low` advances to the last stored key <= the search key.
        for bit in reversed(range(int((high - low).max(initial=0)).bit_length())):
            probe = np.minimum(low + (1 << bit), high)
            low = np.maximum(low, probe * (stored_keys[probe] <= keys))
        is_found = (low <= high) & (stored_keys.take(low, mode="clip") == keys)
        out[:] = (
            arrays["rows"]
            .reshape(-1, self.width)
            .take(arrays["codes"].take(low, mode="clip"), axis=0)
        )
        out[np.flatnonzero(~is_found)] = 0


class TableFile:
    """Builds one file of a :class:`HashTable` within a task. Shards are buffered only in their compact encoding."""

    def __init__(self, table: HashTable) -> None:
        self._table = table
        self._bucket_sizes = np.zeros(0, np.int64)
        self._shards: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, sorted_hashes: np.ndarray, columns: Sequence[np.ndarray]) -> None:
        """Append the next shard. Shards are similar in size, so the bucket count is derived from the first one."""
        if not self._shards:
            expected_bits = (
                len(sorted_hashes).bit_length() + self._table.shards.bundle_bits
            )
            self._bucket_sizes = np.zeros(
                1 << max(1, expected_bits - _KEYS_PER_BUCKET_BITS), np.int64
            )
        buckets, keys = self._table.split(
            sorted_hashes, len(self._bucket_sizes).bit_length() - 1
        )
        runs = run_offsets(buckets)
        self._bucket_sizes[buckets[runs[:-1]]] += np.diff(runs)
        unique_indices, codes = distinct(hash_rows(columns))
        self._shards.append(
            (
                keys,
                downcast_unsigned(codes),
                np.column_stack([column[unique_indices] for column in columns]),
            )
        )

    def arrays(self) -> dict[str, np.ndarray]:
        keys, codes, rows = zip(*self._shards)
        all_rows = np.concatenate(rows)
        unique_indices, merged_codes = distinct(hash_rows(all_rows.T))
        code_mappings = np.split(
            downcast_unsigned(merged_codes),
            lengths_to_offsets([len(shard_rows) for shard_rows in rows])[1:-1],
        )
        return {
            "directory": lengths_to_offsets(self._bucket_sizes).astype(np.int32),
            "keys": np.concatenate(keys),
            "codes": np.concatenate(
                [
                    mapping[shard_codes]
                    for mapping, shard_codes in zip(code_mappings, codes)
                ]
            ),
            "rows": downcast_unsigned(all_rows[unique_indices].ravel()),
        }
