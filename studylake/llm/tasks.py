"""Helpers for running vectorized kernels in Spark tasks and attaching the results to their source rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studylake.llm.arrays import lengths_to_offsets, run_offsets
from studylake.session import session_settings
from studylake.storage.scratch import materialize, materialized, ship_library

CHUNK_BYTES = 2 << 20
ROW_KEY_TYPE = "struct<id_hash: bigint, text_hash: bigint>"
_CHUNK_ROWS = 4096
_STORE_SETTINGS = {
    # Kernels process a few megabytes at a time, so larger batches would waste memory in both the JVM and Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Shuffle files are no longer needed once a step's result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

Kernel = Callable[[pa.RecordBatch], Mapping[str, Any]]
"""A vectorized function that takes a record batch and returns output columns keyed by name."""

Store = Callable[[DataFrame], DataFrame]
"""A function that materializes a DataFrame and returns the stored copy."""


def _iter_chunks(
    batch: pa.RecordBatch, sized_by: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices of roughly ``chunk_bytes``. Rows are never split, regardless of their size."""
    byte_offsets = lengths_to_offsets(
        pc.binary_length(batch[sized_by]).fill_null(0).to_numpy()
    )[:-1]
    for start, end in pairwise(
        run_offsets(
            byte_offsets // chunk_bytes, np.arange(len(byte_offsets)) // _CHUNK_ROWS
        )
    ):
        yield batch.slice(start, end - start)


def _release_memory() -> None:
    """Release unused memory to the OS, so that workers don't retain the peak allocations of earlier operators."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _wrap_kernel(
    spark: SparkSession, kernel: Kernel, schema: str
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda batch: pa.RecordBatch.from_pydict(dict(kernel(batch)), arrow_schema)


def map_chunks(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    sized_by: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply a kernel to each chunk of a DataFrame."""
    run_kernel = _wrap_kernel(df.sparkSession, kernel, schema)

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(run_kernel, _iter_chunks(batch, sized_by, chunk_bytes))
            _release_memory()

    return df.mapInArrow(process_chunks, schema)


def map_tasks(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping[str, Any]]],
    schema: str,
) -> DataFrame:
    """Apply a generator kernel to the batches of each partition. Missing output columns are filled with nulls."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            nulls = dict.fromkeys(
                arrow_schema.names, [None] * max(map(len, columns.values()))
            )
            yield pa.RecordBatch.from_pydict({**nulls, **columns}, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(groups: GroupedData, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel to each group. The caller must ensure that group sizes are bounded."""
    run_kernel = _wrap_kernel(groups.session, kernel, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [run_kernel(pa.concat_batches(group.to_batches()))]
        )

    return groups.applyInArrow(process_group, schema)


def kernel_column(
    spark: SparkSession, kernel: Kernel, schema: str, **inputs: Column
) -> Column:
    """Build a struct column from a kernel that returns one row per input row. Chunks are sized by the first input."""
    run_kernel = _wrap_kernel(spark, kernel, schema)
    names = list(inputs)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = _iter_chunks(
            pa.record_batch(list(columns), names), names[0], CHUNK_BYTES
        )
        results = pa.concat_arrays(
            [run_kernel(chunk).to_struct_array() for chunk in chunks]
        )
        _release_memory()
        return results

    # Mark the UDF as nondeterministic, or a filter on one field would evaluate the kernel twice.
    return F.arrow_udf(process_batch, schema).asNondeterministic()(*inputs.values())


def text_column(name: str = "text") -> Column:
    """Cast a column to string. Also handles columns that contain only untyped nulls."""
    return F.col(name).cast("string").alias(name)


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length(text_column()))).first()[0] or 0


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Hash a row's ID and text into a non-null 128-bit key. Duplicate texts with different IDs get different keys."""
    return F.struct(
        F.xxhash64(id_col).alias("id_hash"),
        F.xxhash64(text_column(text_col)).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "_fields")
    with_struct = df.withColumn(name, struct_col)
    return with_struct.withColumns(
        {f: F.col(name)[f] for f in with_struct.schema[name].dataType.names}
    ).drop(name)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared scratch directory for the lifetime of the application."""
    with session_settings(df.sparkSession, _STORE_SETTINGS):
        return materialize(df)


@contextmanager
def working_tables() -> Iterator[Store]:
    """Yield a function like :func:`stored` for temporary tables scoped to the ``with`` block."""
    with ExitStack() as stack:

        def store(df: DataFrame) -> DataFrame:
            with session_settings(df.sparkSession, _STORE_SETTINGS):
                return stack.enter_context(materialized(df))

        yield store
