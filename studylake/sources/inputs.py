"""Readers for Parquet inputs. Each table is a file or folder named ``<table>.parquet`` in the input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from studylake.session import input_bytes, task_slots
from studylake.storage.location import Location

# Maximum compressed input bytes per task slot in a micro-batch.
BATCH_BYTES_PER_SLOT = 64 << 20
# Spark's minimum file split size. JSON parsing benefits from much smaller tasks.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 160 << 10


def read_table(spark: SparkSession, folder: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{folder}/{table}.parquet")


def read_ip_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-overlapping IPv4 ranges, each with a region string formatted as ``country|0|province|city|isp``."""
    return read_table(
        spark,
        folder,
        "ip_regions",
        "start_ip bigint, end_ip bigint, region_text string",
    )


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a small Parquet input if that at least doubles its parallelism. Larger inputs aren't shuffled."""
    size_bytes = input_bytes(df)
    num_tasks = min(task_slots(df.sparkSession), size_bytes // _MIN_BYTES_PER_TASK)
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return (
        df.repartition(num_tasks, "_metadata.row_index")
        if num_tasks >= 2 * num_splits
        else df
    )


def bounded_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Return a file stream reader that limits micro-batches by file count if given, otherwise by size."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_SLOT * task_slots(spark))


def stream_table(
    spark: SparkSession,
    folder: str,
    table: str,
    schema: str,
    files_per_batch: int | None,
) -> DataFrame:
    """Read a table as a stream, starting from its oldest file."""
    path = f"{folder}/{table}.parquet"
    # The file stream source accepts a single file only if its path is a glob pattern.
    pattern = (
        f"{folder}/{{{table}.parquet}}" if Location(spark, path).is_file() else path
    )
    return bounded_reader(spark, schema, files_per_batch).parquet(pattern)
