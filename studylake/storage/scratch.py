"""Intermediate tables in the cluster's shared checkpoint directory.

DataFrames that are reused or feed an iterative algorithm are materialized there once. This truncates their lineage,
gives the optimizer accurate size statistics and protects against executor loss.
"""

from __future__ import annotations

import io
import tempfile
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from importlib.resources import files
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from studylake.session import is_local
from studylake.storage.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    path = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return Location(spark, path)
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="studylake-"))
    return shared_folder(spark)


def scratch_folder(spark: SparkSession) -> Location:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    scratch_dir = shared_folder(spark) / f"studylake-{uuid4().hex}"
    scratch_dir.file_system.mkdirs(scratch_dir.hadoop_path)
    scratch_dir.file_system.deleteOnExit(scratch_dir.hadoop_path)
    return scratch_dir


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so they can import it even if it is installed only on the driver."""
    package_name = __package__.partition(".")[0]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        stack = [(package_name, files(package_name))]
        while stack:
            path, entry = stack.pop()
            if entry.is_dir():
                stack += [(f"{path}/{child.name}", child) for child in entry.iterdir()]
            elif path.endswith(".py"):
                zip_file.writestr(path, entry.read_bytes())
    scratch_dir = scratch_folder(spark)
    zip_location = scratch_dir / f"{scratch_dir.hadoop_path.getName()}.zip"
    zip_location.create(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_location.hadoop_path.toUri().toString())


def _write_and_read_back(df: DataFrame, location: Location) -> DataFrame:
    df.write.mode("append").parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(location.path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame backed by the written files."""
    return _write_and_read_back(df, scratch_folder(df.sparkSession))


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric (0 if null) observed in the same pass.

    Retried tasks may be counted twice, so a count or sum is an upper bound.
    """
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"] or 0


@contextmanager
def passing_folder(spark: SparkSession) -> Iterator[Location]:
    """Yield a temporary path under the checkpoint directory and delete it when the ``with`` block exits."""
    temp_dir = shared_folder(spark) / f"studylake-{uuid4().hex}"
    try:
        yield temp_dir
    finally:
        temp_dir.file_system.delete(temp_dir.hadoop_path, True)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` for the duration of a ``with`` block. Intended for long-running jobs."""
    with passing_folder(df.sparkSession) as temp_dir:
        yield _write_and_read_back(df, temp_dir)
