"""Parquet tables partitioned by business day and site."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from studylake.functions.days import Days
from studylake.session import task_slots
from studylake.storage.location import Location

COMPRESSION = "snappy"
DAY_AND_SITE = ("dt", "dn")
TABLE_METADATA_FILE = "_table.json"
# High enough that table partitions rarely share a shuffle partition, so Spark can coalesce them into evenly sized tasks.
_MIN_SHUFFLE_PARTITIONS = 128
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# A value of this length fits in a directory name even if every character is escaped.
_MAX_UNHASHED_LENGTH = 80
_DIGEST_PREFIX = "__"
_FOLDER_COLUMNS = {column: f"_folder_{column}" for column in DAY_AND_SITE}

Partition = tuple[str | None, ...]


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with a nullable version of ``schema``."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )


def encode_partition_value(column: str) -> Column:
    """Encode a string column for use in partition paths, hashing values that are unsafe as directory names."""
    is_ascii = rf"length({column}) = octet_length({column}) AND NOT contains({column}, '\u0000')"
    has_valid_length = f"octet_length({column}) > 0 AND octet_length({column}) <= {_MAX_UNHASHED_LENGTH}"
    is_path_safe = f"{has_valid_length} AND {is_ascii} AND NOT startswith({column}, '{_DIGEST_PREFIX}')"
    return F.expr(
        f"if({is_path_safe}, {column}, '{_DIGEST_PREFIX}' || sha2({column}, 256))"
    )


def folder_name_of(value: str | None) -> str | None:
    """Encode a single Python value the same way as :func:`encode_partition_value`."""
    if value is None:
        return None
    is_path_safe = (
        0 < len(value) <= _MAX_UNHASHED_LENGTH and value.isascii() and "\0" not in value
    )
    if is_path_safe and not value.startswith(_DIGEST_PREFIX):
        return value
    return _DIGEST_PREFIX + hashlib.sha256(value.encode()).hexdigest()


def _parse_partition_path(folder: str) -> Partition:
    """Parse the partition values from a relative path such as ``dt=20240226/dn=campus``."""
    values = (part.partition("=")[2] for part in folder.split("/"))
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in values
    )


def _has_digest(folder: str) -> bool:
    return any(
        value and value.startswith(_DIGEST_PREFIX)
        for value in _parse_partition_path(folder)
    )


def partition_filter(partitions: Collection[Partition]) -> Column:
    """Build a predicate on ``dt`` and ``dn`` that supports partition pruning."""
    site_predicates = (
        F.col("dn").eqNullSafe(site)
        & F.col("dt").isin([dt for dt, dn in partitions if dn == site])
        for site in {dn for _, dn in partitions}
    )
    return reduce(or_, site_predicates, F.lit(False))


def cluster_for_writing(
    df: DataFrame, columns: Sequence[str] = DAY_AND_SITE
) -> DataFrame:
    """Rebalance rows by the partition columns. Large partitions are split to produce evenly sized files."""
    return df.hint(
        "rebalance", max(task_slots(df.sparkSession), _MIN_SHUFFLE_PARTITIONS), *columns
    )


def sort_for_writing(df: DataFrame, *sort_columns: str) -> DataFrame:
    """Cluster rows by day and site and sort them in output order, before broadcast joins widen them.

    Spark sorts by the partition columns on write unless the plan is already sorted by those exact columns, so the
    encoded partition columns are added here. Keep them until the write, which reuses them instead of recomputing them.
    """
    encoded_df = cluster_for_writing(df).withColumns(
        {
            name: encode_partition_value(column)
            for column, name in _FOLDER_COLUMNS.items()
        }
    )
    # Spark eliminates a sort below a join unless an operator in between is order-sensitive. This filter keeps all rows.
    return encoded_df.sortWithinPartitions(
        *_FOLDER_COLUMNS.values(), *sort_columns
    ).filter(F.monotonically_increasing_id() >= 0)


class PartitionedTable:
    """A table written with dynamic partition overwrite, which makes every write idempotent.

    The schema is stored alongside the data, so partition values stay strings (``00000000`` is not inferred as 0)
    and an empty table retains its columns. Writes to a directory containing unrelated data are rejected.

    Partition values never cause a write to fail. A value that is unsafe as a directory name is hashed in the path,
    stored in an ``exact_<name>`` column of the data files, and restored on read.
    """

    def __init__(self, location: Location, partition_by: Sequence[str] = DAY_AND_SITE):
        self.location = location
        self.partition_by = tuple(partition_by)
        self._declaration = location / TABLE_METADATA_FILE
        self._outdated = location / "_outdated"
        self._published = location / "_published"
        self._pattern = "/".join(f"{column}=*" for column in self.partition_by)
        self._levels = self.partition_by

    @staticmethod
    def stored_at(location: Location) -> PartitionedTable:
        """Open a table with its stored partitioning, defaulting to day and site if it doesn't exist yet."""
        if not (location / TABLE_METADATA_FILE).exists():
            return PartitionedTable(location)
        return PartitionedTable(
            location,
            json.loads((location / TABLE_METADATA_FILE).read_text())["partition_by"],
        )

    def exists(self) -> bool:
        return self._declaration.exists()

    def schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(
                f"no table at {self.location.path}; run the job that writes it first"
            )
        return StructType.fromJson(json.loads(self._declaration.read_text())["schema"])

    def days(self) -> list[str]:
        """Return the business days that contain data, in ascending order."""
        return sorted(
            {partition[0] for partition in self._partitions(self._current_folders())}
            - {None}
        )

    def read(self, days: Days = None) -> DataFrame:
        """Read the table. If ``days`` is given, only the files for those days are listed and scanned."""
        encoded_days = set(map(folder_name_of, days or ()))
        paths = [
            path
            for path in self._current_folders()
            if days is None or _parse_partition_path(path)[0] in encoded_days
        ]
        return self._scan(paths, whole_days=not self._outdated.exists())

    def write(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged.

        Set ``clustered`` to skip the shuffle when ``df`` is already clustered by the partition columns.
        """
        self._replace(df, lambda _: False, clustered)

    def replace(
        self, df: DataFrame, days: Days = None, *, clustered: bool = False
    ) -> None:
        """Overwrite the given days with ``df``, leaving other days unchanged. Defaults to the whole table."""
        encoded_days = set(map(folder_name_of, days or ()))
        self._replace(
            df, lambda values: days is None or values[0] in encoded_days, clustered
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> None:
        """Overwrite the given partitions with ``df``."""
        encoded_partitions = {
            tuple(map(folder_name_of, partition)) for partition in partitions
        }
        self._replace(df, lambda values: values in encoded_partitions, clustered=False)

    def publish(self, name: str) -> None:
        """Register the table in the session catalog as ``name``. Subsequent writes keep the catalog in sync.

        ``name`` is a view over the external partitioned table ``<name>_files``.
        """
        schema, spark = self.schema(), self.location.spark
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name}_files ({self._file_schema(schema).toDDL()}) USING parquet "
            f"PARTITIONED BY ({', '.join(self._levels)}) LOCATION {self.location.uri!r}"
        )
        digest_predicates = [
            f"startswith({column}, '{_DIGEST_PREFIX}') IS TRUE"
            for column in self._text_levels(schema)
        ]
        has_digest = " OR ".join(["false", *digest_predicates])
        # Select partition columns directly, except for the rare hashed values, so partition pruning still applies.
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS "
            f"SELECT {', '.join(f'`{column}`' for column in schema.names)} FROM {name}_files WHERE NOT ({has_digest}) "
            f"UNION ALL SELECT {', '.join(self._restored(schema))} FROM {name}_files WHERE {has_digest}"
        )
        (self._published / name).touch()
        self._update_catalog()

    def _update_catalog(self) -> None:
        spark = self.location.spark
        for table in (f"{name}_files" for name in self._published.find()):
            if spark.catalog.tableExists(table):
                spark.catalog.recoverPartitions(table)
                for path in self._outdated_folders():
                    literals = (
                        "NULL" if value is None else repr(value)
                        for value in _parse_partition_path(path)
                    )
                    partition_spec = ", ".join(
                        f"{column} = {literal}"
                        for column, literal in zip(self.partition_by, literals)
                    )
                    # The table is external, so dropping a partition doesn't delete its files.
                    spark.sql(
                        f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({partition_spec})"
                    )

    def _replace(
        self,
        df: DataFrame,
        should_replace: Callable[[Partition], bool],
        clustered: bool,
    ) -> None:
        """Write ``df`` and tombstone each target partition that received no rows and so wasn't overwritten.

        A tombstone references one of the partition's data files. Readers skip the partition while that file exists,
        that is, until the partition is written again.
        """
        target_paths = [
            path
            for path in self.location.find(self._pattern)
            if should_replace(_parse_partition_path(path))
        ]
        sentinel_files = [
            f"{path}/{file}"
            for path in target_paths
            for file in (self.location / path).find("part-*")[:1]
        ]
        # The first write attempt has nothing to overwrite, and append mode renames fewer directories.
        mode = "overwrite" if self.exists() else "append"
        self._declare(df.drop(*_FOLDER_COLUMNS.values()).schema)
        output_df = self._as_in_files(
            df if clustered else cluster_for_writing(df, self.partition_by)
        )
        writer = output_df.write.mode(mode).options(
            partitionOverwriteMode="dynamic", compression=COMPRESSION
        )
        writer.partitionBy(*self._levels).parquet(self.location.path)
        for file in sentinel_files:
            if (self.location / file).exists():
                (self._outdated / file).touch()
        self._update_catalog()

    def superseded(self) -> list[str]:
        """Return the paths of tombstoned partitions, which are unused and visible only when reading files directly."""
        return [
            (self.location / path).path for path in sorted(self._outdated_folders())
        ]

    def _outdated_folders(self) -> set[str]:
        tombstones = self._outdated.find(f"{self._pattern}/part-*")
        return {
            file.rpartition("/")[0]
            for file in tombstones
            if (self.location / file).exists()
        }

    def _current_folders(self) -> list[str]:
        stale_paths = self._outdated_folders()
        return [
            path
            for path in self.location.find(self._pattern)
            if path not in stale_paths
        ]

    def _partitions(self, paths: Sequence[str]) -> set[Partition]:
        """Return the original, unhashed partition values for the given partition paths."""
        partitions = {
            _parse_partition_path(path)[: len(self.partition_by)]
            for path in paths
            if not _has_digest(path)
        }
        if hashed_paths := list(filter(_has_digest, paths)):
            partitions.update(
                map(
                    tuple,
                    self._scan(hashed_paths)
                    .select(*self.partition_by)
                    .distinct()
                    .collect(),
                )
            )
        return partitions

    def _scan(self, paths: Sequence[str], whole_days: bool = False) -> DataFrame:
        """Read the given partition paths. If they cover ``whole_days``, use the day directories to pass fewer paths."""
        schema = self.schema()
        if not paths:
            return empty_frame(self.location.spark, schema)
        reader = self.location.spark.read.schema(self._file_schema(schema)).option(
            "basePath", self.location.path
        )
        scan_paths = (
            dict.fromkeys(path.partition("/")[0] for path in paths)
            if whole_days
            else paths
        )
        df = reader.parquet(*[(self.location / path).path for path in scan_paths])
        if any(map(_has_digest, paths)):
            return df.selectExpr(*self._restored(schema))
        return df.selectExpr(*[f"`{name}`" for name in schema.names])

    def _text_levels(self, schema: StructType) -> list[str]:
        return [
            name for name in self.partition_by if schema[name].dataType == StringType()
        ]

    def _file_schema(self, schema: StructType) -> StructType:
        exact_fields = [
            StructField(f"exact_{name}", StringType())
            for name in self._text_levels(schema)
        ]
        return StructType([*schema, *exact_fields])

    def _as_in_files(self, df: DataFrame) -> DataFrame:
        encoded_columns = {
            column: encode_partition_value(column)
            for column in self._text_levels(df.schema)
        }
        encoded_columns |= {
            column: F.col(name)
            for column, name in _FOLDER_COLUMNS.items()
            if name in df.columns
        }
        exact_columns = {
            f"exact_{column}": F.when(encoded != F.col(column), F.col(column))
            for column, encoded in encoded_columns.items()
        }
        return (
            df.withColumns(exact_columns)
            .withColumns(encoded_columns)
            .drop(*_FOLDER_COLUMNS.values())
        )

    def _restored(self, schema: StructType) -> list[str]:
        string_columns = self._text_levels(schema)
        return [
            (
                f"coalesce(exact_{name}, {name}) AS {name}"
                if name in string_columns
                else f"`{name}`"
            )
            for name in schema.names
        ]

    def _declare(self, schema: StructType) -> None:
        if self.exists():
            if self.schema().simpleString() != schema.simpleString():
                raise ValueError(
                    f"{schema.simpleString()} doesn't match the table at {self.location.path}"
                )
        elif self.location.find("[!_.]*"):
            raise FileExistsError(
                f"{self.location.path} holds other data; a new table needs a folder of its own"
            )
        else:
            metadata = {
                "schema": schema.toNullable().jsonValue(),
                "partition_by": self._levels,
            }
            self._declaration.create_text(json.dumps(metadata))
