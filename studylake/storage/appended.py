"""Tables that ingest each delivery of a daily log exactly once."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.storage.location import Location
from studylake.storage.partitioned import (
    COMPRESSION,
    DAY_AND_SITE,
    Partition,
    PartitionedTable,
    cluster_for_writing,
    folder_name_of,
)

DEFAULT_BUCKETS = 10
_PARTITION_COLUMNS = (*DAY_AND_SITE, "load")

Deliveries = Mapping[str, int]
"""Number of lines per load date (``yyyy-MM-dd``)."""


class Load(NamedTuple):
    """A batch of deliveries ingested together. Loads and reloads are numbered in the order they start."""

    number: int
    dates: list[str]


class AppendedTable(PartitionedTable):
    """An incrementally loaded table partitioned by day and site.

    Each load is recorded in the ``_loads`` ledger before any rows are written, and writes to its own
    ``load=<number>`` folder within each affected partition. The next run overwrites an interrupted load, so no rows
    are lost or duplicated. Late-arriving records never trigger a rewrite of their day's existing data.
    """

    def __init__(self, location: Location):
        super().__init__(location)
        self._levels = _PARTITION_COLUMNS
        self._ledger = location / "_loads"
        # Ledger entries are immutable, so cache them after the first read.
        self._entries: dict[str, Deliveries] = {}

    def append(
        self,
        deliveries: Deliveries,
        read_load: Callable[[Load], DataFrame],
        *,
        reload: bool = False,
    ) -> None:
        """Append the deliveries that haven't been ingested yet. ``read_load`` returns the rows for a load.

        Raises ``ValueError`` if an ingested delivery's line count has changed, unless the count increased and
        ``reload`` is set, in which case its load is rewritten.
        """
        ingested = self.deliveries()
        changed = {
            date: count
            for date, count in deliveries.items()
            if ingested.get(date, count) != count
        }
        if rejected_dates := sorted(
            date
            for date, count in changed.items()
            if not reload or count < ingested[date]
        ):
            raise ValueError(
                f"the deliveries of {rejected_dates} changed after they were loaded into {self.location.path}; "
                "one that has only gained lines can be reloaded"
            )
        for folder_id, (_, load) in self._loads().items():
            if not changed.keys().isdisjoint(load):
                self._note(
                    {date: changed.get(date, count) for date, count in load.items()},
                    folder_id,
                )
        new_deliveries = {
            date: count for date, count in deliveries.items() if date not in ingested
        }
        if new_deliveries or not self._ledger.find("*.json"):
            self._note(new_deliveries)

        done_markers = set(self._ledger.find("*.done"))
        for folder_id, (load_id, load) in sorted(
            self._loads().items(), key=lambda entry: entry[1][0]
        ):
            if f"{load_id}.done" not in done_markers:
                self._write_load(
                    read_load(Load(load_id, sorted(load))).withColumn(
                        "load", F.lit(folder_id)
                    )
                )
                (self._ledger / f"{load_id}.done").touch()

    def deliveries(self) -> Deliveries:
        """Return the deliveries recorded in the ledger."""
        return {
            date: count
            for _, load in self._loads().values()
            for date, count in load.items()
        }

    def partitions_of(self, load_date: str) -> set[Partition]:
        """Return the partitions written by the load that includes ``load_date``."""
        return self._partitions(self._folders_of([load_date]))

    def read_deliveries(self, load_dates: Collection[str]) -> DataFrame:
        """Read all rows from the loads that include any of ``load_dates``."""
        return self._scan(self._folders_of(load_dates))

    def _folders_of(self, load_dates: Collection[str]) -> list[str]:
        ids = [
            folder_id
            for folder_id, (_, load) in self._loads().items()
            if not load.keys().isdisjoint(load_dates)
        ]
        return [
            name
            for folder_id in ids
            for name in self.location.find(f"dt=*/dn=*/load={folder_id}")
        ]

    def _note(self, deliveries: Deliveries, folder_id: int | None = None) -> None:
        """Record a load in the ledger. For a reload, ``folder_id`` identifies the folder to overwrite."""
        load_id = len(self._ledger.find("[0-9]*.json"))
        name = str(load_id) if folder_id is None else f"{load_id}-{folder_id}"
        (self._ledger / f"{name}.json").create_text(
            json.dumps(deliveries, sort_keys=True)
        )

    def _loads(self) -> dict[int, tuple[int, Deliveries]]:
        """Map each folder ID to the load number and deliveries of its latest ledger entry."""
        for name in set(self._ledger.find("[0-9]*.json")).difference(self._entries):
            self._entries[name] = json.loads((self._ledger / name).read_text())
        entries = sorted(
            (list(map(int, name.removesuffix(".json").split("-"))), name)
            for name in self._entries
        )
        return {ids[-1]: (ids[0], self._entries[name]) for ids, name in entries}

    def _write_load(self, df: DataFrame) -> None:
        self.write(df)


class BucketedTable(AppendedTable):
    """An :class:`AppendedTable` bucketed and sorted by one column, so joins on that column avoid a shuffle.

    Spark reads bucketing metadata from its catalog. The table registers itself if it is missing from the session's
    catalog, so it works with or without a persistent metastore. The bucket count is fixed by the first load.
    """

    def __init__(self, location: Location, column: str, buckets: int | None = None):
        super().__init__(location)
        self.column = column
        self._bucket_file = location / "_buckets"
        stored_buckets = (
            int(self._bucket_file.read_text()) if self._bucket_file.exists() else None
        )
        if stored_buckets and buckets and stored_buckets != buckets:
            raise ValueError(
                f"{location.path} has {stored_buckets} buckets, not {buckets}"
            )
        self.buckets = stored_buckets or buckets or DEFAULT_BUCKETS
        self._catalog_name = (
            f"studylake_{hashlib.sha256(location.uri.encode()).hexdigest()[:16]}"
        )

    def read_buckets(self, days: Sequence[str]) -> list[DataFrame]:
        """Return one DataFrame per day, with one bucket per task. :meth:`read` splits the files by size instead."""
        self._register()
        self.location.spark.catalog.recoverPartitions(self._catalog_name)
        df = self.location.spark.table(self._catalog_name)
        columns = self._restored(self.schema())
        return [
            df.filter(F.col("dt") == folder_name_of(day)).selectExpr(*columns)
            for day in days
        ]

    def _register(self) -> None:
        self.location.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._catalog_name} ({self._file_schema(self.schema()).toDDL()}) "
            f"USING parquet OPTIONS (compression '{COMPRESSION}', partitionOverwriteMode 'dynamic') "
            f"PARTITIONED BY ({', '.join(_PARTITION_COLUMNS)}) "
            f"CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.buckets} BUCKETS "
            f"LOCATION {self.location.uri!r}"
        )

    def _write_load(self, df: DataFrame) -> None:
        df = df.select(
            *[name for name in df.columns if name not in _PARTITION_COLUMNS],
            *_PARTITION_COLUMNS,
        )
        self._declare(df.schema)
        if not self._bucket_file.exists():
            self._bucket_file.create_text(str(self.buckets))
        self._register()
        bucketed_df = df.withColumn(
            "_bucket", F.pmod(F.hash(self.column), self.buckets)
        )
        clustered_df = self._as_in_files(
            cluster_for_writing(bucketed_df, (*DAY_AND_SITE, "_bucket"))
        )
        columns = self.location.spark.table(self._catalog_name).columns
        clustered_df.select(*columns).write.insertInto(
            self._catalog_name, overwrite=True
        )
