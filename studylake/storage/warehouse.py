"""Warehouse layers: cleaned logs, wide tables derived from the logs, and reports derived from the wide tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studylake.functions.days import Days
from studylake.sources.schemas import LOGS, UNDATED_LOGS
from studylake.storage.appended import AppendedTable, BucketedTable
from studylake.storage.history import HistoryTable
from studylake.storage.location import Location
from studylake.storage.partitioned import TABLE_METADATA_FILE, PartitionedTable
from studylake.storage.scratch import scratch_folder

LAYERS = ("cleaned", "wide", "reports")
HISTORY_SCHEMA = "uid bigint, paymoney decimal(20,4), vip_level string, start_time string, end_time string, dn string"


def _table(
    location: Location, partition_by: tuple[str, ...] | None
) -> PartitionedTable:
    return (
        PartitionedTable(location, partition_by)
        if partition_by
        else PartitionedTable.stored_at(location)
    )


class Warehouse:
    """The tables under a root directory. Also acts as a record source, so each layer can read from the previous one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self.payment_history = HistoryTable(
            self.location / "wide" / "payment_history", HISTORY_SCHEMA
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that is deleted when the application exits."""
        return cls(spark, scratch_folder(spark).path)

    def cleaned(self, log_name: str) -> AppendedTable:
        """Return the cleaned table for a daily log."""
        return AppendedTable(self.location / "cleaned" / log_name)

    def undated(self, log_name: str) -> PartitionedTable:
        """Return the cleaned table for a log that has no business day, partitioned by site only."""
        return PartitionedTable(self.location / "cleaned" / log_name, ["dn"])

    def bucketed(self, log_name: str, num_buckets: int | None = None) -> BucketedTable:
        """Return the cleaned table for a sales log, bucketed by order ID."""
        return BucketedTable(
            self.location / "bucketed" / log_name, "orderid", num_buckets
        )

    def wide(
        self, name: str, partition_by: tuple[str, ...] | None = None
    ) -> PartitionedTable:
        return _table(self.location / "wide" / name, partition_by)

    def report(
        self, name: str, partition_by: tuple[str, ...] | None = None
    ) -> PartitionedTable:
        return _table(self.location / "reports" / name, partition_by)

    def model(self, name: str) -> Location:
        """Return the directory for a trained model, its scores and its evaluation metrics."""
        return self.location / "models" / name

    def records(self, log_name: str, *columns: str, days: Days = None) -> DataFrame:
        """Read a log's cleaned records, selecting ``columns`` or, by default, all columns in its schema."""
        table = (
            self.undated(log_name)
            if log_name in UNDATED_LOGS
            else self.cleaned(log_name)
        )
        return table.read(days).selectExpr(
            *[f"`{name}`" for name in columns or LOGS[log_name]]
        )

    def tables(self) -> dict[tuple[str, str], PartitionedTable | HistoryTable]:
        """Return all stored tables, keyed by ``(layer, name)``."""
        table_keys = (
            path.split("/")[:2]
            for path in self.location.find(
                f"{{{','.join(LAYERS)}}}/*/{TABLE_METADATA_FILE}"
            )
        )
        tables = {
            (layer, name): PartitionedTable.stored_at(self.location / layer / name)
            for layer, name in table_keys
        }
        return tables | {("wide", "payment_history"): self.payment_history}

    def create_views(self) -> list[str]:
        """Register each stored table as a temporary view named ``<layer>_<table>`` and return the view names."""
        views = {
            f"{layer}_{name}": table for (layer, name), table in self.tables().items()
        }
        for name, table in views.items():
            table.read().createOrReplaceTempView(name)
        return sorted(views)
