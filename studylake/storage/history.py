"""An SCD Type 2 history table whose closed versions are written once.

Versions are partitioned by ``end_time``. Each revision rewrites only the versions ending on or after a cutoff date;
for a daily merge, these are the open and newly closed versions. A revision becomes visible once its commit marker
exists, so an interrupted write leaves the previous history readable. The table assumes a single writer.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylake.storage.location import Location
from studylake.storage.partitioned import COMPRESSION, cluster_for_writing, empty_frame
from studylake.storage.versioned import files_sql

MIN_DATE = "0000-00-00"


class HistoryTable:
    def __init__(self, location: Location, schema: str):
        self.location = location
        self.schema = StructType.fromDDL(schema)
        self._commits = location / "_revisions"
        self._published = location / "_published"

    def exists(self) -> bool:
        return bool(self._commits.find())

    def read(self, since: str = MIN_DATE) -> DataFrame:
        """Read the versions that end on or after ``since``, pruning all other partitions."""
        paths = [
            (self.location / name).path
            for name in self._folders()[0]
            if name.rpartition("=")[2] >= since
        ]
        spark = self.location.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_frame(spark, self.schema)
        )

    def replace(self, versions: DataFrame, since: str = MIN_DATE) -> None:
        """Replace all versions that end on or after ``since`` with ``versions``."""
        revision = f"{len(self._commits.find()):08}_{since}_{uuid4().hex[:8]}"
        typed_df = versions.select(
            [F.col(field.name).cast(field.dataType) for field in self.schema]
        )
        writer = cluster_for_writing(
            typed_df.withColumn("until", F.col("end_time")), ["until"]
        ).write
        writer.partitionBy("until").option("compression", COMPRESSION).parquet(
            (self.location / revision).path
        )
        (self._commits / revision).touch()
        for view_name in filter(
            self.location.spark.catalog.tableExists, self._published.find()
        ):
            self.publish(view_name)

    def publish(self, view_name: str) -> None:
        """Register the current snapshot as a view in the session's catalog. Each later revision refreshes the view."""
        snapshot_sql = files_sql(self.location, self._folders()[0], self.schema)
        self.location.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {snapshot_sql}")
        (self._published / view_name).touch()

    def superseded(self) -> list[str]:
        """Return the partition paths that readers no longer need, mostly open versions from earlier days."""
        return [(self.location / name).path for name in self._folders()[1]]

    def _folders(self) -> tuple[list[str], list[str]]:
        """Return the partition folders as ``(current, superseded)``."""
        current, superseded, cutoff_date = [], [], None
        for revision in reversed(self._commits.find()):
            for name in self.location.find(f"{revision}/until=*"):
                is_current = (
                    cutoff_date is None or name.rpartition("=")[2] < cutoff_date
                )
                (current if is_current else superseded).append(name)
            since = revision.split("_")[1]
            cutoff_date = min(since, cutoff_date or since)
        return current, superseded
