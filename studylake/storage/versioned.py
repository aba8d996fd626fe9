"""Tables with atomic commits: readers never see a partial write.

Each write goes to a new segment directory and is committed by creating a marker in ``_commits``. An interrupted write
leaves the previous version readable, and a job can read the table it is overwriting. The marker also records the ID of
the micro-batch that wrote the segment, which makes batch replays idempotent. Each table supports a single writer.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylake.operators.ranking import first_row_per_group
from studylake.storage.location import Location
from studylake.storage.partitioned import COMPRESSION, empty_frame

SEGMENTS_PER_COMPACTION = 8
_NO_BATCH = -1
_SEGMENT_COLUMN = "table_segment"


def files_sql(location: Location, subdirs: Sequence[str], schema: StructType) -> str:
    """Build a SQL query over the given table subdirectories that any session can run without this library."""
    if not subdirs:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
        return f"SELECT {null_columns} WHERE false"
    return f"SELECT {', '.join(schema.names)} FROM parquet.`{location.uri}/{{{','.join(subdirs)}}}`"


class _Segment(NamedTuple):
    """A segment covering table versions ``first`` through ``last``, at compaction level ``folds``."""

    first: int
    last: int
    folds: int
    batch_id: int
    token: str

    @classmethod
    def parse(cls, name: str) -> _Segment:
        *numeric_fields, token = name.split("_")
        return cls(*map(int, numeric_fields), token)

    @property
    def name(self) -> str:
        return "_".join(map(str, self))


class VersionedTable:
    """A table that is overwritten in full. Set ``sorted_by`` to sort its files by a column for data skipping."""

    def __init__(self, location: Location, schema: str, sorted_by: str | None = None):
        self.location = location
        self.sorted_by = sorted_by
        self.schema = StructType.fromDDL(schema)
        self._commits = location / "_commits"
        self._written: set[_Segment] = set()

    def exists(self) -> bool:
        return bool(self._segments())

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty before the first write."""
        return self._scan(self._segments()).drop(_SEGMENT_COLUMN)

    def as_sql(self) -> str:
        """Return a SQL query for the current snapshot. It remains valid until the second subsequent write."""
        return files_sql(
            self.location,
            [f"{_SEGMENT_COLUMN}={segment.name}" for segment in self._segments()],
            self.schema,
        )

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with ``df``."""
        active_segments = self._segments()
        last_version, batch_id = (
            (active_segments[-1].last, active_segments[-1].batch_id)
            if active_segments
            else (-1, _NO_BATCH)
        )
        self._remove_superseded(active_segments)
        self._commit(df, 0, last_version + 1, 0, batch_id)

    def superseded(self) -> list[str]:
        """Return the paths of segments that readers no longer need. A writer only deletes segments it created."""
        committed = {_Segment.parse(name) for name in self._commits.find("[0-9]*")}
        segment_dirs = [
            self._folder(segment)
            for segment in sorted(committed.difference(self._segments()))
        ]
        return [
            segment_dir.path for segment_dir in segment_dirs if segment_dir.exists()
        ]

    def _segments(self) -> list[_Segment]:
        """Return the segments in the current snapshot, oldest first."""
        active_segments: list[_Segment] = []
        for segment in sorted(
            map(_Segment.parse, self._commits.find("[0-9]*")),
            key=lambda s: (-s.last, s.first),
        ):
            if not active_segments or segment.last < active_segments[-1].first:
                active_segments.append(segment)
        return active_segments[::-1]

    def _folder(self, segment: _Segment) -> Location:
        return self.location / f"{_SEGMENT_COLUMN}={segment.name}"

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        schema = StructType(self.schema.fields[:]).add(_SEGMENT_COLUMN, "string")
        if not segments:
            return empty_frame(self.location.spark, schema)
        reader = self.location.spark.read.schema(schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*[self._folder(segment).path for segment in segments])

    def _commit(
        self,
        df: DataFrame,
        first_version: int,
        last_version: int,
        level: int,
        batch_id: int,
    ) -> _Segment:
        segment = _Segment(
            first_version, last_version, level, batch_id, uuid4().hex[:8]
        )
        typed_df = df.selectExpr(
            *[
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            ]
        )
        output_df = (
            typed_df.sortWithinPartitions(self.sorted_by)
            if self.sorted_by
            else typed_df
        )
        output_df.write.option("compression", COMPRESSION).parquet(
            self._folder(segment).path
        )
        (self._commits / segment.name).touch()
        self._written.add(segment)
        return segment

    def _remove_superseded(self, active_segments: Sequence[_Segment]) -> None:
        """Delete already superseded segments written by this instance. Readers get a grace period of one write."""
        for segment in self._written.difference(active_segments):
            for location in (self._commits / segment.name, self._folder(segment)):
                location.file_system.delete(location.hadoop_path, True)
            self._written.remove(segment)


class KeyedTable(VersionedTable, ABC):
    """A merge-on-read table with one row per key, updated incrementally by streaming micro-batches.

    Each batch writes only its changes, and readers merge the segments. Segments at the same level are compacted
    together, so both the segment count and write amplification grow logarithmically with the number of batches.
    """

    def __init__(
        self, location: Location, keys: str, values: str, sorted_by: str | None = None
    ):
        super().__init__(location, f"{keys}, {values}", sorted_by)
        self.keys = StructType.fromDDL(keys).names
        self.values = self.schema.names[len(self.keys) :]

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current snapshot. ``key_filter`` filters rows by key before the segments are merged."""
        segments = self._segments()
        df = (
            self._scan(segments).transform(key_filter)
            if key_filter
            else self._scan(segments)
        )
        return (self._combine(df) if len(segments) > 1 else df).select(
            *self.schema.names
        )

    def as_sql(self) -> str:
        subdirs = [f"{_SEGMENT_COLUMN}={segment.name}" for segment in self._segments()]
        if len(subdirs) < 2:
            return files_sql(self.location, subdirs, self.schema)
        queries = (
            files_sql(self.location, [subdir], self.schema) for subdir in subdirs
        )
        indexed_queries = (
            f"SELECT *, {index} AS {_SEGMENT_COLUMN} FROM ({query})"
            for index, query in enumerate(queries)
        )
        return self._combine_sql(" UNION ALL ".join(indexed_queries))

    def update(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Apply a micro-batch's changes unless they are already committed. ``batch_id`` defaults to the next ID."""
        active_segments = self._segments()
        version, last_batch_id = (
            (active_segments[-1].last + 1, active_segments[-1].batch_id)
            if active_segments
            else (0, _NO_BATCH)
        )
        batch_id = last_batch_id + 1 if batch_id is None else batch_id
        if batch_id < last_batch_id:
            raise ValueError(
                f"{self.location.path} is ahead of the stream's checkpoint; start a new consumer group"
            )
        if batch_id == last_batch_id:
            # Evaluate the replayed batch anyway, because Spark only commits its state when the rows are computed.
            changes_df.write.format("noop").mode("append").save()
            return
        self._remove_superseded(active_segments)
        self._fold(
            [*active_segments, self._commit(changes_df, version, version, 0, batch_id)]
        )

    def _fold(self, segments: list[_Segment]) -> None:
        """Compact the newest segments into one when enough of them are at the same compaction level."""
        older_segments = segments[:-SEGMENTS_PER_COMPACTION]
        candidates = segments[-SEGMENTS_PER_COMPACTION:]
        oldest, newest = candidates[0], candidates[-1]
        if len(candidates) == SEGMENTS_PER_COMPACTION and oldest.folds == newest.folds:
            merged_df = self._combine(self._scan(candidates))
            self._fold(
                [
                    *older_segments,
                    self._commit(
                        merged_df,
                        oldest.first,
                        newest.last,
                        oldest.folds + 1,
                        newest.batch_id,
                    ),
                ]
            )

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple segments into one row per key."""

    @abstractmethod
    def _combine_sql(self, source_sql: str) -> str:
        """Return the SQL equivalent of :meth:`_combine` for a query whose rows carry a segment index."""


class UpsertTable(KeyedTable):
    """A keyed table with upsert semantics: the latest row for each key replaces the stored one."""

    def _combine(self, df: DataFrame) -> DataFrame:
        return first_row_per_group(
            df,
            self.keys,
            [F.substring_index(_SEGMENT_COLUMN, "_", 1).cast("bigint").desc()],
        )

    def _combine_sql(self, source_sql: str) -> str:
        latest_values = [
            f"max_by({name}, {_SEGMENT_COLUMN}) AS {name}" for name in self.values
        ]
        return f"SELECT {', '.join([*self.keys, *latest_values])} FROM ({source_sql}) GROUP BY ALL"


class TotalsTable(KeyedTable):
    """A keyed table that adds deltas to running totals. Rows whose totals are all 0 are dropped."""

    def _combine(self, df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in self.values]
        )
        return totals_df.filter(" OR ".join(f"{name} <> 0" for name in self.values))

    def _combine_sql(self, source_sql: str) -> str:
        select_list = ", ".join(
            [*self.keys, *(f"sum({name}) AS {name}" for name in self.values)]
        )
        has_nonzero_total = " OR ".join(f"{name} <> 0" for name in self.values)
        return f"SELECT * FROM (SELECT {select_list} FROM ({source_sql}) GROUP BY ALL) WHERE {has_nonzero_total}"
