"""Readers for the raw daily logs: one JSON object per line, tagged with the load date of its delivery."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studylake.functions.days import Days, filter_by_days
from studylake.sources.inputs import (
    bounded_reader,
    read_table,
    repartition_for_parsing,
    stream_table,
)
from studylake.sources.lines import parse_valid_json
from studylake.sources.schemas import ACTIVITY_LOGS, LOGS, UNDATED_LOGS

TIE_BREAK = "tie_break"
_RAW_LINE_SCHEMA = "load_date date, raw_line string"


def load_date_filter(load_dates: Collection[str]) -> Column:
    """Return a predicate matching the given load dates (``yyyy-MM-dd``). Spark can push it down to skip files."""
    return F.col("load_date").isin([F.lit(date).cast("date") for date in load_dates])


class RecordSource(Protocol):
    """A source of cleaned records, backed by either the raw logs or the warehouse."""

    spark: SparkSession

    def records(self, log: str, *columns: str, days: Days = None) -> DataFrame:
        """Return a log's typed and masked records with the given columns, defaulting to all columns in its schema.

        Two extra columns are available. ``load_date`` is the delivery date. ``tie_break`` orders records with
        the same key and timestamp; the highest value takes precedence.
        """


class RawLogs:
    """Logs stored as Parquet: one ``<log>_log`` table per activity log, and ``catalog_log`` for all others."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def lines(self, log: str) -> DataFrame:
        """Return ``load_date`` and ``raw_line`` for one log."""
        if log in ACTIVITY_LOGS:
            return repartition_for_parsing(self._activity(log))
        return self._catalog().filter(f"log_name = '{log}'").drop("log_name")

    def all_lines(self, logs: Collection[str] | None = None) -> DataFrame:
        """Return ``log_name``, ``load_date`` and ``raw_line`` for ``logs`` (default: all, including undeclared)."""
        activity_logs = [log for log in ACTIVITY_LOGS if logs is None or log in logs]
        dfs = [
            self._activity(log).withColumn("log_name", F.lit(log))
            for log in activity_logs
        ]
        if logs is None:
            dfs.append(self._catalog())
        elif catalog_logs := [log for log in logs if log not in ACTIVITY_LOGS]:
            dfs.append(self._catalog().filter(F.col("log_name").isin(catalog_logs)))
        return reduce(DataFrame.unionByName, dfs).select(
            "log_name", "load_date", "raw_line"
        )

    def line_stream(self, log: str, files_per_batch: int | None = None) -> DataFrame:
        """Read an activity log's lines as a stream."""
        return stream_table(
            self.spark, self.folder, f"{log}_log", _RAW_LINE_SCHEMA, files_per_batch
        )

    def records(
        self,
        log: str,
        *columns: str,
        days: Days = None,
        load_dates: Collection[str] | None = None,
    ) -> DataFrame:
        """See :meth:`RecordSource.records`. ``load_dates`` filters deliveries before parsing."""
        lines = self.lines(log)
        if load_dates is not None:
            lines = lines.filter(load_date_filter(load_dates))
        if TIE_BREAK in columns:
            lines = lines.withColumn(TIE_BREAK, F.col("raw_line"))
        return filter_by_days(
            parse_valid_json(lines, "raw_line", LOGS[log], columns or list(LOGS[log])),
            days,
        )

    def deliveries(
        self, logs: Collection[str], load_dates: Collection[str] | None = None
    ) -> dict[str, dict[str, int]]:
        """Count lines per log and load date without parsing them.

        Pass ``load_dates`` to avoid scanning all earlier deliveries. Undated logs are always counted in full.
        """
        lines = self.all_lines(logs)
        if load_dates is not None:
            lines = lines.filter(
                load_date_filter(load_dates) | F.col("log_name").isin(*UNDATED_LOGS)
            )
        line_counts: dict[str, dict[str, int]] = {log: {} for log in logs}
        for log, load_date, count in (
            lines.groupBy("log_name", "load_date").count().collect()
        ):
            line_counts[log][load_date.isoformat()] = count
        return line_counts

    def _activity(self, log: str) -> DataFrame:
        return read_table(self.spark, self.folder, f"{log}_log", _RAW_LINE_SCHEMA)

    def _catalog(self) -> DataFrame:
        return read_table(
            self.spark,
            self.folder,
            "catalog_log",
            f"log_name string, {_RAW_LINE_SCHEMA}",
        )


class TextLogs(RawLogs):
    """Logs stored as plain or compressed text files, partitioned as ``log_name=<log>/load_date=<yyyy-MM-dd>``."""

    def lines(self, log: str) -> DataFrame:
        return self._files().filter(F.col("log_name") == log).drop("log_name")

    def line_stream(self, log: str, files_per_batch: int | None = None) -> DataFrame:
        reader = bounded_reader(
            self.spark, "value string, load_date date", files_per_batch
        )
        return reader.text(f"{self.folder}/log_name={log}").selectExpr(
            "load_date", "value AS raw_line"
        )

    def _activity(self, log: str) -> DataFrame:
        return self.lines(log)

    def _catalog(self) -> DataFrame:
        return self._files().filter(~F.col("log_name").isin(*ACTIVITY_LOGS))

    def _files(self) -> DataFrame:
        df = self.spark.read.schema(
            "value string, log_name string, load_date date"
        ).text(self.folder)
        return df.selectExpr("log_name", "load_date", "value AS raw_line")
