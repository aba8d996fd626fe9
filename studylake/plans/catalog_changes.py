"""Change detection between daily catalog snapshots: added, removed and edited entries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions.days import Days, day_date, filter_by_days
from studylake.operators.joins import Lookup
from studylake.sources.logs import RecordSource
from studylake.sources.schemas import ACTIVITY_LOGS, LOGS, UNDATED_LOGS
from studylake.storage.scratch import materialize

SNAPSHOT_LOGS = tuple(log for log in LOGS if log not in (*ACTIVITY_LOGS, *UNDATED_LOGS))
# Entries are keyed by their log's first field. The two bridge tables need a second key column.
_SECONDARY_KEYS = {"point_question": "questionid", "center_paper": "centerid"}
_SNAPSHOT_KEY = ["log_name", "dn", "dt"]


def _entries(source: RecordSource, log: str, days: Days) -> DataFrame:
    id_field, *fields = (name for name in LOGS[log] if name not in ("dt", "dn"))
    map_args = ", ".join(f"'{name}', string(`{name}`)" for name in fields)
    records = source.records(log, days=days).filter(
        day_date().isNotNull() & F.col("dn").isNotNull()
    )
    second_id_expr = f"bigint({_SECONDARY_KEYS.get(log, 'NULL')}) AS second_id"
    key_exprs = [
        f"'{log}' AS log_name",
        "dn",
        "dt",
        f"{id_field} AS entry_id",
        second_id_expr,
    ]
    return records.selectExpr(*key_exprs, f"map({map_args}) AS fields")


def _read_all_entries(source: RecordSource, days: Days) -> DataFrame:
    return reduce(
        DataFrame.union, (_entries(source, log, days) for log in SNAPSHOT_LOGS)
    )


def _pair_snapshots(entries: DataFrame, days: Days) -> Lookup:
    """Map each snapshot ``dt`` to the consecutive snapshot pairs it belongs to, as the newer or the older side."""
    previous_dt = F.lag("dt").over(Window.partitionBy("log_name", "dn").orderBy("dt"))
    pairs = filter_by_days(
        entries.select(*_SNAPSHOT_KEY)
        .distinct()
        .withColumn("previous_dt", previous_dt),
        days,
    ).dropna()
    snapshot_dt = F.explode(F.array("dt", "previous_dt"))
    return Lookup.of(
        pairs.withColumn("newer_dt", F.col("dt")).withColumn("dt", snapshot_dt)
    )


def diff_catalog_snapshots(source: RecordSource, days: Days = None) -> DataFrame:
    """Compare each snapshot in ``days`` with the previous snapshot and return one row per changed entry.

    A field has changed if its set of values across the entry's records differs. Values are compared as separate rows,
    so the records of a skewed key are never collected into a single row.
    """
    if days is None:
        entries = materialize(_read_all_entries(source, None))
        snapshot_pairs = _pair_snapshots(entries, None)
    else:
        snapshot_pairs = _pair_snapshots(_read_all_entries(source, None), days)
        entries = _read_all_entries(
            source,
            [row.dt for row in snapshot_pairs.rows.select("dt").distinct().collect()],
        )
    change_key = ["log_name", "dn", "newer_dt", "previous_dt", "entry_id", "second_id"]
    field_values = (
        snapshot_pairs.join_to(entries, _SNAPSHOT_KEY, stored=entries)
        .selectExpr(
            *change_key, "dt = newer_dt AS is_new", "explode(fields) AS (field, value)"
        )
        .groupBy(*change_key, "field", "value")
        .agg(
            F.bool_or("is_new").alias("in_new"), F.expr("bool_or(NOT is_new) AS in_old")
        )
    )
    diffs = field_values.groupBy(*change_key).agg(
        F.expr(
            "if(any(in_old), if(any(in_new), 'edited', 'removed'), 'added') AS change_kind"
        ),
        F.expr(
            "sort_array(collect_set(field) FILTER (WHERE in_new <> in_old)) AS changed"
        ),
    )
    changed_fields_expr = (
        "if(change_kind = 'edited', array_join(changed, ','), NULL) AS changed_fields"
    )
    change_feed = diffs.filter("size(changed) > 0").selectExpr(
        *change_key, "change_kind", changed_fields_expr
    )
    return change_feed.withColumnRenamed("newer_dt", "dt")
