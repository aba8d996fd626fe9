"""Data quality checks for raw logs: malformed line detection and field profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.operators.joins import lookup_join
from studylake.sources.lines import IS_RECORD, from_json_sql, parse_json
from studylake.storage.scratch import materialize


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not a single JSON object, with a ``reason``: blank, broken_object or not_object."""
    first_char_expr = r"substring(trim(LEADING ' \t\n\r' FROM raw_line), 1, 1)"
    reason_expr = f"CASE {first_char_expr} WHEN '' THEN 'blank' WHEN '{{' THEN 'broken_object' ELSE 'not_object' END"
    malformed_lines = parse_json(lines, "raw_line", {}, lines.columns).filter(
        f"NOT {IS_RECORD}"
    )
    return malformed_lines.selectExpr(
        "log_name", "load_date", f"{reason_expr} AS reason", "raw_line"
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count the records in which each top-level field is present, null or empty, per log.

    Most records in a log share a shape: the same keys, with the same ones null or empty. Records are pre-aggregated
    by shape, so only the distinct shapes are exploded into fields.
    """
    parse_expr = from_json_sql("raw_line", "map<string,string>")
    records = lines.selectExpr(
        "log_name", f"explode(array({parse_expr})) AS record"
    ).filter("record IS NOT NULL")
    is_empty = F.transform(F.map_values("record"), lambda value: value == "").alias(
        "is_empty"
    )
    shape_counts = materialize(
        records.groupBy(
            "log_name", F.map_keys("record").alias("field_name"), is_empty
        ).count()
    )
    field_stats = (
        shape_counts.select(
            "log_name", "count", F.inline(F.arrays_zip("field_name", "is_empty"))
        )
        .groupBy("log_name", "field_name")
        .agg(
            F.expr("sum(count) AS present"),
            F.expr("sum(if(is_empty IS NULL, count, 0)) AS null_values"),
            F.expr("sum(if(is_empty, count, 0)) AS empty_values"),
        )
    )
    profile = lookup_join(
        field_stats,
        shape_counts.groupBy("log_name").agg(F.sum("count").alias("records")),
        ["log_name"],
    )
    return profile.select(
        "log_name", "field_name", "records", "present", "null_values", "empty_values"
    )
