"""Load raw logs into the warehouse's cleaned layer and quarantine rejected lines."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylake.functions.ratios import sum_money
from studylake.operators.joins import Lookup, lookup_join
from studylake.plans.log_quality import rejected_lines
from studylake.session import run_concurrently
from studylake.sources.logs import TIE_BREAK, RawLogs, load_date_filter
from studylake.sources.schemas import LOGS, UNDATED_LOGS
from studylake.storage.appended import AppendedTable, Deliveries, Load
from studylake.storage.partitioned import PartitionedTable
from studylake.storage.scratch import materialize
from studylake.storage.warehouse import Warehouse

# Maps each bucketed log to the amount column totaled in its summary.
BUCKETED_LOGS = {"cart": "sellmoney", "course_pay": "paymoney"}
# Downstream layers deduplicate these logs by version key, keeping the lexicographically greatest raw line.
_VERSION_KEYS = {
    "member": ("uid", "dn", "dt", "regupdatetime"),
    "regtype": ("uid", "dn", "createtime"),
    "base_ad": ("adid", "dn"),
    "base_website": ("siteid", "dn"),
}


def _line_digest(column: str) -> Column:
    return F.unhex(F.sha2(column, 256)).alias("line")


def _find_version_conflicts(
    table: AppendedTable, version_key: Column, new_df: DataFrame
) -> tuple[Lookup, list[str]]:
    """Return the version keys in ``new_df`` that already exist in the table, and their stored load dates."""
    days = None
    if "dt" in new_df.schema["version"].dataType.names:
        days = [
            row.dt
            for row in new_df.select("dt")
            .filter(F.col("dt").isin(table.days()))
            .distinct()
            .collect()
        ]
    existing_df = table.read(days).select(version_key, "load_date").distinct()
    shared_keys = Lookup.of(
        existing_df.join(new_df.select("version").distinct(), "version", "left_semi")
    )
    load_dates = [
        row.load_date.isoformat()
        for row in shared_keys.rows.select("load_date").distinct().collect()
    ]
    return shared_keys.select("version"), load_dates


def _prepare_records(
    logs: RawLogs, log: str, table: AppendedTable | None, load: Load
) -> DataFrame:
    """Parse a load's records, resolving version ties at load time because raw lines must not be stored.

    ``tie_break`` is -1 if a greater raw line has been loaded for the same version key, and the load number otherwise.
    The highest value therefore identifies the greatest line, even across incremental loads. Conflicts are detected
    by hash, so raw lines are fetched and compared only for conflicting keys.
    """
    columns = [*LOGS[log], "load_date"]
    if log not in _VERSION_KEYS:
        return logs.records(log, *columns, load_dates=load.dates)

    version_key = F.struct(*_VERSION_KEYS[log]).alias("version")
    parsed_df = logs.records(log, *columns, TIE_BREAK, load_dates=load.dates)
    records_df = materialize(
        parsed_df.select(*columns, _line_digest(TIE_BREAK))
    ).select("*", version_key)
    digests_df = records_df.select("version", "line")
    shared_keys, prior_dates = (
        _find_version_conflicts(table, version_key, records_df)
        if table and table.exists()
        else (None, [])
    )
    if prior_dates:
        prior_df = logs.records(
            log, *_VERSION_KEYS[log], TIE_BREAK, load_dates=prior_dates
        ).select(version_key, _line_digest(TIE_BREAK))
        digests_df = digests_df.unionByName(
            materialize(
                shared_keys.join_to(
                    prior_df, ["version"], "left_semi", stored=digests_df
                )
            )
        )
    has_conflict = F.expr("min(xxhash64(line)) <> max(xxhash64(line)) AS differ")
    conflicts = Lookup.of(
        digests_df.groupBy("version").agg(has_conflict).filter("differ")
    )
    if conflicts.is_empty:
        return records_df.selectExpr(*columns, f"{load.number} AS {TIE_BREAK}")

    candidates = Lookup.of(
        conflicts.join_to(
            digests_df, ["version"], "left_semi", stored=digests_df
        ).distinct()
    )
    lines_df = (
        logs.all_lines([log])
        .filter(load_date_filter([*load.dates, *prior_dates]))
        .select("raw_line", _line_digest("raw_line"))
    )
    by_version = candidates.join_to(lines_df, ["line"], stored=lines_df).groupBy(
        "version"
    )
    winners_df = by_version.agg(F.max_by("line", "raw_line").alias("winner"))
    joined_df = lookup_join(records_df, winners_df, ["version"], "left")
    return joined_df.selectExpr(
        *columns, f"if(line <> winner, -1, {load.number}) AS {TIE_BREAK}"
    )


def load_deliveries(
    logs: RawLogs,
    warehouse: Warehouse,
    deliveries: Mapping[str, Deliveries],
    *,
    reload: bool = False,
) -> None:
    """Append each daily log's deliveries, skipping those already loaded. Undated log tables are overwritten.

    With ``reload``, a previously loaded delivery is replaced if its line count has grown.
    """

    def load_log(log: str) -> None:
        if log not in UNDATED_LOGS:
            table = warehouse.cleaned(log)
            table.append(
                deliveries[log],
                partial(_prepare_records, logs, log, table),
                reload=reload,
            )
        # Undated logs are delivered only once, so a day without them must not truncate their tables.
        elif deliveries[log] or not warehouse.undated(log).exists():
            warehouse.undated(log).replace(
                _prepare_records(logs, log, None, Load(0, sorted(deliveries[log])))
            )

    logs_by_size_desc = sorted(
        deliveries, key=lambda log: -sum(deliveries[log].values())
    )
    run_concurrently(logs.spark, [partial(load_log, log) for log in logs_by_size_desc])


def load_logs(
    logs: RawLogs,
    warehouse: Warehouse,
    log_names: Collection[str],
    load_dates: Collection[str] | None = None,
    *,
    reload: bool = False,
) -> DataFrame:
    """Load the named logs' new deliveries, optionally filtered by ``load_dates``, and return :func:`load_summary`."""
    deliveries = logs.deliveries(log_names, load_dates)
    load_deliveries(logs, warehouse, deliveries, reload=reload)
    return load_summary(warehouse, deliveries)


def load_summary(
    warehouse: Warehouse, deliveries: Mapping[str, Deliveries]
) -> DataFrame:
    """Count ``loaded`` rows per log, day and site. Invalid lines count as ``rejected`` under a null day and site."""

    def build_count_rows(log: str) -> DataFrame:
        if log in UNDATED_LOGS:
            df = warehouse.undated(log).read().withColumn("dt", F.lit(None))
            line_counts = deliveries[log]
        else:
            df = warehouse.cleaned(log).read()
            line_counts = warehouse.cleaned(log).deliveries()
        loaded_df = df.selectExpr(
            f"'{log}' AS log_name",
            "string(dt) AS dt",
            "dn",
            "1L AS loaded",
            "0L AS lines",
        )
        return loaded_df.union(
            warehouse.spark.sql(
                f"SELECT '{log}', NULL, NULL, 0L, {sum(line_counts.values())}L"
            )
        )

    counts_df = (
        reduce(
            DataFrame.union,
            run_concurrently(
                warehouse.spark, [partial(build_count_rows, log) for log in deliveries]
            ),
        )
        .groupBy("log_name", "dt", "dn")
        .agg(F.sum("loaded").alias("loaded"), F.sum("lines").alias("lines"))
    )
    rejected_expr = (
        "if(lines > 0, lines - sum(loaded) OVER (PARTITION BY log_name), 0) AS rejected"
    )
    return counts_df.selectExpr("log_name", "dt", "dn", "loaded", rejected_expr).filter(
        "loaded <> 0 OR rejected <> 0"
    )


def load_buckets(
    logs: RawLogs,
    warehouse: Warehouse,
    buckets: int | None = None,
    load_dates: Collection[str] | None = None,
    *,
    reload: bool = False,
) -> None:
    """Append new cart and course payment deliveries to two tables co-bucketed by order id."""
    deliveries = logs.deliveries(BUCKETED_LOGS, load_dates)

    def load_log(log: str) -> None:
        warehouse.bucketed(log, buckets).append(
            deliveries[log], partial(_prepare_records, logs, log, None), reload=reload
        )

    run_concurrently(logs.spark, [partial(load_log, log) for log in BUCKETED_LOGS])


def bucket_summary(warehouse: Warehouse) -> DataFrame:
    """Summarize each bucketed table partition: row count, distinct orders, timestamped rows and total amount."""
    summary_dfs = (
        warehouse.bucketed(log)
        .read()
        .groupBy(F.lit(log).alias("log_name"), "dt", "dn")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("orderid").alias("orders"),
            F.count("createtime").alias("timed"),
            sum_money(amount_column).alias("amount"),
        )
        for log, amount_column in BUCKETED_LOGS.items()
    )
    return reduce(DataFrame.unionByName, summary_dfs)


def quarantine_bad_lines(
    logs: RawLogs, warehouse: Warehouse, load_dates: Collection[str] | None = None
) -> DataFrame:
    """Write rejected lines to the quarantine table, partitioned by log and load date, and return the full table.

    ``load_dates`` optionally limits which deliveries are checked.
    """
    lines_df = (
        logs.all_lines()
        if load_dates is None
        else logs.all_lines().filter(load_date_filter(load_dates))
    )
    quarantine = PartitionedTable(
        warehouse.location / "quarantine", ["log_name", "load_date"]
    )
    quarantine.write(rejected_lines(lines_df))
    return quarantine.read()
