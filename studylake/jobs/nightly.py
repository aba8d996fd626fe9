"""Ingest deliveries incrementally, rebuilding only the days that each one affects.

After each delivery, every table matches the result of a full run over all data delivered so far.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylake.jobs import members
from studylake.jobs.daily_run import BuildScope, headlines, run_steps
from studylake.jobs.loads import load_deliveries
from studylake.operators.joins import lookup_join
from studylake.plans.members import ACCOUNT
from studylake.plans.quiz_reports import DAILY_REPORTS
from studylake.session import run_concurrently
from studylake.sources.logs import RawLogs
from studylake.sources.schemas import LOGS, QUIZ_LOGS, SALES_LOGS, UNDATED_LOGS
from studylake.storage.appended import Deliveries
from studylake.storage.partitioned import PartitionedTable, empty_frame
from studylake.storage.warehouse import Warehouse

_JOURNAL_SCHEMA = """
    load_date date, dt string, dn string, members bigint, new_versions bigint, answer_rows bigint, cart_rows bigint,
    paid_rows bigint, member_paymoney decimal(30,4), registered bigint, report_rows bigint
"""


def _get_affected_member_days(
    warehouse: Warehouse, load_dates: Collection[str]
) -> set[str]:
    """Return the member table's days for accounts with a payment or registration in the given deliveries."""
    wide_table = warehouse.wide(members.WIDE_TABLE)
    if not wide_table.exists():
        return set()
    account_dfs = (
        warehouse.cleaned(log).read_deliveries(load_dates).select(*ACCOUNT)
        for log in ("payment", "regtype")
    )
    affected_df = lookup_join(
        wide_table.read().select(*ACCOUNT, "dt"),
        reduce(DataFrame.union, account_dfs).distinct(),
        ACCOUNT,
    )
    return {row.dt for row in affected_df.select("dt").distinct().collect()}


def get_affected_days(
    warehouse: Warehouse, load_dates: Collection[str], undated_changed: bool
) -> BuildScope:
    """Return the days of each table that the loaded deliveries may affect. New undated data affects all member days."""

    def get_delivered_days(*logs: str) -> set[str]:
        tables = [warehouse.cleaned(log) for log in logs]
        return {
            day
            for table in tables
            for date in load_dates
            for day, _ in table.partitions_of(date)
        } - {None}

    catalog_days = get_delivered_days(*(log for log in QUIZ_LOGS if log != "answer"))
    return BuildScope(
        members=(
            None
            if undated_changed
            else sorted(
                get_delivered_days("member")
                | _get_affected_member_days(warehouse, load_dates)
            )
        ),
        history=None if undated_changed else sorted(get_delivered_days("payment")),
        dimensions=sorted(catalog_days),
        answers=sorted(catalog_days | get_delivered_days("answer")),
        sales=sorted(get_delivered_days(*SALES_LOGS)),
    )


def _ingest_delivery(
    logs: RawLogs,
    warehouse: Warehouse,
    available: Mapping[str, Deliveries],
    date: str,
    reload: bool,
) -> None:
    started_markers = warehouse.location / "runs" / "nightly" / "_begun"
    (started_markers / date).touch()
    latest_date = max(
        [*started_markers.find(), *warehouse.cleaned("member").deliveries()]
    )
    deliveries = {
        log: {date: lines[date]} if date in lines else {}
        for log, lines in available.items()
    }
    # Undated tables are fully overwritten, so any new data requires reloading all their deliveries to date.
    full_refresh_logs = [
        log
        for log in UNDATED_LOGS
        if deliveries[log] or not warehouse.undated(log).exists()
    ]
    deliveries |= {
        log: {day: lines for day, lines in available[log].items() if day <= latest_date}
        for log in full_refresh_logs
    }
    load_deliveries(logs, warehouse, deliveries, reload=reload)
    run_steps(
        warehouse,
        get_affected_days(warehouse, [date], bool(full_refresh_logs)),
        deliveries,
    )


def _compute_summary_metrics(warehouse: Warehouse) -> DataFrame:
    """Compute headline metrics, member payment totals, registration counts and report row counts per day and site."""
    report_names = [*members.REPORT_TABLES, *DAILY_REPORTS]
    reports = run_concurrently(
        warehouse.spark, [warehouse.report(name).read for name in report_names]
    )
    metric_inputs = [df.selectExpr("dt", "dn", "1 AS report_row") for df in reports]
    metric_inputs.append(
        warehouse.wide(members.WIDE_TABLE)
        .read()
        .select("dt", "dn", "paymoney", "regsourcename")
    )
    counts = headlines(warehouse)
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [*metric_inputs, counts],
    )
    metrics = combined_df.groupBy("dt", "dn").agg(
        *[F.max(name).alias(name) for name in counts.columns[2:]],
        F.expr("CAST(coalesce(sum(paymoney), 0) AS DECIMAL(30,4)) AS member_paymoney"),
        F.count("regsourcename").alias("registered"),
        F.count("report_row").alias("report_rows"),
    )
    return metrics.filter("members IS NOT NULL")


def refresh_warehouse(
    logs: RawLogs,
    warehouse: Warehouse,
    load_dates: Collection[str] | None = None,
    *,
    reload: bool = False,
) -> DataFrame:
    """Ingest the given deliveries (all by default) one at a time, oldest first, skipping finished ones.

    With ``reload``, finished deliveries are reprocessed to pick up late-arriving lines. Returns the journal: a snapshot
    of the metrics for every day and site after each delivery.
    """
    journal = PartitionedTable(warehouse.location / "runs" / "nightly", ["load_date"])
    finished_markers = journal.location / "_finished"
    available = logs.deliveries(LOGS, load_dates)
    pending_dates = (
        set()
        .union(*available.values())
        .difference(() if reload else finished_markers.find())
    )
    for date in sorted(
        pending_dates if load_dates is None else pending_dates.intersection(load_dates)
    ):
        _ingest_delivery(logs, warehouse, available, date, reload)
        journal.write(
            _compute_summary_metrics(warehouse).select(
                F.lit(date).cast("date").alias("load_date"), "*"
            ),
            clustered=True,
        )
        (finished_markers / date).touch()
    return (
        journal.read()
        if journal.exists()
        else empty_frame(logs.spark, StructType.fromDDL(_JOURNAL_SCHEMA))
    )
