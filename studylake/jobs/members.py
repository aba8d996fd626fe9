"""Write the wide member table, the payment history and the member reports."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions.days import Days, is_day
from studylake.operators.tallies import tallies
from studylake.plans import members, payment_history
from studylake.session import run_concurrently
from studylake.sources.logs import RecordSource
from studylake.storage.scratch import materialize_with_metric
from studylake.storage.warehouse import Warehouse

WIDE_TABLE = "member"
TOP_PAYERS_TABLE = "member_top_payers"
REPORT_TABLES = (
    *(f"members_by_{column}" for column in members.HEAD_COUNT_REPORTS),
    TOP_PAYERS_TABLE,
)


def write_wide(source: RecordSource, warehouse: Warehouse, days: Days = None) -> None:
    """Overwrite the wide member table's partitions for the given days."""
    warehouse.wide(WIDE_TABLE).replace(members.wide_members(source, days), days)


def write_reports(warehouse: Warehouse, days: Days = None) -> None:
    """Rebuild the six member count reports and the top payers report for the given days from the stored wide table."""
    wide_df = warehouse.wide(WIDE_TABLE).read(days)
    with tallies(
        wide_df, [(column, "dt", "dn") for column in members.HEAD_COUNT_REPORTS]
    ) as count_dfs:
        counts_by_column = dict(zip(members.HEAD_COUNT_REPORTS, count_dfs))
        reports = {
            f"members_by_{column}": members.head_counts(df, column)
            for column, df in counts_by_column.items()
        }
        reports[TOP_PAYERS_TABLE] = members.top_payers(wide_df)
        write_tasks = [
            partial(warehouse.report(name).replace, df, days)
            for name, df in reports.items()
        ]
        run_concurrently(warehouse.spark, write_tasks)


def read_member_counts(warehouse: Warehouse, days: Days = None) -> DataFrame:
    """Union the six stored member count reports into rows of ``report``, ``label`` and ``num`` per day and site."""
    report_dfs = (
        warehouse.report(f"members_by_{column}")
        .read(days)
        .selectExpr(f"'{column}' AS report", f"{column} AS label", "num", "dt", "dn")
        for column in members.HEAD_COUNT_REPORTS
    )
    return reduce(DataFrame.unionByName, report_dfs)


def merge_history(
    warehouse: Warehouse, days: Days = None, *, one_by_one: bool = False
) -> None:
    """Merge the stored payments for the given days into the history table. The merge is idempotent.

    Only those days' payments are read, and versions that expired before them are neither read nor written.
    ``one_by_one`` writes the history after each day instead of in a single batch.
    """
    days = sorted(
        filter(is_day, warehouse.cleaned("payment").days() if days is None else days)
    )
    if not days:
        return
    vip_levels = payment_history.vip_levels(warehouse)
    for batch_days in [[day] for day in days] if one_by_one else [days]:
        start_date = f"{batch_days[0][:4]}-{batch_days[0][4:6]}-{batch_days[0][6:]}"
        _revise_history(
            warehouse,
            payment_history.daily_payments(warehouse, vip_levels, batch_days),
            start_date,
        )


def _revise_history(
    warehouse: Warehouse, payments_df: DataFrame, start_date: str
) -> None:
    history = warehouse.payment_history
    history.replace(
        payment_history.revised_history(
            history.read(start_date), payments_df, start_date
        ),
        start_date,
    )


def rebuild_history(
    source: RecordSource, warehouse: Warehouse, *, on_time_only: bool = False
) -> None:
    """Rebuild the history table from all payments. Daily merges can resume from the result.

    ``on_time_only`` excludes late-arriving payments, reproducing the result of same-day merges.
    """
    warehouse.payment_history.replace(
        payment_history.full_history(source, on_time_only=on_time_only)
    )


def repair_history(warehouse: Warehouse, days: Days = None) -> DataFrame:
    """Backfill late-arriving payments into the history table and return the changed versions.

    Totals are recomputed and overwritten for each account and day with a late payment, so the repair is
    idempotent. ``days`` limits the search to the given business days.
    """
    history = warehouse.payment_history
    previous_df = history.read()
    payments_df = payment_history.daily_payments(
        warehouse, payment_history.vip_levels(warehouse), days
    )
    late_df, start_date = materialize_with_metric(
        payments_df.filter("has_late"), F.min("start_time")
    )
    if start_date:
        _revise_history(warehouse, late_df, start_date)
    affected_dfs = (
        df.join(late_df, members.ACCOUNT, "left_semi")
        for df in (previous_df, history.read())
    )
    return payment_history.changed_versions(*affected_dfs)
