"""Write the quiz dimensions, the wide answer table and the daily quiz reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions.days import Days
from studylake.plans.answer_detail import CHAPTER_WIDE_KEYS, AnswerJoin
from studylake.plans.catalog_changes import diff_catalog_snapshots
from studylake.plans.quiz_catalog import DIMENSIONS, Dimension
from studylake.plans.quiz_reports import DAILY_REPORTS, REPORTS, reports_together
from studylake.session import run_concurrently
from studylake.sources.logs import RawLogs, RecordSource
from studylake.storage.partitioned import sort_for_writing
from studylake.storage.scratch import materialize
from studylake.storage.warehouse import Warehouse

DETAIL_TABLE = "quiz_answer_detail"
CHANGES_TABLE = "catalog_changes"


def write_dimensions(
    source: RecordSource,
    warehouse: Warehouse,
    days: Days = None,
    dimensions: Iterable[Dimension] | None = None,
) -> None:
    """Overwrite the given days of the selected dimension tables (all five by default)."""

    def write_dimension(dimension: Dimension) -> None:
        warehouse.wide(dimension.name).replace(dimension.build(source, days), days)

    run_concurrently(
        warehouse.spark,
        [
            partial(write_dimension, dimension)
            for dimension in dimensions or DIMENSIONS.values()
        ],
    )


def write_catalog_changes(
    source: RecordSource, warehouse: Warehouse, days: Days = None
) -> None:
    """Overwrite the given days of the report of added, removed and edited catalog entries."""
    warehouse.report(CHANGES_TABLE).replace(diff_catalog_snapshots(source, days), days)


def _write_detail(join: AnswerJoin, warehouse: Warehouse, days: Days) -> None:
    # Cluster and sort the narrow answer rows before the join, so the wide rows are never shuffled or sorted.
    detail_df = join.detail(
        lambda answers: sort_for_writing(answers, "paperviewid", "questionid")
    )
    warehouse.wide(DETAIL_TABLE).replace(detail_df, days, clustered=True)


def write_detail(
    warehouse: Warehouse, days: Days = None, *, whole_chapter: bool = False
) -> None:
    """Overwrite the given days of the wide answer table, using the stored answers and dimensions.

    With ``whole_chapter``, each answer joins to every question in its chapter instead of only its own question.
    """
    join = AnswerJoin(
        warehouse,
        days=days,
        dimension_rows=lambda dimension, _: warehouse.wide(dimension.name).read(days),
        keys=CHAPTER_WIDE_KEYS if whole_chapter else None,
    )
    _write_detail(join, warehouse, days)


def write_detail_from_logs(
    logs: RawLogs, warehouse: Warehouse, days: Days = None
) -> None:
    """Like :func:`write_detail`, but read directly from the raw logs."""
    _write_detail(AnswerJoin(logs, days=days), warehouse, days)


def write_reports(
    warehouse: Warehouse,
    days: Days = None,
    report_names: Iterable[str] = tuple(DAILY_REPORTS),
) -> None:
    """Overwrite the given days of each report (default: the seven daily reports), reading only required columns."""
    detail_df = warehouse.wide(DETAIL_TABLE).read(days)
    with reports_together(detail_df, report_names) as reports:
        writes = [
            partial(warehouse.report(name).replace, df, days)
            for name, df in reports.items()
        ]
        run_concurrently(warehouse.spark, writes)


def write_report_from_logs(
    logs: RawLogs, warehouse: Warehouse, name: str, days: Days = None
) -> None:
    """Overwrite the given days of one report without storing the wide table, parsing only the required fields."""
    report = REPORTS[name]
    join = AnswerJoin(logs, report.columns, days)
    detail_df = join.detail(materialize) if report.passes > 1 else join.detail()
    warehouse.report(name).replace(report.build(detail_df), days)


def report_sizes(
    warehouse: Warehouse,
    days: Days = None,
    report_names: Iterable[str] = tuple(DAILY_REPORTS),
) -> DataFrame:
    """Count the stored rows per report, day and site."""
    report_dfs = (
        warehouse.report(name).read(days).selectExpr(f"'{name}' AS report", "dt", "dn")
        for name in report_names
    )
    return (
        reduce(DataFrame.union, report_dfs)
        .groupBy("report", "dt", "dn")
        .agg(F.count("*").alias("row_count"))
    )
