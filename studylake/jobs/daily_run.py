"""End-to-end warehouse build: cleaned logs, wide tables and reports for members, quizzes and sales."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions.days import Days, format_business_day, filter_by_days
from studylake.jobs import members, quiz, sales
from studylake.jobs.loads import load_deliveries
from studylake.session import run_concurrently
from studylake.sources.logs import RawLogs
from studylake.sources.schemas import LOGS, MEMBER_LOGS, QUIZ_LOGS, SALES_LOGS
from studylake.storage.appended import Deliveries
from studylake.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class BuildScope(NamedTuple):
    """The days to build for each table. Reports use the same days as their source wide table."""

    members: Days
    history: Days
    dimensions: Days
    answers: Days
    sales: Days


def run_warehouse(
    logs: RawLogs,
    warehouse: Warehouse,
    days: Days = None,
    load_dates: Collection[str] | None = None,
) -> DataFrame:
    """Build each layer for the given days from the stored upstream layer, and return :func:`headlines`."""
    scope = BuildScope(
        *[None if days is None else sorted(days)] * len(BuildScope._fields)
    )
    run_steps(warehouse, scope, logs.deliveries(LOGS, load_dates), logs)
    return headlines(warehouse, days)


def run_steps(
    warehouse: Warehouse,
    scope: BuildScope,
    deliveries: Mapping[str, Deliveries],
    logs: RawLogs | None = None,
) -> None:
    """Load the deliveries and build the days in ``scope``. Omit ``logs`` if the deliveries are already loaded.

    The three subject areas run concurrently, and a failed step blocks only its downstream steps. Completion markers
    are keyed by scope and deliveries, so a restart skips completed steps and a new delivery starts a fresh run.
    """
    run_key = json.dumps([scope, deliveries], sort_keys=True)
    marker_dir = (
        warehouse.location
        / "runs"
        / "daily"
        / hashlib.sha256(run_key.encode()).hexdigest()[:16]
    )

    def make_step(
        name: str, action: Callable[[], None], *dependents: Callable[[], None]
    ) -> Callable[[], None]:
        def run() -> None:
            if (marker_dir / name).exists():
                logger.info("skipping %s, which has finished before", name)
            else:
                action()
                (marker_dir / name).touch()
                logger.info("finished %s", name)
            run_concurrently(warehouse.spark, dependents)

        return run

    def make_loader(log_names: Collection[str]) -> Callable[[], None]:
        return lambda: logs and load_deliveries(
            logs, warehouse, {log: deliveries[log] for log in log_names}
        )

    source_and_sink = warehouse, warehouse
    member_reports = make_step(
        "member_reports", partial(members.write_reports, warehouse, scope.members)
    )
    member_wide = make_step(
        "member_wide",
        partial(members.write_wide, *source_and_sink, scope.members),
        member_reports,
    )
    history = make_step(
        "payment_history", partial(members.merge_history, warehouse, scope.history)
    )
    quiz_reports = make_step(
        "quiz_reports", partial(quiz.write_reports, warehouse, scope.answers)
    )
    quiz_detail = make_step(
        "quiz_detail",
        partial(quiz.write_detail, warehouse, scope.answers),
        quiz_reports,
    )
    dimensions = make_step(
        "quiz_dimensions",
        partial(quiz.write_dimensions, *source_and_sink, scope.dimensions),
        quiz_detail,
    )
    sales_detail = make_step(
        "sales_detail", partial(sales.write_detail, *source_and_sink, scope.sales)
    )
    load_steps = [
        make_step("quiz_logs", make_loader(QUIZ_LOGS), dimensions),
        make_step("member_logs", make_loader(MEMBER_LOGS), member_wide, history),
        make_step("sales_logs", make_loader(SALES_LOGS), sales_detail),
    ]
    run_concurrently(warehouse.spark, load_steps)


def headlines(warehouse: Warehouse, days: Days = None) -> DataFrame:
    """Count members, new history versions, and answer, cart and paid rows for each day and site in the wide tables."""
    versions_df = warehouse.payment_history.read().withColumn(
        "dt", format_business_day("start_time")
    )
    metric_dfs = [
        warehouse.wide(members.WIDE_TABLE)
        .read(days)
        .selectExpr("dt", "dn", "1 AS members"),
        filter_by_days(versions_df, days).selectExpr("dt", "dn", "1 AS new_versions"),
        warehouse.wide(quiz.DETAIL_TABLE)
        .read(days)
        .selectExpr("dt", "dn", "1 AS answer_rows"),
        warehouse.wide(sales.DETAIL_TABLE)
        .read(days)
        .selectExpr("dt", "dn", "1 AS cart_rows", "paymoney AS paid_rows"),
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    counts_df = combined_df.groupBy("dt", "dn").agg(
        *[F.count(name).alias(name) for name in combined_df.columns[2:]]
    )
    return counts_df.filter("members + answer_rows + cart_rows > 0")
