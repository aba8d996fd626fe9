"""Write the sales detail table. All join strategies produce the same rows but differ in what they shuffle."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from studylake.functions.days import Days
from studylake.jobs.loads import load_deliveries
from studylake.operators.joins import (
    find_hot_keys,
    lookup_join,
    plain_join,
    salted_join,
)
from studylake.plans.sales import carts_with_payments, with_courses
from studylake.session import run_concurrently
from studylake.sources.logs import RawLogs, RecordSource
from studylake.sources.schemas import SALES_LOGS
from studylake.storage.partitioned import (
    Partition,
    PartitionedTable,
    empty_frame,
    partition_filter,
)
from studylake.storage.scratch import materialize
from studylake.storage.warehouse import Warehouse

DETAIL_TABLE = "sales_detail"
_JOURNAL_SCHEMA = (
    "load_date date, dt string, dn string, detail_rows bigint, paid_rows bigint"
)


def _join_adaptive(
    carts: DataFrame, payments: DataFrame, courses: DataFrame
) -> DataFrame:
    """Let adaptive query execution choose each join strategy and split skewed shuffle partitions at runtime."""
    return with_courses(carts_with_payments(carts, payments), courses)


def _join_salted(
    carts: DataFrame, payments: DataFrame, courses: DataFrame
) -> DataFrame:
    """Join with salting on hot course and order keys, without broadcasting the course table."""
    join_with_salt = partial(salted_join, stored=carts)
    return with_courses(
        carts_with_payments(carts, payments, join_with_salt),
        courses.hint("merge"),
        join_with_salt,
    )


def _join_broadcast(
    carts: DataFrame, payments: DataFrame, courses: DataFrame
) -> DataFrame:
    """Broadcast the course table, if small enough, to avoid shuffling carts by course. Hot order keys are salted."""
    return with_courses(
        carts_with_payments(carts, payments, salted_join), courses, lookup_join
    )


JOIN_STRATEGIES = {
    "adaptive": _join_adaptive,
    "hot_course": _join_salted,
    "small_catalog": _join_broadcast,
}
# Falls back to salting automatically if the course table is too large to broadcast.
DEFAULT_JOIN_STRATEGY = "small_catalog"


def build_detail(
    source: RecordSource, days: Days = None, strategy: str = DEFAULT_JOIN_STRATEGY
) -> DataFrame:
    """Build the sales detail for the given days, using one of ``JOIN_STRATEGIES``."""
    carts, payments, courses = (source.records(log, days=days) for log in SALES_LOGS)
    if strategy != "adaptive" and isinstance(source, RawLogs):
        # Hot key detection scans the carts again, so materialize them to parse the logs only once.
        carts = materialize(carts.drop("coursename"))
    return JOIN_STRATEGIES[strategy](carts, payments, courses)


def write_detail(
    source: RecordSource,
    warehouse: Warehouse,
    days: Days = None,
    strategy: str = DEFAULT_JOIN_STRATEGY,
) -> None:
    """Overwrite the given days of the sales detail with the result of :func:`build_detail`."""
    warehouse.wide(DETAIL_TABLE).replace(build_detail(source, days, strategy), days)


def _join_buckets(
    carts: DataFrame, payments: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Sort-merge join two tables that are bucketed by the first join key.

    Spark only skips the shuffle if the bucket column is the sole equi-join key, so the remaining keys are compared
    with equivalent range predicates (``>=`` and ``<=``).
    """
    bucket_column, *other_keys = join_keys
    payment_aliases = {key: f"pay_{key}" for key in other_keys}
    condition = F.expr(
        " AND ".join(
            f"{key} >= {alias} AND {key} <= {alias}"
            for key, alias in payment_aliases.items()
        )
    )
    joined = plain_join(
        carts,
        payments.withColumnsRenamed(payment_aliases).hint("merge"),
        [bucket_column],
        how,
        condition,
    )
    return joined.drop(*payment_aliases.values())


def build_bucketed_detail(
    course_source: RecordSource, warehouse: Warehouse, days: Days = None
) -> DataFrame:
    """Build the sales detail from the bucketed tables, without shuffling carts or payments.

    Each day is joined separately, with one task per bucket. Hot order IDs that would skew a bucket, such as a missing
    ID, are read and joined outside the bucketed join.
    """
    tables = warehouse.bucketed("cart"), warehouse.bucketed("course_pay")
    order_key = F.coalesce("orderid", F.lit(""))
    hot_keys = find_hot_keys(tables[0].read(days), order_key)
    stored_days = [day for day in tables[0].days() if days is None or day in days]
    joined_dfs = [
        carts_with_payments(
            carts.filter(~order_key.isin(hot_keys)),
            payments.filter(~order_key.isin(hot_keys)),
            _join_buckets,
        )
        for carts, payments in zip(
            *(table.read_buckets(stored_days) for table in tables)
        )
    ]
    if hot_keys or not joined_dfs:
        joined_dfs.append(
            carts_with_payments(
                *(
                    table.read(days).filter(order_key.isin(hot_keys))
                    for table in tables
                ),
                lookup_join,
            )
        )
    # The no-op repeat hides the shared bucketing from Spark, which would otherwise run bucket n of all days in one task.
    orders = reduce(
        DataFrame.unionByName,
        (df.withColumn("orderid", F.repeat("orderid", 1)) for df in joined_dfs),
    )
    return with_courses(
        orders, course_source.records("sale_course", days=days), lookup_join
    )


def write_bucketed_detail(
    course_source: RecordSource, warehouse: Warehouse, days: Days = None
) -> None:
    """Overwrite the given days of the sales detail with the result of :func:`build_bucketed_detail`."""
    warehouse.wide(DETAIL_TABLE).replace(
        build_bucketed_detail(course_source, warehouse, days), days, clustered=True
    )


def refresh_partitions(
    warehouse: Warehouse, partitions: Collection[Partition], pending: Sequence[str] = ()
) -> None:
    """Rebuild the given sales detail partitions from the cleaned tables, excluding the ``pending`` deliveries."""
    days = [dt for dt, _ in partitions]
    predicate = partition_filter(partitions) & ~F.col("load_date").cast("string").isin(
        list(pending)
    )
    carts, payments, courses = (
        warehouse.cleaned(log).read(days).filter(predicate) for log in SALES_LOGS
    )
    warehouse.wide(DETAIL_TABLE).replace_partitions(
        JOIN_STRATEGIES[DEFAULT_JOIN_STRATEGY](carts, payments, courses), partitions
    )


def partition_sizes(
    warehouse: Warehouse, partitions: Collection[Partition]
) -> DataFrame:
    """Count the total and paid rows in each of the given sales detail partitions."""
    days = [dt for dt, _ in partitions]
    sites = [dn for _, dn in partitions]
    partition_values = pa.table(
        [days, sites], schema=pa.schema({"dt": pa.string(), "dn": pa.string()})
    )
    detail_df = (
        warehouse.wide(DETAIL_TABLE).read(days).filter(partition_filter(partitions))
    )
    return (
        detail_df.selectExpr("dt", "dn", "paymoney", "true AS is_row")
        .unionByName(
            warehouse.spark.createDataFrame(partition_values), allowMissingColumns=True
        )
        .groupBy("dt", "dn")
        .agg(
            F.count("is_row").alias("detail_rows"),
            F.count("paymoney").alias("paid_rows"),
        )
    )


def refresh_by_delivery(logs: RawLogs, warehouse: Warehouse) -> DataFrame:
    """Load each new delivery of the sales logs, oldest first, and rebuild only the affected partitions.

    Returns the journal: the partitions affected by each delivery, with their row counts at that time.
    """
    journal = PartitionedTable(
        warehouse.location / "runs" / "sales_refresh", ["load_date"]
    )
    finished_markers = journal.location / "_finished"
    deliveries = logs.deliveries(SALES_LOGS)
    pending_dates = sorted(
        set().union(*deliveries.values()).difference(finished_markers.find())
    )

    def load(date: str) -> None:
        delivery = {
            log: {date: lines[date]} if date in lines else {}
            for log, lines in deliveries.items()
        }
        load_deliveries(logs, warehouse, delivery)

    def refresh(date: str) -> None:
        affected_partitions = {
            p
            for log in SALES_LOGS
            for p in warehouse.cleaned(log).partitions_of(date)
            if p[0] is not None
        }
        refresh_partitions(
            warehouse,
            affected_partitions,
            pending=[d for d in pending_dates if d > date],
        )
        row_counts = partition_sizes(warehouse, affected_partitions).select(
            F.lit(date).cast("date").alias("load_date"), "*"
        )
        journal.write(row_counts, clustered=True)
        (finished_markers / date).touch()

    # Pipeline the steps: load the next delivery while rebuilding the partitions of the current one.
    for loaded_date, next_date in zip([None, *pending_dates], [*pending_dates, None]):
        run_concurrently(
            logs.spark,
            [
                partial(step, date)
                for step, date in ((refresh, loaded_date), (load, next_date))
                if date
            ],
        )
    return (
        journal.read()
        if journal.exists()
        else empty_frame(logs.spark, StructType.fromDDL(_JOURNAL_SCHEMA))
    )
