"""Queries for carts, course payments and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studylake.jobs import loads
from studylake.jobs import sales as jobs
from studylake.plans import sales
from studylake.sources.logs import RawLogs
from studylake.sources.schemas import SALES_LOGS
from studylake.storage.warehouse import Warehouse


def sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each cart to its course and same-day payment, using the cleaned tables.

    Unmatched carts are kept with nulls. Duplicate courses or payments produce multiple rows per cart.
    """
    logs = RawLogs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    loads.load_deliveries(logs, warehouse, logs.deliveries(SALES_LOGS))
    jobs.write_detail(warehouse, warehouse)
    return warehouse.wide(jobs.DETAIL_TABLE).read()


def sales_detail_hot_course(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales detail for a course table of any size, salting hot course keys to mitigate skew."""
    warehouse = Warehouse.temporary(spark)
    jobs.write_detail(RawLogs(spark, folder), warehouse, strategy="hot_course")
    return warehouse.wide(jobs.DETAIL_TABLE).read()


def sales_detail_small_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales detail with a broadcast join, after checking that the course table is small enough.

    Falls back to a salted join if the table is too large.
    """
    warehouse = Warehouse.temporary(spark)
    jobs.write_detail(RawLogs(spark, folder), warehouse, strategy="small_catalog")
    return warehouse.wide(jobs.DETAIL_TABLE).read()


def sales_detail_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sales detail from cart and payment tables bucketed by order ID.

    The bucketed join avoids shuffling either table.
    """
    logs = RawLogs(spark, folder)
    warehouse = Warehouse.temporary(spark)
    loads.load_buckets(logs, warehouse)
    jobs.write_bucketed_detail(logs, warehouse)
    return warehouse.wide(jobs.DETAIL_TABLE).read()


def sales_late_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales logs incrementally and return the sales detail partitions refreshed by each delivery.

    Late-arriving payments are joined to carts loaded on earlier days. Counts are as of each delivery.
    """
    return jobs.refresh_by_delivery(RawLogs(spark, folder), Warehouse.temporary(spark))


def course_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the order count, same-day payment rate and revenue per course and day.

    Duplicate payment records are counted once.
    """
    return sales.revenue_per_course(RawLogs(spark, folder))


def teacher_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three teachers per subject by course revenue.

    Revenue is the sum of deduplicated same-day payments across all days. Teachers with equal revenue share a rank.
    """
    return sales.top_teachers(RawLogs(spark, folder))


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile orders against payments to find unpaid orders and duplicate, mismatched or orphaned payments.

    Payments from any day are considered. The outcome is the first match among ``no_cart``, ``unpaid``,
    ``paid_twice``, ``amount_differs``, ``other_day`` and ``ok``.
    """
    return sales.reconcile_orders(RawLogs(spark, folder))
