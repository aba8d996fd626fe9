"""Queries for cleaning, loading and validating the raw logs."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from studylake.jobs import loads
from studylake.jobs.daily_run import run_warehouse
from studylake.jobs.nightly import refresh_warehouse
from studylake.jobs.publish import publish_warehouse, count_published_rows
from studylake.plans.log_quality import profile_fields
from studylake.sources.logs import RawLogs
from studylake.sources.schemas import MEMBER_LOGS, QUIZ_LOGS, SALES_LOGS
from studylake.storage.warehouse import Warehouse


def member_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Parse member profiles into typed rows, masking the name, phone number and password.

    Returns one row per record, including duplicates. Masking preserves the first character of a name and the first
    three and last four characters of an 11-character phone number. Shorter phone numbers are fully masked.
    """
    return RawLogs(spark, folder).records("member")


def regtype_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Parse registration records into typed rows with their source name.

    Returns one row per record. If ``domain`` is missing, falls back to ``webA``, the key used by legacy producers.
    """
    return RawLogs(spark, folder).records("regtype")


def payment_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Parse membership payments into typed rows with exact decimal amounts.

    Returns one row per record. Refunds are negative, and unparseable or overflowing amounts are null.
    """
    return RawLogs(spark, folder).records("payment")


def answer_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Parse exam answers into typed rows, rounding scores to one decimal place.

    Returns one row per record. Answers with no correctness flag default to incorrect.
    """
    return RawLogs(spark, folder).records("answer")


def member_logs_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six member logs and return loaded and rejected counts per log, day and site.

    Late-arriving records go to their own date partition. Malformed lines have no day or site, so they are counted
    under null keys, and the two counts sum to the number of input lines.
    """
    return loads.load_logs(
        RawLogs(spark, folder), Warehouse.temporary(spark), MEMBER_LOGS
    )


def quiz_logs_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the answer log and the sixteen quiz catalog logs, and return loaded and rejected counts."""
    return loads.load_logs(
        RawLogs(spark, folder), Warehouse.temporary(spark), QUIZ_LOGS
    )


def sales_logs_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the course, cart and course payment logs, and return loaded and rejected counts."""
    return loads.load_logs(
        RawLogs(spark, folder), Warehouse.temporary(spark), SALES_LOGS
    )


def sales_bucketed_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write carts and course payments bucketed by order ID and return a summary of each partition.

    Matching buckets allow repeated joins between the two tables without a shuffle. The summary has counts of rows,
    distinct orders and non-null timestamps, and the total amount.
    """
    warehouse = Warehouse.temporary(spark)
    loads.load_buckets(RawLogs(spark, folder), warehouse)
    return loads.bucket_summary(warehouse)


def log_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return every line rejected during loading, with its source log and rejection reason.

    The reason is ``blank``, ``broken_object`` or ``not_object``. Records with missing or unparseable fields are
    loaded, not rejected.
    """
    return loads.quarantine_bad_lines(
        RawLogs(spark, folder), Warehouse.temporary(spark)
    )


def log_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each log's JSON keys and how often they are empty, to detect renamed or misspelled fields.

    Returns one row per log and top-level key, including keys not declared in the schema.
    """
    return profile_fields(RawLogs(spark, folder).all_lines())


def warehouse_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build every warehouse layer and return summary metrics per day and site.

    Metrics are computed from the persisted tables, so days that failed to load are easy to spot.
    """
    return run_warehouse(RawLogs(spark, folder), Warehouse.temporary(spark))


def warehouse_nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load deliveries incrementally and return warehouse metrics per day and site as of each delivery.

    Only the days affected by a delivery are rebuilt, including earlier days for members who pay or register.
    """
    return refresh_warehouse(RawLogs(spark, folder), Warehouse.temporary(spark))


def warehouse_catalog_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, publish its tables to the catalog and return row counts per table, day and site."""
    warehouse = Warehouse.temporary(spark)
    run_warehouse(RawLogs(spark, folder), warehouse)
    return count_published_rows(
        spark, publish_warehouse(warehouse, f"trial_{uuid4().hex}_")
    )
