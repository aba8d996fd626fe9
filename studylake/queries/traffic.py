"""Batch queries over the registration and page view topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studylake.jobs.topic_days import merge_province_standings
from studylake.plans import traffic
from studylake.sources.inputs import read_ip_regions
from studylake.sources.topics import PAGE_TOPIC, REGISTER_TOPIC, FolderTopics
from studylake.storage.warehouse import Warehouse


def _read_page_messages(spark: SparkSession, folder: str) -> DataFrame:
    return FolderTopics(spark, folder).read(PAGE_TOPIC)


def register_code_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count registrations per raw app code.

    Codes are not normalized, so the result shows which ones map to the ``Other`` platform.
    """
    return traffic.app_code_counts(FolderTopics(spark, folder).read(REGISTER_TOPIC))


def page_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each page view with the country, province, city and ISP of its IP address.

    Invalid or unmatched IPs resolve to ``unknown``; no views are dropped or duplicated.
    """
    return traffic.geolocate_views(
        _read_page_messages(spark, folder), read_ip_regions(spark, folder)
    )


def province_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute conversion rates from course page to order page to payment page for each province.

    Rates are based on view counts rather than unique visitors, so they may exceed 1.
    """
    return traffic.conversion_by_province(
        _read_page_messages(spark, folder), read_ip_regions(spark, folder)
    )


def province_daily_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily view counts, running totals and ranks per province.

    A province is still ranked on days with no views. Ties are broken by name.
    """
    ip_regions = read_ip_regions(spark, folder)
    return merge_province_standings(
        FolderTopics(spark, folder), ip_regions, Warehouse.temporary(spark)
    )


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count devices in the ordered funnel from course page to order page to payment page, per day and app.

    Each step must arrive strictly after the previous one. Other page views may occur between steps.
    """
    return traffic.ordered_funnel(_read_page_messages(spark, folder))


def page_purchase_chance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute, for each page, the probability that a visitor reaches the payment page before exiting.

    Navigation is modeled as a Markov chain over the observed page transitions, with no limit on path length.
    """
    return traffic.compute_purchase_probabilities(_read_page_messages(spark, folder))


def busy_addresses_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter IPs, such as gateways and bots, with enough views to skew the province ranking.

    The result includes every IP with at least 0.5% of all views and none with less than 0.25%.
    """
    return traffic.find_heavy_hitter_ips(_read_page_messages(spark, folder))


def shared_device_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts linked by shared devices to detect account sharing and duplicate registrations.

    Returns one row per account seen on a device. Each group is a connected component, identified by its minimum uid.
    """
    return traffic.group_accounts_by_device(_read_page_messages(spark, folder))
