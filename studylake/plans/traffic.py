"""Registration and page view analytics: visitor geolocation and purchase funnel conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions.days import format_business_day
from studylake.functions.ratios import ratio_or_zero, format_percent
from studylake.operators.addresses import IpRangeIndex
from studylake.operators.frequent import frequent_values
from studylake.operators.graphs import find_connected_components
from studylake.operators.joins import lookup_join
from studylake.operators.markov import compute_hitting_probabilities
from studylake.operators.timelines import daily_balances
from studylake.sources.messages import device_links, page_views, parse_registrations
from studylake.storage.scratch import materialize

# Page IDs of the three purchase funnel steps, and the sentinel ID for leaving the site.
COURSE_PAGE, ORDER_PAGE, PAYMENT_PAGE = PURCHASE_PAGES = ("1", "2", "3")
OFFSITE_PAGE_ID = "0"
NUM_TOP_PROVINCES = 3
# IPs with 0.5% of page views must be reported and those below 0.25% must not, so the threshold is the midpoint.
HEAVY_HITTER_SHARE = 0.00375


def app_code_counts(messages: DataFrame) -> DataFrame:
    """Count registrations per raw app code. With partial aggregation, a hot key shuffles only one row per task."""
    return (
        parse_registrations(messages, "app_code")
        .groupBy("app_code")
        .agg(F.count("*").alias("num"))
    )


def geolocate_views(messages: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Enrich each page view with the country, province, city and ISP of its IP address."""
    fields = ["uid", "app_id", "device_id", "ip", "page_id"]
    views = page_views(messages, "msg_partition", "msg_offset", *fields).fillna(
        "", fields
    )
    return IpRangeIndex(ip_ranges).locate(views)


def page_conversion_rates(page_counts: DataFrame) -> DataFrame:
    """Return each viewed funnel page's view count as a percentage of the previous step's."""
    step_counts = page_counts.filter(F.col("page_id").isin(*PURCHASE_PAGES))
    views_by_page = step_counts.agg(
        F.map_from_entries(F.collect_list(F.struct("page_id", "num"))).alias("views")
    )
    page_pairs = zip(PURCHASE_PAGES, (COURSE_PAGE, *PURCHASE_PAGES))
    prev_id = F.create_map(*[F.lit(page) for pair in page_pairs for page in pair])[
        F.col("page_id")
    ]
    pages = views_by_page.select("views", F.explode("views").alias("page_id", "num"))
    return pages.select(
        "page_id",
        format_percent(F.col("num"), F.try_element_at("views", prev_id)).alias(
            "jump_rate"
        ),
    )


def get_top_provinces(totals: DataFrame, limit: int = NUM_TOP_PROVINCES) -> DataFrame:
    """Return the top provinces by page views with their rank ``rk``, breaking ties by name."""
    top_provinces = totals.orderBy(F.desc("num"), "province").limit(limit)
    ranking = top_provinces.agg(
        F.expr(
            "sort_array(collect_list(struct(-num AS lag, province, num))) AS ranking"
        )
    )
    return ranking.selectExpr("posexplode(ranking)").selectExpr(
        "col.province", "col.num", "pos + 1 AS rk"
    )


def rank_provinces_by_day(
    daily_counts: DataFrame, days: Sequence[str], stored: DataFrame | None = None
) -> DataFrame:
    """Compute the running total and rank of every province seen so far, for each of ``days``.

    ``daily_counts`` has ``day_num`` per day and province; ``stored`` is the output for the last day before ``days``.
    """
    if stored is not None:
        daily_counts = daily_counts.unionByName(
            stored.selectExpr("dt", "province", "num AS day_num")
        )
    totals = daily_balances(daily_counts, ["province"], "dt", days, {"num": "day_num"})
    rank = F.row_number().over(
        Window.partitionBy("dt").orderBy(F.desc("num"), "province")
    )
    return totals.select("dt", "province", "day_num", "num", rank.alias("rk"))


def conversion_by_province(messages: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Compute view counts and conversion rates for the three funnel pages per province."""
    views = IpRangeIndex(ip_ranges, ["province"]).locate(
        page_views(messages, "ip", "page_id")
    )
    steps = zip(("course_views", "order_views", "pay_views"), PURCHASE_PAGES)
    counts = views.groupBy("province").agg(
        F.count("*").alias("num"),
        *[F.count_if(F.col("page_id") == page).alias(name) for name, page in steps],
    )
    order_rate = ratio_or_zero("order_views", "course_views")
    pay_rate = ratio_or_zero("pay_views", "order_views")
    return counts.withColumns({"order_rate": order_rate, "pay_rate": pay_rate})


def ordered_funnel(messages: DataFrame) -> DataFrame:
    """Count the devices that viewed the course, order and payment pages in sequence, per day and app.

    Each device's first and last view timestamps resolve nearly every case. A join checks individual order views
    only for devices that have them both before the first course view and after the last payment view.
    """
    keys = ["dt", "app_id", "device_id"]
    views = page_views(messages, "arrived_at", "app_id", "device_id", "page_id").filter(
        "device_id <> ''"
    )
    views = materialize(
        views.withColumn("dt", format_business_day("arrived_at")).fillna("", "app_id")
    )
    course_ts, order_ts, payment_ts = (
        F.when(F.col("page_id") == page, F.col("arrived_at")) for page in PURCHASE_PAGES
    )
    devices = materialize(
        views.groupBy(*keys).agg(
            F.min(course_ts).alias("first_course"),
            F.min(order_ts).alias("first_order"),
            F.max(order_ts).alias("last_order"),
            F.max(payment_ts).alias("last_payment"),
        )
    )
    between = "(first_course < {0} AND {0} < last_payment)".format
    base_counts = devices.groupBy("dt", "app_id").agg(
        F.count("*").alias("devices"),
        F.count("first_course").alias("saw_course"),
        F.expr("count_if(first_course < last_order) AS then_ordered"),
        F.expr(
            f"count_if({between('first_order')} OR {between('last_order')}) AS then_paid"
        ),
    )
    ambiguous = devices.filter(
        "first_order <= first_course AND first_course < last_payment AND last_payment <= last_order"
    )
    converted = lookup_join(
        views.filter(F.col("page_id") == ORDER_PAGE), ambiguous, keys
    ).filter(between("arrived_at"))
    extra_conversions = converted.groupBy("dt", "app_id").agg(
        F.count_distinct("device_id").alias("more")
    )
    funnel = base_counts.join(extra_conversions, ["dt", "app_id"], "left")
    return funnel.withColumn("then_paid", F.expr("then_paid + coalesce(more, 0)")).drop(
        "more"
    )


def find_heavy_hitter_ips(
    messages: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the IPs whose estimated share of page views meets the threshold, with their estimated view counts."""
    views = page_views(messages, "ip").filter("ip <> ''")
    return frequent_values(views, F.col("ip"), min_share).selectExpr(
        "value AS ip", "num"
    )


def compute_purchase_probabilities(messages: DataFrame) -> DataFrame:
    """Compute the probability of reaching the payment page from each viewed page before leaving the site."""
    views = page_views(messages, "page_id", "next_page_id").toDF("state", "next_state")
    transitions = materialize(
        views.groupBy("state", "next_state").agg(F.count("*").alias("weight"))
    )
    probabilities = compute_hitting_probabilities(
        transitions.filter(F.col("state") != OFFSITE_PAGE_ID), PAYMENT_PAGE
    )
    pages = (
        transitions.groupBy("state")
        .agg(F.sum("weight").alias("num"))
        .join(probabilities, "state", "left")
    )
    probability = F.when(F.col("state") == PAYMENT_PAGE, 1.0).otherwise(
        F.coalesce("chance", F.lit(0.0))
    )
    return pages.select(
        F.col("state").alias("page_id"), "num", probability.alias("chance")
    )


def group_accounts_by_device(messages: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared devices, using the minimum uid as the group ID.

    Each account is linked only to the minimum uid on each of its devices, so the edge count is linear rather
    than quadratic in the number of accounts per device.
    """
    links = materialize(device_links(messages).distinct())
    devices = materialize(
        links.groupBy("device_id").agg(
            F.min("uid").alias("anchor"), F.count("*").alias("accounts")
        )
    )
    edges = lookup_join(
        links, devices.filter("accounts > 1").drop("accounts"), ["device_id"]
    )
    groups = find_connected_components(edges, "uid", "anchor").select(
        "root", uid="node"
    )
    counts = devices.selectExpr("anchor AS uid", "1 AS devices").unionByName(
        links.selectExpr("uid", "0 AS devices")
    )
    accounts = counts.groupBy("uid").agg(F.sum("devices").alias("anchored"))
    members = materialize(
        groups.join_to(accounts, ["uid"], "left").withColumn(
            "group_id", F.coalesce("root", "uid")
        )
    )
    group_sizes = members.groupBy("group_id").agg(
        F.count("*").alias("accounts"), F.sum("anchored").alias("devices")
    )
    return lookup_join(members, group_sizes, ["group_id"]).select(
        "uid", "group_id", "accounts", "devices"
    )
