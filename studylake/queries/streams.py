"""Queries that run streaming jobs over all available input in a new consumer group and return the stored output."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from studylake.sources.inputs import read_ip_regions
from studylake.sources.logs import RawLogs
from studylake.sources.topics import PAGE_TOPIC, QUIZ_TOPIC, FolderTopics
from studylake.streaming import (
    archive,
    backlog,
    carts,
    hygiene,
    pages,
    practice,
    registrations,
    video,
)
from studylake.streaming.job import ConsumerGroup, run_jobs


def _new_reader(spark: SparkSession, folder: str) -> tuple[FolderTopics, ConsumerGroup]:
    return FolderTopics(spark, folder), ConsumerGroup.temporary(spark)


def register_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the running registration count per platform."""
    return registrations.RegisterTotals(*_new_reader(spark, folder)).catch_up()


def register_window_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count registrations per platform in one-minute arrival-time windows that slide every six seconds.

    Each registration falls into ten overlapping windows, and none is dropped as late data.
    """
    return registrations.RegisterWindows(*_new_reader(spark, folder)).catch_up()


def register_event_time_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count registrations in sliding event-time windows, excluding late messages.

    A registration is counted if its event time is valid and within ten minutes of its arrival time.
    """
    return registrations.RegisterEventWindows(*_new_reader(spark, folder)).catch_up()


def quiz_mastery_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Track answered questions, correct rate and mastery per learner and knowledge point.

    Mastery is the correct rate multiplied by the fraction of the point's 30 questions attempted.
    """
    return practice.PointMastery(*_new_reader(spark, folder)).catch_up()


def page_conversion_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute views per page and conversion rates for the course, order and payment funnel.

    Only those three pages have a ``jump_rate``: their view count as a whole percentage of the previous step's.
    """
    return pages.PageConversion(*_new_reader(spark, folder)).catch_up()


def page_transitions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count views per navigation path (previous, current and next page)."""
    return pages.PagePaths(*_new_reader(spark, folder)).catch_up()


def province_views_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running page view totals per province.

    Views from invalid or unmatched IP addresses are counted as ``unknown``.
    """
    return pages.ProvinceViews(
        *_new_reader(spark, folder), read_ip_regions(spark, folder)
    ).catch_up()


def province_leaders_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three provinces by cumulative page views."""
    return pages.TopProvinces(
        *_new_reader(spark, folder), read_ip_regions(spark, folder)
    ).catch_up()


def video_learn_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Track watched ranges and total, covered and effective time per learner and video.

    Plays from earlier micro-batches take precedence, so effective time is the only column that depends on batching.
    """
    return video.VideoProgress(*_new_reader(spark, folder)).catch_up()


def play_time_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cumulative play time per chapter, courseware, tutoring type, source type and subject."""
    return video.PlayTime(*_new_reader(spark, folder)).catch_up()


def study_sessions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each learner's video plays.

    An inactivity gap of more than 30 minutes ends a session. A late-arriving play may merge two sessions.
    """
    return video.StudySessions(*_new_reader(spark, folder)).catch_up()


def cart_payment_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Join carts to their payments and flag carts left unpaid for 30 minutes.

    A cart is considered abandoned until its payment arrives, with no limit on lateness.
    """
    return carts.CartStatus(
        RawLogs(spark, folder), ConsumerGroup.temporary(spark)
    ).catch_up()


def raw_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the page topic's raw messages in daily partitions and read them back.

    Payloads are not parsed, so malformed messages can be replayed after a fix. Only null payloads are dropped.
    """
    return archive.RawLanding(*_new_reader(spark, folder), PAGE_TOPIC).catch_up()


def topic_quarantine_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and quarantined messages per topic and reason.

    Each message is classified as ``null``, ``malformed`` (unparseable), ``invalid`` (unusable values) or ``ok``.
    """
    return hygiene.TopicQuarantine(*_new_reader(spark, folder)).catch_up()


def topic_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate video play messages resent by producers.

    Messages with identical payloads are duplicates, regardless of partition or time between arrivals.
    """
    return hygiene.DistinctMessages(*_new_reader(spark, folder)).catch_up()


def topic_catch_up_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the practice topic's backlog and return each message with its micro-batch number.

    At 100 messages per second per partition, each three-second batch reads the next 300 offsets of each partition.
    """
    consumed = backlog.Backlog(*_new_reader(spark, folder), QUIZ_TOPIC).work_off(
        paced=False
    )
    return consumed.select("msg_partition", "msg_offset", "payload", "batch_no")


def serving_tables_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the practice, page and video jobs in one consumer group and return each served row's keys and main metric.

    Rows are read through the group's catalog views, as they would be from any other session.
    """
    reader = _new_reader(spark, folder)
    ip_ranges = read_ip_regions(spark, folder)
    table_specs = {
        "quiz_mastery_stream": (
            practice.PointMastery(*reader),
            "userid courseid pointid qz_sum",
        ),
        "page_conversion_stream": (
            pages.PageConversion(*reader),
            "page_id NULL NULL num",
        ),
        "page_transitions_stream": (
            pages.PagePaths(*reader),
            "last_page_id page_id next_page_id num",
        ),
        "province_views_stream": (
            pages.ProvinceViews(*reader, ip_ranges),
            "province NULL NULL num",
        ),
        "province_leaders_stream": (
            pages.TopProvinces(*reader, ip_ranges),
            "province NULL NULL num",
        ),
        "video_learn_stream": (
            video.VideoProgress(*reader),
            "userid cwareid videoid totaltime",
        ),
        "play_time_stream": (video.PlayTime(*reader), "dimension label NULL totaltime"),
    }
    namespace = f"group_{uuid4().hex}"
    views = {name: job.serve(namespace) for name, (job, _) in table_specs.items()}
    run_jobs(
        pages.combine_page_view_jobs([job for job, _ in table_specs.values()]),
        interval=None,
    )

    def read_summary(name: str) -> DataFrame:
        *keys, metric_col = table_specs[name][1].split()
        key_exprs = [f"string({key}) AS key{i}" for i, key in enumerate(keys, 1)]
        return spark.table(views[name]).selectExpr(
            f"'{name}' AS result_name", *key_exprs, f"{metric_col} AS amount"
        )

    return reduce(DataFrame.union, map(read_summary, table_specs))
