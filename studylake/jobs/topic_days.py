"""Daily batch jobs over message topics. Messages are assigned to days by their UTC arrival time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions.days import Days, format_business_day
from studylake.operators.addresses import IpRangeIndex
from studylake.plans import practice, traffic, video
from studylake.sources.messages import page_views, parse_practice_answers
from studylake.sources.topics import LEARN_TOPIC, PAGE_TOPIC, QUIZ_TOPIC, TopicSource
from studylake.storage.partitioned import PartitionedTable
from studylake.storage.scratch import materialize, materialize_with_metric
from studylake.storage.versioned import UpsertTable
from studylake.storage.warehouse import Warehouse

DAY_PARTITION_COLUMNS = ("dt",)
PROGRESS_TABLE = "practice_progress"
QUESTION_SETS_TABLE = "practice_questions"
PROVINCES_TABLE = "province_standings"
SKETCHES_TABLE = "subject_audience"


def _read_messages_for_days(topics: TopicSource, topic: str, days: Days) -> DataFrame:
    """Read the messages for the given days. The range filter on arrival time enables Parquet predicate pushdown."""
    messages = topics.read(topic)
    if days is None:
        return messages
    start, end = (
        F.to_timestamp_ntz(F.lit(bound_fn(days, default=None)), F.lit("yyyyMMdd"))
        for bound_fn in (min, max)
    )
    in_range = (F.col("arrived_at") >= start) & (
        F.col("arrived_at") < end + F.expr("INTERVAL 1 DAY")
    )
    return messages.filter(
        in_range & format_business_day("arrived_at").isin(list(days))
    )


def _split_days(table: PartitionedTable, days: Days) -> tuple[Sequence[str], Days]:
    """Return the stored days before ``min(days)``, and the days to merge: ``days`` plus all remaining stored days."""
    if not days:
        return [], days
    stored_days = table.days()
    return [day for day in stored_days if day < min(days)], sorted(
        {*days, *(day for day in stored_days if day > min(days))}
    )


def get_question_sets_table(warehouse: Warehouse) -> UpsertTable:
    """Return the table holding the latest :func:`practice.build_point_states` row for each learner and point."""
    return UpsertTable(
        warehouse.location / "wide" / QUESTION_SETS_TABLE,
        ", ".join(f"{name} bigint" for name in practice.LEARNER_POINT_KEY),
        "first_tried array<struct<questionid string, dt string>>, "
        "answers_per_day array<struct<dt string, answers bigint>>",
    )


def merge_practice_progress(
    topics: TopicSource, warehouse: Warehouse, days: Days = None
) -> DataFrame:
    """Merge practice answers into the stored question sets and counts, and return the progress table.

    Reads and upserts one state row per affected learner and point. The merge is idempotent: it keeps only the row's
    entries from earlier days and recomputes those for the days being merged.
    """
    key = practice.LEARNER_POINT_KEY
    state_table = get_question_sets_table(warehouse)
    progress_table = warehouse.report(PROGRESS_TABLE, DAY_PARTITION_COLUMNS)
    _, days = _split_days(progress_table, days)
    answers = parse_practice_answers(
        _read_messages_for_days(topics, QUIZ_TOPIC, days),
        *key,
        "questionid",
        "arrived_at",
    )
    by_day = answers.groupBy(
        *key, "questionid", format_business_day("arrived_at").alias("dt")
    )
    answer_counts = materialize(by_day.agg(F.count("*").alias("answers")))

    first_day = min(days or [""])
    affected_states = state_table.read(
        lambda df: df.join(answer_counts.select(*key).distinct(), key, "left_semi")
    )
    prior_entries = {
        name: F.filter(name, lambda entry: entry.dt < first_day)
        for name in state_table.values
    }
    prior_states = materialize(affected_states.withColumns(prior_entries))
    flagged_answers = materialize(
        practice.flag_first_answers(
            answer_counts, prior_states.select(*key, F.inline("first_tried"))
        )
    )
    total_answers_expr = "aggregate(answers_per_day.answers, 0L, (total, more) -> total + more) AS answers"
    prior_totals = prior_states.selectExpr(
        *key,
        "'' AS dt",
        total_answers_expr,
        "bigint(size(first_tried)) AS new_questions",
    )
    # Write progress first: later merges use it to find the days to reprocess, so it must not lag the state table.
    progress_table.replace(
        practice.compute_daily_progress(flagged_answers, prior_totals), days
    )
    state_table.update(practice.build_point_states(flagged_answers, prior_states))
    return progress_table.read()


def merge_province_standings(
    topics: TopicSource, ip_ranges: DataFrame, warehouse: Warehouse, days: Days = None
) -> DataFrame:
    """Add page views to the stored province totals, and return every day's totals and ranking.

    The merge is idempotent: each day's running totals start from those of the latest stored day before it.
    """
    rankings_table = warehouse.report(PROVINCES_TABLE, DAY_PARTITION_COLUMNS)
    prior_days, days = _split_days(rankings_table, days)
    views = page_views(
        _read_messages_for_days(topics, PAGE_TOPIC, days), "ip", "arrived_at"
    )
    geolocated_views = IpRangeIndex(ip_ranges, ["province"]).locate(views)
    counts = geolocated_views.groupBy(
        format_business_day("arrived_at").alias("dt"), "province"
    ).agg(F.count("*").alias("day_num"))
    counts, days_with_views = materialize_with_metric(counts, F.collect_set("dt"))
    prior_totals = rankings_table.read(prior_days[-1:]) if prior_days else None
    rankings_table.replace(
        traffic.rank_provinces_by_day(counts, days_with_views or [], prior_totals), days
    )
    return rankings_table.read()


def write_audience_sketches(
    topics: TopicSource, warehouse: Warehouse, days: Days = None
) -> DataFrame:
    """Overwrite the given days of the per-subject learner sketches, and return the sketches for all stored days."""
    sketches_table = warehouse.wide(SKETCHES_TABLE, DAY_PARTITION_COLUMNS)
    sketches_table.replace(
        video.build_audience_sketches(
            _read_messages_for_days(topics, LEARN_TOPIC, days)
        ),
        days,
    )
    return sketches_table.read()
