"""Learner profiles and cohort retention, built from multiple sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions.days import day_date, format_business_day
from studylake.plans.practice import compute_point_mastery
from studylake.plans.video import aggregate_video_times
from studylake.sources.logs import RecordSource
from studylake.sources.topics import LEARN_TOPIC, QUIZ_TOPIC, TopicSource


def build_learner_profiles(source: RecordSource, topics: TopicSource) -> DataFrame:
    """Build one row per member with payment, exam, practice and video metrics.

    Each source is aggregated to one row per user before the join, so fan-out cannot inflate the metrics.
    """
    user_id = F.col("userid").alias("uid")
    members = (
        source.records("member", "uid", "dn")
        .groupBy("uid")
        .agg(F.count_distinct("dn").alias("sites"))
    )
    payments = (
        source.records("payment", "uid", "paymoney")
        .groupBy("uid")
        .agg(F.sum("paymoney").alias("paymoney"))
    )
    exams = (
        source.records("answer", "userid", "score")
        .groupBy(user_id)
        .agg(
            F.count("*").alias("answers"),
            F.try_divide(F.sum("score").cast("double"), F.count("score")).alias(
                "mean_score"
            ),
        )
    )
    practice = (
        compute_point_mastery(topics.read(QUIZ_TOPIC))
        .groupBy(user_id)
        .agg(F.count("*").alias("points"), F.avg("mastery_rate").alias("mean_mastery"))
    )
    videos = (
        aggregate_video_times(topics.read(LEARN_TOPIC))
        .groupBy(user_id)
        .agg(
            F.count("*").alias("videos"),
            *[F.sum(name).alias(name) for name in ("totaltime", "completetime")],
        )
    )
    profiles = reduce(
        lambda acc, df: acc.join(df, "uid", "left"),
        (payments, exams, practice, videos),
        members,
    )
    return profiles.fillna(
        0, ["paymoney", "answers", "points", "videos", "totaltime", "completetime"]
    )


def cohort_activity(source: RecordSource) -> DataFrame:
    """Compute retention per daily signup cohort: the members who answer questions on day 0 and on each later day."""
    signups = source.records("member", "uid", "dn", "dt").select(
        "uid", "dn", day_date().alias("joined")
    )
    activity = source.records("answer", "userid", "dn", "dt").select(
        F.col("userid").alias("uid"), "dn", day_date().alias("active")
    )
    events = (
        signups.dropna()
        .unionByName(activity.dropna(), allowMissingColumns=True)
        .distinct()
    )
    cohort_events = events.withColumn(
        "cohort", F.min("joined").over(Window.partitionBy("uid", "dn"))
    )
    # Each account's first member record has a null days_since, so the null group gives the cohort size.
    counts = (
        cohort_events.filter("joined = cohort OR active >= cohort")
        .groupBy("dn", "cohort", F.datediff("active", "cohort").alias("days_since"))
        .agg(F.count("*").alias("active_members"))
        .withColumn(
            "cohort_size",
            F.max("active_members").over(Window.partitionBy("dn", "cohort")),
        )
    )
    return counts.filter("days_since IS NOT NULL").select(
        "dn",
        format_business_day("cohort").alias("cohort_dt"),
        "days_since",
        "cohort_size",
        "active_members",
        F.expr("active_members / cohort_size AS retention_rate"),
    )
