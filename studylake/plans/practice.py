"""Mastery metrics per learner and knowledge point, computed from practice answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions.days import ntz_to_timestamp
from studylake.functions.parsing import utc_time
from studylake.functions.ratios import fraction_sort_keys
from studylake.operators.joins import lookup_join, salted_join
from studylake.operators.ranking import top_n_per_group
from studylake.operators.timelines import exclusive_running_totals
from studylake.sources.logs import RecordSource
from studylake.sources.messages import parse_practice_answers
from studylake.storage.scratch import materialize

LEARNER_POINT_KEY = ["userid", "courseid", "pointid"]
# The mastery rate assumes that every knowledge point has this many questions.
QUESTIONS_PER_POINT = 30
NUM_WEAK_POINTS = 3
# The ids in practice answers reference this site's catalog.
PRACTICE_SITE = "campus"


def with_rates(
    point_counts: DataFrame, questions_per_point: int = QUESTIONS_PER_POINT
) -> DataFrame:
    """Add ``correct_rate`` and ``mastery_rate`` (correct rate times the share of the point's questions attempted)."""
    correct_rate = F.col("qz_istrue") / F.col("qz_sum")
    return point_counts.withColumns(
        {
            "correct_rate": correct_rate,
            "mastery_rate": F.col("qz_count") / questions_per_point * correct_rate,
        }
    )


def compute_point_mastery(messages: DataFrame) -> DataFrame:
    """Compute answers (``qz_sum``), distinct questions (``qz_count``), correct answers and rates per learner and point."""
    answers = parse_practice_answers(
        messages, *LEARNER_POINT_KEY, "questionid", "is_right"
    )
    return with_rates(
        answers.groupBy(*LEARNER_POINT_KEY).agg(
            F.count("*").alias("qz_sum"),
            F.count_distinct("questionid").alias("qz_count"),
            F.count_if("is_right").alias("qz_istrue"),
        )
    )


def find_weak_points(messages: DataFrame, limit: int = NUM_WEAK_POINTS) -> DataFrame:
    """Return each learner's lowest-mastery points, with each point's mean mastery across all learners."""
    mastery = materialize(compute_point_mastery(messages))
    point_means = mastery.groupBy("courseid", "pointid").agg(
        F.avg("mastery_rate").alias("point_mean")
    )
    sort_keys = [
        *fraction_sort_keys("(qz_count * qz_istrue)", "qz_sum"),
        "courseid",
        "pointid",
    ]
    weak_points = lookup_join(
        top_n_per_group(mastery, ["userid"], sort_keys, limit, "rk"),
        point_means,
        ["courseid", "pointid"],
    )
    return weak_points.select(*LEARNER_POINT_KEY, "mastery_rate", "point_mean", "rk")


def mastery_before_exams(source: RecordSource, messages: DataFrame) -> DataFrame:
    """Compute point-in-time mastery per exam answer and knowledge point, from practice that arrived before the answer.

    Practice and exam events are unioned into one timeline per learner and point, with at most one row per second.
    """
    site_filter = F.col("dn") == PRACTICE_SITE
    points = (
        source.records("point_question", "pointid", "questionid", "dt", "dn")
        .filter(site_filter)
        .drop("dn")
        .distinct()
    )
    answers = source.records(
        "answer",
        "userid",
        "paperviewid",
        "questionid",
        "lasttime",
        "question_answer",
        "dt",
        "dn",
    )
    timestamped = (
        answers.filter(site_filter)
        .withColumn("answered_at", utc_time("lasttime"))
        .filter("answered_at IS NOT NULL")
    )
    timestamped = timestamped.withColumn("second", F.unix_seconds("answered_at"))
    exam_answers = materialize(lookup_join(timestamped, points, ["questionid", "dt"]))

    key = ["userid", "pointid"]
    count_columns = ["qz_sum", "qz_count", "qz_istrue"]
    practice_answers = parse_practice_answers(
        messages, *key, "questionid", "is_right", "arrived_at"
    )
    practice_answers = materialize(
        practice_answers.withColumn(
            "second", F.unix_seconds(ntz_to_timestamp("arrived_at"))
        )
    )
    first_attempts = practice_answers.groupBy(*key, "questionid").agg(
        F.min("second").alias("second")
    )
    increments = (
        practice_answers.selectExpr(*key, "second", "1", "0", "int(is_right IS TRUE)")
        .union(first_attempts.selectExpr(*key, "second", "0", "1", "0"))
        .union(exam_answers.selectExpr(*key, "second", "0", "0", "0"))
        .toDF(*key, "second", *count_columns)
    )
    prior_totals = exclusive_running_totals(
        increments, key, "second", count_columns
    ).filter("qz_sum > 0")
    mastery_expr = (
        f"qz_count / {QUESTIONS_PER_POINT} * (qz_istrue / qz_sum) AS mastery_rate"
    )
    exam_columns = [
        "userid",
        "paperviewid",
        "questionid",
        "pointid",
        "answered_at",
        "question_answer",
    ]
    joined = salted_join(exam_answers, prior_totals, [*key, "second"], "left")
    return joined.selectExpr(*exam_columns, *count_columns, mastery_expr, "dt").fillna(
        0, count_columns
    )


def flag_first_answers(
    daily_answers: DataFrame, seen_questions: DataFrame | None = None
) -> DataFrame:
    """Add ``is_new``, true on the first day a learner answered a question. Expects one row per learner, point, question and day.

    ``seen_questions`` holds the questions answered before the first day in ``daily_answers``.
    """
    question_key = [*LEARNER_POINT_KEY, "questionid"]
    history = (
        daily_answers
        if seen_questions is None
        else daily_answers.unionByName(seen_questions, allowMissingColumns=True)
    )
    is_new = F.col("dt") == F.min("dt").over(Window.partitionBy(*question_key))
    return history.withColumn("is_new", is_new).filter("answers IS NOT NULL")


def compute_daily_progress(
    flagged_answers: DataFrame, prior_progress: DataFrame | None = None
) -> DataFrame:
    """Compute daily counts per learner and point, with running totals that continue from ``prior_progress``."""
    daily_counts = flagged_answers.groupBy(*LEARNER_POINT_KEY, "dt").agg(
        F.sum("answers").alias("answers"),
        F.count_if("is_new").alias("new_questions"),
        F.lit(True).alias("is_added"),
    )
    history = (
        daily_counts
        if prior_progress is None
        else daily_counts.unionByName(prior_progress, allowMissingColumns=True)
    )
    window = Window.partitionBy(*LEARNER_POINT_KEY).orderBy("dt")
    running_totals = history.withColumns(
        {
            "qz_count": F.sum("new_questions").over(window),
            "qz_sum": F.sum("answers").over(window),
        }
    )
    return running_totals.filter("is_added").drop("is_added")


def build_point_states(
    flagged_answers: DataFrame, prior_states: DataFrame
) -> DataFrame:
    """Build the state per learner and point: each question's ``first_tried`` day and the ``answers_per_day``.

    ``flagged_answers`` comes from :func:`flag_first_answers`; ``prior_states`` holds the states before its first day.
    """
    daily_stats = flagged_answers.groupBy(*LEARNER_POINT_KEY, "dt").agg(
        F.sum("answers").alias("answers"),
        F.expr("collect_list((questionid, dt)) FILTER (WHERE is_new) AS tried"),
    )
    updates = daily_stats.selectExpr(
        *LEARNER_POINT_KEY,
        "tried AS first_tried",
        "array((dt, answers)) AS answers_per_day",
    )
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("first_tried", "answers_per_day")
    ]
    return updates.unionByName(prior_states).groupBy(*LEARNER_POINT_KEY).agg(*agg_exprs)
