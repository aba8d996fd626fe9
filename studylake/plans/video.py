"""Video play analytics. A play spans positions ``ps`` to ``pe`` (seconds) and timestamps ``ts`` to ``te`` (ms)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studylake.functions.days import day_date, format_business_day
from studylake.operators.coverage import first_coverage
from studylake.operators.intervals import (
    group_nested,
    overlap_peaks,
    max_preceding_end,
    with_range_start,
)
from studylake.sources.messages import plays
from studylake.storage.scratch import materialize_with_metric

LEARNER_VIDEO_KEY = ["userid", "cwareid", "videoid"]
VIDEO_TIME_COLUMNS = ["totaltime", "effecttime", "completetime"]
MAX_VIDEO_SECONDS = 86_400
SEGMENT_SECONDS = 30
DAY_MILLIS = 86_400_000
# Theta sketches retain 2^13 learners: counts are exact below that and have about 1.1% relative error above.
SKETCH_BITS = 13
_NESTING_BLOCK_SECONDS = 120
_PEAK_SLOT_MILLIS = 600_000


def learner_plays(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse play events into learner, video and position columns, plus any additional ``columns``."""
    return plays(
        messages, "uid", "cwareid", "videoid", "ps", "pe", *columns
    ).withColumnRenamed("uid", "userid")


def collapse_nested_plays(messages: DataFrame) -> DataFrame:
    """Collapse duplicate and nested plays into an enclosing play, summing ``plays`` and ``totaltime``.

    A duplicate or nested play adds no coverage, so it only affects those two sums. ``first_seconds`` is the
    duration of the enclosing play itself.
    """
    distinct_plays = (
        learner_plays(messages, "ts", "te", "seconds")
        .groupBy(*LEARNER_VIDEO_KEY, "ps", "pe")
        .agg(
            F.count("*").alias("plays"),
            F.sum("seconds").alias("totaltime"),
            F.min_by("seconds", F.struct("ts", "te")).alias("first_seconds"),
        )
    )
    outer_start = F.when(F.col("pe") == F.col("outer_end"), F.col("ps"))
    outer_plays = group_nested(
        distinct_plays, LEARNER_VIDEO_KEY, "ps", "pe", _NESTING_BLOCK_SECONDS
    ).agg(
        F.min(outer_start).alias("ps"),
        F.sum("plays").alias("plays"),
        F.sum("totaltime").alias("totaltime"),
        F.min_by("first_seconds", outer_start).alias("first_seconds"),
    )
    return outer_plays.drop("block").withColumnRenamed("outer_end", "pe")


def aggregate_video_times(messages: DataFrame) -> DataFrame:
    """Aggregate the play count and total, effective and covered seconds per learner and video.

    An interval's ``completetime`` is its newly covered length; ``effecttime`` is its duration prorated to that length.
    """
    prorated_sql = """coalesce(try_multiply(first_seconds, completetime) DIV (pe - ps),
                           CAST(first_seconds AS DECIMAL(17,0)) * completetime DIV (pe - ps))"""
    effective_sql = f"CASE WHEN ps < pe THEN {prorated_sql} WHEN reached IS NULL THEN first_seconds ELSE 0 END"
    return (
        collapse_nested_plays(messages)
        .withColumn("reached", max_preceding_end(LEARNER_VIDEO_KEY, "ps", "pe"))
        .withColumn("completetime", F.expr("greatest(pe - greatest(ps, reached), 0)"))
        .withColumn("effecttime", F.expr(effective_sql))
        .groupBy(*LEARNER_VIDEO_KEY)
        .agg(*[F.sum(name).alias(name) for name in (*VIDEO_TIME_COLUMNS, "plays")])
    )


def watched_ranges(messages: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent plays into disjoint ranges per learner and video."""
    by_start = learner_plays(messages).groupBy(*LEARNER_VIDEO_KEY, "ps")
    intervals = by_start.agg(F.max("pe").alias("pe"), F.count("*").alias("plays"))
    ranges = with_range_start(intervals, LEARNER_VIDEO_KEY, "ps", "pe").groupBy(
        *LEARNER_VIDEO_KEY, "range_start"
    )
    return ranges.agg(F.max("pe").alias("range_end"), F.sum("plays").alias("plays"))


def new_coverage(messages: DataFrame) -> DataFrame:
    """Return each play with the seconds of video not covered by the learner's earlier plays, in arrival order."""
    arrival_key = ["arrived_at", "msg_partition", "msg_offset"]
    play_events, max_end = materialize_with_metric(
        learner_plays(messages, *arrival_key), F.max("pe")
    )
    intervals = play_events.withColumn(
        "owner", F.struct(*arrival_key)
    ).withColumnsRenamed({"ps": "low", "pe": "high"})
    coverage = first_coverage(intervals, LEARNER_VIDEO_KEY, max_end).select(
        "owner.*", "covered"
    )
    return play_events.join(coverage, arrival_key, "left").selectExpr(
        "msg_partition",
        "msg_offset",
        *LEARNER_VIDEO_KEY,
        "ps",
        "pe",
        "coalesce(covered, 0) AS new_seconds",
    )


def retention_curve(
    messages: DataFrame, segment_secs: int = SEGMENT_SECONDS
) -> DataFrame:
    """Compute plays, viewers and retention rate (the fraction of the video's total audience) per video segment."""
    video_key = ["cwareid", "videoid"]
    valid_plays = learner_plays(messages).filter(
        f"ps < pe AND pe <= {MAX_VIDEO_SECONDS}"
    )
    # Assign every play to a sentinel segment -1 as well, so its viewer count is the video's total audience.
    segments = F.expr(
        f"array_prepend(sequence(ps DIV {segment_secs}, (pe - 1) DIV {segment_secs}), -1L)"
    )
    segment_stats = (
        valid_plays.withColumn("segment", F.explode(segments))
        .groupBy(*video_key, "segment")
        .agg(F.count("*").alias("plays"), F.count_distinct("userid").alias("viewers"))
        .withColumn("audience", F.max("viewers").over(Window.partitionBy(*video_key)))
    )
    return segment_stats.filter("segment >= 0").selectExpr(
        *video_key,
        f"segment * {segment_secs} AS segment_start",
        "plays",
        "viewers",
        "viewers / audience AS retention_rate",
    )


def concurrency_peaks(messages: DataFrame) -> DataFrame:
    """Compute plays started, peak concurrency and the earliest peak timestamp per source type and day."""
    intervals = (
        plays(messages, "sourceType", "ts", "te")
        .filter("0 <= ts AND ts < te")
        .toDF("source_type", "ts", "te")
    )
    slot_peaks = overlap_peaks(
        intervals, ["source_type"], "ts", "te", _PEAK_SLOT_MILLIS
    )
    return slot_peaks.groupBy(
        "source_type", F.expr(f"peak_at DIV {DAY_MILLIS} AS epoch_day")
    ).agg(
        F.sum("starts").alias("plays"),
        F.max("peak").alias("peak"),
        F.expr("max_by(peak_at, struct(peak, -peak_at)) AS peak_ts"),
    )


def build_audience_sketches(messages: DataFrame) -> DataFrame:
    """Compute the play count and a mergeable theta sketch of learners per subject and arrival date."""
    daily = plays(messages, "subjectid", "uid", "arrived_at").groupBy(
        "subjectid", F.to_date("arrived_at").alias("day")
    )
    sketches = daily.agg(
        F.count("*").alias("plays"),
        F.theta_sketch_agg("uid", SKETCH_BITS).alias("learner_sketch"),
    )
    return sketches.select(
        "subjectid", format_business_day("day").alias("dt"), "plays", "learner_sketch"
    )


def estimate_audience_sizes(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct learners per day and trailing window from the output of :func:`build_audience_sketches`."""
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    is_window_end = F.col("age") == 0
    estimates = exploded.groupBy(
        "subjectid", format_business_day(F.date_add(day_date(), "age")).alias("dt")
    ).agg(
        F.max(F.when(is_window_end, F.col("plays"))).alias("plays"),
        F.max(F.when(is_window_end, F.theta_sketch_estimate("learner_sketch"))).alias(
            "learners"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("learner_sketch", SKETCH_BITS)).alias(
            f"learners_{window_days}d"
        ),
    )
    return estimates.filter("plays IS NOT NULL")
