"""Batch queries over the video play topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studylake.jobs.topic_days import write_audience_sketches
from studylake.plans import video
from studylake.sources.topics import LEARN_TOPIC, FolderTopics
from studylake.storage.warehouse import Warehouse
from studylake.streaming.job import ConsumerGroup
from studylake.streaming.video import VideoProgress


def _read_play_messages(spark: SparkSession, folder: str) -> DataFrame:
    return FolderTopics(spark, folder).read(LEARN_TOPIC)


def play_new_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute, for each play, the seconds of video that the learner had not already watched.

    Plays are processed in arrival order: after 10-20, a play of 5-15 adds 5 new seconds and 12-18 adds none.
    """
    return video.new_coverage(_read_play_messages(spark, folder))


def video_watched_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Merge plays into disjoint watched ranges per learner and video.

    Adjacent ranges are also merged: 10-20 and 20-30 become 10-30.
    """
    return video.watched_ranges(_read_play_messages(spark, folder))


def video_learn_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute total, effective and covered time per learner and video from the full play history.

    Total time is the time spent watching, and covered time is the length of video watched. Effective time is the
    portion of total time spent on new content, with plays ordered by position.
    """
    return VideoProgress(
        FolderTopics(spark, folder), ConsumerGroup.temporary(spark)
    ).rebuild_times()


def video_retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Count viewers and plays for each 30-second segment of each video.

    Declines show where learners drop off; a high number of plays per viewer shows where they rewind.
    """
    return video.retention_curve(_read_play_messages(spark, folder))


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily peak number of concurrent plays per source type.

    Used for capacity planning. Plays started on the previous day count until they end.
    """
    return video.concurrency_peaks(_read_play_messages(spark, folder))


def active_learners_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct learners per subject, daily and over the trailing seven days.

    Longer periods can be computed from the stored daily sketches without rescanning plays.
    """
    return video.estimate_audience_sizes(
        write_audience_sketches(FolderTopics(spark, folder), Warehouse.temporary(spark))
    )
