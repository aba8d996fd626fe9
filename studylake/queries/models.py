"""Queries for ratings, predictions, segmentation and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studylake.models import answers, carts, courseware, ratings, segments
from studylake.sources.logs import RawLogs
from studylake.sources.topics import LEARN_TOPIC, FolderTopics
from studylake.storage.scratch import scratch_folder


def skill_and_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    """Jointly estimate learner skill and question difficulty.

    Correct answers to harder questions carry more weight, so learners who took different papers can be compared.
    """
    return ratings.fit_ratings(RawLogs(spark, folder))


def answer_correct_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier days and predict the probability that each of the latest day's answers is correct.

    Returns one row per site, learner and question. Unseen learners and questions default to the average.
    """
    return answers.predict_latest_day(
        RawLogs(spark, folder), answers.AnswerModel(scratch_folder(spark))
    )


def cart_payment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier days and predict the payment probability of each of the latest day's orders.

    ``paid`` is the ground-truth label. Low-probability orders are candidates for a payment reminder.
    """
    return carts.score_latest_day(
        RawLogs(spark, folder), carts.CartModel(scratch_folder(spark))
    )


def learner_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster video learners into five segments by study behavior.

    The features are play count, video count, active days and play time. Segment 0 is the least active.
    """
    messages = FolderTopics(spark, folder).read(LEARN_TOPIC)
    return segments.segment_learners(
        messages, segments.SegmentModel(scratch_folder(spark))
    )


def courseware_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five unseen courseware items per learner using collaborative filtering.

    The latest day is held out to measure how many learners went on to play a recommended item.
    """
    messages = FolderTopics(spark, folder).read(LEARN_TOPIC)
    return courseware.recommend_before_latest_day(
        messages, courseware.CoursewareModel(scratch_folder(spark))
    )
