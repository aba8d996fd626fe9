"""Keep every learner's mastery of each knowledge point up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.plans.practice import LEARNER_POINT_KEY, with_rates
from studylake.sources.messages import parse_practice_answers
from studylake.sources.topics import QUIZ_TOPIC, TopicSource
from studylake.storage.versioned import UpsertTable
from studylake.streaming.job import (
    ConsumerGroup,
    ResultQuery,
    TableJob,
    cached,
    update_tables_concurrently,
)

_KEY_SCHEMA = "userid bigint, courseid bigint, pointid bigint"
_TIMESTAMPS_SCHEMA = "createtime string, updatetime timestamp"
_METRICS_SCHEMA = "qz_sum bigint, qz_count bigint, qz_istrue bigint, correct_rate double, mastery_rate double"


class PointMastery(TableJob):
    """Track answered questions (``history``) and counts and rates (``detail``) per learner and knowledge point.

    Each key's state holds its counts and a set of question IDs, bounded by the size of the point's question bank.
    A batch reads and writes only the affected keys.
    """

    name = "point_mastery"
    state = "large"

    def __init__(self, topics: TopicSource, group: ConsumerGroup):
        super().__init__(group)
        self.topics = topics
        self.history = UpsertTable(
            group / "point_history",
            _KEY_SCHEMA,
            f"questionids string, {_TIMESTAMPS_SCHEMA}",
        )
        self.detail = UpsertTable(
            group / "point_detail",
            _KEY_SCHEMA,
            f"{_METRICS_SCHEMA}, {_TIMESTAMPS_SCHEMA}",
        )

    def rows(self) -> DataFrame:
        messages = self.topics.stream(QUIZ_TOPIC)
        answers = parse_practice_answers(
            messages, *LEARNER_POINT_KEY, "questionid", "is_right", "createtime"
        )
        point_stats = answers.groupBy(*LEARNER_POINT_KEY).agg(
            F.count("*").alias("qz_sum"),
            F.size(F.collect_set("questionid")).alias("qz_count"),
            F.count_if("is_right").alias("qz_istrue"),
            F.array_join(F.sort_array(F.collect_set("questionid")), ",").alias(
                "questionids"
            ),
            F.min("createtime").alias("createtime"),
        )
        return with_rates(point_stats).withColumn("updatetime", F.current_timestamp())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            update_tables_concurrently(
                {self.history: batch_df, self.detail: batch_df}, batch_id
            )

    def result_query(self) -> ResultQuery:
        query = """
            SELECT detail.* EXCEPT (createtime, updatetime), questionids, history.createtime
            FROM {detail} AS detail JOIN {history} AS history USING (userid, courseid, pointid)
        """
        return query, {"detail": self.detail, "history": self.history}
