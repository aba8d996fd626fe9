"""Streaming jobs for video plays: play time totals, watched ranges and study sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.plans import sessions, video
from studylake.sources.messages import plays
from studylake.sources.topics import LEARN_TOPIC, TopicSource
from studylake.storage.scratch import materialized
from studylake.storage.versioned import TotalsTable, UpsertTable
from studylake.streaming import watched
from studylake.streaming.job import (
    ConsumerGroup,
    ResultQuery,
    TableJob,
    cached,
    state_partitions,
    update_tables_concurrently,
)

PLAY_DIMENSIONS = ("chapterid", "cwareid", "edutypeid", "sourceType", "subjectid")


def _bigint_schema(*columns: str) -> str:
    return ", ".join(f"{column} bigint" for column in columns)


class PlayTime(TableJob):
    """Sum seconds played per chapter, courseware, tutoring type, source type and subject in a single pass."""

    name = "play_time"
    state = "small"

    def __init__(self, topics: TopicSource, group: ConsumerGroup):
        super().__init__(group)
        self.topics = topics
        self.totals = {
            dimension: UpsertTable(
                group / f"play_time_by_{dimension.lower()}",
                "label string",
                "totaltime bigint",
            )
            for dimension in PLAY_DIMENSIONS
        }

    def rows(self) -> DataFrame:
        play_events = plays(
            self.topics.stream(LEARN_TOPIC), *PLAY_DIMENSIONS, "seconds"
        )
        dimension_cols = [
            F.col(dimension).cast("string").alias(dimension)
            for dimension in PLAY_DIMENSIONS
        ]
        unpivoted = play_events.unpivot("seconds", dimension_cols, "dimension", "label")
        return unpivoted.groupBy("dimension", "label").agg(
            F.sum("seconds").alias("totaltime")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            changes = {
                table: batch_df.filter(F.col("dimension") == name)
                for name, table in self.totals.items()
            }
            update_tables_concurrently(changes, batch_id)

    def result_query(self) -> ResultQuery:
        queries = (
            f"SELECT '{name}' AS dimension, * FROM {{{name}}}" for name in self.totals
        )
        return " UNION ALL ".join(queries), self.totals


class VideoProgress(TableJob):
    """Track watched ranges and total, effective and covered seconds per learner and video.

    The ranges live in keyed state and batches only write to the two tables, so cost scales with the affected buckets.
    """

    name = "video_progress"
    state = "large"

    def __init__(self, topics: TopicSource, group: ConsumerGroup):
        super().__init__(group)
        self.topics = topics
        key_schema = _bigint_schema(*video.LEARNER_VIDEO_KEY)
        self.times = TotalsTable(
            group / "video_times",
            key_schema,
            _bigint_schema(*video.VIDEO_TIME_COLUMNS, "plays"),
        )
        self.ranges = UpsertTable(
            group / "video_ranges", key_schema, watched.RANGES_SCHEMA
        )

    def rows(self) -> DataFrame:
        return watched.progress_per_batch(
            self.topics.stream(LEARN_TOPIC), self._buckets()
        )

    def _buckets(self) -> int:
        """Return the state bucket count, derived from the state partition count. Both are fixed on the first run."""
        bucket_count_file = self.group / "checkpoints" / self.name / "_buckets"
        if not bucket_count_file.exists():
            bucket_count_file.create_text(
                str(state_partitions(self.group.spark) * watched.BUCKETS_PER_PARTITION)
            )
        return int(bucket_count_file.read_text())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            update_tables_concurrently(
                {self.times: batch_df, self.ranges: batch_df}, batch_id
            )

    def rebuild_times(self) -> DataFrame:
        """Recompute the ``times`` table from all plays, overwrite it and return the result.

        This makes effective time independent of batch boundaries. Call it only when the job is stopped and
        caught up, because the job resumes adding to the totals from its checkpoint.
        """
        self.times.replace(video.aggregate_video_times(self.topics.read(LEARN_TOPIC)))
        return self.times.read().drop("plays")

    def result_query(self) -> ResultQuery:
        query = """
            SELECT userid, cwareid, videoid, totaltime, effecttime, completetime,
                array_join(zip_with(range_starts, range_ends, (low, high) -> low || '-' || high), ',') AS play_interval
            FROM {times} JOIN {ranges} USING (userid, cwareid, videoid)
        """
        return query, {"times": self.times, "ranges": self.ranges}


class StudySessions(TableJob):
    """Sessionize each learner's plays. A late play may merge two sessions, replacing both in the table.

    Spark's built-in session windows would drop late plays. Instead, the spans table holds state and is written last.
    """

    name = "study_sessions"

    def __init__(self, topics: TopicSource, group: ConsumerGroup):
        super().__init__(group)
        self.topics = topics
        metrics_schema = _bigint_schema("plays", "videos", "totaltime")
        self.sessions = TotalsTable(
            group / self.name, _bigint_schema(*sessions.SESSION_KEY), metrics_schema
        )
        span_key_schema = _bigint_schema(*sessions.SPAN_KEY)
        span_metrics_schema = _bigint_schema("plays", "totaltime")
        self.spans = TotalsTable(
            group / "session_videos",
            span_key_schema,
            span_metrics_schema,
            sorted_by="session_end",
        )

    def rows(self) -> DataFrame:
        return self.topics.stream(LEARN_TOPIC).select("payload")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(sessions.build_play_spans(batch_df)) as new_spans:
            mergeable_spans = self.spans.read(
                lambda stored: sessions.find_mergeable_spans(stored, new_spans)
            )
            with materialized(
                sessions.span_changes(mergeable_spans, new_spans)
            ) as changes:
                self.sessions.update(sessions.session_changes(changes), batch_id)
                self.spans.update(changes, batch_id)

    def result_query(self) -> ResultQuery:
        return "SELECT * FROM {sessions}", {"sessions": self.sessions}
