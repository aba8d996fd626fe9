"""Count registrations per platform, as running totals and in one-minute sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studylake.functions.days import ntz_to_timestamp
from studylake.sources.messages import parse_registrations
from studylake.sources.topics import REGISTER_TOPIC, TopicSource
from studylake.storage.versioned import TotalsTable, UpsertTable
from studylake.streaming.job import ConsumerGroup, ResultQuery, SideOutput, TableJob

WINDOW_SECONDS = 60
SLIDE_SECONDS = 6
ALLOWED_DELAY_MINUTES = 10


class RegisterTotals(TableJob):
    """Maintain a running count of registrations per platform."""

    name = "register_totals"
    state = "small"

    def __init__(self, topics: TopicSource, group: ConsumerGroup):
        super().__init__(group)
        self.topics = topics
        self.totals = UpsertTable(group / self.name, "app_name string", "total bigint")

    def rows(self) -> DataFrame:
        registrations = parse_registrations(
            self.topics.stream(REGISTER_TOPIC), "app_name"
        )
        return registrations.groupBy("app_name").agg(F.count("*").alias("total"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.update(batch_df, batch_id)

    def result_query(self) -> ResultQuery:
        return "SELECT * FROM {totals}", {"totals": self.totals}


def sliding_counts(registrations: DataFrame, ts_col: str) -> DataFrame:
    """Count registrations per platform and sliding window, pre-aggregating per slide so only counts are fanned out."""
    slide = F.expr(
        f"timestamp_seconds(unix_seconds({ts_col}) - pmod(unix_seconds({ts_col}), {SLIDE_SECONDS})) AS slide"
    )
    counts = registrations.groupBy("app_name", slide).count()
    windows = counts.groupBy(
        F.window("slide", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"),
        "app_name",
    )
    return windows.agg(F.sum("count").alias("num")).selectExpr(
        "window.start AS window_start", "window.end AS window_end", "app_name", "num"
    )


class RegisterWindows(TableJob):
    """Count registrations per platform in one-minute arrival-time windows that slide every six seconds.

    Each batch's counts are added to the table. The query is stateless and needs no watermark, so a message is
    counted no matter how far its partition lags behind the others.
    """

    name = "register_windows"

    def __init__(self, topics: TopicSource, group: ConsumerGroup):
        super().__init__(group)
        self.topics = topics
        key_schema = "window_start timestamp, window_end timestamp, app_name string"
        self.windows = TotalsTable(group / self.name, key_schema, "num bigint")

    def rows(self) -> DataFrame:
        registrations = parse_registrations(
            self.topics.stream(REGISTER_TOPIC), "app_name", "arrived_at"
        )
        return registrations.select(
            "app_name", ntz_to_timestamp("arrived_at").alias("arrival")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.update(sliding_counts(batch_df, "arrival"), batch_id)

    def result_query(self) -> ResultQuery:
        return "SELECT * FROM {windows}", {"windows": self.windows}


class RegisterEventWindows(RegisterWindows):
    """Event-time variant of :class:`RegisterWindows`.

    Registrations whose event time is invalid or more than ten minutes from their arrival time go to ``set_aside``.
    The check depends only on the message itself, so batch boundaries don't affect the counts.
    """

    name = "register_event_windows"

    def __init__(self, topics: TopicSource, group: ConsumerGroup):
        super().__init__(topics, group)
        self.set_aside = SideOutput(
            group, "register_set_aside", lambda: self._sign_ups(in_time=False)
        )
        self.side_outputs = [self.set_aside]

    def _sign_ups(self, in_time: bool) -> DataFrame:
        messages = self.topics.stream(REGISTER_TOPIC)
        delay_micros = F.abs(
            F.unix_micros(ntz_to_timestamp("arrived_at")) - F.unix_micros("event_time")
        )
        is_on_time = F.coalesce(
            delay_micros <= ALLOWED_DELAY_MINUTES * 60_000_000, F.lit(False)
        )
        return parse_registrations(
            messages, *messages.columns, "app_name", "event_time"
        ).filter(is_on_time == in_time)

    def rows(self) -> DataFrame:
        return self._sign_ups(in_time=True).select("app_name", "event_time")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.update(sliding_counts(batch_df, "event_time"), batch_id)
