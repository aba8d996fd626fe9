"""Running counts of page views: per page, per path and per province."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from studylake.operators.addresses import IpRangeIndex
from studylake.plans.traffic import page_conversion_rates, get_top_provinces
from studylake.session import run_concurrently
from studylake.sources.messages import PAGE_PATH, page_views
from studylake.sources.topics import PAGE_TOPIC, TopicSource
from studylake.storage.versioned import UpsertTable, VersionedTable
from studylake.streaming.job import (
    ConsumerGroup,
    ResultQuery,
    StreamJob,
    TableJob,
    cached,
)

# Separates the names of jobs that share a checkpoint.
_NAME_SEPARATOR = "-"


def _require_single_checkpoint(job: StreamJob) -> None:
    """Raise if the group ran the job in a different combination, as a table tracks the batch IDs of one checkpoint."""
    job_names = set(job.name.split(_NAME_SEPARATOR))
    for existing in (job.group / "checkpoints").find():
        if existing != job.name and job_names.intersection(
            existing.split(_NAME_SEPARATOR)
        ):
            raise ValueError(
                f"{job.name} can't go on from the checkpoint of {existing}; start a new consumer group"
            )


class _ViewCounts(TableJob):
    """Count page views per key and upsert them into ``counts`` after each batch."""

    state = "small"
    keys: Sequence[str]

    def __init__(self, topics: TopicSource, group: ConsumerGroup):
        super().__init__(group)
        self.topics = topics
        self.counts = UpsertTable(
            group / self.name,
            ", ".join(f"{key} string" for key in self.keys),
            "num bigint",
        )

    def views(self, *extra_fields: str) -> DataFrame:
        """Return the page view stream with the job's key columns and any extra fields."""
        return page_views(self.topics.stream(PAGE_TOPIC), *self.keys, *extra_fields)

    def rows(self) -> DataFrame:
        return self.views().groupBy(*self.keys).agg(F.count("*").alias("num"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.update(batch_df, batch_id)

    def writer(self) -> DataStreamWriter:
        _require_single_checkpoint(self)
        return super().writer()

    def result_query(self) -> ResultQuery:
        return "SELECT * FROM {counts}", {"counts": self.counts}


class PagePaths(_ViewCounts):
    """Count views per navigation path (previous, current and next page)."""

    name = "page_paths"
    keys = PAGE_PATH


class PageConversion(_ViewCounts):
    """Count views per page and compute conversion rates for the course, order and payment page funnel."""

    name = "page_views"
    keys = ("page_id",)

    def __init__(self, topics: TopicSource, group: ConsumerGroup):
        super().__init__(topics, group)
        self.rates = VersionedTable(
            group / "page_jump_rates", "page_id string, jump_rate string"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        self.rates.replace(page_conversion_rates(self.counts.read()))

    def result_query(self) -> ResultQuery:
        return "SELECT * FROM {counts} LEFT JOIN {rates} USING (page_id)", {
            "counts": self.counts,
            "rates": self.rates,
        }


class ProvinceViews(_ViewCounts):
    """Count views per province, based on the visitor's IP address. The IP ranges are read when the job starts."""

    name = "province_views"
    keys = ("province",)

    def __init__(self, topics: TopicSource, group: ConsumerGroup, ranges: DataFrame):
        super().__init__(topics, group)
        self.ranges = ranges

    def views(self, *extra_fields: str) -> DataFrame:
        ip_index = IpRangeIndex(self.ranges, self.keys)
        # A range table too large to broadcast requires a shuffle join, which needs more partitions.
        self.state = "small" if ip_index.is_small else "large"
        return ip_index.locate(
            page_views(self.topics.stream(PAGE_TOPIC), "ip", *extra_fields)
        )


class TopProvinces(ProvinceViews):
    """Extend :class:`ProvinceViews` to overwrite a table of the top three provinces after each batch."""

    name = "province_ranking"

    def __init__(self, topics: TopicSource, group: ConsumerGroup, ranges: DataFrame):
        super().__init__(topics, group, ranges)
        self.leaders = VersionedTable(
            group / "province_leaders", "province string, num bigint, rk int"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        self.leaders.replace(get_top_provinces(self.counts.read()))

    def result_query(self) -> ResultQuery:
        return "SELECT * FROM {leaders}", {"leaders": self.leaders}


class SharedViewCounts(StreamJob):
    """Compute several jobs' view counts in one query that reads, parses and geolocates each page view once.

    The jobs must share the same topics, group and IP ranges. Each still writes and publishes its own tables.
    """

    def __init__(self, jobs: Sequence[_ViewCounts]):
        super().__init__(jobs[0].group)
        self.jobs = sorted(jobs, key=lambda job: job.name)
        self.name = _NAME_SEPARATOR.join(job.name for job in self.jobs)

    def rows(self) -> DataFrame:
        """Count views by each job's keys. Keys are never null, so a null marks a key outside the row's grouping set."""
        grouping_sets = list(dict.fromkeys(job.keys for job in self.jobs))
        keys = list(
            dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
        )
        source_job = next(
            (job for job in self.jobs if isinstance(job, ProvinceViews)), self.jobs[0]
        )
        views = source_job.views(*[key for key in keys if key not in source_job.keys])
        self.state = source_job.state
        return views.groupingSets(grouping_sets, *keys).agg(F.count("*").alias("num"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def dispatch_batch(job: _ViewCounts) -> None:
            predicates = (
                f"{key} IS {'NOT NULL' if key in job.keys else 'NULL'}"
                for key in batch_df.columns[:-1]
            )
            job.handle(batch_df.filter(" AND ".join(predicates)), batch_id)

        with cached(batch_df):
            run_concurrently(
                self.group.spark, [partial(dispatch_batch, job) for job in self.jobs]
            )

    def writer(self) -> DataStreamWriter:
        _require_single_checkpoint(self)
        return self.rows().writeStream.outputMode("update").foreachBatch(self.store)

    def result(self) -> DataFrame:
        results = (
            job.result().selectExpr(f"'{job.name}' AS job", "*") for job in self.jobs
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results)


def combine_page_view_jobs(jobs: Sequence[StreamJob]) -> list[StreamJob]:
    """Return one group's jobs, combining multiple page view jobs into a single :class:`SharedViewCounts`."""
    page_view_jobs = [job for job in jobs if isinstance(job, _ViewCounts)]
    if len(page_view_jobs) < 2:
        return list(jobs)
    return [
        *(job for job in jobs if job not in page_view_jobs),
        SharedViewCounts(page_view_jobs),
    ]
