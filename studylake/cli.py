"""Run the learning platform's warehouse and streaming jobs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studylake.functions.days import is_day
from studylake.jobs import (
    daily_run,
    loads,
    members,
    nightly,
    publish,
    quiz,
    sales,
    topic_days,
)
from studylake.models import answers, courseware, segments
from studylake.models import carts as cart_model
from studylake.plans.quiz_reports import DAILY_REPORTS, REPORTS
from studylake.queries import named_queries
from studylake.session import build_session
from studylake.sources.inputs import read_ip_regions
from studylake.sources.logs import RawLogs, TextLogs
from studylake.sources.schemas import MEMBER_LOGS, QUIZ_LOGS, SALES_LOGS
from studylake.sources.topics import LEARN_TOPIC, FolderTopics, KafkaTopics, TopicSource
from studylake.storage.location import Location
from studylake.storage.warehouse import Warehouse
from studylake.streaming import (
    archive,
    backlog,
    carts,
    hygiene,
    pages,
    practice,
    registrations,
    video,
)
from studylake.streaming.job import (
    BATCH_INTERVAL,
    ConsumerGroup,
    StreamJob,
    TableJob,
    run_jobs,
)

SHOWN_ROWS = 50


@dataclass(frozen=True)
class CommandContext:
    """Context for a command invocation: the Spark session, parsed arguments, and configured sources and sinks."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def logs(self) -> RawLogs:
        return (TextLogs if self.args.format == "text" else RawLogs)(
            self.spark, self.args.input
        )

    @property
    def topics(self) -> TopicSource:
        if self.args.brokers:
            return KafkaTopics(self.spark, self.args.brokers, self.args.batch_size)
        return FolderTopics(self.spark, self.args.input, self.args.batch_size)

    @property
    def ranges(self) -> DataFrame:
        return read_ip_regions(self.spark, self.args.input)

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def group(self) -> ConsumerGroup:
        return ConsumerGroup(self.spark, self.args.base, self.args.group)

    def keep_running(self, jobs: Sequence[StreamJob]) -> None:
        after_batch = (lambda job: _show(job.result())) if self.args.show else None
        run_jobs(jobs, None if self.args.once else self.args.interval, after_batch)


class _ResultsOnlyContext(CommandContext):
    """Context for reading streaming job results. The jobs are never started, so they need no sources."""

    logs = topics = ranges = None


def _show(df: DataFrame) -> None:
    df.show(SHOWN_ROWS, truncate=40)


def _parse_business_day(text: str) -> str:
    if not is_day(text):
        raise argparse.ArgumentTypeError(f"{text!r} is not a date written yyyyMMdd")
    return text


def _parse_load_date(text: str) -> str:
    return date.fromisoformat(text).isoformat()


SUBJECT_AREAS = {"member": MEMBER_LOGS, "quiz": QUIZ_LOGS, "sales": SALES_LOGS}
STREAM_JOBS: dict[str, Callable[[CommandContext], StreamJob]] = {
    "register-totals": lambda ctx: registrations.RegisterTotals(ctx.topics, ctx.group),
    "register-windows": lambda ctx: registrations.RegisterWindows(
        ctx.topics, ctx.group
    ),
    "register-event-windows": lambda ctx: registrations.RegisterEventWindows(
        ctx.topics, ctx.group
    ),
    "point-mastery": lambda ctx: practice.PointMastery(ctx.topics, ctx.group),
    "page-conversion": lambda ctx: pages.PageConversion(ctx.topics, ctx.group),
    "page-paths": lambda ctx: pages.PagePaths(ctx.topics, ctx.group),
    "province-views": lambda ctx: pages.ProvinceViews(
        ctx.topics, ctx.group, ctx.ranges
    ),
    "province-leaders": lambda ctx: pages.TopProvinces(
        ctx.topics, ctx.group, ctx.ranges
    ),
    "video-progress": lambda ctx: video.VideoProgress(ctx.topics, ctx.group),
    "play-time": lambda ctx: video.PlayTime(ctx.topics, ctx.group),
    "study-sessions": lambda ctx: video.StudySessions(ctx.topics, ctx.group),
    "cart-status": lambda ctx: carts.CartStatus(ctx.logs, ctx.group),
    "positions": lambda ctx: hygiene.ConsumerOffsets(ctx.topics, ctx.group),
    "topic-quarantine": lambda ctx: hygiene.TopicQuarantine(ctx.topics, ctx.group),
    "distinct-plays": lambda ctx: hygiene.DistinctMessages(ctx.topics, ctx.group),
}

_FLAG = {"action": "store_true"}
ARGUMENTS = {
    "--input": {
        "required": True,
        "help": "folder with the raw logs, the topics and the address list",
    },
    "--format": {
        "choices": ("parquet", "text"),
        "default": "parquet",
        "help": "how the logs are stored",
    },
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--days": {
        "nargs": "+",
        "type": _parse_business_day,
        "help": "business days as yyyyMMdd; by default all",
    },
    "--load-dates": {
        "nargs": "+",
        "type": _parse_load_date,
        "help": "deliveries as yyyy-MM-dd; by default all new ones",
    },
    "--buckets": {
        "type": int,
        "help": "number of buckets of new tables; ten by default",
    },
    "--with-history": _FLAG
    | {"help": "also merge the days' payments into the payment history"},
    "--whole-chapter": _FLAG
    | {"help": "repeat each answer for every question of its chapter"},
    "--reload": _FLAG | {"help": "load a stored delivery again if it has gained lines"},
    "--reports": {
        "nargs": "+",
        "choices": REPORTS,
        "default": list(DAILY_REPORTS),
        "help": "default: the daily ones",
    },
    "--strategy": {
        "choices": (*sales.JOIN_STRATEGIES, "bucketed"),
        "default": sales.DEFAULT_JOIN_STRATEGY,
        "help": "the join",
    },
    "--prefix": {"default": "", "help": "put before the namespaces dwd, dws and ads"},
    "--serve": {
        "metavar": "NAMESPACE",
        "help": "keep a view of each job's result in this namespace of the catalog",
    },
    "--share-views": _FLAG
    | {
        "help": "run the page and province jobs as one query; a group can't change this later"
    },
    "--streams": {
        "metavar": "BASE",
        "help": "folder whose --group offers its results, like stream_page_paths",
    },
    "--brokers": {
        "help": "Kafka brokers; without them, topics are tables in the input folder"
    },
    "--batch-size": {
        "type": int,
        "help": "the most messages (Kafka) or files (folder) in one batch",
    },
    "--base": {
        "required": True,
        "help": "folder of the consumer groups' tables and checkpoints",
    },
    "--group": {"default": "default", "help": "name of the consumer group"},
    "--interval": {
        "default": BATCH_INTERVAL,
        "help": "time between batches (default: %(default)s)",
    },
    "--once": _FLAG | {"help": "handle the messages that are there now and end"},
    "--show": _FLAG | {"help": "print a job's table whenever it has changed"},
    "--topic": {"required": True, "help": "name of the topic"},
    "--rate": {
        "type": int,
        "default": backlog.DEFAULT_RATE,
        "help": "the most messages a second and partition",
    },
    "--unpaced": _FLAG
    | {"help": "keep the size of the batches, but don't wait between them"},
    "--source": {"required": True, "help": "folder to read"},
    "--target": {"required": True, "help": "folder to write"},
    "--file-megabytes": {
        "type": int,
        "default": archive.TARGET_FILE_BYTES >> 20,
        "help": "payload per file",
    },
    "--output": {
        "help": "new folder for the whole result, as Parquet; otherwise its first rows are printed"
    },
    "area": {"choices": SUBJECT_AREAS},
    "action": {"choices": ("merge", "rebuild", "repair")},
    "model": {"choices": ("answers", "carts", "segments", "courseware")},
    "jobs": {
        "nargs": "+",
        "choices": STREAM_JOBS,
        "metavar": "job",
        "help": "any of: %(choices)s",
    },
    "name": {
        "choices": named_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "statement": {
        "help": "Spark SQL; tables are named like cleaned_cart, wide_member and reports_paper_averages"
    },
}
_LOG_ARGS = ("--input", "--format")
_TOPIC_ARGS = ("--input", "--brokers", "--batch-size")
_WAREHOUSE_ARGS = ("--warehouse", "--days")
_STREAM_ARGS = ("--base", "--group", "--interval", "--once", "--show")

Handler = Callable[[CommandContext], DataFrame | None]
COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand with the given ``ARGUMENTS``. Its docstring is the help text."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, arguments
        return handler

    return register


@command("daily-run", *_LOG_ARGS, *_WAREHOUSE_ARGS, "--load-dates")
def _daily_run(ctx: CommandContext) -> DataFrame:
    """Build every layer for the given days (default: all). Equivalent to refresh when given only load dates."""
    if ctx.args.load_dates and not ctx.args.days:
        return nightly.refresh_warehouse(ctx.logs, ctx.warehouse, ctx.args.load_dates)
    return daily_run.run_warehouse(
        ctx.logs, ctx.warehouse, ctx.args.days, ctx.args.load_dates
    )


@command("refresh", *_LOG_ARGS, "--warehouse", "--load-dates", "--reload")
def _refresh(ctx: CommandContext) -> DataFrame:
    """Ingest new deliveries one at a time and rebuild only the affected days."""
    return nightly.refresh_warehouse(
        ctx.logs, ctx.warehouse, ctx.args.load_dates, reload=ctx.args.reload
    )


@command("publish", "--warehouse", "--prefix")
def _publish(ctx: CommandContext) -> None:
    """Register the warehouse tables in the catalog. Later runs keep them up to date."""
    print(*publish.publish_warehouse(ctx.warehouse, ctx.args.prefix).values(), sep="\n")


@command("load", "area", *_LOG_ARGS, "--warehouse", "--load-dates", "--reload")
def _load(ctx: CommandContext) -> DataFrame:
    """Load the raw logs of one subject area into cleaned tables."""
    log_names = SUBJECT_AREAS[ctx.args.area]
    return loads.load_logs(
        ctx.logs, ctx.warehouse, log_names, ctx.args.load_dates, reload=ctx.args.reload
    )


@command(
    "load-buckets", *_LOG_ARGS, "--warehouse", "--buckets", "--load-dates", "--reload"
)
def _load_buckets(ctx: CommandContext) -> DataFrame:
    """Load carts and course payments into tables co-bucketed by order id."""
    loads.load_buckets(
        ctx.logs,
        ctx.warehouse,
        ctx.args.buckets,
        ctx.args.load_dates,
        reload=ctx.args.reload,
    )
    return loads.bucket_summary(ctx.warehouse)


@command("quarantine", *_LOG_ARGS, "--warehouse", "--load-dates")
def _quarantine(ctx: CommandContext) -> DataFrame:
    """Quarantine rejected log lines and count them by log and reason."""
    rejected_df = loads.quarantine_bad_lines(
        ctx.logs, ctx.warehouse, ctx.args.load_dates
    )
    return rejected_df.groupBy("log_name", "reason").count()


@command("member-wide", *_WAREHOUSE_ARGS, "--with-history")
def _member_wide(ctx: CommandContext) -> None:
    """Build the wide member table from the cleaned tables."""
    members.write_wide(ctx.warehouse, ctx.warehouse, ctx.args.days)
    if ctx.args.with_history:
        members.merge_history(ctx.warehouse, ctx.args.days)


@command("history", "action", *_WAREHOUSE_ARGS)
def _history(ctx: CommandContext) -> DataFrame | None:
    """Merge days into the payment history, rebuild it in full, or repair it for late-arriving payments."""
    if ctx.args.action == "merge":
        return members.merge_history(ctx.warehouse, ctx.args.days)
    if ctx.args.action == "rebuild":
        return members.rebuild_history(ctx.warehouse, ctx.warehouse)
    return members.repair_history(ctx.warehouse, ctx.args.days)


@command("member-reports", *_WAREHOUSE_ARGS)
def _member_reports(ctx: CommandContext) -> None:
    """Write the six member count reports and the top payers report from the wide member table."""
    members.write_reports(ctx.warehouse, ctx.args.days)


@command("quiz-wide", *_WAREHOUSE_ARGS, "--whole-chapter")
def _quiz_wide(ctx: CommandContext) -> None:
    """Build the five quiz dimensions and the wide answer table from the cleaned tables."""
    quiz.write_dimensions(ctx.warehouse, ctx.warehouse, ctx.args.days)
    quiz.write_detail(
        ctx.warehouse, ctx.args.days, whole_chapter=ctx.args.whole_chapter
    )


@command("quiz-reports", *_WAREHOUSE_ARGS, "--reports")
def _quiz_reports(ctx: CommandContext) -> DataFrame:
    """Write quiz reports from the wide answer table."""
    quiz.write_reports(ctx.warehouse, ctx.args.days, ctx.args.reports)
    return quiz.report_sizes(ctx.warehouse, ctx.args.days, ctx.args.reports)


@command("catalog-changes", *_WAREHOUSE_ARGS)
def _catalog_changes(ctx: CommandContext) -> None:
    """List the catalog entries that were added, removed or updated since the previous snapshot."""
    quiz.write_catalog_changes(ctx.warehouse, ctx.warehouse, ctx.args.days)


@command("sales-detail", *_WAREHOUSE_ARGS, "--strategy")
def _sales_detail(ctx: CommandContext) -> None:
    """Build the sales detail table from the cleaned or bucketed tables."""
    if ctx.args.strategy == "bucketed":
        sales.write_bucketed_detail(ctx.warehouse, ctx.warehouse, ctx.args.days)
    else:
        sales.write_detail(
            ctx.warehouse, ctx.warehouse, ctx.args.days, ctx.args.strategy
        )


@command("sales-refresh", *_LOG_ARGS, "--warehouse")
def _sales_refresh(ctx: CommandContext) -> DataFrame:
    """Load new sales deliveries one at a time and rebuild only the affected partitions."""
    return sales.refresh_by_delivery(ctx.logs, ctx.warehouse)


@command("practice-progress", *_TOPIC_ARGS, *_WAREHOUSE_ARGS)
def _practice_progress(ctx: CommandContext) -> None:
    """Merge daily practice answers into the stored question sets and counts."""
    topic_days.merge_practice_progress(ctx.topics, ctx.warehouse, ctx.args.days)


@command("province-standings", *_TOPIC_ARGS, *_WAREHOUSE_ARGS)
def _province_standings(ctx: CommandContext) -> None:
    """Merge daily page views into the stored province totals and rankings."""
    topic_days.merge_province_standings(
        ctx.topics, ctx.ranges, ctx.warehouse, ctx.args.days
    )


@command("subject-audience", *_TOPIC_ARGS, *_WAREHOUSE_ARGS)
def _subject_audience(ctx: CommandContext) -> None:
    """Write a distinct-count sketch of video learners per subject and day."""
    topic_days.write_audience_sketches(ctx.topics, ctx.warehouse, ctx.args.days)


@command("train", "model", *_TOPIC_ARGS, "--warehouse", "--output")
def _train(ctx: CommandContext) -> DataFrame:
    """Train a model on the cleaned tables or video play events, save it, and run inference."""
    model_dir = ctx.warehouse.model(ctx.args.model)
    if ctx.args.model == "answers":
        return answers.predict_latest_day(ctx.warehouse, answers.AnswerModel(model_dir))
    if ctx.args.model == "carts":
        return cart_model.score_latest_day(
            ctx.warehouse, cart_model.CartModel(model_dir)
        )
    if ctx.args.model == "segments":
        return segments.segment_learners(
            ctx.topics.read(LEARN_TOPIC), segments.SegmentModel(model_dir)
        )
    return courseware.recommend_before_latest_day(
        ctx.topics.read(LEARN_TOPIC), courseware.CoursewareModel(model_dir)
    )


@command(
    "stream",
    "jobs",
    *_TOPIC_ARGS,
    "--format",
    *_STREAM_ARGS,
    "--serve",
    "--share-views",
)
def _stream(ctx: CommandContext) -> None:
    """Run one or more streaming jobs, resuming each from the consumer group's checkpoint."""
    jobs = [STREAM_JOBS[name](ctx) for name in dict.fromkeys(ctx.args.jobs)]
    for job in jobs:
        if ctx.args.serve and isinstance(job, TableJob):
            job.serve(ctx.args.serve)
    ctx.keep_running(
        pages.combine_page_view_jobs(jobs) if ctx.args.share_views else jobs
    )


@command("rebuild-video-times", *_TOPIC_ARGS, "--base", "--group")
def _rebuild_video_times(ctx: CommandContext) -> None:
    """Recompute the video time table of a stopped video-progress job from all play events."""
    video.VideoProgress(ctx.topics, ctx.group).rebuild_times()


@command("archive", "--topic", *_TOPIC_ARGS, *_STREAM_ARGS)
def _archive(ctx: CommandContext) -> None:
    """Stream a topic's raw messages to an archive partitioned by day."""
    ctx.keep_running([archive.RawLanding(ctx.topics, ctx.group, ctx.args.topic)])


@command("catch-up", "--topic", "--input", "--base", "--group", "--rate", "--unpaced")
def _catch_up(ctx: CommandContext) -> None:
    """Consume a topic's backlog in offset order, with a per-partition rate limit."""
    consumer = backlog.Backlog(
        FolderTopics(ctx.spark, ctx.args.input),
        ctx.group,
        ctx.args.topic,
        ctx.args.rate,
    )
    consumer.work_off(paced=not ctx.args.unpaced)


@command("compact", "--source", "--target", "--days", "--file-megabytes")
def _compact(ctx: CommandContext) -> None:
    """Write a compacted copy of an archive's daily partitions, with a few large files in each."""
    source = Location(ctx.spark, ctx.args.source)
    target = Location(ctx.spark, ctx.args.target)
    archive.compact_archive(
        source, target, ctx.args.days, ctx.args.file_megabytes << 20
    )


@command("replay", "--source", "--format", "--topic", *_TOPIC_ARGS)
def _replay(ctx: CommandContext) -> None:
    """Publish a stored log or archive to a topic."""
    source = Location(ctx.spark, ctx.args.source)
    archive.replay_log(source, ctx.topics, ctx.args.topic, file_format=ctx.args.format)


@command("query", "name", "--input", "--output")
def _query(ctx: CommandContext) -> DataFrame:
    """Run a named query directly against the input directory."""
    return named_queries()[ctx.args.name](ctx.spark, ctx.args.input)


@command("sql", "statement", "--warehouse", "--streams", "--group", "--output")
def _sql(ctx: CommandContext) -> DataFrame:
    """Run a SQL statement against the warehouse tables and a consumer group's results."""
    ctx.warehouse.create_views()
    if ctx.args.streams:
        results_ctx = _ResultsOnlyContext(
            ctx.spark, argparse.Namespace(base=ctx.args.streams, group=ctx.args.group)
        )
        for job in (job_factory(results_ctx) for job_factory in STREAM_JOBS.values()):
            if isinstance(job, TableJob):
                job.result().createOrReplaceTempView(f"stream_{job.name}")
    return ctx.spark.sql(ctx.args.statement)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="studylake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, output=None)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.handler(CommandContext(build_session(), args))
    if args.output:
        result.write.parquet(args.output)
    elif result is not None:
        _show(result)
