"""Tests that streaming jobs match single-batch results across micro-batches, crashes and restarts."""

from __future__ import annotations

from collections import Counter
from math import ceil
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from studylake.plans import sessions
from studylake.queries.streams import serving_tables_stream
from studylake.sources.inputs import read_ip_regions
from studylake.sources.logs import RawLogs
from studylake.sources.topics import (
    LEARN_TOPIC,
    PAGE_TOPIC,
    QUIZ_TOPIC,
    REGISTER_TOPIC,
    FolderTopics,
)
from studylake.streaming import (
    archive,
    carts,
    hygiene,
    pages,
    practice,
    registrations,
    video,
    watched,
)
from studylake.streaming.job import (
    SMALL_STATE_SETTING,
    ConsumerGroup,
    TableJob,
    run_jobs,
)
from tests import samples
from tests.comparison import (
    assert_matches_reference,
    run_reference_query,
    prefetch_results,
    to_sorted_tuples,
)
from tests.samples import (
    add_lines,
    add_messages,
    make_sequential_messages,
    make_play_event,
)


def _with_ip_ranges(job_cls):
    return lambda topics, group: job_cls(
        topics, group, read_ip_regions(topics.spark, topics.folder)
    )


JOBS = {
    "register_totals_stream": registrations.RegisterTotals,
    "register_window_stream": registrations.RegisterWindows,
    "register_event_time_stream": registrations.RegisterEventWindows,
    "quiz_mastery_stream": practice.PointMastery,
    "page_conversion_stream": pages.PageConversion,
    "page_transitions_stream": pages.PagePaths,
    "province_views_stream": _with_ip_ranges(pages.ProvinceViews),
    "province_leaders_stream": _with_ip_ranges(pages.TopProvinces),
    "play_time_stream": video.PlayTime,
    "study_sessions_stream": video.StudySessions,
    "cart_payment_stream": lambda topics, group: carts.CartStatus(
        RawLogs(topics.spark, topics.folder), group, 1
    ),
    "raw_landing_stream": lambda topics, group: archive.RawLanding(
        topics, group, PAGE_TOPIC
    ),
    "topic_quarantine_stream": hygiene.TopicQuarantine,
}
OTHER_JOBS = {
    "video": video.VideoProgress,
    "positions": hygiene.ConsumerOffsets,
    "distinct": hygiene.DistinctMessages,
}


def _inject_crash(func):
    def call_then_crash(*args):
        func(*args)
        raise RuntimeError("made-up crash")

    return call_then_crash


def _run_interrupted(spark, folder: Path, job_factory):
    """Run a job on edge-case input in three batches. Table jobs crash between writing and committing the second."""
    logs = samples.make_edge_case_logs()
    topics = samples.make_edge_case_topics()

    def slice_batch(tables, batch_id):
        return {
            name: rows[batch_id * len(rows) // 3 : (batch_id + 1) * len(rows) // 3]
            for name, rows in tables.items()
        }

    def create_job():
        return job_factory(
            FolderTopics(spark, str(folder), files_per_batch=1),
            ConsumerGroup(spark, str(folder / "groups")),
        )

    samples.write_input(folder, slice_batch(logs, 0), slice_batch(topics, 0))
    create_job().catch_up()
    for batch_id in (1, 2):
        add_lines(folder, slice_batch(logs, batch_id))
        for topic, messages in slice_batch(topics, batch_id).items():
            add_messages(folder, topic, messages)
    if isinstance(job := create_job(), TableJob):
        job.store = _inject_crash(job.store)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job.catch_up()
    create_job().catch_up()
    assert (job.group / "checkpoints" / job.name / "commits").find("[0-9]") == [
        "0",
        "1",
        "2",
    ]
    return create_job()


@pytest.fixture(scope="module")
def interrupted(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("streams")
    yield from prefetch_results(
        request,
        lambda name: _run_interrupted(spark, folder / name, (JOBS | OTHER_JOBS)[name]),
    )


@pytest.fixture
def reader(spark, tmp_path):
    return FolderTopics(spark, str(tmp_path)), ConsumerGroup(
        spark, str(tmp_path / "groups")
    )


@pytest.mark.parametrize("name", JOBS)
def test_results_match_reference_across_batches_crashes_and_restarts(
    name, interrupted, awkward
):
    assert_matches_reference(interrupted[name].result().catch_up(), name, awkward)


@pytest.mark.parametrize("name", ["video"])
def test_only_effective_time_depends_on_batch_boundaries(name, interrupted, awkward):
    result_df = interrupted[name].result().result()
    invariant_columns = [
        column for column in result_df.columns if column != "effecttime"
    ]
    expected = sorted(
        tuple(row[column] for column in invariant_columns)
        for row in run_reference_query("video_learn_stream", awkward)
    )
    assert to_sorted_tuples(result_df, *invariant_columns) == expected
    assert result_df.filter("effecttime BETWEEN 0 AND totaltime").count() == len(
        expected
    )


@pytest.mark.parametrize("name", ["positions"])
def test_consumer_offsets_count_each_message_once(name, interrupted):
    offsets_by_partition = {
        (topic, partition): [
            message[1] for message in messages if message[0] == partition
        ]
        for topic, messages in samples.make_edge_case_topics().items()
        for partition in range(3)
    }
    expected = sorted(
        (*key, max(offsets) + 1, len(offsets))
        for key, offsets in offsets_by_partition.items()
    )
    assert to_sorted_tuples(interrupted[name].result().result()) == expected


@pytest.mark.parametrize("name", ["distinct"])
def test_publishes_deduplicated_payloads_for_downstream_jobs(name, interrupted):
    job = interrupted[name].result()
    sent = {
        (payload, partition, offset)
        for partition, offset, _, payload in samples.make_edge_case_topics()[
            LEARN_TOPIC
        ]
    }
    deduplicated = to_sorted_tuples(job.result())
    assert set(deduplicated) <= sent
    assert [message[0] for message in deduplicated] == sorted(
        {message[0] for message in sent} - {None}
    )
    downstream_df = hygiene.ConsumerOffsets(
        job.output, job.group, [LEARN_TOPIC]
    ).catch_up()
    assert sum(row.consumed for row in downstream_df.collect()) == len(deduplicated)


@pytest.mark.parametrize("name", ["topic_quarantine_stream"])
def test_quarantine_contains_exactly_the_rejected_messages(name, interrupted):
    job = interrupted[name].result()
    rejected_df = job.quarantine.result()
    assert to_sorted_tuples(
        rejected_df.groupBy("topic", "outcome").count()
    ) == to_sorted_tuples(job.result().filter("outcome <> 'ok'"))
    sent = {
        (topic, *message)
        for topic, messages in samples.make_edge_case_topics().items()
        for message in messages
    }
    assert (
        set(
            to_sorted_tuples(
                rejected_df,
                "topic",
                "msg_partition",
                "msg_offset",
                "arrived_at",
                "payload",
            )
        )
        <= sent
    )
    assert job.quarantine.location.find("*=*") == sorted(
        {f"dt={row.arrived_at:%Y%m%d}" for row in rejected_df.collect()}
    )


@pytest.mark.parametrize("name", ["register_event_time_stream"])
def test_each_registration_is_counted_in_ten_windows_or_quarantined(
    name, interrupted, awkward
):
    job = interrupted[name].result()
    windowed_total = sum(row.num for row in job.result().collect())
    assert windowed_total / 10 + job.set_aside.result().count() == len(
        run_reference_query("registrations", awkward)
    )


def test_crash_between_video_table_writes_does_not_double_count(reader, tmp_path):
    add_messages(
        tmp_path, LEARN_TOPIC, make_sequential_messages([make_play_event(10, 20)])
    )
    video.VideoProgress(*reader).catch_up()
    add_messages(
        tmp_path,
        LEARN_TOPIC,
        make_sequential_messages(
            [make_play_event(5, 25, seconds=40), make_play_event(40, 40, seconds=3)], 1
        ),
    )
    job = video.VideoProgress(*reader)
    job.times.update = _inject_crash(job.times.update)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up()
    assert to_sorted_tuples(video.VideoProgress(*reader).catch_up()) == [
        (1, 1, 1, 53, 30, 20, "5-25,40-40")
    ]
    assert to_sorted_tuples(video.VideoProgress(*reader).rebuild_times()) == [
        (1, 1, 1, 53, 40, 20)
    ]
    add_messages(
        tmp_path, LEARN_TOPIC, make_sequential_messages([make_play_event(25, 40)], 3)
    )
    assert to_sorted_tuples(video.VideoProgress(*reader).catch_up()) == [
        (1, 1, 1, 68, 55, 35, "5-40")
    ]


def test_video_batch_updates_state_only_for_its_own_keys(reader, tmp_path):
    add_messages(
        tmp_path,
        LEARN_TOPIC,
        make_sequential_messages(
            [make_play_event(0, 10, uid=uid) for uid in range(300)]
        ),
    )
    video.VideoProgress(*reader).catch_up()
    add_messages(
        tmp_path,
        LEARN_TOPIC,
        make_sequential_messages([make_play_event(5, 15, uid=7)], 300),
    )
    job = video.VideoProgress(*reader)
    job.ranges.read = job.times.read = None
    query = job.start(None)
    query.awaitTermination()
    assert [state.numRowsUpdated for state in query.lastProgress.stateOperators] == [1]
    assert to_sorted_tuples(
        video.VideoProgress(*reader).result().filter("userid = 7"), "play_interval"
    ) == [("0-15",)]


def _make_video_job(spark, folder, shuffle_partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    return video.VideoProgress(
        FolderTopics(session, str(folder)),
        ConsumerGroup(session, str(folder / "groups")),
    )


@pytest.mark.parametrize("partitions", [1, 3])
def test_video_buckets_scale_with_shuffle_partitions_and_survive_reconfiguration(
    spark, tmp_path, partitions
):
    # All play events belong to one user but are still distributed across every bucket.
    video_ids = range(0, 6000 * 10**12, 10**12)
    add_messages(
        tmp_path,
        LEARN_TOPIC,
        make_sequential_messages(
            [make_play_event(0, 10, videoid=n) for n in video_ids]
        ),
    )
    query = _make_video_job(spark, tmp_path, partitions).start(None)
    query.awaitTermination()
    assert (
        ceil(
            query.lastProgress.stateOperators[0].numRowsUpdated
            / watched.BUCKETS_PER_PARTITION
        )
        == partitions
    )
    add_messages(
        tmp_path,
        LEARN_TOPIC,
        make_sequential_messages(
            [make_play_event(0, 10, videoid=n) for n in video_ids[::2]], 6000
        ),
    )
    _make_video_job(spark, tmp_path, 2).catch_up()
    add_messages(
        tmp_path,
        LEARN_TOPIC,
        make_sequential_messages(
            [make_play_event(5, 15, videoid=n) for n in video_ids], 9000
        ),
    )
    metrics = to_sorted_tuples(
        _make_video_job(spark, tmp_path, 2).catch_up(),
        "effecttime",
        "completetime",
        "play_interval",
    )
    assert metrics == [(15, 15, "0-15")] * len(video_ids)


def test_video_state_is_exact_for_edge_case_ids_large_positions_and_duplicates(
    reader, tmp_path
):
    ids = [-(2**63), -1, None, 2**53 + 1, 2**63 - 1]
    large_position = 2**62 + 1
    for batch_id, start in enumerate((large_position, large_position + 5)):
        plays = [
            make_play_event(start, start + 10, uid=n, cwareid=n, videoid=n) for n in ids
        ]
        # The null and malformed payloads are deliberate test data.
        add_messages(
            tmp_path,
            LEARN_TOPIC,
            make_sequential_messages([*plays, *plays, None, "", "{"], 100 * batch_id),
        )
        result_df = video.VideoProgress(*reader).catch_up()
    assert to_sorted_tuples(result_df) == [
        (*[n or 0] * 3, 40, 15, 15, f"{large_position}-{large_position + 15}")
        for n in ids
    ]


@pytest.mark.parametrize("seed", range(20))
def test_merged_intervals_match_brute_force_half_second_coverage(seed):
    rng = Random(seed)
    starts = []
    ends = []
    watched_ticks = set()
    covered_seconds = 0
    for _ in range(4):
        plays = [
            (start, start + rng.choice((0, 1, 3, 9)))
            for start in rng.choices(range(60), k=5)
        ]
        covered_seconds += watched.merge_play_intervals(
            starts,
            ends,
            [watched.PlayInterval(*bounds, 0, 0, 1, 1, 1) for bounds in plays],
        )["completetime"]
        watched_ticks.update(
            tick for start, end in plays for tick in range(2 * start, 2 * end + 1)
        )
    assert [
        tick
        for start, end in zip(starts, ends)
        for tick in range(2 * start, 2 * end + 1)
    ] == sorted(watched_ticks)
    assert covered_seconds == sum(tick % 2 for tick in watched_ticks)


def test_affected_periods_exclude_gaps_caused_by_outlier_timestamps(spark):
    now = samples.START_MILLIS
    spans_df = spark.sql(
        f"VALUES (0L, 5L), ({now}L, {now + 9}L) AS spans(session_start, session_end)"
    )
    assert sessions.get_affected_periods(spans_df) == [(0, 5), (now, now + 9)]
    sparse_df = spark.range(100).selectExpr(
        "id * id * 86400000 AS session_start", "session_start + 1 AS session_end"
    )
    assert len(sessions.get_affected_periods(sparse_df)) == 16


def test_small_state_partition_count_is_configurable(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(SMALL_STATE_SETTING, "3")
    add_messages(tmp_path, REGISTER_TOPIC, make_sequential_messages(["1\t1\tt"]))
    job = registrations.RegisterTotals(
        FolderTopics(session, str(tmp_path)), ConsumerGroup(session, str(tmp_path))
    )
    job.catch_up()
    assert (job.group / "checkpoints" / job.name / "state/0").find("[0-9]") == [
        "0",
        "1",
        "2",
    ]


def test_serving_view_reflects_later_runs_in_other_sessions(spark, reader, tmp_path):
    add_messages(
        tmp_path, LEARN_TOPIC, make_sequential_messages([make_play_event(0, 10)])
    )
    view_name = video.VideoProgress(*reader).serve("served")
    other_session = spark.newSession()
    assert other_session.table(view_name).isEmpty()
    video.VideoProgress(*reader).catch_up()
    assert to_sorted_tuples(other_session.table(view_name)) == [
        (1, 1, 1, 10, 10, 10, "0-10")
    ]
    add_messages(
        tmp_path, LEARN_TOPIC, make_sequential_messages([make_play_event(5, 15)], 1)
    )
    video.VideoProgress(*reader).catch_up()
    assert to_sorted_tuples(other_session.table(view_name)) == [
        (1, 1, 1, 20, 15, 15, "0-15")
    ]


def test_serving_tables_read_page_topic_once(spark, awkward, monkeypatch):
    topics_read = []
    original_stream = FolderTopics.stream
    monkeypatch.setattr(
        FolderTopics,
        "stream",
        lambda topics, topic: topics_read.append(topic)
        or original_stream(topics, topic),
    )
    assert_matches_reference(
        serving_tables_stream(spark, awkward), "serving_tables_stream", awkward
    )
    assert topics_read.count(PAGE_TOPIC) == 1


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcast"])
def test_combined_page_view_jobs_recover_from_crash_between_writes(
    session, request, awkward, tmp_path
):
    spark = request.getfixturevalue(session)
    messages = samples.make_edge_case_topics()[PAGE_TOPIC]
    folder = samples.write_input(tmp_path, topics={PAGE_TOPIC: messages[::2]})
    job_args = FolderTopics(spark, folder), ConsumerGroup(
        spark, str(tmp_path / "groups")
    )
    names = [name for name in JOBS if name.startswith(("page_", "province_"))]
    jobs = [JOBS[name](*job_args) for name in names]
    views = [job.serve(f"shared_{session}") for job in jobs]
    run_jobs(pages.combine_page_view_jobs(jobs), None)
    add_messages(folder, PAGE_TOPIC, messages[1::2])
    jobs[0].store = _inject_crash(lambda *_: None)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_jobs(pages.combine_page_view_jobs(jobs), None)
    run_jobs(
        pages.combine_page_view_jobs(
            [JOBS[name](*job_args) for name in reversed(names)]
        ),
        None,
    )
    for name, view in zip(names, views):
        assert_matches_reference(spark.newSession().table(view), name, awkward)
    for job_subset in (jobs[:1], jobs[:2]):
        with pytest.raises(ValueError, match="start a new consumer group"):
            run_jobs(pages.combine_page_view_jobs(job_subset), None)


def test_late_play_event_merges_two_sessions(reader, tmp_path):
    add_messages(
        tmp_path,
        LEARN_TOPIC,
        make_sequential_messages(
            [make_play_event(0, 60), make_play_event(0, 60, minute=62, videoid=2)]
        ),
    )
    assert to_sorted_tuples(
        video.StudySessions(*reader).catch_up(), "plays", "videos"
    ) == [(1, 1), (1, 1)]
    add_messages(
        tmp_path,
        LEARN_TOPIC,
        make_sequential_messages([make_play_event(0, 60, minute=31)], 2),
    )
    assert to_sorted_tuples(
        video.StudySessions(*reader).catch_up(), "plays", "videos", "totaltime"
    ) == [(3, 2, 180)]


def test_only_changed_mastery_rows_get_a_new_update_time(reader, tmp_path):
    job = practice.PointMastery(*reader)
    add_messages(
        tmp_path,
        QUIZ_TOPIC,
        make_sequential_messages(["1\t1\t1\tq0\t1\tt", "2\t1\t1\tq0\t1\tt"]),
    )
    job.catch_up()
    before = dict(to_sorted_tuples(job.detail.read(), "userid", "updatetime"))
    add_messages(
        tmp_path,
        QUIZ_TOPIC,
        make_sequential_messages(
            [f"2\t1\t1\tq{n % 10}\t{int(n < 14)}\tt" for n in range(19)], 2
        ),
    )
    assert to_sorted_tuples(
        job.catch_up().filter("userid = 2"), "qz_sum", "correct_rate", "mastery_rate"
    ) == [(20, 0.75, 0.25)]
    after = dict(to_sorted_tuples(job.detail.read(), "userid", "updatetime"))
    assert after[1] == before[1]
    assert after[2] > before[2]


def test_failed_batch_does_not_advance_offsets_and_consumer_groups_are_independent(
    spark, reader, tmp_path
):
    add_messages(tmp_path, PAGE_TOPIC, make_sequential_messages(["a", None], 40))
    job = hygiene.ConsumerOffsets(*reader, [PAGE_TOPIC])
    job.catch_up()
    add_messages(tmp_path, PAGE_TOPIC, make_sequential_messages(["b"], 50))
    job.store = _inject_crash(lambda batch_df, _: batch_df.count())
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up()
    other_job = hygiene.ConsumerOffsets(
        job.topics, ConsumerGroup(spark, job.group.base, "other"), [PAGE_TOPIC]
    )
    assert to_sorted_tuples(other_job.catch_up()) == [(PAGE_TOPIC, 0, 51, 3)]
    assert to_sorted_tuples(job.result()) == [(PAGE_TOPIC, 0, 42, 2)]


def test_missing_topic_raises_error(reader):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        pages.PagePaths(*reader).catch_up()


def test_running_jobs_consume_new_messages_until_interrupted(spark, reader, tmp_path):
    def add_registrations(platform_codes, first_offset):
        add_messages(
            tmp_path,
            REGISTER_TOPIC,
            make_sequential_messages(
                [f"1\t{code}\tt" for code in platform_codes], first_offset
            ),
        )

    def after_batch(job):
        snapshots.append(dict(job.result().collect()))
        if len(snapshots) == 2:
            raise InterruptedError
        add_registrations("2912", 4)

    snapshots = []
    initial_query_count = len(spark.streams.active)
    add_registrations("1123", 0)
    with pytest.raises(InterruptedError):
        run_jobs(
            [registrations.RegisterTotals(*reader)], "100 milliseconds", after_batch
        )
    assert snapshots == [
        {"PC": 2, "APP": 1, "Other": 1},
        {"PC": 3, "APP": 3, "Other": 2},
    ]
    assert len(spark.streams.active) == initial_query_count


@pytest.mark.parametrize("name", ["raw_landing_stream"])
def test_compaction_preserves_rows_and_reduces_file_count(name, interrupted, folder):
    raw_archive = interrupted[name].result().archive
    expected_rows = to_sorted_tuples(archive.read_archive(raw_archive))
    max_day_bytes = max(
        row.payload_bytes for row in archive.archive_summary(raw_archive).collect()
    )
    for target_bytes, max_files in (
        (1, 3),
        (max_day_bytes * 2 // 3, 2),
        (archive.TARGET_FILE_BYTES, 1),
    ):
        archive.compact_archive(raw_archive, folder, target_bytes=target_bytes)
        assert to_sorted_tuples(archive.read_archive(folder)) == expected_rows
        daily_stats = archive.archive_summary(folder).collect()
        assert [day.files for day in daily_stats] == [
            min(3, ceil(day.payload_bytes / target_bytes)) for day in daily_stats
        ]
        assert max(day.files for day in daily_stats) == max_files
    with pytest.raises(ValueError, match="its own folder"):
        archive.compact_archive(raw_archive, raw_archive)


@pytest.mark.parametrize("name", ["raw_landing_stream"])
def test_archive_replay_reproduces_counts(name, interrupted, reader, awkward):
    archive.replay_log(interrupted[name].result().archive, reader[0], PAGE_TOPIC)
    assert_matches_reference(
        pages.PagePaths(*reader).catch_up(), "page_transitions_stream", awkward
    )


def test_text_log_replay_balances_partitions_and_assigns_unique_offsets(reader, folder):
    entries = ["", "a\tb", " c "] + ["same"] * 997
    (folder / "made-up.log").create_text("\n".join(entries))
    for _ in range(2):
        archive.replay_log(folder, reader[0], QUIZ_TOPIC, file_format="text")
    published = to_sorted_tuples(
        reader[0].read(QUIZ_TOPIC), "msg_partition", "msg_offset", "payload"
    )
    assert Counter(payload for *_, payload in published) == Counter(entries * 2)
    assert Counter(partition for partition, *_ in published) == dict.fromkeys(
        range(10), 200
    )
    assert len({message[:2] for message in published}) == len(published)
