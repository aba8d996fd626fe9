"""End-to-end CLI tests that run commands in sequence, as an operator would."""

from __future__ import annotations

import pytest

from studylake import cli
from studylake.jobs import members, sales, topic_days
from studylake.sources.topics import PAGE_TOPIC, FolderTopics
from studylake.streaming.job import ConsumerGroup
from studylake.streaming.video import VideoProgress
from tests import samples
from tests.comparison import assert_matches_reference, to_sorted_tuples


def run_cli(command: str, *extra_args: str) -> None:
    cli.main([*command.split(), *extra_args])


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        run_cli(f"{name} --help")
    assert f"usage: studylake {name}" in capsys.readouterr().out


def test_rejects_invalid_date(capsys):
    with pytest.raises(SystemExit, match="2"):
        run_cli("member-wide --warehouse anywhere --days 20240230")
    assert "not a date" in capsys.readouterr().err


def test_sales_commands(awkward, warehouse):
    warehouse_arg = f"--warehouse {warehouse.location.path}"
    run_cli(f"load sales --input {awkward} {warehouse_arg}")
    run_cli(f"load-buckets --input {awkward} {warehouse_arg} --buckets 2")
    run_cli(f"sales-detail {warehouse_arg}")
    run_cli(
        f"sales-detail {warehouse_arg} --strategy bucketed --days {samples.DAYS[0]}"
    )
    run_cli(
        f"sales-detail {warehouse_arg} --strategy hot_course --days {samples.DAYS[1]}"
    )
    assert_matches_reference(
        warehouse.wide(sales.DETAIL_TABLE).read(), "sales_detail", awkward
    )


def test_topic_commands(spark, awkward, warehouse, tmp_path):
    for name in ("practice-progress", "province-standings", "subject-audience"):
        run_cli(f"{name} --input {awkward} --warehouse {warehouse.location.path}")
    assert_matches_reference(
        warehouse.report(topic_days.PROGRESS_TABLE).read(),
        "quiz_progress_merge",
        awkward,
    )
    assert_matches_reference(
        warehouse.report(topic_days.PROVINCES_TABLE).read(),
        "province_daily_merge",
        awkward,
    )
    run_cli(f"query register_code_counts --input {awkward} --output {tmp_path}/codes")
    assert_matches_reference(
        spark.read.parquet(f"{tmp_path}/codes"), "register_code_counts", awkward
    )


def test_all_stream_jobs_run_in_one_consumer_group(spark, awkward, tmp_path, capsys):
    run_cli(
        f"stream --input {awkward} --base {tmp_path} --group all --once --show --serve everything",
        *cli.STREAM_JOBS,
    )
    stdout = capsys.readouterr().out
    assert all(
        column in stdout
        for column in ("jump_rate", "window_start", "mastery_rate", "abandoned")
    )
    job = VideoProgress(
        FolderTopics(spark, awkward), ConsumerGroup(spark, str(tmp_path), "all")
    )
    assert_matches_reference(
        spark.newSession().table("everything.page_paths"),
        "page_transitions_stream",
        awkward,
    )
    source_args = f"--warehouse {tmp_path}/none --streams {tmp_path} --group all"
    run_cli(
        f"sql {source_args} --output {tmp_path}/sessions",
        "SELECT * FROM stream_study_sessions",
    )
    assert_matches_reference(
        spark.read.parquet(f"{tmp_path}/sessions"), "study_sessions_stream", awkward
    )
    run_cli(f"rebuild-video-times --input {awkward} --base {tmp_path} --group all")
    assert_matches_reference(job.result(), "video_learn_stream", awkward)


def test_share_views_flag_runs_page_jobs_in_one_query(spark, awkward, tmp_path, capsys):
    jobs = "page-paths", "province-views"
    run_cli(
        f"stream --input {awkward} --base {tmp_path} --once --show --serve both --share-views",
        *jobs,
    )
    assert "last_page_id" in capsys.readouterr().out
    assert len(list((tmp_path / "default" / "checkpoints").iterdir())) == 1
    assert_matches_reference(
        spark.table("both.page_paths"), "page_transitions_stream", awkward
    )
    assert_matches_reference(
        spark.table("both.province_views"), "province_views_stream", awkward
    )


def test_archive_compact_and_replay_preserve_all_payloads(spark, awkward, tmp_path):
    run_cli(
        f"archive --topic {PAGE_TOPIC} --input {awkward} --base {tmp_path} --group raw --once"
    )
    run_cli(
        f"compact --source {tmp_path}/raw/archive/{PAGE_TOPIC} --target {tmp_path}/compacted"
    )
    run_cli(
        f"replay --source {tmp_path}/compacted --topic again --input {tmp_path}/topics"
    )
    produced = FolderTopics(spark, awkward).read(PAGE_TOPIC).dropna()
    assert to_sorted_tuples(
        FolderTopics(spark, f"{tmp_path}/topics").read("again"), "payload"
    ) == to_sorted_tuples(produced, "payload")
