"""Test incremental, out-of-order and repeated batch runs, and failure recovery. All personal data is synthetic."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from studylake.jobs import loads, members, quiz, sales, topic_days
from studylake.operators.timelines import OPEN_END_DATE
from studylake.plans import quiz_reports
from studylake.plans.answer_detail import CHAPTER_WIDE_KEYS, AnswerJoin
from studylake.plans.quiz_catalog import DIMENSIONS
from studylake.queries import quiz as quiz_queries
from studylake.sources.inputs import read_ip_regions
from studylake.sources.logs import RawLogs
from studylake.sources.schemas import QUIZ_LOGS
from studylake.sources.topics import FolderTopics
from tests import samples
from tests.comparison import assert_matches_reference, to_sorted_tuples

PARTITION_VALUES = {"dt": "20240228", "dn": "campus"}


def _files(location):
    return sorted(Path(location.path).rglob("part-*"))


def _raise_interrupted(*_):
    raise InterruptedError


@pytest.fixture
def logs(spark, awkward):
    return RawLogs(spark, awkward)


def test_daily_merge_does_not_rewrite_closed_versions(logs, warehouse):
    loads.load_logs(logs, warehouse, ["payment", "vip_level"])
    history = warehouse.payment_history
    members.merge_history(warehouse, samples.DAYS[:2], one_by_one=True)
    closed_version_files = {
        file for file in history.read().inputFiles() if OPEN_END_DATE not in file
    }
    members.merge_history(warehouse, samples.DAYS[2:])
    assert closed_version_files and closed_version_files < set(
        history.read().inputFiles()
    )
    assert [
        partition_dir.rpartition("=")[2] for partition_dir in history.superseded()
    ] == [OPEN_END_DATE] * 2


def test_order_tables_are_co_bucketed_and_sorted(logs, warehouse, awkward):
    loads.load_buckets(logs, warehouse, 3, ["2024-02-28"])
    loads.load_buckets(logs, warehouse)
    buckets_by_order = defaultdict(set)
    for file in _files(warehouse.location / "bucketed"):
        order_ids = pq.ParquetFile(file).read()["orderid"].drop_null().to_pylist()
        assert order_ids == sorted(order_ids)
        for order_id in order_ids:
            buckets_by_order[order_id].add(int(file.name.split("_")[-1].split(".")[0]))
    assert {frozenset(buckets) for buckets in buckets_by_order.values()} == {
        frozenset([bucket]) for bucket in range(3)
    }
    assert_matches_reference(
        sales.build_bucketed_detail(logs, warehouse), "sales_detail", awkward
    )
    with pytest.raises(ValueError, match="has 3 buckets"):
        loads.load_buckets(logs, warehouse, 4)


def test_sales_refresh_resumes_after_failure_and_is_idempotent(
    logs, warehouse, awkward, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(sales, "partition_sizes", _raise_interrupted)
        with pytest.raises(InterruptedError):
            sales.refresh_by_delivery(logs, warehouse)
    sales.refresh_by_delivery(logs, warehouse)
    files_before = _files(warehouse.location)
    assert_matches_reference(
        sales.refresh_by_delivery(logs, warehouse), "sales_late_refresh", awkward
    )
    assert_matches_reference(
        warehouse.wide(sales.DETAIL_TABLE).read(), "sales_detail", awkward
    )
    assert _files(warehouse.location) == files_before


def test_quarantine_rerun_creates_no_duplicates(logs, warehouse, awkward):
    first_batch_df = loads.quarantine_bad_lines(logs, warehouse, ["2024-02-28"])
    assert to_sorted_tuples(first_batch_df, "log_name", "reason") == [
        ("unheard_of", "not_object")
    ]
    assert_matches_reference(
        loads.quarantine_bad_lines(logs, warehouse), "log_quarantine", awkward
    )


def test_topic_merges_handle_out_of_order_and_repeated_days(spark, warehouse, awkward):
    topics = FolderTopics(spark, awkward)
    ip_ranges_df = read_ip_regions(spark, awkward)
    for days in (
        ["20240228"],
        ["20240301", "20240305", "20240308"],
        ["20240229"],
        ["20240309"],
        ["20240309"],
    ):
        progress_df = topic_days.merge_practice_progress(topics, warehouse, days)
        standings_df = topic_days.merge_province_standings(
            topics, ip_ranges_df, warehouse, days
        )
    assert_matches_reference(progress_df, "quiz_progress_merge", awkward)
    assert_matches_reference(standings_df, "province_daily_merge", awkward)


def test_chapter_wide_join_keys_fan_out_answers(spark, warehouse, tmp_path):
    lines = {log: [("2024-02-28", PARTITION_VALUES)] for log in QUIZ_LOGS}
    lines["point_question"] = [
        ("2024-02-28", {"questionid": question_id} | PARTITION_VALUES)
        for question_id in range(3)
    ]
    logs = RawLogs(spark, samples.write_input(tmp_path / "input", lines))
    assert AnswerJoin(logs, ["questionid"]).detail().count() == 1
    assert (
        to_sorted_tuples(
            AnswerJoin(logs, ["questionid"], keys=CHAPTER_WIDE_KEYS).detail(),
            "questionid",
        )
        == [(0,)] * 3
    )
    quiz.write_dimensions(logs, warehouse, ["20240229"], [DIMENSIONS["quiz_chapter"]])
    assert warehouse.wide("quiz_chapter").read().isEmpty()


def test_reports_read_stored_wide_table_with_full_schema(spark, empty, monkeypatch):
    schemas = []
    monkeypatch.setattr(
        quiz,
        "write_reports",
        lambda warehouse: schemas.append(warehouse.wide(quiz.DETAIL_TABLE).schema()),
    )
    monkeypatch.setattr(quiz, "report_sizes", lambda warehouse: None)
    quiz_queries.quiz_reports(spark, empty)
    assert [len(schema) for schema in schemas] == [119]


def test_pass_rate_keep_all_includes_papers_with_no_failures(spark):
    detail_df = spark.sql(
        "VALUES (1, 60.0), (1, 60.1), (2, 99.0), (3, -1.0) AS detail(paperviewid, score)"
    ).selectExpr("*", "'name' AS paperviewname", "'20240228' AS dt", "'campus' AS dn")
    assert to_sorted_tuples(
        quiz_reports.pass_rate(detail_df), "paperviewid", "rate"
    ) == [(1, 0.5)]
    assert to_sorted_tuples(
        quiz_reports.pass_rate(detail_df, keep_all=True), "paperviewid", "rate"
    ) == [(1, 0.5), (2, 1)]
