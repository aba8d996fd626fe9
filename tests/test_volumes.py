"""Tests that jobs minimize the data they sort, shuffle and materialize. All users and answers are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from studylake.jobs import loads, members, quiz
from studylake.plans.quiz_reports import DAILY_REPORTS
from studylake.sources.logs import RawLogs
from studylake.sources.schemas import QUIZ_LOGS
from studylake.storage.scratch import materialize
from studylake.storage.warehouse import Warehouse
from tests import samples
from tests.comparison import assert_matches_reference, to_sorted_tuples

FIRST, SECOND = "2024-02-28", "2024-02-29"
PARTITION_VALUES = {"dt": "20240228", "dn": "campus"}
QUESTIONS = [5, 1, 4, 2, 3]
# Spark sorts the wide rows only by partition columns on write, so this order proves the narrow rows were sorted.
EXPECTED_SORTED_QUESTIONS = [sorted(QUESTIONS * 2)]


@pytest.fixture(scope="module")
def quiz_logs(spark, tmp_path_factory):
    questions = [
        (FIRST, {"questionid": question_id, "score": 70} | PARTITION_VALUES)
        for question_id in QUESTIONS
    ]
    lines = {log: [(FIRST, PARTITION_VALUES)] for log in QUIZ_LOGS}
    lines |= {
        "question": questions,
        "point_question": questions,
        "answer": questions * 2,
    }
    return RawLogs(spark, samples.write_input(tmp_path_factory.mktemp("quiz"), lines))


@pytest.fixture(scope="module")
def with_detail(spark, quiz_logs):
    warehouse = Warehouse.temporary(spark)
    quiz.write_detail_from_logs(quiz_logs, warehouse)
    return warehouse


def _questions_per_file(warehouse):
    files = Path(warehouse.wide(quiz.DETAIL_TABLE).location.path).glob(
        "dt=*/dn=*/part-*"
    )
    return [pq.ParquetFile(file).read()["questionid"].to_pylist() for file in files]


def test_answers_are_sorted_before_denormalization(with_detail, quiz_logs):
    assert _questions_per_file(with_detail) == EXPECTED_SORTED_QUESTIONS
    assert_matches_reference(
        with_detail.wide(quiz.DETAIL_TABLE).read(),
        "quiz_answer_detail",
        quiz_logs.folder,
    )


def test_stored_answers_are_sorted_before_denormalization_on_full_and_partition_overwrite(
    quiz_logs, warehouse
):
    loads.load_deliveries(quiz_logs, warehouse, quiz_logs.deliveries(["answer"]))
    quiz.write_dimensions(quiz_logs, warehouse)
    for days in (None, [PARTITION_VALUES["dt"]]):
        quiz.write_detail(warehouse, days)
        assert _questions_per_file(warehouse) == EXPECTED_SORTED_QUESTIONS


def test_published_answers_are_sorted_and_exclude_helper_columns(spark, with_detail):
    with_detail.wide(quiz.DETAIL_TABLE).publish("sorted_answers")
    published_df = spark.table("sorted_answers")
    assert [
        [row.questionid for row in published_df.select("questionid").collect()]
    ] == EXPECTED_SORTED_QUESTIONS
    assert len(published_df.columns) == 119


def test_tie_break_materializes_only_prior_rows_of_tied_version(
    spark, warehouse, tmp_path, monkeypatch
):
    lines = [
        (FIRST, {"uid": uid, "appkey": "b"} | PARTITION_VALUES) for uid in range(50)
    ]
    lines.append((SECOND, {"uid": 7, "appkey": "a"} | PARTITION_VALUES))
    logs = RawLogs(spark, samples.write_input(tmp_path / "input", {"regtype": lines}))
    loads.load_deliveries(logs, warehouse, logs.deliveries(["regtype"], [FIRST]))
    materialized_dfs = []
    monkeypatch.setattr(
        loads,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    loads.load_deliveries(logs, warehouse, logs.deliveries(["regtype"], [SECOND]))
    assert [df.count() for df in materialized_dfs] == [1, 1]
    assert to_sorted_tuples(
        warehouse.cleaned("regtype").read().filter("uid = 7"), "appkey", "tie_break"
    ) == [("a", -1), ("b", 0)]
