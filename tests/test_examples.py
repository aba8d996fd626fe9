"""Small test cases with hand-computed results. All personal data and edge-case values are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from studylake.jobs import loads, quiz, sales
from studylake.plans.catalog_changes import diff_catalog_snapshots
from studylake.queries import quiz as quiz_queries
from studylake.sources.logs import RawLogs
from studylake.sources.schemas import LOGS
from tests import samples
from tests.comparison import to_sorted_tuples

DAY, NEXT_DAY = "2024-02-28", "2024-02-29"
PARTITION_VALUES = {"dt": "20240228", "dn": "campus"}


@pytest.mark.parametrize(
    ("log", "key", "field", "cases"),
    [
        (
            "answer",
            "userid",
            "score",
            {
                "60.049999999999997": "60",
                "999.94999999999999999": "999.9",
                "60.05": "60.1",
            },
        ),
        ("answer", "userid", "score", {"-0.05": "-0.1", "999.95": None}),
        (
            "payment",
            "uid",
            "paymoney",
            {
                "1.00004999999999999999": "1",
                "0.00004" + "9" * 20: "0",
                "0.00005": "0.0001",
            },
        ),
    ],
)
def test_quoted_and_unquoted_decimals_are_rounded_once(
    spark, tmp_path, log, key, field, cases
):
    literals = [*cases, *(f'"{text}"' for text in cases), '"1,299.00"', '"1,2.05"']
    lines = [
        (DAY, f'{{"{key}": {row_id}, "{field}": {text}}}')
        for row_id, text in enumerate(literals)
    ]
    records_df = RawLogs(spark, samples.write_input(tmp_path, {log: lines})).records(
        log, key, field
    )
    rounded = [value and Decimal(value) for value in cases.values()]
    assert [value for _, value in to_sorted_tuples(records_df)] == rounded * 2 + [
        None
    ] * 2


def test_load_tolerates_invalid_partition_values(spark, warehouse, tmp_path):
    partitions = [
        ("20240228", "x" * 300),
        ("9" * 300, "campus"),
        ("__HIVE_DEFAULT_PARTITION__",) * 2,
        ("20240228", "a\0"),
    ]
    lines = [(DAY, {"orderid": "o", "dt": dt, "dn": dn}) for dt, dn in partitions] + [
        (NEXT_DAY, PARTITION_VALUES)
    ]
    log_names = ["member", "answer", "cart", "course_pay"]
    logs = RawLogs(
        spark, samples.write_input(tmp_path / "input", dict.fromkeys(log_names, lines))
    )
    for load_date in (DAY, NEXT_DAY):
        loads.load_logs(logs, warehouse, log_names, [load_date])
        loads.load_buckets(logs, warehouse, 2, [load_date])
    expected = sorted([*partitions, tuple(PARTITION_VALUES.values())])
    for table in (*map(warehouse.cleaned, log_names), warehouse.bucketed("cart")):
        assert to_sorted_tuples(table.read(), "dt", "dn") == expected
    assert warehouse.cleaned("cart").partitions_of(DAY) == set(partitions)
    sales.write_bucketed_detail(logs, warehouse)
    assert (
        to_sorted_tuples(warehouse.wide(sales.DETAIL_TABLE).read(), "dt", "dn")
        == expected
    )


def test_catalog_diff_compares_value_sets_with_previous_snapshot(
    spark, warehouse, tmp_path
):
    def make_line(dt, dn="campus", **fields):
        return DAY, fields | {"dt": dt, "dn": dn}

    old_dt = "20240226"
    new_dt = "20240228"
    last_dt = "20240229"
    papers = [
        make_line(old_dt, paperid=n, papername="a", totalscore=5) for n in (1, 2, 3, 4)
    ]
    papers += [make_line(new_dt, paperid=1, papername="a", totalscore="5.0")] * 2
    papers += [make_line(new_dt, paperid=2, totalscore=6), make_line(new_dt, paperid=5)]
    papers += [
        make_line(new_dt, paperid=3, papername=name, totalscore=5) for name in "ab"
    ]
    papers += [
        make_line(new_dt, "career", paperid=9),
        make_line("00000000", paperid=8),
        make_line(last_dt, None, paperid=7),
    ]
    point_questions = [
        make_line(old_dt, pointid=1, questionid=1),
        make_line(last_dt, pointid=1, questionid=2),
    ]
    logs = RawLogs(
        spark,
        samples.write_input(
            tmp_path / "input", {"paper": papers, "point_question": point_questions}
        ),
    )
    expected = [
        ("paper", "campus", new_dt, old_dt, 2, None, "edited", "papername,totalscore"),
        ("paper", "campus", new_dt, old_dt, 3, None, "edited", "papername"),
        ("paper", "campus", new_dt, old_dt, 4, None, "removed", None),
        ("paper", "campus", new_dt, old_dt, 5, None, "added", None),
        ("point_question", "campus", last_dt, old_dt, 1, 1, "removed", None),
        ("point_question", "campus", last_dt, old_dt, 1, 2, "added", None),
    ]
    assert to_sorted_tuples(diff_catalog_snapshots(logs)) == expected
    quiz.write_catalog_changes(logs, warehouse, [last_dt])
    assert to_sorted_tuples(warehouse.report(quiz.CHANGES_TABLE).read()) == expected[4:]
    assert [next(iter(LOGS[log])) for log in ("sale_course", "center_paper")] == [
        "courseid",
        "paperviewid",
    ]


def test_mastery_counts_only_practice_received_before_exam_answer(spark, tmp_path):
    def make_answer(answered_at):
        return (
            DAY,
            {"userid": 1, "questionid": 7, "lasttime": answered_at} | PARTITION_VALUES,
        )

    practice_events = [
        (datetime(2024, 2, 20), "1\t1\t5\tq1\t1\tt"),
        (datetime(2024, 2, 28, 11, 59, 59, 999_999), "1\t2\t5\tq1\t0\tt"),
        (datetime(2024, 2, 28, 12), "1\t1\t5\tq2\t1\tt"),
        (datetime(2024, 2, 20), "2\t1\t5\tq3\t1\tt"),
    ]
    answers = list(
        map(
            make_answer,
            [
                "2024-02-28 12:00:00",
                "2024-02-28 12:00:01",
                "2024-02-01 00:00:00",
                "noon",
            ],
        )
    )
    lines = {
        "answer": answers,
        "point_question": [(DAY, {"pointid": 5, "questionid": 7} | PARTITION_VALUES)]
        * 2,
    }
    input_dir = samples.write_input(
        tmp_path,
        lines,
        {
            "quiz_topic": [
                (0, offset, *event) for offset, event in enumerate(practice_events)
            ]
        },
    )
    actual = to_sorted_tuples(
        quiz_queries.mastery_at_exam(spark, input_dir),
        "qz_sum",
        "qz_count",
        "qz_istrue",
        "mastery_rate",
    )
    assert actual == [
        (0, 0, 0, None),
        (2, 1, 1, pytest.approx(1 / 60)),
        (3, 2, 2, pytest.approx(2 / 45)),
    ]
