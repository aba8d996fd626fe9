"""Tests for parsing log lines, fields and messages. Names, phone numbers, passwords and corrupt lines are synthetic."""

from __future__ import annotations

import gzip
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from studylake.functions import days, labels, masking, parsing, ratios
from studylake.sources import messages
from studylake.sources.lines import parse_json
from studylake.sources.logs import TextLogs
from studylake.sources.schemas import LOGS
from studylake.sources.topics import (
    LEARN_TOPIC,
    MESSAGE_SCHEMA,
    PAGE_TOPIC,
    QUIZ_TOPIC,
    REGISTER_TOPIC,
    normalize_kafka_records,
)
from tests.comparison import to_sorted_tuples
from tests.samples import make_sequential_messages, make_play_event


def _utc_seconds(column):
    return F.unix_seconds(parsing.utc_time(column))


EXAMPLES = {
    parsing.optional_integer: {"12": 12, "-3": -3, "007": 7, str(2**63 - 1): 2**63 - 1}
    | dict.fromkeys(
        [
            None,
            "",
            "-",
            "+1",
            " 1",
            "1 ",
            "1\n",
            "1.0",
            "1.",
            "1e3",
            "1_0",
            "1L",
            "１",
            str(2**63),
        ]
    ),
    parsing.integer: {"5": 5, "guest": 0, None: 0},
    parsing.money: {
        "-12.5": Decimal("-12.5"),
        "0.00005": Decimal("0.0001"),
        "999999.99994": Decimal("999999.9999"),
    }
    | dict.fromkeys(
        [None, "", "1,299.00", "999999.99995", ".5", "5.", "+5", " 5", "NaN"]
    ),
    parsing.score: {
        "60.05": Decimal("60.1"),
        "-0.05": Decimal("-0.1"),
        "999.94": Decimal("999.9"),
        "999.95": None,
    },
    parsing.score_or_zero: {"2.25": Decimal("2.3"), "x": 0, None: 0},
    _utc_seconds: {"1970-01-02 00:00:01": 86_401, "2024-03-10 02:30:00": 1_710_037_800}
    | dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 00:00:60",
            "2024-01-01",
            "",
            None,
        ]
    ),
    parsing.ipv4_number: {
        "0.0.0.0": 0,
        "1.2.3.4": 0x01020304,
        "255.255.255.255": 2**32 - 1,
        "010.0.0.009": 0x0A000009,
    }
    | dict.fromkeys(
        [
            "1.2.3.256",
            "1.2.3",
            "1.2.3.4.5",
            "1.2.3.0004",
            "1.2.3.4\n",
            "a.b.c.d",
            "",
            None,
        ]
    ),
    days.day_date: {"20240229": date(2024, 2, 29)}
    | dict.fromkeys(["20230229", "00000000", "2024-02-29", "", None]),
    masking.mask_name: {
        "王小明": "王xx",
        "\U0001f600z": "\U0001f600xx",
        " a": " xx",
        "": "xx",
        None: None,
    },
    masking.mask_password: {"made-up": "******", None: "******"},
    masking.mask_phone: {
        "10012345678": "100*****5678",
        "1001234567890": "100*****5678",
        "123": "*" * 11,
        None: None,
    },
    labels.registration_source_name: {
        "1": "PC",
        "2": "Mobile",
        "3": "App",
        "4": "WeChat",
    }
    | dict.fromkeys(["5", "01", "2 ", None], "other"),
    labels.platform_name: {"1": "PC", "2": "APP", "2 ": "Other", "": "Other"},
    labels.strip_numbering: {
        "1.2 Velo.": "2 Velo",
        " 1.a": " 1a",
        "１．a": "１．a",
        "12": "",
        None: None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_string_function_returns_expected_values(spark_abroad, function):
    input_df = spark_abroad.createDataFrame(
        [(text,) for text in EXAMPLES[function]], "text string"
    )
    assert (
        dict(input_df.select("text", function("text")).collect()) == EXAMPLES[function]
    )


def test_score_segments_include_upper_bound(spark):
    expected = {
        -0.1: None,
        0.0: "0-20",
        20.0: "0-20",
        20.5: "20-40",
        60.0: "40-60",
        100.0: "80-100",
        101.0: None,
    }
    scores_df = spark.createDataFrame([(score,) for score in expected], "score double")
    assert (
        dict(scores_df.select("score", labels.score_segment("score")).collect())
        == expected
    )


def test_percentages_round_half_to_even_and_rates_half_up(spark):
    pairs_df = spark.sql(
        "VALUES (1, 8), (3, 8), (25, 2), (1, 0), (1000, 1) AS pairs(part, whole)"
    )
    part, total = F.col("part"), F.col("whole")
    rounded_df = pairs_df.select(
        ratios.format_percent(part, total),
        ratios.rounded_ratio(part, total, "decimal(4,2)"),
    )
    assert dict(rounded_df.collect()) == {
        "12%": Decimal("0.13"),
        "38%": Decimal("0.38"),
        "1,250%": Decimal("12.5"),
        "0%": None,
        "100,000%": None,
    }


def test_fraction_sort_keys_are_exact_beyond_double_precision(spark):
    large = 10**11
    rows = [(large, large + 1), (large - 1, large), (1, 3), (2, 6), (7, 2)]
    fractions_df = spark.createDataFrame(rows, "above bigint, below bigint")
    sorted_df = fractions_df.orderBy(
        *ratios.fraction_sort_keys("above", "below"), F.desc("above")
    )
    assert [row.above for row in sorted_df.collect()] == [2, 1, large - 1, large, 7]


def test_parse_json_accepts_only_single_json_objects(spark):
    valid_lines = ["{}", ' {"uid": null}', '{"other": 1}', '{"uid": 1}']
    invalid_lines = [
        None,
        "",
        " ",
        '{"uid": 1',
        '{"uid": 1, "x": "a',
        '[{"uid": 1}]',
        "[]",
        "null",
        "1",
    ]
    expected = dict.fromkeys(valid_lines, True) | dict.fromkeys(invalid_lines, False)
    lines_df = spark.createDataFrame([(line,) for line in expected], "line string")
    assert (
        dict(
            parse_json(lines_df, "line", LOGS["payment"], ["line", "uid"])
            .drop("uid")
            .collect()
        )
        == expected
    )


def test_parse_json_does_not_truncate_long_values(spark):
    line_expr = """concat('{"userid": 3, "spendtime": ', repeat('9', 2000), ', "useranswer": "', repeat('x', n), '"}')"""
    lines_df = (
        spark.range(21_000_000, 21_000_001).toDF("n").selectExpr(f"{line_expr} AS line")
    )
    answers_df = parse_json(
        lines_df, "line", LOGS["answer"], ["userid", "spendtime", "useranswer"]
    )
    assert to_sorted_tuples(
        answers_df.withColumn("useranswer", F.length("useranswer"))
    ) == [(3, 0, 21_000_000, True)]


@pytest.mark.parametrize(
    ("topic", "expected"),
    [
        (
            REGISTER_TOPIC,
            [("1\t2\tt", "ok"), ("\t\tt\t\t", "ok"), ("1\t2\t", "malformed")],
        ),
        (REGISTER_TOPIC, [("1\t2\t3\t4", "malformed"), (None, "null")]),
        (
            QUIZ_TOPIC,
            [
                ("1\t02\t-3\t\t\tt", "ok"),
                ("guest\t2\t3\t4\t1\tt", "invalid"),
                ("", "malformed"),
            ],
        ),
        (
            PAGE_TOPIC,
            [
                ({"last_page_id": 0, "page_id": "1", "next_page_id": "2"}, "ok"),
                ("{}", "invalid"),
            ],
        ),
        (
            LEARN_TOPIC,
            [
                (make_play_event(5, 5), "ok"),
                (make_play_event(6, 5, seconds=1), "invalid"),
                ("[]", "malformed"),
                (None, "null"),
            ],
        ),
    ],
)
def test_message_validation_outcomes(spark, topic, expected):
    payloads, outcomes = zip(*expected)
    validated_df = messages.with_outcome(
        topic, spark.createDataFrame(make_sequential_messages(payloads), MESSAGE_SCHEMA)
    )
    assert to_sorted_tuples(validated_df, "msg_offset", "outcome") == list(
        enumerate(outcomes)
    )


def test_reads_plain_and_gzipped_text_logs(spark, tmp_path):
    for load_date, filename, open_file in (
        ("2024-02-28", "a.log", open),
        ("2024-02-29", "b.log.gz", gzip.open),
    ):
        partition_dir = tmp_path / "log_name=payment" / f"load_date={load_date}"
        partition_dir.mkdir(parents=True)
        with open_file(partition_dir / filename, "wt") as file:
            file.write('{"uid": "4", "paymoney": 1.5}\n\noops\n')
    logs = TextLogs(spark, str(tmp_path))
    assert logs.deliveries(["payment", "base_ad"]) == {
        "payment": {"2024-02-28": 3, "2024-02-29": 3},
        "base_ad": {},
    }
    assert to_sorted_tuples(
        logs.records("payment", "uid", "paymoney", load_dates=["2024-02-29"])
    ) == [(4, Decimal("1.5"))]
    assert to_sorted_tuples(logs.all_lines(), "log_name") == [("payment",)] * 6
    writer = (
        logs.line_stream("payment")
        .writeStream.format("memory")
        .queryName("payment_lines")
    )
    writer.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/_checkpoint"
    ).start().awaitTermination()
    assert to_sorted_tuples(spark.table("payment_lines")) == to_sorted_tuples(
        logs.lines("payment")
    )


def test_normalizes_kafka_records_with_utc_arrival_time(spark_abroad):
    kafka_df = spark_abroad.sql(
        "SELECT 3 AS partition, 70L AS offset, timestamp_millis(1500) AS timestamp, binary('é') AS value"
    )
    assert to_sorted_tuples(normalize_kafka_records(kafka_df)) == [
        (3, 70, datetime(1970, 1, 1, 0, 0, 1, 500_000), "é")
    ]
