"""Build test input folders. All people, passwords, addresses and corrupted lines are synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from studylake.functions import parsing
from studylake.sources.schemas import ACTIVITY_LOGS, LOGS
from studylake.sources.topics import (
    LEARN_TOPIC,
    PAGE_TOPIC,
    QUIZ_TOPIC,
    REGISTER_TOPIC,
    TOPICS,
)

Line = tuple[str, str | dict]
"""A load date paired with either a raw line or a record to serialize as JSON."""
Message = tuple[int, int, datetime, str | None]
"""Partition, offset, arrival time and payload."""

DAYS = ("20240228", "20240229", "20240302")
SITES = ("campus", "career")
START = datetime(2024, 2, 28, 23, 58)
START_MILLIS = 1_709_164_680_000
IP_RANGES = [
    (0, 255, "Here|0|0|0|0"),
    (0x0A000001, 0x0A000001, "Land|0|North|Alpha|Wire"),
    (0x0A000002, 0x0A00FFFF, "Land|0|South|Beta|Air"),
    (0x0B000000, 0x7FFFFFFF, "Land|0"),
    (0xC8000000, 0xFFFFFFFF, "Land|0|东部||Wire|more"),
]

_LINE_COLUMNS = {"load_date": pa.date32(), "raw_line": pa.string()}
_MESSAGE_COLUMNS = {
    "msg_partition": pa.int64(),
    "msg_offset": pa.int64(),
    "arrived_at": pa.timestamp("us"),
    "payload": pa.string(),
}
_RANGE_COLUMNS = {
    "start_ip": pa.int64(),
    "end_ip": pa.int64(),
    "region_text": pa.string(),
}


def _add_file(
    folder: str | Path,
    table: str,
    columns: dict[str, pa.DataType],
    rows: Sequence[tuple],
) -> None:
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(
        arrow_table, table_dir / f"{len(list(table_dir.iterdir())):03}.parquet"
    )


def line_text(line: str | dict) -> str:
    return line if isinstance(line, str) else json.dumps(line)


def add_messages(folder: str | Path, topic: str, messages: Sequence[Message]) -> None:
    """Append messages to a topic as a new Parquet file."""
    _add_file(folder, topic, _MESSAGE_COLUMNS, messages)


def add_lines(folder: str | Path, logs: Mapping[str, Sequence[Line]]) -> None:
    """Append log lines, writing one new Parquet file to every log table."""
    rows_by_log = {
        log: [(date.fromisoformat(day), line_text(line)) for day, line in lines]
        for log, lines in logs.items()
    }
    for log in ACTIVITY_LOGS:
        _add_file(folder, f"{log}_log", _LINE_COLUMNS, rows_by_log.pop(log, []))
    catalog_rows = [(*row, log) for log in rows_by_log for row in rows_by_log[log]]
    _add_file(
        folder, "catalog_log", _LINE_COLUMNS | {"log_name": pa.string()}, catalog_rows
    )


def write_input(
    folder: Path,
    logs: Mapping[str, Sequence[Line]] | None = None,
    topics: Mapping[str, Sequence[Message]] | None = None,
    ranges: Sequence[tuple] = tuple(IP_RANGES),
) -> str:
    """Write all input tables and return the folder path. Logs and topics default to empty."""
    add_lines(folder, logs or {})
    for topic in TOPICS:
        add_messages(folder, topic, (topics or {}).get(topic, []))
    _add_file(folder, "ip_regions", _RANGE_COLUMNS, ranges)
    return str(folder)


def make_sequential_messages(
    payloads: Sequence[str | dict | None], first_offset: int = 0
) -> list[Message]:
    """Wrap payloads as messages on a single partition, arriving one second apart."""
    return [
        (
            0,
            offset,
            START + timedelta(seconds=offset),
            None if payload is None else line_text(payload),
        )
        for offset, payload in enumerate(payloads, first_offset)
    ]


def make_play_event(
    ps: int, pe: int, *, minute: float = 0, seconds: int | None = None, **overrides: Any
) -> dict:
    """Build a video play event starting ``minute`` minutes after ``START``, at normal playback speed by default."""
    ts = START_MILLIS + round(minute * 60_000)
    te = ts + 1000 * (pe - ps if seconds is None else seconds)
    return {
        "uid": 1,
        "cwareid": 1,
        "videoid": 1,
        "ps": ps,
        "pe": pe,
        "ts": ts,
        "te": te,
    } | overrides


_BAD_LINES = [
    "",
    " \t\r\n",
    '{"uid": 1, "dt": "2024',
    ' {"uid": 1',
    '[{"uid": 1}]',
    "7",
    "null",
    '"a"',
    "oops",
    "{}",
]
_TIMES = [
    str(START + timedelta(seconds=gap))
    for gap in (0, 1, 119, 120, 1800, 1801, 1920, 7300, 86_400)
]
_TEXTS = (
    ["a", "b", "A"],
    [
        "",
        " a",
        "a ",
        "null",
        "x_y",
        "小明",
        "\U0001f600z",
        "～",
        7,
        "1.2 Velo.",
        'a\t"b"\n',
    ],
)
_INTEGERS = (
    [1, 2, "1", "2"],
    ["", "x", "+1", " 1", "1 ", "01", "-0", "1.0", "１", -1, 2**63, 2**63 - 1, 9],
)
_SCORES = (
    [0, 20, 20.05, 40, 60, "60.05", 75.5, 80, 100],
    [100.1, -0.1, -0.04, 999.94, 999.95, "", "1,5", ".5", "5."],
)
_USER_IDS = ([7] * 5 + list(range(1, 12)), _INTEGERS[1])
_PAGES = (["0", "1", "1", "2", "2", "3", "4", "5"], ["", 1, "01", "1_2", "9"])
# (typical values, edge cases) for each field, looked up by JSON key with a fallback to the field's parser.
_VALUES: dict[Any, tuple[list, list]] = {
    parsing.integer: _INTEGERS,
    parsing.optional_integer: _INTEGERS,
    parsing.money: (
        [0, 10, "10.00", 20],
        ["-12.5", 0.00005, 999999.9999, "999999.99995", "1,299.00", "", "+5"],
    ),
    parsing.score: _SCORES,
    parsing.score_or_zero: _SCORES,
    parsing.utc_time: (
        _TIMES,
        [
            "",
            "2024-02-30 10:00:00",
            "2024-2-28 1:00:00",
            "2024-02-28T10:00:00",
            "2024-02-28",
        ],
    ),
    "uid": _USER_IDS,
    "userid": _USER_IDS,
    "parentid": ([0, 1, 2, 3], [9]),
    "spendtime": (list(range(1, 90)), [0, -5, 2**62]),
    "lasttime": (_TIMES[1::3], [*_TEXTS[1][:-1], "2024-02-30 10:00:00"]),
    "question_answer": ([0, 1], [2, "1"]),
    "orderid": ([f"o{number}" for number in range(60)], ["", "O1", "o1 ", 1]),
    "phone": (["10012345678"], ["", "1001234567", "100123456789012"]),
    "regsource": (["1", "2", "3", "4"], ["5", "01", "2 ", 3]),
    "dt": (list(DAYS), ["", "00000000", "20240230", "2024-02-28", 20240229]),
    "dn": (list(SITES), ["", "a/b=c%20 ", "Campus"]),
}
_EDGE_CASE_RATE = 0.08


def _pick(rng: Random, values: tuple[list, list]) -> Any:
    typical_values, edge_cases = values
    return (
        rng.choice([*edge_cases, None])
        if rng.random() < _EDGE_CASE_RATE
        else rng.choice(typical_values)
    )


def _to_shuffled_json(rng: Random, record: dict) -> str:
    """Serialize a record to JSON with shuffled keys, omitting about half of its null fields."""
    entries = [
        (key, value)
        for key, value in record.items()
        if value is not None or rng.random() < 0.5
    ]
    return json.dumps(
        dict(rng.sample(entries, len(entries))), ensure_ascii=rng.random() < 0.5
    )


def _make_edge_case_records(rng: Random, log: str) -> list[dict]:
    parsers = {key: field.read for field in LOGS[log].values() for key in field.keys}

    def make_record() -> dict:
        return {
            key: _pick(rng, _VALUES.get(key) or _VALUES.get(parser, _TEXTS))
            for key, parser in parsers.items()
        }

    if log in ACTIVITY_LOGS:
        return [
            make_record() | {"sdk": "unused"}
            for _ in range(600 if log == "answer" else 150)
        ]
    snapshots = [
        {"dt": day, "dn": site}
        for day in (DAYS if "dt" in parsers else DAYS[:1])
        for site in SITES
    ]
    snapshot_records = [
        make_record() | {next(iter(parsers)): record_id} | snapshot
        for snapshot in snapshots
        for record_id in (1, 2, 3)
    ]
    return snapshot_records + [make_record() for _ in range(4)]


def make_edge_case_logs() -> dict[str, list[Line]]:
    """Generate all logs with low-cardinality IDs, one hot user, and edge-case, late, duplicate and malformed lines."""
    rng, logs = Random(5), {}
    for log in LOGS:
        lines = [("2024-02-29", bad_line) for bad_line in _BAD_LINES]
        for record in _make_edge_case_records(rng, log):
            day = datetime.strptime(
                record["dt"] if record.get("dt") in DAYS else DAYS[0], "%Y%m%d"
            ).date()
            lines.append(
                (
                    str(day + timedelta(days=rng.random() < 0.1)),
                    _to_shuffled_json(rng, record),
                )
            )
        logs[log] = lines + rng.sample(lines, len(lines) // 12)
    return logs | {
        "unheard_of": [
            ("2024-02-28", {"dn": "campus", "Dn": None}),
            ("2024-02-28", "oops"),
        ]
    }


def _random_registration(rng: Random, arrival: datetime) -> str:
    delay = timedelta(seconds=rng.choice([0, 1, 5, 599, 600, 601, -600, -601]))
    event_time = _pick(
        rng,
        ([str(arrival.replace(microsecond=0) - delay)], _VALUES[parsing.utc_time][1]),
    )
    uid = rng.choice(["1", "", "guest"])
    app_code = rng.choice(["1", "2", "2", "2", "", "01", "2 "])
    return "\t".join([uid, app_code, event_time or ""])


def _random_practice_answer(rng: Random, arrival: datetime) -> str:
    question_ids = (["1", "2", "3", "10", "11"], ["", "01", "1,2"])
    correct_flags = (["0", "1"], ["true", "1 ", ""])
    value_pools = (
        _USER_IDS,
        _INTEGERS,
        ([1, 2, 3], _INTEGERS[1]),
        question_ids,
        correct_flags,
        (_TIMES, ["", "soon"]),
    )
    return "\t".join(str(_pick(rng, values)) for values in value_pools)


def _random_page_view(rng: Random, arrival: datetime) -> str:
    typical_ips = [
        "0.0.0.0",
        "10.0.0.1",
        "10.0.0.2",
        "10.0.255.255",
        "10.1.0.0",
        "99.1.2.3",
        "255.255.255.255",
        "200.0.0.0",
    ]
    edge_case_ips = [
        "",
        "010.000.000.001",
        "10.0.0.256",
        "10.0.0",
        "10.0.0.1.",
        " 10.0.0.1",
        "10.0.0.1\n",
        "10.0.0.0001",
        "::1",
    ]
    user_id = rng.choice([0] * 15 + list(range(40)))
    page_view = {
        "uid": _pick(rng, ([str(user_id)], _TEXTS[1])),
        "device_id": _pick(
            rng, ([str(user_id // 2), str(user_id - (user_id % 8 == 2))], [""])
        ),
        "app_id": _pick(rng, (["1", "2"], [""])),
        "ip": _pick(rng, (typical_ips, edge_case_ips)),
    }
    return _to_shuffled_json(
        rng,
        page_view
        | {
            key: _pick(rng, _PAGES)
            for key in ("last_page_id", "page_id", "next_page_id")
        },
    )


def _random_play_event(rng: Random, arrival: datetime) -> str:
    start = rng.choice([0, 86_380, 90_000, *range(0, 900, 10)])
    length = rng.choice([0, 7, 10, 20, 30, 300])
    seconds = rng.choice([0, 5, 60, 61, 7200])
    record = make_play_event(
        start,
        start + length,
        minute=rng.choice([1, 31, 62, 1500]) * rng.randrange(5),
        seconds=seconds,
    )
    record["te"] += rng.choice([0, 0, 999])
    ids = {
        key: _pick(rng, _INTEGERS)
        for key in ("cwareid", "videoid", "chapterid", "edutypeid", "subjectid")
    }
    invalid_fields = (
        _pick(
            rng,
            (
                [{}],
                [
                    {"ps": -1},
                    {"pe": None},
                    {"ts": None},
                    {"te": "x"},
                    {"te": 5},
                    {"ts": -5},
                ],
            ),
        )
        or {}
    )
    return _to_shuffled_json(
        rng,
        record
        | ids
        | {"uid": _pick(rng, _USER_IDS), "sourceType": _pick(rng, _TEXTS)}
        | invalid_fields,
    )


def make_edge_case_topics() -> dict[str, list[Message]]:
    """Generate out-of-order messages for every topic around three day boundaries.

    Includes tied timestamps and edge-case, duplicate and malformed payloads.
    """
    rng, topics = Random(6), {}
    payload_factories = {
        REGISTER_TOPIC: _random_registration,
        QUIZ_TOPIC: _random_practice_answer,
        PAGE_TOPIC: _random_page_view,
        LEARN_TOPIC: _random_play_event,
    }
    for topic, make_payload in payload_factories.items():
        messages: list[Message] = []
        for index in range(900):
            arrival = START + timedelta(
                days=rng.choice([0, 1, 9]), seconds=rng.randrange(0, 480, 3) / 2
            )
            payload = make_payload(rng, arrival)
            edge_cases = [
                *_BAD_LINES,
                payload + "\t\t",
                *(message[3] for message in messages[-6:]),
            ]
            messages.append(
                (
                    index % 3,
                    100 + 2 * index,
                    arrival,
                    _pick(rng, ([payload], edge_cases)),
                )
            )
        topics[topic] = messages
    return topics
