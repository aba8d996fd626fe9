"""Test that a backlog is consumed in offset order and within the rate limit, across restarts and new arrivals."""

from __future__ import annotations

from collections import Counter
from threading import Barrier

import pytest

from studylake import cli
from studylake.queries.streams import topic_catch_up_stream
from studylake.sources.topics import QUIZ_TOPIC, FolderTopics
from studylake.storage.location import Location
from studylake.streaming import backlog
from studylake.streaming.backlog import Backlog
from studylake.streaming.job import ConsumerGroup
from tests.comparison import to_sorted_tuples
from tests.samples import START, add_messages

# Synthetic messages covering large offset gaps, int64 boundary offsets, and null and duplicate payloads.
OFFSETS = {
    0: [7, 8, 9, 10, 11, 12, 13],
    1: [5, 10**9, 10**15, 2**63 - 1],
    4: [-(2**63)],
}
MESSAGES = [
    (p, offset, START, None if offset % 2 else "resent")
    for p, offsets in OFFSETS.items()
    for offset in offsets
]
EXPECTED_BATCHES_OF_THREE = [
    (p, offset, payload, OFFSETS[p].index(offset) // 3 + 1)
    for p, offset, _, payload in MESSAGES
]


@pytest.fixture
def restarted(spark, tmp_path):
    """Return a factory for new readers of a topic whose messages are stored out of order in two files."""
    add_messages(tmp_path, QUIZ_TOPIC, MESSAGES[::-2])
    add_messages(tmp_path, QUIZ_TOPIC, MESSAGES[::2])
    topics = FolderTopics(spark, str(tmp_path))
    base_path = str(tmp_path / "groups")
    return lambda group="default": Backlog(
        topics, ConsumerGroup(spark, base_path, group), QUIZ_TOPIC, rate=1
    )


def _to_batch_tuples(df):
    return to_sorted_tuples(df, "msg_partition", "msg_offset", "payload", "batch_no")


@pytest.mark.parametrize("batches_ahead", [1, 2, 256])
def test_batches_consume_each_partition_in_offset_order(
    restarted, monkeypatch, batches_ahead
):
    monkeypatch.setattr(backlog, "_BATCHES_AHEAD", batches_ahead)
    assert (
        _to_batch_tuples(restarted().work_off(paced=False)) == EXPECTED_BATCHES_OF_THREE
    )
    assert restarted().positions() == {
        partition: offsets[-1] + 1 for partition, offsets in OFFSETS.items()
    }
    assert restarted("other").positions() == {}


def test_crash_before_offset_commit_causes_no_data_loss_or_duplicates(
    restarted, monkeypatch
):
    def crash(*_):
        raise RuntimeError("made-up crash")

    assert next(restarted().batches()) == 1
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(Location, "create_text", crash)
        restarted().work_off(paced=False)
    assert restarted().positions() == {0: 10, 1: 10**15 + 1, 4: 1 - 2**63}
    assert _to_batch_tuples(restarted().result()) == [
        row for row in EXPECTED_BATCHES_OF_THREE if row[-1] == 1
    ]
    assert (
        _to_batch_tuples(restarted().work_off(paced=False)) == EXPECTED_BATCHES_OF_THREE
    )


def test_new_messages_and_partitions_continue_batch_numbering(restarted, tmp_path):
    assert list(restarted().batches()) == [1, 2, 3]
    assert list(restarted().batches()) == []
    add_messages(tmp_path, QUIZ_TOPIC, [(0, 14, START, "late"), (9, 0, START, "new")])
    assert _to_batch_tuples(restarted().work_off(paced=False)) == sorted(
        [*EXPECTED_BATCHES_OF_THREE, (0, 14, "late", 4), (9, 0, "new", 4)]
    )


def test_catch_up_command_throttles_to_three_seconds_per_batch(
    restarted, tmp_path, monkeypatch
):
    class FakeClock:
        now = 0.0

        def monotonic(self):
            return self.now

        def sleep(self, seconds):
            self.now += seconds

    monkeypatch.setattr(backlog, "time", clock := FakeClock())
    cli.main(
        f"catch-up --topic {QUIZ_TOPIC} --input {tmp_path} --base {tmp_path}/groups --rate 1".split()
    )
    assert (_to_batch_tuples(restarted().result()), clock.now) == (
        EXPECTED_BATCHES_OF_THREE,
        9,
    )


def test_sample_topic_is_fully_consumed_within_rate_limit(spark, tables):
    folder = str(tables / "sf0.01")
    consumed = _to_batch_tuples(topic_catch_up_stream(spark, folder))
    produced = to_sorted_tuples(
        FolderTopics(spark, folder).read(QUIZ_TOPIC),
        "msg_partition",
        "msg_offset",
        "payload",
    )
    assert [row[:3] for row in consumed] == produced
    partition_batches = [(partition, batch) for partition, _, _, batch in consumed]
    assert partition_batches == sorted(partition_batches)
    assert max(Counter(partition_batches).values()) == 300


def test_unthrottled_batches_are_written_concurrently_and_committed_in_order(
    restarted, monkeypatch
):
    original_write = Backlog._write
    start_barrier = Barrier(3, timeout=60)

    def fail_second_batch(self, segments, batch):
        start_barrier.wait()
        if batch.number == 2:
            raise RuntimeError("made-up crash")
        return original_write(self, segments, batch)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(Backlog, "_write", fail_second_batch)
        restarted().work_off(paced=False)
    assert _to_batch_tuples(restarted().result()) == [
        row for row in EXPECTED_BATCHES_OF_THREE if row[-1] == 1
    ]
    assert (
        _to_batch_tuples(restarted().work_off(paced=False)) == EXPECTED_BATCHES_OF_THREE
    )


def test_batch_reads_its_segment_without_rescanning_topic(restarted, tmp_path):
    batches = restarted().batches()
    assert next(batches) == 1
    for file in (tmp_path / f"{QUIZ_TOPIC}.parquet").iterdir():
        file.unlink()
    assert [next(batches), next(batches)] == [2, 3]
    batches.close()
    assert _to_batch_tuples(restarted().result()) == EXPECTED_BATCHES_OF_THREE
