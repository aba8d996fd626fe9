"""Track watched ranges per learner and video in Spark's state store.

Serializing a state row to Python and back costs far more than merging a few plays. Keys therefore share one row per
hash bucket, and a batch reads and writes only the buckets that contain its keys.

Plays are serialized as JSON lists, which keeps positions and times exact at any magnitude and per-group overhead low.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from studylake.plans.video import LEARNER_VIDEO_KEY, VIDEO_TIME_COLUMNS, learner_plays
from studylake.storage.scratch import ship_library

RANGES_SCHEMA = "range_starts array<bigint>, range_ends array<bigint>"
# Caps the Python calls per task and batch, and keeps each bucket at about a thousandth of the task's state.
BUCKETS_PER_PARTITION = 1024
# Maps each key in a bucket to the starts and ends of its watched ranges.
_STATE_SCHEMA = "ranges map<string, string>"
_to_json = json.JSONEncoder(separators=(",", ":")).encode


class PlayInterval(NamedTuple):
    """A play, with the count and total seconds of all plays it represents. Intervals sort in processing order."""

    ps: int
    pe: int
    ts: int
    te: int
    seconds: int
    plays: int
    totaltime: int


def collapse_contained_intervals(
    intervals: Iterable[PlayInterval],
) -> list[PlayInterval]:
    """Sort intervals and collapse any contained in an earlier one, adding only to its ``plays`` and ``totaltime``."""
    merged: list[PlayInterval] = []
    for play in sorted(intervals):
        if merged and play.pe <= (outer := merged[-1]).pe:
            merged[-1] = outer._replace(
                plays=outer.plays + play.plays,
                totaltime=outer.totaltime + play.totaltime,
            )
        else:
            merged.append(play)
    return merged


def merge_play_intervals(
    starts: list[int], ends: list[int], intervals: Iterable[PlayInterval]
) -> dict[str, int]:
    """Merge intervals into the watched ranges in place and return the deltas for the video's times and play count."""
    deltas = dict.fromkeys((*VIDEO_TIME_COLUMNS, "plays"), 0)
    for ps, pe, _, _, seconds, plays, totaltime in collapse_contained_intervals(
        intervals
    ):
        overlap = slice(bisect_left(ends, ps), bisect_right(starts, pe))
        new_coverage = (
            pe
            - ps
            - sum(
                min(end, pe) - max(start, ps)
                for start, end in zip(starts[overlap], ends[overlap])
            )
        )
        deltas["effecttime"] += (
            seconds * new_coverage // max(pe - ps, 1) if starts else seconds
        )
        deltas["completetime"] += new_coverage
        deltas["totaltime"] += totaltime
        deltas["plays"] += plays
        starts[overlap], ends[overlap] = [min([ps, *starts[overlap]])], [
            max([pe, *ends[overlap]])
        ]
    return deltas


def _preaggregate_plays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch to one row per key, reducing shuffle skew from very active learners."""
    key_len = len(LEARNER_VIDEO_KEY)
    for batch in batches:
        rows = sorted(zip(*(column.to_numpy().tolist() for column in batch.columns)))
        intervals_by_key = {
            _to_json(key): _to_json(
                collapse_contained_intervals(
                    PlayInterval(*row[key_len:], 1, row[-1]) for row in plays
                )
            )
            for key, plays in groupby(rows, lambda row: row[:key_len])
        }
        yield pa.record_batch(
            {
                "key": list(intervals_by_key),
                "stretches": list(intervals_by_key.values()),
            }
        )


def _update_bucket_state(
    _: tuple[int], pdfs: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Apply a batch to one bucket's state. Ranges of keys with no new plays are carried over without parsing."""
    chunks_by_key = defaultdict(list)
    for pdf in pdfs:
        for key, intervals in zip(pdf["key"], pdf["stretches"]):
            chunks_by_key[key].append(intervals)
    ranges = state.get[0] if state.exists else {}
    progress = []
    for key, chunks in chunks_by_key.items():
        starts, ends = json.loads(ranges[key]) if key in ranges else ([], [])
        intervals = (
            PlayInterval(*row) for chunk in chunks for row in json.loads(chunk)
        )
        delta_row = dict(
            zip(LEARNER_VIDEO_KEY, json.loads(key))
        ) | merge_play_intervals(starts, ends, intervals)
        ranges[key] = _to_json((starts, ends))
        progress.append(
            _to_json(delta_row | {"range_starts": starts, "range_ends": ends})
        )
    state.update((ranges,))
    yield pd.DataFrame({"progress": progress})


def progress_per_batch(messages: DataFrame, num_buckets: int) -> DataFrame:
    """Return the time and play count deltas and the updated ranges for each learner and video in a micro-batch.

    ``num_buckets`` must be the same in every run that uses the same checkpoint.
    """
    ship_library(messages.sparkSession)
    plays = learner_plays(messages, "ts", "te", "seconds").select(
        *LEARNER_VIDEO_KEY, *PlayInterval._fields[:5]
    )
    preaggregated = plays.mapInArrow(
        _preaggregate_plays, "key string, stretches string"
    )
    by_bucket = preaggregated.withColumn(
        "bucket", F.pmod(F.xxhash64("key"), num_buckets)
    ).groupBy("bucket")
    updates = by_bucket.applyInPandasWithState(
        _update_bucket_state,
        "progress string",
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    bigint_fields = ", ".join(
        f"{name} bigint" for name in (*LEARNER_VIDEO_KEY, *VIDEO_TIME_COLUMNS, "plays")
    )
    return updates.select(
        F.inline(
            F.from_json("progress", f"array<struct<{bigint_fields}, {RANGES_SCHEMA}>>")
        )
    )
