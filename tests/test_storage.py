"""Tests that interrupted and retried table writes neither lose nor duplicate rows."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from studylake.session import session_settings
from studylake.storage.appended import AppendedTable, BucketedTable
from studylake.storage.partitioned import PartitionedTable
from studylake.storage.scratch import materialize, materialized, shared_folder
from studylake.storage.versioned import (
    SEGMENTS_PER_COMPACTION,
    TotalsTable,
    UpsertTable,
    VersionedTable,
)
from tests.comparison import to_sorted_tuples

DAILY_SCHEMA = "value int, dt string, dn string"


def _inject_failure(df):
    return df.filter(F.raise_error(F.concat(F.lit("stopped at "), "value")).isNull())


def test_replacing_day_preserves_other_days_and_drops_stale_site_partitions(
    spark, folder
):
    table = PartitionedTable(folder)
    table.replace(
        spark.createDataFrame(
            [(1, "d1", "a"), (2, "d2", "a"), (3, "d2", "b")], DAILY_SCHEMA
        )
    )
    unchanged_files = folder.find("dt=d1/*/part-*")
    table.replace(spark.createDataFrame([(4, "d2", "a")], DAILY_SCHEMA), ["d2"])
    assert to_sorted_tuples(table.read()) == [(1, "d1", "a"), (4, "d2", "a")]
    assert folder.find("dt=d1/*/part-*") == unchanged_files
    assert to_sorted_tuples(table.read(["d2", "d3"])) == [(4, "d2", "a")]
    assert table.read(["d3"]).dtypes == table.read().dtypes
    table.replace(spark.createDataFrame([(5, "d2", "b")], DAILY_SCHEMA))
    assert to_sorted_tuples(PartitionedTable.stored_at(folder).read()) == [
        (5, "d2", "b")
    ]
    assert table.days() == ["d2"]


def test_published_table_returns_current_rows_and_prunes_partitions(spark, folder):
    rows = [(1, "d1", "a"), (2, "d2", None), (3, "d2", "x" * 300), (4, "d2", "it's")]
    table = PartitionedTable(folder)
    table.replace(spark.createDataFrame(rows, DAILY_SCHEMA))
    for _ in range(2):
        table.publish("default.daily")
        assert to_sorted_tuples(spark.newSession().table("daily")) == rows
    PartitionedTable(folder).replace(
        spark.createDataFrame([(5, "d2", "b")], DAILY_SCHEMA), ["d2"]
    )
    assert to_sorted_tuples(spark.newSession().table("daily")) == [
        (1, "d1", "a"),
        (5, "d2", "b"),
    ]
    assert len(table.superseded()) == 3
    # Add a deliberately corrupt file to verify that its partition is pruned.
    (folder / "dt=d1/dn=a/part-broken.parquet").create_text("not Parquet")
    assert to_sorted_tuples(spark.newSession().table("daily").filter("dt = 'd2'")) == [
        (5, "d2", "b")
    ]


def test_replace_refuses_to_overwrite_unmanaged_data(spark, folder):
    df = spark.createDataFrame([(1, "d1", "a")], DAILY_SCHEMA)
    df.write.partitionBy("dt", "dn").parquet(folder.path)
    files = folder.find("*/*/*")
    with pytest.raises(FileExistsError):
        PartitionedTable(folder).replace(df)
    assert folder.find("*/*/*") == files


def test_partition_values_round_trip(spark, folder):
    rows = [
        (0, None, None),
        (1, "00000000", "007"),
        (2, "2024/02 ", "a=b%20c"),
        (3, "x*{y}", "校园"),
        (4, "..", "_a"),
    ]
    rows += [(5, "9" * 300, ""), (6, "__HIVE_DEFAULT_PARTITION__", "%" * 80)]
    table = PartitionedTable(folder)
    for _ in range(2):
        table.replace(spark.createDataFrame(rows, DAILY_SCHEMA))
        assert to_sorted_tuples(table.read()) == rows
    assert to_sorted_tuples(table.read(table.days())) == rows[1:]


def test_writes_one_compressed_file_per_partition_regardless_of_task_count(
    spark, folder
):
    PartitionedTable(folder).replace(
        spark.range(0, 1000, 1, 20).selectExpr(
            "id", "string(id % 2) AS dt", "'a' AS dn"
        )
    )
    files = list(Path(folder.path).glob("*/*/part-*"))
    assert [
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    ] == ["SNAPPY"] * 2


def test_table_rejects_schema_mismatch_and_read_before_write(spark, folder):
    table = PartitionedTable(folder)
    with pytest.raises(FileNotFoundError, match="run the job"):
        table.read()
    table.replace(spark.createDataFrame([], DAILY_SCHEMA))
    with pytest.raises(ValueError, match="doesn't match"):
        table.replace(spark.createDataFrame([], f"more int, {DAILY_SCHEMA}"))


@pytest.mark.parametrize(
    "opened",
    [AppendedTable, lambda location: BucketedTable(location, "value", 3)],
    ids=["plain", "bucketed"],
)
def test_append_is_idempotent_across_interrupted_loads(spark, folder, opened):
    def build_df(load):
        return spark.createDataFrame(
            [(int(date), "d1", "a") for date in load.dates], DAILY_SCHEMA
        )

    def fail_after_write(df):
        write_load(df)
        raise InterruptedError

    table = opened(folder)
    write_load, table._write_load = table._write_load, fail_after_write
    with pytest.raises(InterruptedError):
        table.append({"1": 1}, build_df)
    with pytest.raises(PySparkException, match="stopped at 2"):
        opened(folder).append(
            {"1": 1, "2": 1},
            lambda load: (
                _inject_failure(build_df(load)) if load.number else build_df(load)
            ),
        )
    for _ in range(2):
        opened(folder).append({"1": 1, "2": 1, "3": 1}, build_df)
        assert to_sorted_tuples(table.read(), "value") == [(1,), (2,), (3,)]
    with pytest.raises(ValueError, match="changed after"):
        opened(folder).append({"3": 2}, build_df)


def test_failed_replace_leaves_previous_version_readable(spark, folder):
    table = VersionedTable(folder, "value int")
    table.replace(spark.sql("SELECT 1 AS value"))
    with pytest.raises(PySparkException, match="stopped at 1"):
        table.replace(_inject_failure(table.read()))
    assert to_sorted_tuples(table.read()) == [(1,)]
    table.replace(table.read().selectExpr("value + 1 AS value"))
    assert to_sorted_tuples(VersionedTable(folder, "value int").read()) == [(2,)]


def test_writer_deletes_only_its_own_versions(spark, folder):
    VersionedTable(folder, "value int").replace(spark.sql("SELECT 0 AS value"))
    existing_versions = set(folder.find("*=*"))
    table = VersionedTable(folder, "value int")
    for value in range(1, 5):
        table.replace(spark.sql(f"SELECT {value} AS value"))
    assert existing_versions < set(folder.find("*=*"))
    assert len(folder.find("*=*")) == 3
    assert [spark.read.parquet(path).first().value for path in table.superseded()] == [
        0,
        3,
    ]


def test_keyed_tables_apply_batches_idempotently_and_compact_segments(spark, folder):
    totals_table, upsert_table = (
        table_cls(folder / table_cls.__name__, "key string", "value bigint")
        for table_cls in (TotalsTable, UpsertTable)
    )
    batch_ids = range(SEGMENTS_PER_COMPACTION + 3)
    for batch_id in [0, *batch_ids, batch_ids[-1]]:
        changes_df = spark.sql(
            f"VALUES (NULL, {batch_id}), ('{min(batch_id, 1)}', 1) AS changes(key, value)"
        )
        totals_table.update(changes_df, batch_id)
        upsert_table.update(changes_df, batch_id)
    assert to_sorted_tuples(totals_table.read()) == [
        (None, sum(batch_ids)),
        ("0", 1),
        ("1", len(batch_ids) - 1),
    ]
    assert to_sorted_tuples(upsert_table.read()) == [
        (None, batch_ids[-1]),
        ("0", 1),
        ("1", 1),
    ]
    assert len(totals_table.location.find("*=*")) == 4
    with pytest.raises(ValueError, match="ahead of the stream"):
        totals_table.update(changes_df, 0)


def test_intermediate_tables_are_materialized_in_shared_folder(spark):
    shared_path = shared_folder(spark).hadoop_path.toUri().getPath()
    assert all(shared_path in file for file in materialize(spark.range(3)).inputFiles())
    entries_before = shared_folder(spark).find()
    with materialized(spark.range(3)) as materialized_df:
        assert materialized_df.count() == 3
    assert shared_folder(spark).find() == entries_before


def test_overlapping_session_settings_restore_original_config(spark):
    first, second = (
        session_settings(spark, {"spark.studylake.madeUp": value}) for value in "ab"
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("spark.studylake.madeUp") == "b"
    assert spark.conf.get("spark.studylake.madeUp", None) is None


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
