"""Check that physical plans use strategies suited to large and skewed inputs."""

from __future__ import annotations

import pytest

from studylake.jobs import loads, sales
from studylake.operators import joins
from studylake.plans import quiz_reports, traffic, video
from studylake.plans.answer_detail import AnswerJoin
from studylake.sources.inputs import read_ip_regions
from studylake.sources.logs import RawLogs
from studylake.sources.messages import plays
from studylake.sources.topics import (
    LEARN_TOPIC,
    PAGE_TOPIC,
    REGISTER_TOPIC,
    FolderTopics,
)
from tests import samples


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_filtered_field_is_parsed_and_cast_once_and_unused_fields_are_pruned(
    spark, awkward, plan_of
):
    plan = plan_of(
        plays(FolderTopics(spark, awkward).read(LEARN_TOPIC), "ps").filter("ps > 5"),
        "formatted",
    )
    assert plan.count("json_tuple(") == plan.count("from_json(") == 1
    assert plan.count("try_cast(") == len(["ps", "pe", "ts", "te"])
    assert "cwareid" not in plan
    assert "ReadSchema: struct<payload:string>" in plan


def test_small_dimensions_are_broadcast_and_only_partial_aggregates_are_shuffled(
    spark, awkward, plan_of
):
    report = quiz_reports.DAILY_REPORTS["paper_pass_rate"]
    plan = plan_of(
        report.build(AnswerJoin(RawLogs(spark, awkward), report.columns).detail())
    )
    assert plan.count("BroadcastHashJoin") == 5
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.index("partial_count")
        < plan.index("BroadcastHashJoin")
    )


def test_large_dimensions_are_salted_instead_of_broadcast(
    spark_without_broadcast, awkward, plan_of
):
    plan = plan_of(
        AnswerJoin(RawLogs(spark_without_broadcast, awkward), ["score"]).detail()
    )
    assert "Broadcast" not in plan
    assert [
        "_salt" in line for line in plan.splitlines() if "SortMergeJoin" in line
    ] == [True] * 5


def test_audit_does_not_rematerialize_answers_for_large_dimensions(
    spark_without_broadcast, awkward, monkeypatch
):
    monkeypatch.setattr(joins, "materialize", None)
    assert (
        AnswerJoin(RawLogs(spark_without_broadcast, awkward), columns=())
        .audit()
        .count()
        > 0
    )


def test_ip_geolocation_uses_broadcast_hash_join(spark, awkward, plan_of):
    messages_df = FolderTopics(spark, awkward).read(PAGE_TOPIC)
    plan = plan_of(
        traffic.geolocate_views(messages_df, read_ip_regions(spark, awkward))
    )
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan
    assert "Exchange hashpartitioning" not in plan


def test_app_code_counts_are_partially_aggregated_before_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(
        traffic.app_code_counts(FolderTopics(spark, awkward).read(REGISTER_TOPIC))
    )
    assert plan.index("Exchange hashpartitioning") < plan.index("partial_count")


def test_hot_courses_and_orders_are_salted(spark_without_broadcast, awkward, plan_of):
    plan = plan_of(
        sales.build_detail(
            RawLogs(spark_without_broadcast, awkward), strategy="hot_course"
        )
    )
    assert ["_salt" in line for line in plan.splitlines() if "Join" in line] == [
        True
    ] * 2


def test_small_course_catalog_is_broadcast_instead_of_shuffled(spark, awkward, plan_of):
    plan = plan_of(
        sales.build_detail(RawLogs(spark, awkward), strategy="small_catalog")
    )
    assert "BroadcastHashJoin [courseid" in plan
    assert "hashpartitioning(courseid" not in plan


def test_plays_are_pre_aggregated_to_reduce_learner_skew(spark):
    play_expr = "named_struct('ts', 0, 'te', 1000, 'ps', id DIV 100, 'pe', id DIV 100 + id % 100)"
    messages_df = spark.range(120_000).selectExpr(f"to_json({play_expr}) AS payload")
    assert video.collapse_nested_plays(messages_df).count() < 2400
    totals = video.aggregate_video_times(messages_df).first()
    assert (totals.plays, totals.totaltime, totals.completetime) == (
        120_000,
        120_000,
        1199 + 99,
    )


def test_bucketed_sales_join_avoids_shuffle_and_prunes_partitions(
    spark, warehouse, tmp_path, plan_of
):
    orders = [
        ("2024-03-02", {"orderid": n, "dt": samples.DAYS[n % 2], "dn": "campus"})
        for n in range(4000)
    ]
    logs = RawLogs(
        spark,
        samples.write_input(tmp_path / "input", {"cart": orders, "course_pay": orders}),
    )
    loads.load_buckets(logs, warehouse, 2)
    detail_df = sales.build_bucketed_detail(logs, warehouse, samples.DAYS[:1])
    plan = plan_of(detail_df)
    assert "SortMergeJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    assert detail_df.count() == 2000
    both_days_df = sales.build_bucketed_detail(logs, warehouse)
    assert "Exchange hashpartitioning" not in plan_of(both_days_df)
    assert both_days_df.selectExpr("spark_partition_id()").distinct().count() == 2 * 2
    files = warehouse.bucketed("cart").read(samples.DAYS[:1]).inputFiles()
    assert [f"dt={samples.DAYS[0]}" in file for file in files] == [True] * 2
