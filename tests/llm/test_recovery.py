"""Test that results are unchanged when shuffle outputs are lost mid-stage, as happens on executor failure."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import corpus_pipeline
from studylake.session import session_settings, task_slots


def _drop_shuffle_outputs(spark, stop_event: Event) -> int:
    """Unregister all shuffle outputs once during each stage that has more tasks than task slots.

    Return the number of those stages that were retried.
    """
    status_tracker = spark.sparkContext.statusTracker()
    disrupted_ids = [-1]
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    while not stop_event.wait(0.01):
        for stage in filter(
            None, map(status_tracker.getStageInfo, status_tracker.getActiveStageIds())
        ):
            if (
                stage.stageId > disrupted_ids[-1]
                and stage.currentAttemptId == 0
                and stage.numTasks > task_slots(spark)
            ):
                disrupted_ids.append(stage.stageId)
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
    return sum(
        stage.currentAttemptId > 0
        for stage in filter(None, map(status_tracker.getStageInfo, disrupted_ids[1:]))
    )


def test_pipeline_recovers_from_lost_shuffle_outputs(spark, tables):
    data_dir = str(tables / "sf0.001")
    stop_event = Event()
    expected = sorted(corpus_pipeline.run(spark, data_dir).collect())
    multi_wave_conf = {
        "spark.sql.shuffle.partitions": str(2 * task_slots(spark) + 1),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, multi_wave_conf), ThreadPoolExecutor(1) as pool:
        retry_count_future = pool.submit(_drop_shuffle_outputs, spark, stop_event)
        try:
            actual = sorted(corpus_pipeline.run(spark, data_dir).collect())
        finally:
            stop_event.set()
    assert actual == expected
    assert retry_count_future.result() > 0
