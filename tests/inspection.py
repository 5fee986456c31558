"""Helpers for inspecting query plans, output files and Spark stage metrics."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


class Materialized(NamedTuple):
    plan: str
    rows: int


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_on_disk(directory: str) -> int:
    """Count the rows in all Parquet files under a local directory, ignoring manifests."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(directory.removeprefix("file:")).rglob("part-*.parquet")
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of input records read by its Spark jobs."""
    return sum(stage.inputRecords() for stage in _run_and_collect_stages(spark, action))


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle records written by its Spark jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in _run_and_collect_stages(spark, action)
    )


def _run_and_collect_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counting rows")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]
