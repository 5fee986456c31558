"""Scratch storage for intermediate results, in the shared folder set by ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ledgerflow.sources.folder import ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_application_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create a folder that is shared by all executors and removed when the application exits."""
    folder = ManagedFolder(spark, _get_shared_folder(spark), f"ledgerflow-{purpose}-")
    folder.remove_at_exit()
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder that is shared by all executors and removed when its scope or the application exits."""
    return _create_scoped_folder(_scope.get(), spark, purpose).path


def _create_scoped_folder(
    scope: list[ManagedFolder] | None, spark: SparkSession, purpose: str
) -> ManagedFolder:
    if scope is None:
        return create_application_folder(spark, purpose)
    folder = ManagedFolder(spark, _get_shared_folder(spark), f"ledgerflow-{purpose}-")
    scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created inside the block on exit. Required in long-running applications."""
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back using ``spark``, or the original session by default.

    This computes the result once, truncates its lineage and protects it from executor loss. Spark also gets
    accurate size statistics, so it broadcasts the table only if it is small and can split skewed joins otherwise.
    """
    spark = spark or rows.sparkSession
    return _store(rows, create_scratch_folder(spark, "table"), spark)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and also return the value of the aggregate ``metric``, observed during the write."""
    return _write_with_metric(
        rows, create_scratch_folder(rows.sparkSession, "table"), metric
    )


class IterationCheckpointer:
    """Checkpoints the state of each loop iteration, then removes the previous checkpoint.

    The final checkpoint belongs to the scope in which the loop began, so each iteration can use its own scope.
    """

    def __init__(self) -> None:
        self._scope = _scope.get()
        self._latest: ManagedFolder | None = None

    def advance(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Checkpoint ``rows`` as in ``materialize_with_metric``. The previous checkpoint becomes unreadable."""
        previous, self._latest = self._latest, _create_scoped_folder(
            self._scope, rows.sparkSession, "table"
        )
        result = _write_with_metric(rows, self._latest.path, metric)
        if previous:
            previous.remove()
        return result


def _store(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _write_with_metric(
    rows: DataFrame, path: str, metric: Column
) -> tuple[DataFrame, Any]:
    observation = Observation()
    materialized = _store(
        rows.observe(observation, metric.alias("measure")), path, rows.sparkSession
    )
    return materialized, observation.get["measure"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
