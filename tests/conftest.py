from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from ledgerflow import scratch
from ledgerflow.operators.skew import HOT_KEY_SETTING
from ledgerflow.scratch import scratch_scope
from ledgerflow.session import local_session
from ledgerflow.sources.folder import ManagedFolder
from ledgerflow.sources.manifest import Manifest
from ledgerflow.sources.warehouse import Warehouse
from tests.inspection import Materialized, get_executed_plan, count_rows_on_disk
from tests.rows import Stopped

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a SparkSession in a time zone with DST, to expose time-zone-dependent behavior."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = local_session(8, settings)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(autouse=True)
def tidy_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def hot_keys(configure) -> None:
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    configure(HOT_KEY_SETTING, 12)


@pytest.fixture
def materialized(monkeypatch) -> list[Materialized]:
    """Record the executed plan and row count of every scratch table written during a test."""
    original_store, tables = scratch._store, []

    def store_and_record(df, path, spark):
        stored_df = original_store(df, path, spark)
        tables.append(Materialized(get_executed_plan(df), count_rows_on_disk(path)))
        return stored_df

    monkeypatch.setattr(scratch, "_store", store_and_record)
    return tables


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate executor loss before every write by discarding shuffle outputs and cached blocks."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    intercepted_writes = []

    def with_executor_loss(write):
        def wrapper(*args, **kwargs):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)
            intercepted_writes.append(write)
            return write(*args, **kwargs)

        return wrapper

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            with_executor_loss(getattr(DataFrameWriter, method)),
        )
    return intercepted_writes


@pytest.fixture
def new_run(monkeypatch) -> Callable[[], None]:
    """Simulate an application restart by resetting the library's in-memory record of written directories."""

    def simulate_restart() -> None:
        monkeypatch.setattr("ledgerflow.sources.table._written", defaultdict(list))
        monkeypatch.setattr(ManagedFolder, "_handed_over", {})

    return simulate_restart


@pytest.fixture
def stop_before(monkeypatch) -> Callable[..., None]:
    """Make a table's next commits fail after the data files are written but before the manifest is published."""
    original_publish = Manifest.publish
    remaining_failures: dict[str, int] = {}

    def publish_or_fail(manifest, folder) -> None:
        table_name = folder.path.removesuffix("/_manifests").rpartition("/")[2]
        if remaining_failures.get(table_name):
            remaining_failures[table_name] -= 1
            raise Stopped(table_name)
        original_publish(manifest, folder)

    monkeypatch.setattr(Manifest, "publish", publish_or_fail)
    return lambda spec, times=1: remaining_failures.update({spec.name: times})
