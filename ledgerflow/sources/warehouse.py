"""A warehouse: the staging, detail and mart tables under one root folder."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.days import Days
from ledgerflow.schema import (
    DDS_CURRENCIES,
    DDS_OPERATIONS,
    REJECT_TABLES,
    WAREHOUSE_TABLES,
    TableSpec,
)
from ledgerflow.scratch import create_scratch_folder
from ledgerflow.session import run_concurrently
from ledgerflow.sources.bucketed import BucketedTable
from ledgerflow.sources.folder import Folder
from ledgerflow.sources.manifest import Manifest
from ledgerflow.sources.table import DayTable

# Table versions, keyed by table name.
Versions = dict[str, int]

_RESETS = "resets"


class Warehouse:
    """The tables stored under ``root``. Use ``warehouse[spec]`` to access a table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._progress = Folder(spark, f"{self.root}/_progress")

    def __getitem__(self, spec: TableSpec) -> DayTable:
        return (BucketedTable if spec.bucket_by else DayTable)(
            self.spark, self.root, spec
        )

    def create(self, table_data: Mapping[TableSpec, DataFrame] | None = None) -> None:
        """Create or reset all five tables, populating those in ``table_data``.

        Reject tables and the tables of all other jobs are truncated too. Streams restart without
        their previous state and process whatever is in their inbox at that point.
        """
        declared_tables = {
            **dict.fromkeys(WAREHOUSE_TABLES + REJECT_TABLES),
            **(table_data or {}),
        }
        existing_tables = self.tables()
        if existing_tables:
            self.record(_RESETS, {"count": self.resets() + 1})
        self.fill(declared_tables)
        for name in existing_tables.keys() - {spec.name for spec in declared_tables}:
            existing_tables[name].reset()

    def create_missing(self) -> None:
        """Create the tables that don't exist yet, leaving existing tables unchanged."""
        self.fill(
            {
                spec: None
                for spec in WAREHOUSE_TABLES + REJECT_TABLES
                if self[spec].version() == 0
            }
        )

    def fill(self, table_data: Mapping[TableSpec, DataFrame | None]) -> None:
        """Overwrite each given table with its DataFrame, storing the rows as is."""
        run_concurrently(
            self.spark,
            *(partial(self[spec].reset, df) for spec, df in table_data.items()),
        )

    def create_views(self, days: Days | None = None) -> None:
        """Register temp views of the five tables' current snapshots, filtered to ``days``, and of all rejects."""
        for spec in WAREHOUSE_TABLES + REJECT_TABLES:
            self[spec].read(days if spec.time_column else None).createOrReplaceTempView(
                spec.name
            )

    def unused_folders(self) -> list[str]:
        """List the folders orphaned by superseded or incomplete writes, across the tables of all jobs."""
        table_dirs = [
            folder
            for table in self.tables().values()
            for folder in table.unused_folders()
        ]
        checkpoint_dirs = filter(
            Folder(self.spark, self.root).exists,
            map(_streams_folder_name, range(self.resets())),
        )
        export_dirs = (
            Folder(self.spark, self.root).retired()
            + Folder(self.spark, self.handoff_folder).retired()
        )
        return [
            *table_dirs,
            *(f"{self.root}/{name}" for name in checkpoint_dirs),
            *export_dirs,
        ]

    def tables(self) -> dict[str, DayTable]:
        """Return the stored tables of all jobs by name, usable only for operations that need no schema."""
        root = Folder(self.spark, self.root)
        names = (
            name for name in sorted(root.names()) if root.exists(f"{name}/_manifests")
        )
        return {name: self[TableSpec(name, fields=())] for name in names}

    @property
    def handoff_folder(self) -> str:
        return f"{self.root}/handoff"

    @property
    def streams_folder(self) -> str:
        """The checkpoint root for streaming jobs. The path changes with each warehouse reset."""
        return f"{self.root}/{_streams_folder_name(self.resets())}"

    def resets(self) -> int:
        """Return the number of times the warehouse has been reset."""
        return self.recorded(_RESETS).get("count", 0)

    def versions(self, *specs: TableSpec) -> Versions:
        return {spec.name: self[spec].version() for spec in specs}

    def recorded(self, job: str) -> Versions:
        """Return the table versions last recorded by ``job``, or an empty dict if there are none."""
        return json.loads(Manifest.latest(self._progress).marks.get(job, "{}"))

    def record(self, job: str, versions: Versions) -> None:
        """Persist the progress of ``job`` so the next run can resume after an interruption."""
        current = Manifest.latest(self._progress)
        Manifest(
            current.version + 1, marks={**current.marks, job: json.dumps(versions)}
        ).publish(self._progress)


def _streams_folder_name(resets: int) -> str:
    return f"_streams_{resets}" if resets else "_streams"


def load(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table from a folder of ``<name>.parquet`` tables, or from the root of a warehouse."""
    if Folder(spark, data_dir).exists(f"{spec.name}.parquet"):
        return spark.read.schema(spec.ddl).parquet(f"{data_dir}/{spec.name}.parquet")
    table = Warehouse(spark, data_dir)[spec]
    if table.version() == 0:
        raise FileNotFoundError(f"{data_dir} holds no table {spec.name}")
    return table.read()


def load_detail_layer(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the payments and exchange rates from the detail layer."""
    return load(spark, data_dir, DDS_OPERATIONS), load(spark, data_dir, DDS_CURRENCIES)


def create_sandbox(spark: SparkSession, data_dir: str, *specs: TableSpec) -> Warehouse:
    """Copy tables from ``data_dir`` into a scratch warehouse, to run a job without modifying the originals."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    warehouse.fill({spec: load(spark, data_dir, spec) for spec in specs})
    return warehouse
