"""Archive old day partitions from the live tables, and restore them.

A move copies the data, verifies the copy, and only then deletes the original. Each folder of a day is
archived under its source batch name, so a rerun after a failure can skip what was already copied,
and late-arriving rows for an archived day are added alongside the existing ones.
"""

from __future__ import annotations

import json
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, isnull, lit, regexp_extract, xxhash64

from ledgerflow.days import EVERY_DAY, Days
from ledgerflow.plans.staging import record_last_id
from ledgerflow.schema import RATE_FEED, STORED_TABLES, TableSpec
from ledgerflow.session import run_concurrently
from ledgerflow.sources.folder import Folder, ManagedFolder
from ledgerflow.sources.manifest import CommitMarker
from ledgerflow.sources.table import DayTable
from ledgerflow.sources.warehouse import Warehouse

_WRITER = "restore"


class IncompleteCopy(Exception):
    """Raised when copied rows fail verification. The source rows are not deleted."""


class Archive(Folder):
    """Plain Parquet archive, partitioned as ``<root>/<table>/day=<day>``."""

    def parts(self, spec: TableSpec, days: Days = EVERY_DAY) -> list[str]:
        """List the batch folders for ``days``, relative to the archive root."""
        partitions = (
            name
            for name in sorted(self.names(spec.name))
            if date.fromisoformat(name.removeprefix("day=")) in days
        )
        return [
            f"{spec.name}/{partition}/{folder}"
            for partition in partitions
            for folder in sorted(self.names(f"{spec.name}/{partition}"))
        ]

    def read(self, spec: TableSpec, paths: list[str] | None = None) -> DataFrame:
        """Read a table's archived rows from the given relative ``paths``, or from all its folders by default."""
        folders = [
            f"{self.path}/{path}"
            for path in (self.parts(spec) if paths is None else paths)
        ]
        return self.spark.read.schema(spec.ddl).parquet(*folders)


def archive_days(warehouse: Warehouse, archive: Archive, days: Days) -> None:
    """Move ``days`` of the five tables into the archive, and reclaim their space."""
    record_last_id(warehouse, RATE_FEED)
    run_concurrently(
        warehouse.spark,
        *(partial(_archive, warehouse[spec], archive, days) for spec in STORED_TABLES),
    )


def restore_days(warehouse: Warehouse, archive: Archive, days: Days) -> None:
    """Move ``days`` from the archive back into the five tables, preserving any rows loaded since archiving."""
    run_concurrently(
        warehouse.spark,
        *(partial(_restore, warehouse[spec], archive, days) for spec in STORED_TABLES),
    )


def _archive(table: DayTable, archive: Archive, days: Days) -> None:
    spec = table.spec
    days_to_archive = {day for day in table.days() if day and day in days}
    day_folders = (
        (day, batch.folder)
        for batch in table.manifest().batches
        for day in batch.days
        if day in days_to_archive
    )
    paths = [f"{spec.name}/day={day}/{folder}" for day, folder in day_folders]
    if missing_paths := [path for path in paths if not archive.exists(path)]:
        source_batch = regexp_extract(
            input_file_name(), "/batch=([^/]*)/day=[^/]*/[^/]*$", 1
        )
        source_df = (
            table.read(days_to_archive)
            .select("*", spec.day, source_batch.alias("batch"))
            .hint("rebalance", "day")
        )
        temp_folder = ManagedFolder(table.spark, archive.path, "_draft-")
        try:
            source_df.write.partitionBy("day", "batch").parquet(
                f"{temp_folder.path}/{spec.name}"
            )
            for path in missing_paths:
                temp_folder.hand_over(path, archive, path)
        finally:
            temp_folder.remove()
    if days_to_archive:
        _verify_copy(table.read(days_to_archive), archive.read(spec, paths), spec)
        table.replace_days(days_to_archive, table.read(()))
    table.reclaim()


def _restore(table: DayTable, archive: Archive, days: Days) -> None:
    _finish_restore(table, archive)
    if paths := archive.parts(table.spec, days):
        table.append(
            archive.read(table.spec, paths),
            CommitMarker(_WRITER, json.dumps([table.version(), paths])),
        )
        _finish_restore(table, archive)


def _finish_restore(table: DayTable, archive: Archive) -> None:
    """Remove any folders from the table's last restore that are still in the archive."""
    version, paths = json.loads(table.last_token(_WRITER) or "[0, []]")
    remaining_paths = [path for path in paths if archive.exists(path)]
    if remaining_paths and remaining_paths == paths:
        _verify_copy(
            archive.read(table.spec, paths),
            table.read(since=version, until=version + 1),
            table.spec,
        )
    for path in remaining_paths:
        ManagedFolder.retire(archive, path)


def _verify_copy(original: DataFrame, copy: DataFrame, spec: TableSpec) -> None:
    """Verify a copy by comparing row counts and sums of row hashes, which avoids shuffling the rows."""
    row_hash = xxhash64(*spec.columns, *map(isnull, spec.columns)).cast("decimal(38,0)")
    signed_hashes_df = (
        original.select(lit(1), row_hash)
        .union(copy.select(lit(-1), -row_hash))
        .toDF("rows", "digest")
    )
    if any(signed_hashes_df.agg(F.sum("rows"), F.sum("digest")).first()):
        raise IncompleteCopy(f"{spec.name}: the copied rows differ from the originals")
