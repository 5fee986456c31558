"""Day-partitioned tables with atomic commits.

A commit is an ordinary partitioned Spark write to a new folder, followed by a small manifest
that records which folders contain each day::

    dds_operations/batch=3f9c.../day=2022-10-01/part-00000.parquet
    dds_operations/_manifests/000000000007.json

Readers use only the latest manifest, so an interrupted write leaves the table unchanged. A DataFrame
is a snapshot of the table at read time and stays valid until its files are reclaimed.
Each table supports one writer at a time.

Reclaiming deletes only superseded folders written by the current application, never based on a path
or manifest alone. Folders left by earlier runs are only reported, by ``unused_folders``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from ledgerflow.days import Days
from ledgerflow.operators.day_parts import DAY
from ledgerflow.schema import Field, FileLayout, TableSpec
from ledgerflow.sources.folder import Folder, ManagedFolder
from ledgerflow.sources.manifest import Batch, Manifest, CommitMarker

_NULL_DAY = "__HIVE_DEFAULT_PARTITION__"
_DIVERTED_DAY = "0000-01-01"

Watch = Callable[[DataFrame], DataFrame]

# Batch folders created by this application and not yet deleted, keyed by table path.
_written: dict[str, list[ManagedFolder]] = defaultdict(list)


class DayTable:
    """A day-partitioned table. Reads return an empty DataFrame until the first write."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.name}"
        self._manifests = Folder(spark, f"{self.path}/_manifests")

    def manifest(self) -> Manifest:
        return Manifest.latest(self._manifests)

    def version(self) -> int:
        """Return the number of commits, or 0 if the table doesn't exist yet."""
        return self.manifest().version

    def last_token(self, writer: str) -> str | None:
        """Return the last token committed by ``writer``."""
        return self.manifest().marks.get(writer)

    def days(self, since: int = 0) -> set[date | None]:
        """Return the days that have rows, optionally limited to rows written after version ``since``."""
        return {
            day
            for batch in self.manifest().batches
            if batch.version > since
            for day in batch.days
        }

    def folders(
        self, days: Days | None = None, since: int = 0, until: float = math.inf
    ) -> list[str]:
        """List the partition folders for ``days`` (default: all) written in the version range ``(since, until]``."""
        paths = (
            self._day_folder(batch.folder, batch.unit or day)
            for batch in self.manifest().batches
            for day in batch.days
            if since < batch.version <= until and (days is None or day in days)
        )
        return list(dict.fromkeys(paths))

    def unused_folders(self) -> list[str]:
        """List partition folders orphaned by superseded or incomplete writes, for a retention policy to delete."""
        batches = [
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("batch=")
        ]
        all_folders = {
            self._day_folder(batch, day)
            for batch in batches
            for day in self._day_names(batch)
        }
        return sorted(all_folders - set(self.folders()))

    def reclaim(self) -> None:
        """Delete unused folders written by this application, invalidating DataFrames read before the last commit."""
        active_folders = set(self.folders())
        for batch in list(_written[self.path]):
            days = self._day_names(batch.name)
            unused_days = [
                day
                for day in days
                if self._day_folder(batch.name, day) not in active_folders
            ]
            if unused_days == days:
                batch.remove()
                _written[self.path].remove(batch)
            else:
                for day in unused_days:
                    batch.remove(f"day={day}")

    def read(
        self, days: Days | None = None, since: int = 0, until: float = math.inf
    ) -> DataFrame:
        """Read the rows for ``days`` from the matching ``folders``. Other partitions are pruned without listing."""
        folders = self.folders(days, since, until)
        if not folders:
            null_columns = (
                lit(None).cast(field.dtype).alias(field.name)
                for field in self.spec.fields
            )
            return self.spark.range(0).select(*null_columns).limit(0)
        df = self._load(folders)
        excluded_days = set() if days is None else self._stored_with(days)
        return (
            df.filter(self.spec.day.isNull() | ~self.spec.day.isin(excluded_days))
            if excluded_days
            else df
        )

    def reset(self, df: DataFrame | None = None) -> None:
        """Create or truncate the table, load ``df`` if given, and reclaim the old files."""
        version = self.version() + 1
        batches = () if df is None else self._batches(self._write(df).name, version)
        Manifest(version, batches).publish(self._manifests)
        if version > 1:
            self.reclaim()

    def append(
        self, df: DataFrame, marker: CommitMarker | None = None, regroup: bool = True
    ) -> None:
        """Append ``df`` without validation. Use the ``keyed`` module to enforce the table's constraints."""
        self.replace_days((), df, marker, regroup)

    def replace_days(
        self,
        days: Days,
        df: DataFrame,
        marker: CommitMarker | None = None,
        regroup: bool = True,
    ) -> None:
        """Drop the partitions for ``days``, even those with no rows in ``df``, and append ``df``.

        For balanced tables, disable ``regroup`` to skip the shuffle if the input already yields well-sized files.
        Replacing a day in a compacted partition splits it back into daily partitions.
        """
        current = self.manifest()
        if current.has(marker):
            return
        if colocated_days := self._stored_with(days):
            df = df.select(*self.spec.columns).union(self.read(colocated_days))
            days = colocated_days | {day for day in self.days() if day in days}
        self._publish(current, days, self._write(df, regroup).name, marker)

    def group_days(
        self, period_of: Callable[[date | None], date | None], period_col: Column
    ) -> None:
        """Compact each period into one folder and reclaim the old folders, skipping already compacted periods.

        ``period_of`` maps a day to the start of its period; ``period_col`` is the equivalent column expression.
        """
        current = self.manifest()
        folders = defaultdict(set)
        period_days = defaultdict(set)
        for batch in current.batches:
            for day in batch.days:
                folders[period_of(day)].add((batch.folder, batch.unit or day))
                period_days[period_of(day)].add(day)
        stale = {
            day
            for start, entries in folders.items()
            if [d for _, d in entries] != [start]
            for day in period_days[start]
        }
        while colocated_days := self._stored_with(stale):
            stale.update(*(period_days[period_of(day)] for day in colocated_days))
        if stale:
            folder = self._save(self._arrange(self.read(stale), True, period_col)).name
            version = current.version + 1
            single_days = tuple(
                sorted(
                    (
                        day
                        for day in stale
                        if period_days[period_of(day)] == {period_of(day)}
                    ),
                    key=str,
                )
            )
            period_starts = sorted(
                {period_of(day) for day in stale.difference(single_days)}
            )
            new_batches = [
                Batch(folder, version, tuple(sorted(period_days[start])), start)
                for start in period_starts
            ]
            new_batches += [Batch(folder, version, single_days)] if single_days else []
            Manifest(
                version, (*current.batches_without(stale), *new_batches), current.marks
            ).publish(self._manifests)
        self.reclaim()

    def append_or_divert(
        self,
        df: DataFrame,
        is_invalid: Column,
        rejects: DayTable,
        marker: CommitMarker,
        regroup: bool,
        observer: Watch | None = None,
    ) -> None:
        """Append rows matching ``is_invalid`` to ``rejects`` and the rest to this table, evaluating ``df`` once.

        Invalid rows are written to a sentinel date partition, then moved to ``rejects``.
        ``observer`` is applied to all rows just before the write, after any shuffle.
        """
        current = self.manifest()
        if current.has(marker):
            return
        day = when(is_invalid, lit(_DIVERTED_DAY).cast("date")).otherwise(self.spec.day)
        prepared_df = self._arrange(df, regroup, day, rejects.spec.fields)
        batch = self._save(observer(prepared_df) if observer else prepared_df)
        if batch.exists(f"day={_DIVERTED_DAY}"):
            invalid_df = self.spark.read.schema(rejects.spec.ddl).parquet(
                self._day_folder(batch.name, _DIVERTED_DAY)
            )
            rejects.append(invalid_df, marker)
            batch.remove(f"day={_DIVERTED_DAY}")
        self._publish(current, (), batch.name, marker)

    def _stored_with(self, days: Days) -> set[date]:
        """Return the other days that share a compacted partition with any of ``days``."""
        groups = (batch.days for batch in self.manifest().batches if batch.unit)
        return {
            day
            for group in groups
            if any(day in days for day in group)
            for day in group
            if day not in days
        }

    def _load(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.spec.ddl}, batch string").option(
            "basePath", self.path
        )
        return reader.parquet(*folders).select(*self.spec.columns)

    def _write(self, df: DataFrame, regroup: bool = True) -> ManagedFolder:
        """Write ``df`` to a new batch folder, which is invisible to readers until committed."""
        if DAY in df.columns:
            # Input partitioned by day part is already sorted on this column. Recomputing it would force another sort.
            return self._save(
                self._arrange(df, regroup, col(DAY), (Field(DAY, "date"),)).drop(DAY)
            )
        return self._save(self._arrange(df, regroup, self.spec.day))

    def _arrange(
        self,
        df: DataFrame,
        regroup: bool,
        day: Column,
        extra_fields: tuple[Field, ...] = (),
    ) -> DataFrame:
        dtypes = {field.name: field.dtype for field in self.spec.fields + extra_fields}
        typed_df = df.select(*(col(name).cast(dtype) for name, dtype in dtypes.items()))
        return self._spread(typed_df.withColumn("day", day), regroup)

    def _save(self, prepared_df: DataFrame) -> ManagedFolder:
        batch = self._new_batch()
        prepared_df.sortWithinPartitions("day", *self.spec.sort_by).write.parquet(
            batch.path, "append", "day"
        )
        return batch

    def _new_batch(self, prefix: str = "") -> ManagedFolder:
        batch = ManagedFolder(self.spark, self.path, f"batch={prefix}")
        _written[self.path].append(batch)
        return batch

    def _spread(self, df: DataFrame, regroup: bool) -> DataFrame:
        """Repartition to limit the number of files per day. Rebalancing splits large days across tasks."""
        if self.spec.time_column is None:
            return df.hint("rebalance")
        if self.spec.layout is FileLayout.SINGLE_FILE:
            return df.repartition(self.spark.sparkContext.defaultParallelism, "day")
        if self.spec.layout is FileLayout.RANGED:
            return df.repartitionByRange("day", *self.spec.sort_by)
        return df.hint("rebalance", "day") if regroup else df

    def _publish(
        self,
        current: Manifest,
        dropped_days: Days,
        folder: str,
        marker: CommitMarker | None,
    ) -> None:
        """Commit the version after ``current``, unless the table already exists and its batches are unchanged."""
        version = current.version + 1
        batches = current.batches_without(dropped_days) + self._batches(folder, version)
        if batches != current.batches or current.version == 0:
            markers = (
                {**current.marks, marker.writer: marker.token}
                if marker
                else current.marks
            )
            Manifest(version, batches, markers).publish(self._manifests)

    def _batches(self, folder: str, version: int) -> tuple[Batch, ...]:
        """Return the manifest entry for a batch folder, or an empty tuple if it has no rows."""
        names = (name for name in self._day_names(folder) if name != _DIVERTED_DAY)
        days = tuple(
            None if name == _NULL_DAY else date.fromisoformat(name) for name in names
        )
        return (Batch(folder, version, days),) if days else ()

    def _day_names(self, folder: str) -> list[str]:
        entries = Folder(self.spark, f"{self.path}/{folder}").names()
        return sorted(
            entry.removeprefix("day=") for entry in entries if entry.startswith("day=")
        )

    def _day_folder(self, folder: str, day: date | str | None) -> str:
        return f"{self.path}/{folder}/day={day or _NULL_DAY}"


def collect_partition_days(df: DataFrame, spec: TableSpec) -> set[date | None]:
    """Collect the distinct day partition values of ``df``, as defined by ``spec``."""
    return {row.day for row in df.select(spec.day).distinct().collect()}
