"""Tables stored with Spark's native bucketing, for lookups by ID rather than by day.

Every write uses the same hash buckets, so Spark can group or join on the bucket column without
shuffling the table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerflow.session import get_shuffle_partitions
from ledgerflow.sources.folder import Folder, ManagedFolder
from ledgerflow.sources.manifest import CommitMarker
from ledgerflow.sources.table import DayTable


class BucketedTable(DayTable):
    """A table whose bucket count is the number of shuffle partitions at its initial load."""

    def append(
        self, df: DataFrame, marker: CommitMarker | None = None, regroup: bool = True
    ) -> None:
        """Append ``df`` with logarithmic (binary counter) compaction, so n appends leave O(log n) folders."""
        current = self.manifest()
        if current.has(marker):
            return
        retained = list(current.batches)
        version = current.version + 1
        while (
            len(retained) > 1
            and retained[-1].version - retained[-2].version
            <= version - retained[-1].version
        ):
            retained.pop()
        merged_df = self.read(
            since=retained[-1].version if retained else 0
        ).unionByName(df.select(*self.spec.columns))
        self._publish(
            replace(current, batches=tuple(retained)),
            (),
            self._write(merged_df).name,
            marker,
        )
        self.reclaim()

    def _write(self, df: DataFrame, regroup: bool = True) -> ManagedFolder:
        key = self.spec.bucket_by
        existing_folders = self.folders()
        n_buckets = (
            _parse_bucket_count(existing_folders[0])
            if existing_folders
            else get_shuffle_partitions(self.spark)
        )
        batch = self._new_batch(f"{n_buckets}-")
        typed_df = df.select(
            *(col(field.name).cast(field.dtype) for field in self.spec.fields)
        )
        with _temporary_catalog_name(typed_df.sparkSession) as name:
            writer = (
                typed_df.repartition(n_buckets, key)
                .write.bucketBy(n_buckets, key)
                .sortBy(key)
            )
            writer.saveAsTable(
                name,
                format="parquet",
                path=Folder(self.spark, self._day_folder(batch.name, None)).uri,
            )
        return batch

    def _load(self, folders: list[str]) -> DataFrame:
        # Use a single scan: Spark 4.1 plans a union of bucketed scans as bucketed without merging their buckets.
        relative_paths = ",".join(
            folder.removeprefix(f"{self.path}/") for folder in folders
        )
        location = re.sub(
            r"['\\]",
            r"\\\g<0>",
            f"{Folder(self.spark, self.path).uri}/{{{relative_paths}}}",
        )
        with _temporary_catalog_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.spec.ddl}) USING parquet "
                f"CLUSTERED BY ({self.spec.bucket_by}) INTO {_parse_bucket_count(folders[0])} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)


def _parse_bucket_count(folder: str) -> int:
    return int(re.findall(r"/batch=([0-9]+)-", folder)[-1])


@contextmanager
def _temporary_catalog_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external, so dropping it deletes no files.
    """
    name = f"ledgerflow_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
