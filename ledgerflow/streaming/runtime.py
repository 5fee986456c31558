"""Shared runtime for streaming jobs: directory sources and exactly-once table sinks."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.schema import TableSpec
from ledgerflow.scratch import materialize, scratch_scope
from ledgerflow.sources.folder import Folder
from ledgerflow.sources.manifest import CommitMarker
from ledgerflow.sources.warehouse import Warehouse


def read_inbox(spark: SparkSession, inbox: str, spec: TableSpec) -> DataFrame:
    """Recursively read the Parquet files under ``inbox`` as a stream, using the schema of ``spec``."""
    return spark.readStream.schema(spec.ddl).parquet(inbox, recursiveFileLookup=True)


def deliver(rows: DataFrame, inbox: str) -> None:
    """Write ``rows`` to an inbox atomically, so streams never read a partial load. Load names sort by time."""
    load_name = f"{time.time_ns()}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{inbox}/_draft-{load_name}")
    Folder(rows.sparkSession, inbox).publish(f"_draft-{load_name}", load_name)


def start_job(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame, CommitMarker], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` per micro-batch, at trigger interval ``every`` or, if unset, until input is exhausted.

    After a restart, Spark may replay the last batch. It has the same commit marker, so tables that
    already committed it skip the write. The checkpoint is stored in the warehouse alongside those tables.

    Any ``output_mode`` other than append implies a stateful stream, whose batches are materialized
    first. This updates state only once, however often ``write_batch`` reads the batch, and lets it run
    with adaptive query execution, which is disabled in a stateful stream's own session.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            output_df = (
                batch_df
                if output_mode == "append"
                else materialize(batch_df, warehouse.spark)
            )
            write_batch(output_df, CommitMarker(f"stream {name}", str(batch_id)))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{warehouse.streams_folder}/{name}")
