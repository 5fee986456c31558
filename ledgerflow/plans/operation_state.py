"""Latest status of each operation, maintained incrementally from the detail table.

The table is bucketed by operation ID. Updates append deltas without modifying the existing state.
Reads and compaction merge an operation's entries within its bucket, so the state is never
shuffled.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, zeroifnull

from ledgerflow.domain import RECIPIENT, SENDER
from ledgerflow.functions.times import to_day
from ledgerflow.schema import DDS_OPERATIONS, TableSpec, required
from ledgerflow.scratch import materialize
from ledgerflow.sources.manifest import CommitMarker
from ledgerflow.sources.warehouse import Warehouse

# When two entries tie on ``last_at``, the one with the higher ``detail_version`` takes precedence.
OPERATION_STATE = TableSpec(
    "operation_states",
    required(
        operation_id="string",
        account_number_from="bigint",
        account_number_to="bigint",
        currency_code="int",
        status="string",
        amount="bigint",
        first_at="timestamp_ntz",
        last_at="timestamp_ntz",
        row_count="bigint",
        detail_version="bigint",
    ),
    bucket_by="operation_id",
)
_WRITER = "seen_detail"


def compute_current_state(operations: DataFrame) -> DataFrame:
    """Return the latest row for each operation, with its first and last timestamps and row count."""
    event_time = col("transaction_dt")
    initial_state = {
        "first_at": event_time,
        "last_at": event_time,
        "row_count": lit(1),
        "detail_version": lit(0),
    }
    return _merge_state_entries(operations.withColumns(initial_state))


def _merge_state_entries(entries: DataFrame) -> DataFrame:
    """Merge partial state entries into one row per operation. Older values never overwrite newer ones."""
    values = struct(SENDER, RECIPIENT, "currency_code", "status", "amount")
    merged_df = entries.groupBy("operation_id").agg(
        max_by(values, struct("last_at", "detail_version")).alias("latest"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("row_count").alias("row_count"),
    )
    return merged_df.select(
        "operation_id", "latest.*", "first_at", "last_at", "row_count"
    )


def read_operation_state(warehouse: Warehouse) -> DataFrame:
    """Read the state table, merged to one row per operation."""
    return _merge_state_entries(warehouse[OPERATION_STATE].read())


def update_operation_state(warehouse: Warehouse) -> None:
    """Upsert the operations that have detail rows written since the last update.

    For appends, only the new rows are processed. If detail partitions were rewritten, for example by
    corrections, their operations are recomputed from all the days they span.
    """
    detail = warehouse[DDS_OPERATIONS]
    state = warehouse[OPERATION_STATE]
    last_version, last_folder_count = json.loads(state.last_token(_WRITER) or "[0, 0]")
    version = lit(detail.version())
    retained_folder_count = len(detail.folders(until=last_version))
    commit_marker = CommitMarker(
        _WRITER, json.dumps([detail.version(), len(detail.folders())])
    )
    if not retained_folder_count:
        state.replace_days(
            state.days(),
            compute_current_state(detail.read()).withColumn("detail_version", version),
            commit_marker,
        )
        state.reclaim()
    elif detail.days(since=last_version):
        changes_df = (
            compute_current_state(detail.read(since=last_version))
            if retained_folder_count == last_folder_count
            else _build_state_corrections(warehouse, last_version)
        )
        state.append(changes_df.withColumn("detail_version", version), commit_marker)


def _build_state_corrections(warehouse: Warehouse, last_version: int) -> DataFrame:
    """Build state deltas for operations changed since ``last_version``, without double-counting rewritten rows."""
    detail = warehouse[DDS_OPERATIONS]
    changed_ids_df = materialize(
        detail.read(since=last_version).select("operation_id").distinct()
    )
    existing_df = materialize(
        _merge_state_entries(
            warehouse[OPERATION_STATE]
            .read()
            .join(changed_ids_df, "operation_id", "left_semi")
        )
    )
    date_ranges = (
        existing_df.groupBy(to_day("first_at")).agg(F.max(to_day("last_at"))).collect()
    )
    days = detail.days(since=last_version) | {
        day
        for day in detail.days()
        if any(start <= day <= end for start, end in date_ranges)
    }
    previous_counts_df = existing_df.select(
        "operation_id", col("row_count").alias("counted")
    )
    recomputed_df = compute_current_state(
        detail.read(days).join(changed_ids_df, "operation_id", "left_semi")
    )
    return recomputed_df.join(previous_counts_df, "operation_id", "left").withColumn(
        "row_count", col("row_count") - zeroifnull("counted")
    )


def compact_operation_state(warehouse: Warehouse) -> None:
    """Compact the state table to one entry per operation."""
    state = warehouse[OPERATION_STATE]
    if len(state.folders()) > 1:
        state.replace_days(
            state.days(),
            read_operation_state(warehouse).withColumn("detail_version", lit(0)),
        )
        state.reclaim()
