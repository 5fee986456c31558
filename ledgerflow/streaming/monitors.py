"""Streaming monitors: running aggregates backed by Spark's state store, and alerts."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.domain import BLOCKED, FINAL_STATUSES, QUEUED, SENDER
from ledgerflow.functions.money import share
from ledgerflow.functions.predicates import any_null, from_test_account, has_status
from ledgerflow.schema import PAYMENT_COLUMNS, FileLayout, TableSpec, optional, required
from ledgerflow.scratch import materialize
from ledgerflow.sources.keyed import insert_new, upsert
from ledgerflow.sources.manifest import CommitMarker
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.runtime import start_job

SOURCE_PROFILE = TableSpec(
    "source_profile",
    optional(
        transaction_type="string",
        row_count="bigint",
        test_count="bigint",
        incomplete_count="bigint",
        test_share="double",
        latest_transaction_dt="timestamp_ntz",
    ),
)
BLOCKED_SHARE = TableSpec(
    "blocked_share",
    required(
        window_start="timestamp_ntz",
        country="string",
        decided_rows="bigint",
        blocked_rows="bigint",
        blocked_share="double",
    ),
    time_column="window_start",
    key=("window_start", "country"),
    layout=FileLayout.SINGLE_FILE,
)
OVERDUE_ALERTS = TableSpec(
    "overdue_alerts",
    required(
        operation_id="string",
        account_number_from="bigint",
        amount="bigint",
        queued_at="timestamp_ntz",
        deadline="timestamp_ntz",
    ),
    time_column="deadline",
    key=("operation_id", "deadline"),
)
PENDING_OPERATIONS = replace(
    OVERDUE_ALERTS, name="awaited_operations", time_column=None, key=()
)
# Operations already seen as queued or finished, which must not be treated as newly queued.
KNOWN_OPERATIONS = TableSpec(
    "known_operations", required(operation_id="string"), bucket_by="operation_id"
)


def profile_source(
    warehouse: Warehouse, payments: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain total, test and incomplete row counts per transaction type for a stream of raw payments."""
    row_count = count("*")
    test_count = count_if(from_test_account())
    profile_df = payments.groupBy("transaction_type").agg(
        row_count.alias("row_count"),
        test_count.alias("test_count"),
        count_if(any_null(PAYMENT_COLUMNS)).alias("incomplete_count"),
        share(100 * test_count, row_count).alias("test_share"),
        F.max("transaction_dt").alias("latest_transaction_dt"),
    )

    def write_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        warehouse[SOURCE_PROFILE].reset(batch_df)

    return start_job(
        "profile_source",
        profile_df,
        warehouse,
        write_batch,
        every,
        output_mode="complete",
    )


def monitor_blocked_share(
    warehouse: Warehouse,
    operations: DataFrame,
    length: str = "1 hour",
    slide: str = "15 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Track the share of final-status rows that are blocked, per country and sliding window.

    Updated windows are upserted, so open windows are visible immediately and late rows update the windows
    they belong to. State is two counters per window and country, regardless of payment volume.
    """
    decided_count = count("*")
    blocked_count = count_if(has_status(BLOCKED))
    windowed_df = (
        operations.filter(has_status(*FINAL_STATUSES))
        .groupBy(window("transaction_dt", length, slide), "country")
        .agg(
            decided_count.alias("decided_rows"),
            blocked_count.alias("blocked_rows"),
            (blocked_count / decided_count).alias("blocked_share"),
        )
        .withColumn("window_start", col("window.start"))
    )

    def write_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        upsert(warehouse[BLOCKED_SHARE], batch_df)

    return start_job(
        "monitor_blocked_share",
        windowed_df.drop("window"),
        warehouse,
        write_batch,
        every,
        output_mode="update",
    )


def alert_overdue(
    warehouse: Warehouse,
    operations: DataFrame,
    allowed: timedelta = timedelta(hours=1),
    every: str | None = None,
) -> StreamingQuery:
    """Emit one alert per operation that is neither done nor blocked within ``allowed`` of first being queued.

    Rows must arrive in event-time order; deadlines are checked against the maximum event time. Executors
    hold no state. Operations that are not yet due are kept in a small table, so they trigger an alert even
    if they receive no further rows. An arbitrarily old status can affect the result, so previously seen IDs
    are kept in a bucketed table, which is queried only for each batch's new candidates.
    """
    event_time = col("transaction_dt")
    first_queued = F.min(
        when(
            has_status(QUEUED), struct(event_time.alias("queued_at"), SENDER, "amount")
        )
    )
    is_unfinished = coalesce(
        col("finished_at") > col("deadline"), col("deadline").isNotNull()
    )

    def write_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        pending_table = warehouse[PENDING_OPERATIONS]
        known_table = warehouse[KNOWN_OPERATIONS]
        history_df = batch_df.groupBy("operation_id").agg(
            first_queued.alias("queued"),
            F.min(when(has_status(*FINAL_STATUSES), event_time)).alias("finished_at"),
            F.max(event_time).alias("last_at"),
        )
        history_df = materialize(history_df, warehouse.spark)
        queued_df = history_df.select(
            "*", "queued.*", (col("queued.queued_at") + lit(allowed)).alias("deadline")
        )
        queued_df = queued_df.filter(is_unfinished).select(*OVERDUE_ALERTS.columns)
        already_seen_df = known_table.read().join(
            queued_df.hint("shuffle_hash"), "operation_id", "left_semi"
        )
        still_pending_df = (
            pending_table.read()
            .join(history_df, "operation_id", "left")
            .filter(is_unfinished)
        )
        # Deduplicate, since a retried batch may have already written its operations to the pending table.
        candidates_df = materialize(
            queued_df.join(already_seen_df, "operation_id", "left_anti")
            .union(still_pending_df.select(*OVERDUE_ALERTS.columns))
            .distinct()
            .withColumn(
                "overdue",
                (
                    col("deadline") < history_df.agg(F.max("last_at")).scalar()
                ).eqNullSafe(True),
            )
        )
        insert_new(warehouse[OVERDUE_ALERTS], candidates_df.filter("overdue"))
        pending_table.reset(candidates_df.filter(~col("overdue")))
        known_table.append(
            history_df.filter(
                col("queued").isNotNull() | col("finished_at").isNotNull()
            ),
            marker,
        )

    events_df = operations.select(
        "operation_id", SENDER, "status", "amount", event_time
    )
    return start_job("overdue_alerts", events_df, warehouse, write_batch, every)
