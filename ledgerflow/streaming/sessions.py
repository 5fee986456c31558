"""Streaming sessionization of sender activity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.days import DayRange
from ledgerflow.domain import BLOCKED, DONE, SENDER
from ledgerflow.functions.predicates import has_status
from ledgerflow.functions.times import time_slot_index, time_literal
from ledgerflow.schema import TableSpec, optional
from ledgerflow.scratch import materialize
from ledgerflow.sources.manifest import CommitMarker
from ledgerflow.sources.table import collect_partition_days
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.runtime import start_job

# ``closed_at`` is null while a session is open, so all open sessions are stored in the null day partition.
SENDER_SESSIONS = TableSpec(
    "sender_sessions",
    optional(
        account_number_from="bigint",
        session_start="timestamp_ntz",
        session_end="timestamp_ntz",
        row_count="bigint",
        done_rows="bigint",
        blocked_rows="bigint",
        closed_at="timestamp_ntz",
    ),
    time_column="closed_at",
    sort_by=("session_end",),
)
_COUNT_COLUMNS = ("row_count", "done_rows", "blocked_rows")


def track_sessions(
    warehouse: Warehouse,
    operations: DataFrame,
    gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row per session, including open sessions. Inactivity longer than ``gap`` ends a session.

    Spark's ``session_window`` emits only closed sessions, drops late rows and sorts all of a sender's
    rows in one task. This job instead merges each batch with the open sessions, and with closed sessions
    only in the day partitions that its late rows could affect.
    """

    def write_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        table = warehouse[SENDER_SESSIONS]
        session_end = col("session_end")
        fragments_df = materialize(build_session_fragments(batch_df, gap))
        earliest, latest = fragments_df.agg(
            F.min("session_start"), F.max(session_end)
        ).first()
        if earliest is None:
            return
        candidates_df = table.read(DayRange(first=(earliest - gap).date())).filter(
            session_end >= time_literal(earliest - gap)
        )
        affected_days = collect_partition_days(candidates_df, SENDER_SESSIONS) | {None}
        merged_df = merge_sessions(
            table.read(affected_days).drop("closed_at").unionByName(fragments_df), gap
        )
        table.replace_days(
            affected_days,
            merged_df.withColumn(
                "closed_at", when(session_end < time_literal(latest - gap), session_end)
            ),
            marker,
        )

    return start_job(
        "track_sessions",
        operations.select(SENDER, "transaction_dt", "status"),
        warehouse,
        write_batch,
        every,
    )


def build_session_fragments(events_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate events by sender and time slot of length ``gap``. Each group falls within a single session."""
    fragments_df = events_df.select(
        SENDER,
        col("transaction_dt").alias("session_start"),
        col("transaction_dt").alias("session_end"),
        lit(1).alias("row_count"),
        has_status(DONE).cast("int").alias("done_rows"),
        has_status(BLOCKED).cast("int").alias("blocked_rows"),
    )
    return _aggregate_fragments(fragments_df, time_slot_index("session_start", gap))


def merge_sessions(fragments_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge fragments at most ``gap`` apart into sessions. Even the busiest sender has only a few fragments per hour."""
    sender_window = Window.partitionBy(SENDER).orderBy("session_start", "session_end")
    previous_max_end = F.max("session_end").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = fragments_df.withColumn(
        "starts_new", col("session_start") - previous_max_end > lit(gap)
    )
    return _aggregate_fragments(flagged_df, count_if("starts_new").over(sender_window))


def _aggregate_fragments(fragments_df: DataFrame, group_key: Column) -> DataFrame:
    aggregated_df = (
        fragments_df.withColumn("group", group_key)
        .groupBy(SENDER, "group")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        )
    )
    return aggregated_df.drop("group")
