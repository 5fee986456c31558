"""Streaming jobs for the three layers of the daily load: staging, detail and mart.

Late rows must never be dropped, so state stores cannot be bounded by a watermark. State is kept in
day-partitioned tables instead, and each micro-batch reads only the partitions it affects.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count_distinct
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.domain import SENDER
from ledgerflow.functions.money import WIDE_AMOUNT_TYPE
from ledgerflow.operators.cleanse import clean_payments
from ledgerflow.operators.conversion import CURRENCY_DAY_KEY, amount_measures, mart_rows
from ledgerflow.operators.payments import done_rows
from ledgerflow.plans.staging import Load, load_lines
from ledgerflow.schema import (
    CDM_GLOBAL_METRICS,
    DDS_CURRENCIES,
    OPERATIONS_WITH_LINEAGE,
    Feed,
    TableSpec,
    required,
)
from ledgerflow.scratch import materialize
from ledgerflow.sources.handoff import read_lines, with_long_names
from ledgerflow.sources.keyed import insert_new, upsert
from ledgerflow.sources.manifest import CommitMarker
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.runtime import start_job

# Partial aggregates of each batch by day, currency and sender, which allow an exact distinct count of senders.
SENDER_TOTALS = TableSpec(
    "sender_totals",
    required(
        day="date",
        currency_code="int",
        account_number_from="bigint",
        done_rows="bigint",
        amount_sum=WIDE_AMOUNT_TYPE,
    ),
    time_column="day",
)


def ingest_files(
    warehouse: Warehouse,
    feed: Feed,
    inbox: str,
    every: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Ingest incoming hand-off files into the staging and reject tables, at most ``max_files`` per batch."""

    def write_batch(lines_df: DataFrame, marker: CommitMarker) -> None:
        load_lines(warehouse, feed, with_long_names(lines_df, inbox), Load(marker))

    reader = warehouse.spark.readStream.options(
        **({"maxFilesPerTrigger": max_files} if max_files else {})
    )
    return start_job(
        f"ingest_{feed.name}", read_lines(reader, inbox), warehouse, write_batch, every
    )


def cleanse_payments(
    warehouse: Warehouse, staged: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Insert new keys into the detail table, deduplicated to the row from the earliest load."""

    def write_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        insert_new(
            warehouse[OPERATIONS_WITH_LINEAGE],
            batch_df,
            partial(clean_payments, prefer=[asc("loaded_at")]),
        )

    return start_job("cleanse_payments", staged, warehouse, write_batch, every)


def maintain_mart(
    warehouse: Warehouse,
    operations: DataFrame,
    rates: DataFrame | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the mart from a stream of detail rows. ``rates`` defaults to the warehouse's rates.

    Totals are stored unconverted, so each affected day is recomputed using all of its quotes.
    The stream must include every detail row for the days it covers.
    """

    def write_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        totals_table = warehouse[SENDER_TOTALS]
        totals_table.append(
            batch_df.groupBy(*CURRENCY_DAY_KEY, SENDER).agg(*amount_measures()), marker
        )
        affected_days = totals_table.days(since=totals_table.version() - 1)
        daily_totals_df = (
            totals_table.read(affected_days)
            .groupBy(*CURRENCY_DAY_KEY)
            .agg(
                F.sum("done_rows").alias("done_rows"),
                F.sum("amount_sum").alias("amount_sum"),
                count_distinct(SENDER).alias("senders"),
            )
        )
        quotes_df = (
            warehouse[DDS_CURRENCIES].read(affected_days) if rates is None else rates
        )
        upsert(
            warehouse[CDM_GLOBAL_METRICS],
            materialize(mart_rows(daily_totals_df, quotes_df)),
        )

    done_df = done_rows(operations).select(*CURRENCY_DAY_KEY, SENDER, "amount")
    return start_job("maintain_mart", done_df, warehouse, write_batch, every)
