"""Trial runs of the streaming jobs against a directory of tables.

Each function replays full tables through its job in ``num_waves`` deliveries, restarting the job from
its checkpoint for each one, and returns the output the job wrote to a sandbox warehouse.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.money import WIDE_AMOUNT_TYPE, widen_to_decimal
from ledgerflow.schema import (
    CDM_GLOBAL_METRICS,
    DDS_CURRENCIES,
    DDS_OPERATIONS,
    PAYMENT_FEED,
    SRC_TRANSACTIONS,
    STG_TRANSACTIONS,
    TRANSACTION_LINES,
    TableSpec,
)
from ledgerflow.sources.handoff import restore_deliveries
from ledgerflow.sources.warehouse import (
    Warehouse,
    load,
    load_detail_layer,
    create_sandbox,
)
from ledgerflow.streaming import conversion, loading, monitors, routing, sessions
from ledgerflow.streaming.replay import replay, split_into_waves

WAVES = 2


def _replay_table(
    job: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    data_dir: str,
    spec: TableSpec,
    num_waves: int,
) -> Warehouse:
    arrival_column = "loaded_at" if "loaded_at" in spec.columns else spec.time_column
    replay(
        job,
        warehouse,
        {
            spec: split_into_waves(
                load(warehouse.spark, data_dir, spec), arrival_column, num_waves
            )
        },
    )
    return warehouse


def stream_file_ingest(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Ingest a stream of payment files and return a per-file summary of accepted and rejected lines."""
    warehouse = create_sandbox(spark, data_dir)
    feed = PAYMENT_FEED
    inbox = f"{warehouse.root}/inbox"
    for lines_df in split_into_waves(
        load(spark, data_dir, TRANSACTION_LINES), "received_at", num_waves
    ):
        restore_deliveries(lines_df, inbox)
        loading.ingest_files(warehouse, feed, inbox).awaitTermination()
    ingested_df = (
        warehouse[feed.staging]
        .read()
        .unionByName(warehouse[feed.rejects].read(), allowMissingColumns=True)
    )
    return ingested_df.groupBy("file_name").agg(
        count("operation_id").alias("accepted_lines"),
        count("reason").alias("rejected_lines"),
        F.sum(widen_to_decimal()).cast(WIDE_AMOUNT_TYPE).alias("amount_sum"),
        F.max("transaction_dt").alias("latest_transaction_dt"),
    )


def stream_cleanse_transactions(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Cleanse a stream of staged loads and return the rows inserted into the detail table."""
    warehouse = create_sandbox(spark, data_dir, DDS_OPERATIONS)
    initial_version = warehouse[DDS_OPERATIONS].version()
    _replay_table(
        loading.cleanse_payments, warehouse, data_dir, STG_TRANSACTIONS, num_waves
    )
    return warehouse[DDS_OPERATIONS].read(since=initial_version)


def stream_refresh_mart(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Incrementally update the mart from a stream of detail rows and return it."""
    job = partial(loading.maintain_mart, rates=load(spark, data_dir, DDS_CURRENCIES))
    warehouse = _replay_table(
        job, create_sandbox(spark, data_dir), data_dir, DDS_OPERATIONS, num_waves
    )
    return warehouse[CDM_GLOBAL_METRICS].read()


def stream_convert_payments(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Convert a stream of payments using a stream of rates and return the matched payment-rate pairs.

    Rates are replayed in reverse chronological order, so both sides of the join must buffer unmatched rows.
    """
    warehouse = create_sandbox(spark, data_dir)
    operations_df, rates_df = load_detail_layer(spark, data_dir)
    waves_by_table = {
        DDS_OPERATIONS: split_into_waves(operations_df, "transaction_dt", num_waves),
        DDS_CURRENCIES: split_into_waves(rates_df, "date_update", num_waves)[::-1],
    }
    replay(conversion.convert_payments, warehouse, waves_by_table)
    return warehouse[conversion.CONVERTED_PAYMENTS].read()


def stream_source_profile(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Profile a stream of raw payments by transaction type and return the final profile."""
    warehouse = _replay_table(
        monitors.profile_source,
        create_sandbox(spark, data_dir),
        data_dir,
        SRC_TRANSACTIONS,
        num_waves,
    )
    return warehouse[monitors.SOURCE_PROFILE].read()


def stream_late_rows(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Route staged rows to on-time, late and undated tables and return a summary per load and route."""
    warehouse = _replay_table(
        routing.route_late_rows,
        create_sandbox(spark, data_dir),
        data_dir,
        STG_TRANSACTIONS,
        num_waves,
    )
    routed_dfs = (
        warehouse[spec].read().withColumn("route", lit(route))
        for route, spec in routing.ROUTES.items()
    )
    return (
        reduce(DataFrame.unionByName, routed_dfs)
        .groupBy("loaded_at", "route")
        .agg(
            count("*").alias("row_count"),
            F.min("transaction_dt").alias("earliest_dt"),
            F.max("transaction_dt").alias("latest_dt"),
        )
    )


def stream_overdue_operations(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Monitor detail rows for operations still unfinished after an hour and return the alerts."""
    warehouse = _replay_table(
        monitors.alert_overdue,
        create_sandbox(spark, data_dir),
        data_dir,
        DDS_OPERATIONS,
        num_waves,
    )
    return warehouse[monitors.OVERDUE_ALERTS].read()


def stream_blocked_share(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Track the share of blocked payments per country in one-hour sliding windows and return all windows."""
    warehouse = _replay_table(
        monitors.monitor_blocked_share,
        create_sandbox(spark, data_dir),
        data_dir,
        DDS_OPERATIONS,
        num_waves,
    )
    return warehouse[monitors.BLOCKED_SHARE].read()


def stream_sender_sessions(
    spark: SparkSession, data_dir: str, num_waves: int = WAVES
) -> DataFrame:
    """Sessionize a stream of detail rows by sender and return all sessions."""
    warehouse = _replay_table(
        sessions.track_sessions,
        create_sandbox(spark, data_dir),
        data_dir,
        DDS_OPERATIONS,
        num_waves,
    )
    return warehouse[sessions.SENDER_SESSIONS].read().drop("closed_at")
