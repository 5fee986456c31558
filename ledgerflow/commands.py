"""CLI command handlers. Each handler's docstring is used as the command's help text."""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.catalog import named_queries
from ledgerflow.days import DayRange
from ledgerflow.models import churn, risk, settlement
from ledgerflow.plans import (
    catch_up,
    compaction,
    daily,
    detail,
    mart,
    operation_state,
    purge,
    repair,
    retention,
    rollback,
    staging,
)
from ledgerflow.schema import (
    DDS_CURRENCIES,
    DDS_OPERATIONS,
    FEEDS,
    SRC_TRANSACTIONS,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
    STORED_TABLES,
    WAREHOUSE_TABLES,
)
from ledgerflow.sketches.refresh import refresh_summaries
from ledgerflow.sources.database import DatabaseSource
from ledgerflow.sources.extract import ParquetSource, Source
from ledgerflow.sources.handoff import FeedExport
from ledgerflow.sources.keyed import insert
from ledgerflow.sources.warehouse import Warehouse, load
from ledgerflow.streaming import conversion, loading, monitors, routing, sessions
from ledgerflow.streaming.replay import process_backlog
from ledgerflow.streaming.runtime import read_inbox

Arguments = argparse.Namespace

FEEDS_BY_NAME = {feed.name: feed for feed in FEEDS}
TABLES = {spec.name: spec for spec in STORED_TABLES}
KEYED_TABLES = {spec.name: spec for spec in WAREHOUSE_TABLES if spec.key}
# Streaming jobs append files to these tables on every micro-batch.
STREAM_TABLES = {
    spec.name: spec
    for spec in (
        loading.SENDER_TOTALS,
        conversion.CONVERTED_PAYMENTS,
        monitors.OVERDUE_ALERTS,
        *routing.ROUTES.values(),
    )
}
MODELS = {
    "risk": (risk.train_risk_model, risk.score_risk),
    "settlement": (settlement.train_settlement_model, settlement.predict_settlement),
    "churn": (churn.train_churn_model, churn.score_churn),
}
# Each entry is a streaming job followed by the input tables it reads from the inbox.
STREAMS = {
    "cleanse-payments": (loading.cleanse_payments, STG_TRANSACTIONS),
    "route-late-rows": (routing.route_late_rows, STG_TRANSACTIONS),
    "maintain-mart": (loading.maintain_mart, DDS_OPERATIONS),
    "convert-payments": (conversion.convert_payments, DDS_OPERATIONS, DDS_CURRENCIES),
    "profile-source": (monitors.profile_source, SRC_TRANSACTIONS),
    "monitor-blocked-share": (monitors.monitor_blocked_share, DDS_OPERATIONS),
    "alert-overdue": (monitors.alert_overdue, DDS_OPERATIONS),
    "track-sessions": (sessions.track_sessions, DDS_OPERATIONS),
}


def create(spark: SparkSession, args: Arguments) -> None:
    """Create or reset the warehouse tables, optionally with seed data, and clear all derived data."""
    seed_data = (
        {spec: load(spark, args.contents, spec) for spec in WAREHOUSE_TABLES}
        if args.contents
        else None
    )
    Warehouse(spark, args.warehouse).create(seed_data)
    list_unused(spark, args)


def run_day(spark: SparkSession, args: Arguments) -> None:
    """Load one day of source data through the staging, detail and mart layers."""
    warehouse = Warehouse(spark, args.warehouse)
    daily.run_days(
        warehouse,
        _build_source(args),
        DayRange.only(args.day),
        args.via_files,
        args.retry_delay,
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the staging, detail and mart layers for a date range."""
    daily.run_days(
        Warehouse(spark, args.warehouse),
        _build_source(args),
        args.days,
        args.via_files,
        args.retry_delay,
    )


def stage(spark: SparkSession, args: Arguments) -> None:
    """Load source data for a date range into staging only."""
    daily.stage_sources(
        Warehouse(spark, args.warehouse),
        _build_source(args),
        args.days,
        via_files=args.via_files,
    )


def cleanse(spark: SparkSession, args: Arguments) -> None:
    """Load staged data for a date range into the detail tables."""
    detail.load_detail(Warehouse(spark, args.warehouse), args.days)


def refresh_mart(spark: SparkSession, args: Arguments) -> None:
    """Recompute a date range and merge the results into the mart."""
    mart.refresh_mart(Warehouse(spark, args.warehouse), args.days)


def resume(spark: SparkSession, args: Arguments) -> None:
    """Update the detail and mart layers from staging, skipping work recorded as complete."""
    catch_up.catch_up(Warehouse(spark, args.warehouse))


def export(spark: SparkSession, args: Arguments) -> None:
    """Export source data for a date range as hand-off files and print the output folders."""
    feed_export = FeedExport(spark, args.output, FEEDS_BY_NAME[args.feed])
    feed_export.write(
        _build_source(args).extract(spark, feed_export.feed, args.days), args.days
    )
    print(*feed_export.folders(args.days), sep="\n")


def load_files(spark: SparkSession, args: Arguments) -> None:
    """Bulk-load hand-off files into staging and the reject table."""
    staging.load_files(
        Warehouse(spark, args.warehouse), FEEDS_BY_NAME[args.feed], args.path
    )


def append(spark: SparkSession, args: Arguments) -> None:
    """Atomically append Parquet rows to a keyed table. Any null, duplicate key or existing key rejects the batch."""
    insert(
        Warehouse(spark, args.warehouse)[KEYED_TABLES[args.name]],
        spark.read.parquet(args.path),
    )


def replay_rejects(spark: SparkSession, args: Arguments) -> None:
    """Stage rejected records that have only formatting errors."""
    repair.replay_rejects(Warehouse(spark, args.warehouse), FEEDS_BY_NAME[args.feed])


def reprocess_late(spark: SparkSession, args: Arguments) -> None:
    """Load late-arriving data for a range of closed days and refresh the affected mart rows."""
    warehouse = Warehouse(spark, args.warehouse)
    payments = warehouse[STG_TRANSACTIONS].read(args.days)
    rates = warehouse[STG_CURRENCIES].read(args.days)
    mart.reprocess_late_days(warehouse, payments, rates, args.days).show(truncate=False)


def apply_corrections(spark: SparkSession, args: Arguments) -> None:
    """Merge resent payments into the detail table, keeping the version from the latest load."""
    warehouse = Warehouse(spark, args.warehouse)
    changes = detail.apply_corrections(
        warehouse, warehouse[STG_TRANSACTIONS].read(args.days)
    )
    changes.groupBy("change_kind").count().show()


def update_state(spark: SparkSession, args: Arguments) -> None:
    """Update the state table with each operation's latest status."""
    warehouse = Warehouse(spark, args.warehouse)
    operation_state.update_operation_state(warehouse)
    if args.compact:
        operation_state.compact_operation_state(warehouse)


def summarize(spark: SparkSession, args: Arguments) -> None:
    """Refresh the stored sender sketches and the known-key filter."""
    refresh_summaries(Warehouse(spark, args.warehouse))


def purge_staging(spark: SparkSession, args: Arguments) -> None:
    """Delete staged payments that already exist unchanged in the detail table."""
    warehouse = Warehouse(spark, args.warehouse)
    purge.purge_loaded(
        warehouse, warehouse[DDS_OPERATIONS].read(warehouse[STG_TRANSACTIONS].days())
    )
    list_unused(spark, args)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Maintain a time-sorted copy of a table, compacted by age into daily, monthly and yearly partitions."""
    compaction.compact_by_age(
        Warehouse(spark, args.warehouse),
        TABLES[args.table],
        compaction.AgeTiers(args.as_of),
    )


def age(spark: SparkSession, args: Arguments) -> None:
    """Compact all five working tables in place into daily, monthly and yearly partitions by age."""
    compaction.compact_by_age_in_place(
        Warehouse(spark, args.warehouse), compaction.AgeTiers(args.as_of)
    )
    list_unused(spark, args)


def archive(spark: SparkSession, args: Arguments) -> None:
    """Move all data before the given day from the five tables into an archive."""
    target = retention.Archive(spark, args.archive)
    retention.archive_days(
        Warehouse(spark, args.warehouse), target, DayRange.before(args.day)
    )
    list_unused(spark, args)


def restore(spark: SparkSession, args: Arguments) -> None:
    """Move archived data for a date range back into the warehouse."""
    retention.restore_days(
        Warehouse(spark, args.warehouse),
        retention.Archive(spark, args.archive),
        args.days,
    )


def roll_back(spark: SparkSession, args: Arguments) -> None:
    """Roll back the payment loads run on the given day and revert their effects on the detail and mart layers."""
    rollback.withdraw_loads(
        Warehouse(spark, args.warehouse), DayRange.only(args.day).covers("loaded_at")
    )


def consolidate(spark: SparkSession, args: Arguments) -> None:
    """Compact a table's files for each day that was written by multiple loads."""
    compaction.compact_days(
        Warehouse(spark, args.warehouse)[(TABLES | STREAM_TABLES)[args.table]]
    )


def stream_files(spark: SparkSession, args: Arguments) -> None:
    """Load hand-off files into staging as they arrive in a folder."""
    warehouse = Warehouse(spark, args.warehouse)
    feed = FEEDS_BY_NAME[args.feed]
    loading.ingest_files(
        warehouse, feed, args.inbox, args.every, args.max_files
    ).awaitTermination()


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job over the Parquet files that arrive under <inbox>/<table name>."""
    job, *input_specs = STREAMS[args.name]
    warehouse = Warehouse(spark, args.warehouse)
    inboxes = {spec: f"{args.inbox}/{spec.name}" for spec in input_specs}
    if args.max_loads:
        process_backlog(job, warehouse, inboxes, args.max_loads)
    streams = (read_inbox(spark, inbox, spec) for spec, inbox in inboxes.items())
    job(warehouse, *streams, every=args.every).awaitTermination()


def train(spark: SparkSession, args: Arguments) -> None:
    """Train and save a model on detail rows before the given day (for churn, through that day's month)."""
    train_fn, _ = MODELS[args.name]
    train_fn(
        Warehouse(spark, args.warehouse)[DDS_OPERATIONS].read(),
        args.day,
        args.model_path,
    )


def score(spark: SparkSession, args: Arguments) -> None:
    """Use a saved model to score operations from the given day onward (for churn, senders in that day's month)."""
    _, score_fn = MODELS[args.name]
    _write_or_show(
        score_fn(
            Warehouse(spark, args.warehouse)[DDS_OPERATIONS].read(),
            args.day,
            args.model_path,
        ),
        args.output,
    )


def list_unused(spark: SparkSession, args: Arguments) -> None:
    """Print the folders that the warehouse's tables no longer use."""
    for folder in Warehouse(spark, args.warehouse).unused_folders():
        print(folder)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named, read-only query against a warehouse or a folder of Parquet tables."""
    _write_or_show(named_queries()[args.name](spark, args.tables), args.output)


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL query against the warehouse tables, filtered to a date range."""
    Warehouse(spark, args.warehouse).create_views(args.days)
    _write_or_show(spark.sql(args.statement), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _build_source(args: Arguments) -> Source:
    if not args.source.startswith("jdbc:"):
        return ParquetSource(args.source)
    properties = json.loads(args.connection.read_text()) if args.connection else {}
    return DatabaseSource(args.source, args.source_schema, args.connections, properties)
