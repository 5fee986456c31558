"""Operation lifecycle reports: status transitions, settlement latency and open backlog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    greatest,
    lit,
    when,
)

from ledgerflow.domain import DONE, FIRST_BUSINESS_DAY, OPEN_STATUSES, QUEUED
from ledgerflow.functions.money import WIDE_AMOUNT_TYPE, share, widen_to_decimal
from ledgerflow.functions.predicates import has_status
from ledgerflow.functions.times import to_day, explode_days, seconds_between
from ledgerflow.operators.ordered import previous_non_null, add_window_aggregates
from ledgerflow.operators.payments import get_earliest_records
from ledgerflow.operators.percentiles import exact_percentiles


def _with_next_values(df: DataFrame, **columns: Column) -> DataFrame:
    """Add the next non-null value of each given column within the same operation, in time order."""
    aggregates = {name: previous_non_null(column) for name, column in columns.items()}
    return add_window_aggregates(
        df, ["operation_id"], [desc("transaction_dt")], **aggregates
    )


def status_transitions(operations: DataFrame) -> DataFrame:
    """Compute status transition counts and durations per type. An operation's last row has a null ``to_status``."""
    status_history = operations.select(
        "operation_id",
        "transaction_dt",
        "transaction_type",
        col("status").alias("from_status"),
    )
    duration_seconds = seconds_between("transaction_dt", "next_at")
    transitions = (
        _with_next_values(
            status_history, to_status=col("from_status"), next_at=col("transaction_dt")
        )
        .groupBy("transaction_type", "from_status", "to_status")
        .agg(
            count("*").alias("moves"),
            avg(duration_seconds).alias("mean_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
        )
    )
    outgoing_total = F.sum("moves").over(
        Window.partitionBy("transaction_type", "from_status")
    )
    return transitions.select(
        "transaction_type",
        "from_status",
        "to_status",
        "moves",
        share(col("moves"), outgoing_total).alias("share"),
        "mean_seconds",
        "max_seconds",
    )


def settlement_waits(operations: DataFrame) -> DataFrame:
    """Return each operation's earliest queued row, with ``wait_seconds`` until its next done row, if any."""
    status_history = _with_next_values(
        operations.filter(has_status(QUEUED, DONE)),
        done_at=when(has_status(DONE), col("transaction_dt")),
    )
    queued = get_earliest_records(status_history.filter(has_status(QUEUED)))
    return queued.withColumn(
        "wait_seconds", seconds_between("transaction_dt", "done_at")
    )


def settlement_latency(operations: DataFrame) -> DataFrame:
    """Compute queued and settled operation counts and exact latency percentiles per day and type."""
    latencies = settlement_waits(
        operations.select(
            "operation_id", "transaction_dt", "status", "transaction_type"
        )
    )
    report = exact_percentiles(
        latencies.withColumn("day", to_day("transaction_dt")),
        ["day", "transaction_type"],
        "wait_seconds",
        median_seconds=50,
        p95_seconds=95,
        max_seconds=100,
    )
    return report.withColumnsRenamed({"row_count": "queued", "value_count": "settled"})


def open_backlog(
    operations: DataFrame, first_day: date = FIRST_BUSINESS_DAY
) -> DataFrame:
    """Compute the end-of-day backlog of open operations per currency.

    Open rows are aggregated by date range before the ranges are exploded into days, so an operation
    that stays open for a year costs no more than one that closes the next day.
    """
    status_history = operations.select(
        "operation_id", "transaction_dt", "status", "currency_code", "amount"
    )
    last_day = operations.agg(F.max(to_day("transaction_dt"))).scalar()
    open_intervals = (
        _with_next_values(status_history, next_at=col("transaction_dt"))
        .withColumns(
            {
                "since": greatest(to_day("transaction_dt"), lit(first_day)),
                "through": coalesce(date_sub(to_day("next_at"), 1), last_day),
            }
        )
        .filter(has_status(*OPEN_STATUSES))
        .groupBy("currency_code", "since", "through")
        .agg(
            count("*").alias("operations"),
            F.sum(widen_to_decimal()).alias("amount"),
            F.min("transaction_dt").alias("oldest"),
        )
    )
    return (
        open_intervals.withColumn("day", explode_days(col("since"), col("through")))
        .groupBy("day", "currency_code")
        .agg(
            F.sum("operations").alias("open_operations"),
            F.sum("amount").cast(WIDE_AMOUNT_TYPE).alias("open_amount"),
            F.min("oldest").alias("oldest_state_at"),
        )
    )
