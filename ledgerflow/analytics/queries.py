"""Named queries that run the exact reports on a directory of tables or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.analytics import (
    accounts,
    alerts,
    lifecycle,
    rates,
    refunds,
    senders,
    turnover,
)
from ledgerflow.operators import conversion
from ledgerflow.operators.payments import done_rows
from ledgerflow.operators.percentiles import exact_percentiles
from ledgerflow.schema import DDS_CURRENCIES, DDS_OPERATIONS
from ledgerflow.sources.warehouse import load, load_detail_layer


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's turnover and account activity per day and currency, without writing."""
    return conversion.daily_metrics(*load_detail_layer(spark, data_dir))


def metrics_by_reporting_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mart in every target currency of the exchange rates."""
    return conversion.metrics_by_currency_pair(*load_detail_layer(spark, data_dir))


def convert_at_daily_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every completed payment row at each rate quoted on its transaction date."""
    return conversion.convert_at_daily_rate(*load_detail_layer(spark, data_dir))


def convert_at_latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every completed payment row once, at the latest rate as of its timestamp."""
    return conversion.convert_at_latest_rate(*load_detail_layer(spark, data_dir))


def daily_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forward-filled series of daily closing rates for each currency pair."""
    return rates.daily_rate_calendar(load(spark, data_dir, DDS_CURRENCIES))


def constant_currency_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's turnover into its value at the opening rate and the effect of rate changes."""
    return rates.constant_currency_turnover(*load_detail_layer(spark, data_dir))


def period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mart's measures per week, month and quarter."""
    return turnover.period_metrics(*load_detail_layer(spark, data_dir))


def turnover_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly turnover and sender counts by currency, country and type, with all subtotals."""
    return turnover.turnover_cube(*load_detail_layer(spark, data_dir))


def turnover_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover per currency with seven-day, month-to-date and week-over-week metrics."""
    return turnover.turnover_trend(*load_detail_layer(spark, data_dir))


def net_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnover net of reversals, counting each operation once."""
    return turnover.net_turnover(*load_detail_layer(spark, data_dir))


def top_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten accounts by turnover for each month and currency."""
    return turnover.top_senders(*load_detail_layer(spark, data_dir))


def turnover_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every paying account by turnover, with cumulative shares."""
    return turnover.turnover_concentration(*load_detail_layer(spark, data_dir))


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of completed amounts per currency and transaction type."""
    completed = done_rows(load(spark, data_dir, DDS_OPERATIONS))
    percentiles = {"min_amount": 0, "p50": 50, "p90": 90, "p99": 99, "max_amount": 100}
    return exact_percentiles(
        completed, ["currency_code", "transaction_type"], "amount", **percentiles
    ).drop("value_count")


def rolling_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of daily, weekly and monthly active paying accounts."""
    return senders.rolling_active_senders(load(spark, data_dir, DDS_OPERATIONS))


def sender_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of new paying accounts."""
    return senders.cohort_retention(load(spark, data_dir, DDS_OPERATIONS))


def account_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's activity from the payment log."""
    return accounts.summarize_account_activity(load(spark, data_dir, DDS_OPERATIONS))


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn payments into a double-entry ledger with running balances."""
    return accounts.running_balance(load(spark, data_dir, DDS_OPERATIONS))


def monthly_account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce month-end statements per account and currency."""
    return accounts.monthly_statements(load(spark, data_dir, DDS_OPERATIONS))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status transition counts and durations per transaction type."""
    return lifecycle.status_transitions(load(spark, data_dir, DDS_OPERATIONS))


def settlement_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report settlement counts and latency for queued operations per day and type."""
    return lifecycle.settlement_latency(load(spark, data_dir, DDS_OPERATIONS))


def open_operation_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the backlog of open operations at the end of every business day."""
    return lifecycle.open_backlog(load(spark, data_dir, DDS_OPERATIONS))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments completed under a different id within a minute."""
    return alerts.detect_double_charges(load(spark, data_dir, DDS_OPERATIONS))


def sender_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag operations that are at least the fifth started by one sender within ten minutes."""
    return alerts.velocity_alerts(load(spark, data_dir, DDS_OPERATIONS))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose amounts are outliers for their sender and currency."""
    return alerts.detect_amount_outliers(load(spark, data_dir, DDS_OPERATIONS))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its most likely original purchase."""
    return refunds.match_refunds(load(spark, data_dir, DDS_OPERATIONS))
