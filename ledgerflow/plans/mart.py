"""Load the mart from the detail layer. Writes are upserts, so rows with no recomputed match are retained."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, zeroifnull

from ledgerflow.days import EVERY_DAY, DayRange, Days
from ledgerflow.domain import REPORTING_CURRENCY
from ledgerflow.operators.conversion import (
    CURRENCY_DAY_KEY,
    aggregate_daily_amounts,
    daily_metrics,
    aggregate_daily_quotes,
    filter_rates_by_target_currency,
)
from ledgerflow.plans.detail import load_operations, load_rates
from ledgerflow.schema import CDM_GLOBAL_METRICS, DDS_CURRENCIES, DDS_OPERATIONS
from ledgerflow.scratch import materialize
from ledgerflow.session import run_concurrently
from ledgerflow.sources.keyed import upsert
from ledgerflow.sources.warehouse import Warehouse

_LATE_DAYS_JOB = "reprocess_late_days"
_MART_KEY = list(CDM_GLOBAL_METRICS.key)


def merge_metrics(
    warehouse: Warehouse, operations: DataFrame, rates: DataFrame, days: DayRange
) -> None:
    """Recompute the metrics for ``days`` from the given detail rows and upsert them into the mart."""
    metrics_df = daily_metrics(
        operations.filter(days.covers("transaction_dt")),
        rates.filter(days.covers("date_update")),
    )
    upsert(warehouse[CDM_GLOBAL_METRICS], materialize(metrics_df))


def refresh_mart(warehouse: Warehouse, days: Days) -> None:
    """Recompute the mart for a range or set of days from the warehouse's detail tables."""
    merge_metrics(
        warehouse,
        warehouse[DDS_OPERATIONS].read(days),
        warehouse[DDS_CURRENCIES].read(days),
        EVERY_DAY,
    )


def reprocess_late_days(
    warehouse: Warehouse,
    staged_payments: DataFrame,
    staged_rates: DataFrame,
    closed_days: DayRange,
) -> DataFrame:
    """Load late-arriving data for ``closed_days`` and refresh only the affected mart rows.

    Returns those rows with ``late_pairs``, the number of payment-quote pairs where either side is new.
    The starting table versions are checkpointed first, so a rerun after a failure still finds the late rows.
    """
    operations, rates, mart = (
        warehouse[spec] for spec in (DDS_OPERATIONS, DDS_CURRENCIES, CDM_GLOBAL_METRICS)
    )
    start_versions = warehouse.recorded(_LATE_DAYS_JOB) or warehouse.versions(
        DDS_OPERATIONS, DDS_CURRENCIES
    )
    warehouse.record(_LATE_DAYS_JOB, start_versions)
    operations_version = start_versions[DDS_OPERATIONS.name]
    rates_version = start_versions[DDS_CURRENCIES.name]
    run_concurrently(
        warehouse.spark,
        partial(load_operations, warehouse, staged_payments, closed_days),
        partial(load_rates, warehouse, staged_rates, closed_days),
    )

    days = {
        day
        for day in operations.days(operations_version) | rates.days(rates_version)
        if day in closed_days
    }
    previous_counts_df = _count_pairs(
        operations.read(days, until=operations_version),
        rates.read(days, until=rates_version),
    )
    affected_df = materialize(
        daily_metrics(operations.read(days), rates.read(days))
        .join(previous_counts_df, _MART_KEY, "left")
        .withColumn("late_pairs", col("cnt_transactions") - zeroifnull("pairs"))
        .filter(col("late_pairs") > 0)
    )
    upsert(mart, affected_df)
    warehouse.record(_LATE_DAYS_JOB, {})
    return mart.read(days).join(affected_df.select(*_MART_KEY, "late_pairs"), _MART_KEY)


def _count_pairs(operations: DataFrame, rates: DataFrame) -> DataFrame:
    joined_df = aggregate_daily_amounts(operations).join(
        aggregate_daily_quotes(
            filter_rates_by_target_currency(rates, REPORTING_CURRENCY)
        ),
        CURRENCY_DAY_KEY,
    )
    return joined_df.select(*CURRENCY_DAY_KEY, col("done_rows") * col("quotes")).toDF(
        *_MART_KEY, "pairs"
    )
