"""Entry points for running data quality checks against a folder of tables or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.quality import constraints, deliveries, detail, mart, source, staged
from ledgerflow.schema import (
    CDM_GLOBAL_METRICS,
    DDS_OPERATIONS,
    PAYMENT_FEED,
    SRC_CURRENCIES,
    SRC_TRANSACTIONS,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
    TRANSACTION_LINES,
    WAREHOUSE_TABLES,
)
from ledgerflow.sources.warehouse import load, load_detail_layer


def dq_rate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rate rows and their distinct update timestamps."""
    return source.rate_coverage(load(spark, data_dir, SRC_CURRENCIES))


def dq_test_account_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of source payments sent by test accounts."""
    return source.share_of_test_accounts(load(spark, data_dir, SRC_TRANSACTIONS))


def dq_type_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source payments per transaction type, most frequent first."""
    return source.count_by_value(
        load(spark, data_dir, SRC_TRANSACTIONS), "transaction_type"
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the source payments for nulls, cardinality, skew and length."""
    return source.profile_columns(load(spark, data_dir, SRC_TRANSACTIONS))


def dq_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows, incomplete rows, duplicates and rates for every business day in the source."""
    return source.daily_report(
        load(spark, data_dir, SRC_TRANSACTIONS), load(spark, data_dir, SRC_CURRENCIES)
    )


def type_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each day's transaction type distribution against the preceding week."""
    return source.type_mix_drift(load(spark, data_dir, SRC_TRANSACTIONS))


def file_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify late or redelivered payment files, distinguishing identical redeliveries from modified ones."""
    return deliveries.audit_deliveries(load(spark, data_dir, TRANSACTION_LINES))


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected lines in each payment file by reason and column."""
    return deliveries.summarize_rejects(
        load(spark, data_dir, TRANSACTION_LINES), PAYMENT_FEED
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each warehouse table that violate its not-null, value or key constraints."""
    return constraints.audit_constraints(
        {spec: load(spark, data_dir, spec) for spec in WAREHOUSE_TABLES}
    )


def cleansing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per day how many staged payments are dropped for each reason, and how many would be loaded."""
    return staged.audit_cleansing(
        load(spark, data_dir, STG_TRANSACTIONS), load(spark, data_dir, DDS_OPERATIONS)
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staged keys that have conflicting duplicates, with the columns that differ."""
    return staged.find_conflicting_duplicates(load(spark, data_dir, STG_TRANSACTIONS))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's completeness by arrival delay, to help size the lookback window for reruns."""
    return staged.profile_late_arrivals(load(spark, data_dir, STG_TRANSACTIONS))


def inconsistent_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List operations with an inconsistent history."""
    return detail.find_inconsistent_operations(load(spark, data_dir, DDS_OPERATIONS))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List statuses, types and countries that differ from their most frequent spelling only in case or padding."""
    return detail.find_spelling_variants(load(spark, data_dir, DDS_OPERATIONS))


def suspect_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag quotes that change sharply or contradict the inverse rate, with the affected turnover."""
    return detail.find_suspect_rates(*load_detail_layer(spark, data_dir))


def conversion_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completed payments that the mart drops or counts more than once."""
    return mart.conversion_coverage(*load_detail_layer(spark, data_dir))


def reconcile_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored mart with metrics recomputed from the detail layer."""
    return mart.reconcile(
        load(spark, data_dir, CDM_GLOBAL_METRICS), *load_detail_layer(spark, data_dir)
    )


def restate_corrected_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how turnover would change if the rate corrections in staging were applied."""
    return mart.restate_corrected_rates(
        *load_detail_layer(spark, data_dir), load(spark, data_dir, STG_CURRENCIES)
    )
