"""Queries that apply a single cleansing rule to a full table to show its effect in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import cleanse
from ledgerflow.schema import (
    PAYMENT_COLUMNS,
    PAYMENT_FIELDS,
    SRC_TRANSACTIONS,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
)
from ledgerflow.sources.warehouse import load


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop staged payments that contain nulls."""
    return cleanse.drop_incomplete(
        load(spark, data_dir, STG_TRANSACTIONS), PAYMENT_COLUMNS
    )


def exclude_test_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep staged payments with a positive sender ID."""
    return cleanse.exclude_test_accounts(load(spark, data_dir, STG_TRANSACTIONS))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged payments by operation and timestamp, keeping the first in ascending order, nulls last."""
    return cleanse.dedup_payments(load(spark, data_dir, STG_TRANSACTIONS))


def dedup_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged quotes by currency pair and timestamp, keeping the lowest ID."""
    return cleanse.dedup_rates(load(spark, data_dir, STG_CURRENCIES))
