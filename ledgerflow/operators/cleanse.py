"""Cleansing rules for loading staged rows into the detail layer.

Validation runs before deduplication, so an invalid duplicate never replaces a valid row.
Ties are broken by column values, so the result doesn't depend on input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from ledgerflow.functions.predicates import any_null, from_real_account
from ledgerflow.schema import (
    PAYMENT_COLUMNS,
    PAYMENT_KEY,
    PAYMENT_VALUES,
    RATE_KEY,
    STG_CURRENCIES,
)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(~any_null(columns))


def exclude_test_accounts(payments: DataFrame) -> DataFrame:
    """Keep payments with a positive sender ID. Recipients aren't filtered, since negative IDs represent cash."""
    return payments.filter(from_real_account())


def get_first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Spark plans this as a window group limit before and after the shuffle. Each input partition emits
    one row per key, so heavily duplicated keys don't cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def dedup_payments(
    payments: DataFrame,
    prefer: Sequence[Column] = (),
    extra_columns: Sequence[str] = (),
    key: Sequence[str] = PAYMENT_KEY,
) -> DataFrame:
    """Deduplicate by operation and timestamp, ranking by ``prefer``, then ascending value and extra columns.

    ``key`` may also include existing partitioning columns derived from the operation and timestamp.
    """
    order = [
        *prefer,
        *(asc_nulls_last(name) for name in (*PAYMENT_VALUES, *extra_columns)),
    ]
    derived_columns = (name for name in key if name not in PAYMENT_KEY)
    return get_first_per_key(payments, key, order).select(
        *PAYMENT_COLUMNS, *extra_columns, *derived_columns
    )


def dedup_rates(rates: DataFrame) -> DataFrame:
    """Deduplicate quotes by currency pair and timestamp, keeping the first one staged."""
    return get_first_per_key(rates, RATE_KEY, ["id"])


def clean_payments(
    staged: DataFrame, prefer: Sequence[Column] = (), key: Sequence[str] = PAYMENT_KEY
) -> DataFrame:
    """Drop incomplete, test-account and duplicate payments, preserving all statuses and the load timestamp."""
    return dedup_payments(
        exclude_test_accounts(drop_incomplete(staged, PAYMENT_COLUMNS)),
        prefer,
        ["loaded_at"],
        key,
    )


def clean_rates(staged: DataFrame) -> DataFrame:
    """Drop incomplete and duplicate quotes. Zero and negative rates are kept and surface in the rate reports."""
    return dedup_rates(drop_incomplete(staged, STG_CURRENCIES.columns))
