"""Quality checks for the mart: conversion coverage, reconciliation and the impact of rate corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    max_by,
    struct,
    when,
    zeroifnull,
)

from ledgerflow.domain import RATE, REPORTING_CURRENCY
from ledgerflow.functions.money import CONVERTED_AMOUNT_TYPE
from ledgerflow.operators.conversion import (
    CURRENCY_DAY_KEY,
    aggregate_daily_amounts,
    aggregate_daily_quotes,
    metrics_by_currency_pair,
    filter_rates_by_target_currency,
)
from ledgerflow.schema import CDM_GLOBAL_METRICS, RATE_KEY


def conversion_coverage(
    operations: DataFrame, rates: DataFrame, currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Count completed rows per day and currency that the mart drops (no quote) or duplicates (join fan-out)."""
    quote_count = zeroifnull("quotes")
    done_rows = col("done_rows")
    joined = aggregate_daily_amounts(operations).join(
        aggregate_daily_quotes(filter_rates_by_target_currency(rates, currency)),
        CURRENCY_DAY_KEY,
        "left",
    )
    return joined.select(
        *CURRENCY_DAY_KEY,
        done_rows,
        "amount_sum",
        quote_count.alias("quotes"),
        when(quote_count == 0, done_rows).otherwise(0).alias("dropped_rows"),
        when(quote_count > 1, done_rows * (quote_count - 1))
        .otherwise(0)
        .alias("extra_rows"),
    )


def reconcile(
    mart: DataFrame,
    operations: DataFrame,
    rates: DataFrame,
    currency: int = REPORTING_CURRENCY,
) -> DataFrame:
    """Compare stored and recomputed mart rows, classifying each as 'equal', 'stale', 'missing' or 'orphan'."""
    join_keys = list(CDM_GLOBAL_METRICS.key)
    measures = struct(
        col("amount_total").cast(CONVERTED_AMOUNT_TYPE).alias("amount"),
        col("cnt_transactions").alias("pairs"),
        "avg_transactions_per_account",
        "cnt_accounts_make_transactions",
    )
    recomputed = metrics_by_currency_pair(
        operations, filter_rates_by_target_currency(rates, currency)
    )
    joined = mart.select(*join_keys, "amount_total", measures.alias("stored")).join(
        recomputed.select(*join_keys, measures.alias("fresh")), join_keys, "full"
    )
    stored, fresh = col("stored"), col("fresh")
    state = (
        when(stored.isNull(), "missing")
        .when(fresh.isNull(), "orphan")
        .when(stored == fresh, "equal")
    )
    return joined.select(
        *join_keys,
        state.otherwise("stale").alias("state"),
        col("amount_total").alias("stored_amount"),
        fresh.amount.alias("fresh_amount"),
        stored.pairs.alias("stored_count"),
        fresh.pairs.alias("fresh_count"),
        (zeroifnull(fresh.amount) - zeroifnull(stored.amount)).alias(
            "amount_difference"
        ),
    )


def restate_corrected_rates(
    operations: DataFrame,
    rates: DataFrame,
    staged_rates: DataFrame,
    currency: int = REPORTING_CURRENCY,
) -> DataFrame:
    """Compute the change in turnover if each existing rate were replaced by its latest staged version."""
    latest_rates = (
        filter_rates_by_target_currency(staged_rates, currency)
        .filter(col(RATE).isNotNull())
        .groupBy(*RATE_KEY)
        .agg(max_by(RATE, "id").alias("replacement"))
    )
    quotes = aggregate_daily_quotes(
        filter_rates_by_target_currency(rates, currency).join(
            latest_rates, RATE_KEY, "left"
        ),
        count_if(col("replacement") != col(RATE)).alias("corrected"),
        F.sum(coalesce("replacement", RATE)).alias("new_rate_sum"),
    )

    def compute_turnover(rate_sum_column: str) -> Column:
        return (col("amount_sum") * col(rate_sum_column)).cast(CONVERTED_AMOUNT_TYPE)

    return (
        aggregate_daily_amounts(operations)
        .join(quotes.filter(col("corrected") > 0), CURRENCY_DAY_KEY)
        .select(
            col("day").alias("date_update"),
            col("currency_code").alias("currency_from"),
            (col("done_rows") * col("corrected")).alias("corrected_pairs"),
            compute_turnover("rate_sum").alias("old_total"),
            compute_turnover("new_rate_sum").alias("new_total"),
            (compute_turnover("new_rate_sum") - compute_turnover("rate_sum")).alias(
                "difference"
            ),
        )
    )
