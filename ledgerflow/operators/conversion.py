"""Convert completed payments to a reporting currency and compute the mart's measures.

The mart joins each payment to *every* same-day quote from its currency to the reporting currency.
A payment without a quote is dropped, even if it is already in the reporting currency, and a payment
with two quotes is counted twice. Rates are never inverted or forward-filled.

A sum over the joined rows equals the day's total amount times the day's summed rates, so these
aggregates avoid join fan-out. Rate joins have no hints: Spark broadcasts the rates when their
runtime size allows, and otherwise falls back to a skew-aware shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, last, lead, max_by, struct

from ledgerflow.domain import RATE, REPORTING_CURRENCY, SENDER
from ledgerflow.functions.money import (
    CONVERTED_AMOUNT_TYPE,
    MART_MEASURE_TYPE,
    WIDE_AMOUNT_TYPE,
    convert_amount,
    fit,
    rounded_ratio,
    widen_to_decimal,
)
from ledgerflow.functions.times import to_day
from ledgerflow.operators.payments import done_rows
from ledgerflow.schema import CDM_GLOBAL_METRICS, CURRENCY_PAIR, PAYMENT_COLUMNS
from ledgerflow.scratch import materialize

CURRENCY_DAY_KEY = ["day", "currency_code"]


def filter_rates_by_target_currency(rates: DataFrame, currency: int) -> DataFrame:
    return rates.filter(col("currency_code_with") == currency)


def select_quotes_for_currency(rates: DataFrame, currency: int) -> DataFrame:
    """Select the ``day``, ``currency_code``, ``rate_time`` and rate of every quote into ``currency``."""
    return filter_rates_by_target_currency(rates, currency).select(
        to_day("date_update").alias("day"),
        "currency_code",
        col("date_update").alias("rate_time"),
        RATE,
    )


def aggregate_daily_quotes(rates: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Compute the quote count, ``rate_sum`` and ``closing_rate`` per day and currency pair."""
    return rates.groupBy(to_day("date_update").alias("day"), *CURRENCY_PAIR).agg(
        count("*").alias("quotes"),
        F.sum(RATE).alias("rate_sum"),
        max_by(RATE, "date_update").alias("closing_rate"),
        *extra_aggregates,
    )


def amount_measures() -> list[Column]:
    """Return aggregate expressions for the row count (``done_rows``) and unconverted ``amount_sum``."""
    return [
        count("*").alias("done_rows"),
        F.sum(widen_to_decimal()).cast(WIDE_AMOUNT_TYPE).alias("amount_sum"),
    ]


def aggregate_daily_amounts(operations: DataFrame) -> DataFrame:
    """Compute ``amount_measures`` and distinct ``senders`` per day and currency. Spark prunes ``senders`` if unused."""
    sender_count = count_distinct(SENDER).alias("senders")
    return (
        done_rows(operations)
        .groupBy(*CURRENCY_DAY_KEY)
        .agg(*amount_measures(), sender_count)
    )


def convert_completed_payments(
    operations: DataFrame, rates: DataFrame, currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Return each completed row that has a quote once, with its quote count (``pairs``) and ``converted`` sum."""
    daily_quotes = aggregate_daily_quotes(
        filter_rates_by_target_currency(rates, currency)
    )
    return (
        done_rows(operations)
        .join(daily_quotes, CURRENCY_DAY_KEY)
        .select(
            *operations.columns,
            "day",
            col("quotes").alias("pairs"),
            (widen_to_decimal() * col("rate_sum")).alias("converted"),
        )
    )


def turnover_measures() -> list[Column]:
    """Return the ``amount_total`` and ``cnt_transactions`` aggregates for ``convert_completed_payments`` output."""
    return [
        F.sum("converted").cast(CONVERTED_AMOUNT_TYPE).alias("amount_total"),
        F.sum("pairs").alias("cnt_transactions"),
    ]


def activity_measures(transaction_count: Column, sender_count: Column) -> list[Column]:
    """Return the mart's three count measures in schema order."""
    return [
        transaction_count.alias("cnt_transactions"),
        rounded_ratio(transaction_count, sender_count).alias(
            "avg_transactions_per_account"
        ),
        sender_count.alias("cnt_accounts_make_transactions"),
    ]


def _convert_daily_amounts(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    return amounts.join(aggregate_daily_quotes(rates), CURRENCY_DAY_KEY).select(
        col("day").alias("date_update"),
        col("currency_code").alias("currency_from"),
        col("currency_code_with").alias("currency_to"),
        (col("amount_sum") * col("rate_sum"))
        .cast(CONVERTED_AMOUNT_TYPE)
        .alias("amount_total"),
        *activity_measures(col("done_rows") * col("quotes"), col("senders")),
    )


def metrics_by_currency_pair(operations: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute the mart's measures per day, source currency and quoted target currency."""
    return _convert_daily_amounts(aggregate_daily_amounts(operations), rates)


def mart_rows(
    amounts: DataFrame, rates: DataFrame, currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Build mart rows from ``aggregate_daily_amounts`` output. The job fails if a total overflows its column."""
    metrics = _convert_daily_amounts(
        amounts, filter_rates_by_target_currency(rates, currency)
    )
    cast_metrics = metrics.withColumn(
        "amount_total", fit(col("amount_total"), MART_MEASURE_TYPE)
    )
    return cast_metrics.select(*CDM_GLOBAL_METRICS.columns)


def daily_metrics(
    operations: DataFrame, rates: DataFrame, currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Compute turnover and account activity per day and source currency, in the mart's schema."""
    return mart_rows(aggregate_daily_amounts(operations), rates, currency)


def convert_at_daily_rate(
    operations: DataFrame, rates: DataFrame, currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Convert each completed row at every same-day quote, returning one row per match."""
    joined = done_rows(operations).join(
        select_quotes_for_currency(rates, currency), CURRENCY_DAY_KEY
    )
    return joined.select(
        *PAYMENT_COLUMNS,
        "rate_time",
        RATE,
        convert_amount("amount", RATE).alias("amount_usd"),
    )


def convert_at_latest_rate(
    operations: DataFrame, rates: DataFrame, currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Convert each completed row at the latest quote at or before its timestamp, or return nulls if there is none.

    This as-of join has no lookback limit and never sorts the payments. Quotes are turned into validity
    intervals within each day, then equi-joined to the payments on day and currency.
    """
    completed = done_rows(operations)
    intervals = materialize(
        _build_daily_rate_intervals(
            select_quotes_for_currency(rates, currency),
            completed.select(*CURRENCY_DAY_KEY).distinct(),
        )
    )
    payment_time = col("transaction_dt")
    in_interval = (col("rate_time") <= payment_time) & (
        col("until").isNull() | (payment_time < col("until"))
    )
    return completed.join(
        intervals,
        [
            *(completed[name] == intervals[name] for name in CURRENCY_DAY_KEY),
            in_interval,
        ],
        "left",
    ).select(
        "operation_id",
        "transaction_dt",
        completed["currency_code"],
        "amount",
        "rate_time",
        RATE,
        convert_amount("amount", RATE).alias("amount_usd"),
    )


def _build_daily_rate_intervals(
    quotes: DataFrame, payment_days: DataFrame
) -> DataFrame:
    """Return each day's quotes and its forward-filled opening quote, each valid ``until`` the day's next quote."""
    closing_quotes = (
        quotes.unionByName(payment_days, allowMissingColumns=True)
        .groupBy(*CURRENCY_DAY_KEY)
        .agg(max_by(struct("rate_time", RATE), "rate_time").alias("closing"))
    )
    prior_days_window = (
        Window.partitionBy("currency_code")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_quotes = (
        closing_quotes.withColumn(
            "opening", last("closing", ignorenulls=True).over(prior_days_window)
        )
        .filter(col("opening").isNotNull())
        .select(*CURRENCY_DAY_KEY, "opening.*")
    )
    intraday_window = Window.partitionBy(*CURRENCY_DAY_KEY).orderBy("rate_time")
    return quotes.unionByName(opening_quotes).withColumn(
        "until", lead("rate_time").over(intraday_window)
    )
