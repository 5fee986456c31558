"""Reports on exchange rates and their effect on turnover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, datediff, lead, min_by, when

from ledgerflow.domain import RATE, REPORTING_CURRENCY
from ledgerflow.functions.money import CONVERTED_AMOUNT_TYPE
from ledgerflow.functions.times import to_day, explode_days, truncate_to_period
from ledgerflow.operators.conversion import (
    CURRENCY_DAY_KEY,
    aggregate_daily_amounts,
    aggregate_daily_quotes,
    filter_rates_by_target_currency,
)
from ledgerflow.schema import CURRENCY_PAIR


def daily_rate_calendar(rates: DataFrame) -> DataFrame:
    """Return each currency pair's daily closing rate since its first quote, forward-filling missing days."""
    last_day = rates.agg(F.max(to_day("date_update"))).scalar()
    next_quote_day = lead("quote_day").over(
        Window.partitionBy(*CURRENCY_PAIR).orderBy("quote_day")
    )
    daily_rates = (
        aggregate_daily_quotes(rates)
        .withColumnRenamed("day", "quote_day")
        .withColumn("valid_through", coalesce(date_sub(next_quote_day, 1), last_day))
        .withColumn("day", explode_days(col("quote_day"), col("valid_through")))
    )
    age_days = datediff("day", "quote_day")
    return daily_rates.select(
        *CURRENCY_PAIR,
        "day",
        col("closing_rate").alias(RATE),
        when(age_days == 0, col("quotes")).otherwise(0).alias("quotes"),
        age_days.alias("age_days"),
    )


def constant_currency_turnover(
    operations: DataFrame, rates: DataFrame, currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Split monthly turnover into its value at the month's opening rate and the effect of rate changes."""
    daily_quotes = aggregate_daily_quotes(
        filter_rates_by_target_currency(rates, currency),
        min_by(RATE, "date_update").alias("first_rate"),
    )
    amount = col("amount_sum")
    monthly_totals = (
        daily_quotes.join(aggregate_daily_amounts(operations), CURRENCY_DAY_KEY, "left")
        .groupBy(truncate_to_period("day", "month").alias("month"), "currency_code")
        .agg(
            min_by("first_rate", "day").alias("opening_rate"),
            F.sum(amount * col("rate_sum"))
            .cast(CONVERTED_AMOUNT_TYPE)
            .alias("reported_total"),
            (F.sum(amount * col("quotes")) * min_by("first_rate", "day"))
            .cast(CONVERTED_AMOUNT_TYPE)
            .alias("constant_total"),
        )
    )
    return monthly_totals.filter(col("reported_total").isNotNull()).withColumn(
        "rate_effect", col("reported_total") - col("constant_total")
    )
