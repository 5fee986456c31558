"""Converted turnover by period, dimension and sender. Payments are joined to rates as in the mart."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    min_by,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from ledgerflow.domain import DONE, REPORTING_CURRENCY, REVERSED, SENDER
from ledgerflow.functions.money import (
    CONVERTED_AMOUNT_TYPE,
    WIDE_AMOUNT_TYPE,
    share,
    widen_to_decimal,
)
from ledgerflow.functions.predicates import has_status
from ledgerflow.functions.times import to_day, explode_periods, truncate_to_period
from ledgerflow.operators.conversion import (
    CURRENCY_DAY_KEY,
    activity_measures,
    aggregate_daily_amounts,
    aggregate_daily_quotes,
    convert_completed_payments,
    filter_rates_by_target_currency,
    turnover_measures,
)
from ledgerflow.operators.ordered import (
    group_total,
    running_total,
    add_window_aggregates,
)
from ledgerflow.scratch import materialize

CUBE_DIMENSIONS = ("currency_code", "country", "transaction_type")


def period_metrics(
    operations: DataFrame,
    rates: DataFrame,
    grains: tuple[str, ...] = ("week", "month", "quarter"),
) -> DataFrame:
    """Compute the mart's measures per period. Distinct sender counts cannot be rolled up from daily rows."""
    period_payments = convert_completed_payments(operations, rates).select(
        "*", explode_periods("day", grains)
    )
    return period_payments.groupBy(
        "grain", "period_start", col("currency_code").alias("currency_from")
    ).agg(
        F.sum("converted").cast(CONVERTED_AMOUNT_TYPE).alias("amount_total"),
        *activity_measures(F.sum("pairs"), count_distinct(SENDER)),
    )


def turnover_cube(operations: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute monthly turnover and sender counts for every subset of the dimensions; null marks a subtotal.

    Rows are pre-aggregated per sender, so the eight grouping sets expand aggregates rather than raw payments.
    """
    sender_totals = (
        convert_completed_payments(operations, rates)
        .groupBy(
            truncate_to_period("day", "month").alias("month"), *CUBE_DIMENSIONS, SENDER
        )
        .agg(F.sum("converted").alias("converted"), F.sum("pairs").alias("pairs"))
    )
    subset_sizes = range(len(CUBE_DIMENSIONS) + 1)
    grouping_sets = [
        ("month", *subset)
        for size in subset_sizes
        for subset in combinations(CUBE_DIMENSIONS, size)
    ]
    return sender_totals.groupingSets(grouping_sets, "month", *CUBE_DIMENSIONS).agg(
        *turnover_measures(), count_distinct(SENDER).alias("senders")
    )


def turnover_trend(operations: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute daily turnover per currency with seven-day and month-to-date totals and week-over-week change."""
    amounts_with_rates = aggregate_daily_amounts(operations).join(
        aggregate_daily_quotes(
            filter_rates_by_target_currency(rates, REPORTING_CURRENCY)
        ),
        CURRENCY_DAY_KEY,
    )
    daily_totals = amounts_with_rates.select(
        *CURRENCY_DAY_KEY,
        (col("amount_sum") * col("rate_sum"))
        .cast(CONVERTED_AMOUNT_TYPE)
        .alias("amount_total"),
    )
    total = F.sum("amount_total")
    currency_window = Window.partitionBy("currency_code").orderBy(unix_date("day"))
    month_to_date_window = Window.partitionBy(
        "currency_code", truncate_to_period("day", "month")
    ).orderBy("day")
    trend = daily_totals.withColumns(
        {
            "total_7d": total.over(currency_window.rangeBetween(-6, 0)),
            "month_to_date": total.over(month_to_date_window),
            "week_before": total.over(currency_window.rangeBetween(-7, -7)),
        }
    )
    return trend.withColumn(
        "weekly_change",
        share(col("amount_total") - col("week_before"), F.abs("week_before")),
    )


def net_turnover(
    operations: DataFrame, rates: DataFrame, currency: int = REPORTING_CURRENCY
) -> DataFrame:
    """Compute daily turnover, deduplicating operations and subtracting reversals. The mart does neither.

    Each operation is counted by its first done row, and is reversed if it has any later reversed row.
    ``net_converted`` uses the day's closing rate, and is null if the day has no quote.
    """
    event_time = col("transaction_dt")
    done_at = when(has_status(DONE), event_time)
    payments_df = (
        operations.filter(has_status(DONE, REVERSED))
        .groupBy("operation_id")
        .agg(
            to_day(F.min(done_at)).alias("day"),
            min_by("currency_code", done_at).alias("currency_code"),
            min_by("amount", done_at).alias("amount"),
            (F.max(when(has_status(REVERSED), event_time)) > F.min(done_at)).alias(
                "reversed"
            ),
        )
        .filter(col("day").isNotNull())
    )
    gross_amount = F.sum(widen_to_decimal())
    daily_totals = payments_df.groupBy(*CURRENCY_DAY_KEY).agg(
        count("*").alias("payments"),
        count_if("reversed").alias("reversed_payments"),
        gross_amount.cast(WIDE_AMOUNT_TYPE).alias("gross_amount"),
        (gross_amount - zeroifnull(F.sum(when(col("reversed"), widen_to_decimal()))))
        .cast(WIDE_AMOUNT_TYPE)
        .alias("net_amount"),
    )
    net_converted = (
        (col("net_amount") * col("closing_rate"))
        .cast(CONVERTED_AMOUNT_TYPE)
        .alias("net_converted")
    )
    return daily_totals.join(
        aggregate_daily_quotes(filter_rates_by_target_currency(rates, currency)),
        CURRENCY_DAY_KEY,
        "left",
    ).select(*daily_totals.columns, net_converted)


def top_senders(operations: DataFrame, rates: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top senders by turnover per month and currency, with their share of the total."""
    group_keys = ["month", "currency_code"]
    monthly_payments = convert_completed_payments(operations, rates).withColumn(
        "month", truncate_to_period("day", "month")
    )
    sender_totals = materialize(
        monthly_payments.groupBy(*group_keys, SENDER).agg(*turnover_measures())
    )
    rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(desc("amount_total"), SENDER)
    )
    top_ranked = sender_totals.withColumn("position", rank).filter(
        col("position") <= limit
    )
    market_totals = sender_totals.groupBy(*group_keys).agg(
        F.sum("amount_total").alias("market_total")
    )
    return top_ranked.join(market_totals, group_keys).select(
        *group_keys,
        "position",
        SENDER,
        "amount_total",
        "cnt_transactions",
        share(col("amount_total"), col("market_total")).alias("share"),
    )


def turnover_concentration(operations: DataFrame, rates: DataFrame) -> DataFrame:
    """Rank all senders by turnover and compute the cumulative share of turnover at each rank."""
    sender_totals = (
        convert_completed_payments(operations, rates)
        .groupBy(SENDER)
        .agg(*turnover_measures())
    )
    amount = col("amount_total")
    ranked = add_window_aggregates(
        sender_totals.select(SENDER, amount),
        keys=[],
        order=[amount.desc(), SENDER],
        position=running_total(lit(1)),
        running_total=running_total(amount),
        grand_total=group_total(amount),
    )
    running_share = share(col("running_total"), col("grand_total"))
    return ranked.select(
        SENDER,
        "position",
        amount,
        "running_total",
        running_share.alias("running_share"),
    )
