"""Data profiling for the raw source, including duplicate and incomplete rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    length,
    lit,
    sequence,
    when,
)

from ledgerflow.days import EVERY_DAY, DayRange
from ledgerflow.domain import FIRST_BUSINESS_DAY, RATE, REPORTING_CURRENCY
from ledgerflow.functions.money import share, widen_to_decimal
from ledgerflow.functions.predicates import any_null, from_test_account
from ledgerflow.functions.times import to_day, explode_days
from ledgerflow.scratch import materialize


def rate_coverage(rates: DataFrame) -> DataFrame:
    """Count rows and distinct update timestamps. Despite its name, ``days`` counts timestamps, not dates."""
    return rates.agg(
        count("*").alias("row_count"), count_distinct("date_update").alias("days")
    )


def share_of_test_accounts(payments: DataFrame) -> DataFrame:
    """Return the count and percentage of rows sent by test accounts; both are null for an empty table."""
    row_count = count("*")
    test_count = F.sum(when(from_test_account(), 1).otherwise(0))
    return payments.agg(
        row_count.alias("row_count"),
        test_count.alias("test_count"),
        share(100 * test_count, row_count).alias("share_"),
    )


def count_by_value(df: DataFrame, column: str) -> DataFrame:
    """Count rows per value of ``column``, most frequent first. Nulls form their own group."""
    return (
        df.groupBy(column)
        .agg(count("*").alias("row_count"))
        .orderBy(desc("row_count"), column)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact cardinality, top value frequency and max string length in one scan."""
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    value_counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"),
        lit(None).alias("value"),
        lit(0).alias("count"),
    )
    non_null_count = when(col("value").isNotNull(), col("count")).otherwise(0)
    return (
        value_counts.unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(col("count") - non_null_count).alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(non_null_count).alias("top_count"),
            F.max(when(is_string, length("value"))).alias("max_length"),
        )
    )


def daily_report(
    payments: DataFrame,
    rates: DataFrame,
    first_day: date = FIRST_BUSINESS_DAY,
    currency: int = REPORTING_CURRENCY,
) -> DataFrame:
    """Report source quality metrics for every calendar day since ``first_day``, including days with no data."""
    day_range = DayRange(first=first_day)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    payment_stats = (
        payments.filter(day_range.covers("transaction_dt"))
        .groupBy(*payments.columns)
        .count()
        .groupBy(to_day("transaction_dt").alias("day"))
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(from_test_account()).alias("test_count"),
            count_rows_where(any_null(payments.columns)).alias("incomplete_count"),
            F.sum(col("count") - 1).alias("repeat_count"),
        )
    )
    quoted_code = when(
        (col("currency_code_with") == currency) & col(RATE).isNotNull(),
        col("currency_code"),
    )
    rate_stats = (
        rates.filter(day_range.covers("date_update"))
        .groupBy(to_day("date_update").alias("day"))
        .agg(
            count("*").alias("rate_count"),
            count_distinct(quoted_code).alias("quoted_currencies"),
        )
    )
    stats = materialize(payment_stats.join(rate_stats, "day", "full"))
    calendar = stats.agg(F.max("day").alias("last")).select(
        explode_days(lit(first_day), col("last")).alias("day")
    )
    return calendar.join(stats, "day", "left").fillna(0)


def type_mix_drift(payments: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute the total variation distance between each day's type distribution and its trailing baseline."""
    daily_counts = (
        payments.filter(EVERY_DAY.covers("transaction_dt"))
        .groupBy(to_day("transaction_dt").alias("day"), "transaction_type")
        .count()
    )
    lag = col("lag")
    with_baseline = materialize(
        daily_counts.withColumn("lag", explode(sequence(lit(0), lit(baseline_days))))
        .groupBy(date_add("day", lag).alias("day"), "transaction_type")
        .agg(
            F.sum(when(lag == 0, col("count")).otherwise(0)).alias("own"),
            F.sum(when(lag > 0, col("count")).otherwise(0)).alias("before"),
        )
    )
    totals = with_baseline.groupBy("day").agg(
        F.sum("own").alias("row_count"), F.sum("before").alias("baseline_count")
    )
    # Compare proportions over a common denominator so that rounding cannot push the drift above 1.
    abs_diff = F.abs(
        widen_to_decimal("own") * widen_to_decimal("baseline_count")
        - widen_to_decimal("before") * widen_to_decimal("row_count")
    )
    return (
        with_baseline.join(totals.filter(col("row_count") > 0), "day")
        .groupBy("day", "row_count", "baseline_count")
        .agg(
            share(
                F.sum(abs_diff),
                2 * widen_to_decimal("row_count") * widen_to_decimal("baseline_count"),
            ).alias("drift"),
            count_if(col("before") == 0).alias("new_types"),
        )
    )
