"""Quality checks for staged payments: cleansing outcomes, conflicting duplicates and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, datediff, lit, when

from ledgerflow.days import is_on_days, count_rows_per_day
from ledgerflow.domain import SENDER
from ledgerflow.functions.money import share
from ledgerflow.functions.predicates import (
    any_null,
    from_real_account,
    from_test_account,
)
from ledgerflow.functions.times import to_day
from ledgerflow.operators.skew import join_lookup
from ledgerflow.schema import PAYMENT_COLUMNS, PAYMENT_KEY, PAYMENT_VALUES


def audit_cleansing(staged: DataFrame, operations: DataFrame) -> DataFrame:
    """Count staged rows per day by outcome. Each row counts under its first drop reason, or as new if it would load."""
    is_complete = ~any_null(PAYMENT_COLUMNS)
    conditions = {
        "staged_rows": lit(True),
        "incomplete_rows": ~is_complete,
        "test_rows": is_complete & from_test_account(),
        "zero_sender_rows": is_complete & (col(SENDER) == 0),
    }
    key_counts = staged.groupBy(*PAYMENT_KEY).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        count_if(is_complete & from_real_account()).alias("valid"),
    )
    has_valid_row = col("valid") > 0
    is_loaded = col("held").isNotNull()
    existing = operations.filter(
        is_on_days("transaction_dt", count_rows_per_day(staged, "transaction_dt"))
    )
    return (
        key_counts.join(
            existing.select(*PAYMENT_KEY, lit(True).alias("held")), PAYMENT_KEY, "left"
        )
        .groupBy(to_day("transaction_dt").alias("day"))
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            (F.sum("valid") - count_if(has_valid_row)).alias("duplicate_rows"),
            count_if(has_valid_row & is_loaded).alias("held_rows"),
            count_if(has_valid_row & ~is_loaded).alias("new_rows"),
        )
    )


def find_conflicting_duplicates(staged: DataFrame) -> DataFrame:
    """Find keys with conflicting duplicates, where the loaded values depend on which row deduplication keeps."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)

    timestamped = staged.filter(col("transaction_dt").isNotNull())
    duplicate_keys = timestamped.groupBy(*PAYMENT_KEY).count().filter(col("count") > 1)
    versions = (
        join_lookup(timestamped, duplicate_keys, PAYMENT_KEY, "left_semi")
        .groupBy(*PAYMENT_COLUMNS)
        .count()
    )
    key_stats = versions.groupBy(*PAYMENT_KEY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
        count_if(~any_null(PAYMENT_COLUMNS) & from_real_account()).alias(
            "valid_versions"
        ),
        concat_ws(
            ",", *(when(has_conflict(name), name) for name in PAYMENT_VALUES)
        ).alias("differing_columns"),
    )
    return key_stats.filter(col("versions") > 1)


def profile_late_arrivals(staged: DataFrame) -> DataFrame:
    """Compute each day's cumulative completeness by arrival delay, counting each key only at its first load."""
    day = to_day("transaction_dt")
    arrivals = (
        staged.filter(col("transaction_dt").isNotNull())
        .groupBy(*PAYMENT_KEY)
        .agg(F.min("loaded_at").alias("arrived_at"))
        .groupBy(
            day.alias("day"), datediff(to_day("arrived_at"), day).alias("delay_days")
        )
        .agg(count("*").alias("arrived_keys"))
    )
    day_window = Window.partitionBy("day")
    running_total = F.sum("arrived_keys").over(day_window.orderBy("delay_days"))
    return arrivals.withColumns(
        {
            "arrived_so_far": running_total,
            "completeness": share(
                running_total, F.sum("arrived_keys").over(day_window)
            ),
        }
    )
