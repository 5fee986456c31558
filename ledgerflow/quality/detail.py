"""Quality checks for detail-layer rows that satisfy every constraint but still distort the mart."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    max_by,
    struct,
    trim,
    when,
    zeroifnull,
)

from ledgerflow.domain import (
    BLOCKED,
    DONE,
    FINAL_STATUSES,
    OPEN_STATUSES,
    RATE,
    RECIPIENT,
    REPORTING_CURRENCY,
    SENDER,
)
from ledgerflow.functions.money import CONVERTED_AMOUNT_TYPE
from ledgerflow.functions.predicates import has_status
from ledgerflow.functions.times import to_day
from ledgerflow.operators.conversion import (
    CURRENCY_DAY_KEY,
    aggregate_daily_amounts,
    filter_rates_by_target_currency,
)
from ledgerflow.operators.ordered import previous_non_null, add_window_aggregates
from ledgerflow.scratch import materialize


def find_inconsistent_operations(operations: DataFrame) -> DataFrame:
    """Find operations that are done twice, are both done and blocked, change values or reopen after a final status."""
    event_time = col("transaction_dt")
    done_count = count_if(has_status(DONE))
    change_flags = [
        F.min(name) != F.max(name)
        for name in (SENDER, RECIPIENT, "currency_code", "amount")
    ]
    last_open_at = F.max(when(has_status(*OPEN_STATUSES), event_time))
    first_final_at = F.min(when(has_status(*FINAL_STATUSES), event_time))
    flags = {
        "done_twice": done_count > 1,
        "done_and_blocked": (done_count > 0) & bool_or(has_status(BLOCKED)),
        "values_changed": greatest(*change_flags),
        "out_of_order": coalesce(last_open_at > first_final_at, lit(False)),
    }
    with_flags = operations.groupBy("operation_id").agg(
        F.min(event_time).alias("first_at"),
        count("*").alias("row_count"),
        *(flag.alias(name) for name, flag in flags.items()),
    )
    return with_flags.filter(greatest(*flags))


def find_spelling_variants(
    df: DataFrame, columns: Sequence[str] = ("country", "status", "transaction_type")
) -> DataFrame:
    """Find values that differ from the most frequent spelling only in case or padding, with both row counts.

    All jobs compare strings exactly, so the mart excludes rows whose status is 'Done', and reports
    split one country into several. Frequency ties are broken by the lexicographically greatest spelling.
    """
    spelling_counts = materialize(
        df.unpivot([], list(columns), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("word", lower(trim("spelling")))
    )
    canonical_spellings = spelling_counts.groupBy("column_name", "word").agg(
        max_by("spelling", struct("row_count", "spelling")).alias("usual_spelling"),
        F.max("row_count").alias("usual_rows"),
    )
    joined = spelling_counts.join(canonical_spellings, ["column_name", "word"]).drop(
        "word"
    )
    return joined.filter(col("spelling") != col("usual_spelling"))


def find_suspect_rates(
    operations: DataFrame,
    rates: DataFrame,
    currency: int = REPORTING_CURRENCY,
    tolerance: Decimal = Decimal("0.1"),
) -> DataFrame:
    """Find quotes that deviate from the previous rate or contradict the inverse rate, with the affected turnover."""
    rate, threshold = col(RATE), lit(tolerance)
    quotes = add_window_aggregates(
        filter_rates_by_target_currency(rates, currency),
        ["currency_code"],
        ["date_update"],
        previous_rate=previous_non_null(rate),
    )
    inverse_quotes = rates.filter(col("currency_code") == currency).select(
        col("currency_code_with").alias("currency_code"),
        "date_update",
        rate.alias("opposite_rate"),
    )
    flags = {
        "jumped": F.abs(rate - col("previous_rate"))
        > threshold * F.abs("previous_rate"),
        "contradicted": F.abs(rate * col("opposite_rate") - 1) > threshold,
    }
    suspect_quotes = (
        quotes.join(inverse_quotes, ["currency_code", "date_update"], "left")
        .withColumns({name: coalesce(flag, lit(False)) for name, flag in flags.items()})
        .filter(greatest(*flags))
        .withColumn("day", to_day("date_update"))
    )
    return suspect_quotes.join(
        aggregate_daily_amounts(operations), CURRENCY_DAY_KEY, "left"
    ).select(
        "currency_code",
        "date_update",
        RATE,
        "previous_rate",
        "opposite_rate",
        *flags,
        zeroifnull("done_rows").alias("done_rows"),
        (zeroifnull("amount_sum") * rate)
        .cast(CONVERTED_AMOUNT_TYPE)
        .alias("amount_at_stake"),
    )
