"""Double-entry ledger and account-level reports built from payments, without currency conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lead,
    lit,
    make_ym_interval,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from ledgerflow.domain import RECIPIENT, SENDER
from ledgerflow.functions.money import WIDE_AMOUNT_TYPE, widen_to_decimal
from ledgerflow.functions.times import to_day, truncate_to_period
from ledgerflow.operators.ordered import running_total, add_window_aggregates
from ledgerflow.operators.payments import payments
from ledgerflow.scratch import materialize

DEBIT, CREDIT = "debit", "credit"
_ACCOUNT_CURRENCY = ["account_number", "currency_code"]


def build_ledger_entries(payments_df: DataFrame) -> DataFrame:
    """Return two entries per payment: a debit for the sender and a credit for the recipient."""

    def build_entry(
        side: str, account_col: str, counterparty_col: str, delta: Column
    ) -> Column:
        return struct(
            lit(side).alias("side"),
            col(account_col).alias("account_number"),
            col(counterparty_col).alias("counterparty"),
            delta.alias("delta"),
        )

    entries = array(
        build_entry(DEBIT, SENDER, RECIPIENT, -widen_to_decimal()),
        build_entry(CREDIT, RECIPIENT, SENDER, widen_to_decimal()),
    )
    return payments_df.select(
        "operation_id", "currency_code", "transaction_dt", inline(entries)
    )


def summarize_account_activity(operations: DataFrame) -> DataFrame:
    """Summarize each account's activity dates, payment counts, counterparty count and main currency.

    Grouping sets aggregate an account's entries by counterparty, by day and by currency in one pass.
    Counting those groups gives distinct counts without holding any account's values in memory.
    """
    is_debit = col("side") == DEBIT
    is_other_account = col("counterparty") != col("account_number")
    dimensions = ("counterparty", "day", "currency_code")
    subtotals = (
        build_ledger_entries(payments(operations))
        .withColumns(
            {
                "day": to_day("transaction_dt"),
                "stands_for_payment": is_other_account | is_debit,
            }
        )
        .groupingSets(
            [("account_number", dimension) for dimension in dimensions],
            "account_number",
            *dimensions,
        )
        .agg(
            F.min("transaction_dt").alias("first_at"),
            F.max("transaction_dt").alias("last_at"),
            count_if(is_debit).alias("sent"),
            count_if(~is_debit).alias("received"),
            count_if("stands_for_payment").alias("payments"),
        )
    )
    is_currency_subtotal = col("currency_code").isNotNull()
    main_currency_sort_key = widen_to_decimal("payments") * 2**32 - col(
        "currency_code"
    )  # Most payments, then lowest code.
    return subtotals.groupBy("account_number").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum(when(is_currency_subtotal, col("sent"))).alias("sent_count"),
        F.sum(when(is_currency_subtotal, col("received"))).alias("received_count"),
        count("day").alias("active_days"),
        count_if(is_other_account).alias("counterparties"),
        max_by("currency_code", main_currency_sort_key).alias("main_currency"),
    )


def running_balance(operations: DataFrame) -> DataFrame:
    """Return every ledger entry with the resulting balance for its account and currency."""
    entries = build_ledger_entries(
        materialize(payments(operations).drop("country", "transaction_type"))
    )
    order_by = ["transaction_dt", "operation_id", col("side") == CREDIT]
    return add_window_aggregates(
        entries.drop("counterparty"),
        _ACCOUNT_CURRENCY,
        order_by,
        balance=running_total(col("delta")),
    ).select(
        "operation_id",
        "side",
        *_ACCOUNT_CURRENCY,
        "transaction_dt",
        col("delta").cast(WIDE_AMOUNT_TYPE),
        col("balance").cast(WIDE_AMOUNT_TYPE),
    )


def monthly_statements(operations: DataFrame) -> DataFrame:
    """Build a statement per account, currency and month since its first payment, including inactive months."""

    def sum_deltas(side: str) -> Column:
        return zeroifnull(F.sum(when(col("side") == side, col("delta"))))

    monthly_totals = materialize(
        build_ledger_entries(payments(operations))
        .groupBy(
            *_ACCOUNT_CURRENCY,
            truncate_to_period("transaction_dt", "month").alias("active_month"),
        )
        .agg(sum_deltas(CREDIT).alias("received"), (-sum_deltas(DEBIT)).alias("sent"))
    )
    account_window = Window.partitionBy(*_ACCOUNT_CURRENCY).orderBy("active_month")
    last_month = monthly_totals.agg(F.max("active_month")).scalar()
    monthly_balances = monthly_totals.withColumns(
        {
            "closing": F.sum(col("received") - col("sent")).over(account_window),
            "through": coalesce(
                add_months(lead("active_month").over(account_window), -1), last_month
            ),
        }
    ).withColumn(
        "month",
        explode(sequence("active_month", "through", make_ym_interval(months=lit(1)))),
    )

    is_active = col("month") == col("active_month")
    paid_in, paid_out = (
        when(is_active, col(name)).otherwise(0) for name in ("received", "sent")
    )
    amounts = {
        "opening_balance": col("closing") - paid_in + paid_out,
        "paid_in": paid_in,
        "paid_out": paid_out,
        "closing_balance": col("closing"),
    }
    return monthly_balances.select(
        *_ACCOUNT_CURRENCY,
        "month",
        *(
            amount.cast(WIDE_AMOUNT_TYPE).alias(name)
            for name, amount in amounts.items()
        ),
    )
