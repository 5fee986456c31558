"""Match refunds to their original purchases."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct, when

from ledgerflow.domain import PURCHASE, RECIPIENT, REFUND, SENDER
from ledgerflow.functions.money import widen_to_decimal
from ledgerflow.functions.predicates import has_type
from ledgerflow.operators.ordered import (
    group_total,
    previous_non_null,
    running_total,
    add_window_aggregates,
)
from ledgerflow.operators.payments import payments
from ledgerflow.operators.search import find_latest_at_least
from ledgerflow.scratch import materialize, materialize_with_metric

_PARTIES = [SENDER, RECIPIENT, "currency_code"]


def match_refunds(
    operations: DataFrame, within: timedelta = timedelta(hours=720)
) -> DataFrame:
    """Match each refund to its most likely original purchase, with null purchase columns if unmatched.

    Candidates are earlier purchases between the same accounts, in the same currency, at least as
    large as the refund and at most ``within`` older. The latest exact amount match is preferred,
    falling back to the latest candidate. Refunds are matched independently and are never joined to
    all their candidates: both lookups search the parties' time-ordered events.
    """
    is_purchase = col("is_purchase")
    timeline = _build_refund_timeline(operations)

    def null_if_expired(purchase_col: str) -> Column:
        age = col("transaction_dt") - col(f"{purchase_col}.transaction_dt")
        return when(age <= lit(within), col(purchase_col))

    purchases = timeline.filter(is_purchase).select(
        *_PARTIES,
        (col("position") - 1).alias("position"),
        "size",
        _payment_struct().alias("item"),
    )
    matched_purchase = coalesce(null_if_expired("same_size"), null_if_expired("item"))
    return find_latest_at_least(
        purchases, timeline.filter(~is_purchase), _PARTIES
    ).select(
        col("operation_id").alias("refund_id"),
        col("transaction_dt").alias("refund_at"),
        col("amount").alias("refund_amount"),
        matched_purchase["operation_id"].alias("purchase_id"),
        matched_purchase["transaction_dt"].alias("purchase_at"),
        matched_purchase["amount"].alias("purchase_amount"),
    )


def _payment_struct() -> Column:
    return struct("operation_id", "transaction_dt", "amount")


def _build_refund_timeline(operations: DataFrame) -> DataFrame:
    """Return the purchases and refunds for each sender, recipient and currency with at least one refund.

    ``position`` is the running purchase count, and ``same_size`` is the previous purchase of the same amount.
    """
    is_purchase = col("is_purchase")
    events, n_events = materialize_with_metric(
        payments(operations)
        .filter(has_type(PURCHASE, REFUND))
        .select(
            *_PARTIES,
            "operation_id",
            "transaction_dt",
            "amount",
            has_type(PURCHASE).alias("is_purchase"),
        )
        .withColumn(
            "size",
            when(is_purchase, widen_to_decimal()).otherwise(F.abs(widen_to_decimal())),
        ),
        count("*"),
    )
    # On timestamp ties, refunds sort first because a purchase must be strictly earlier. The lowest id sorts last.
    order_by = ["transaction_dt", "is_purchase", desc("operation_id")]
    numbered_events = add_window_aggregates(
        events,
        _PARTIES,
        order_by,
        n_events,
        position=running_total(is_purchase.cast("int")),
        refunds=group_total((~is_purchase).cast("int")),
    )
    candidate_events, n_candidates = materialize_with_metric(
        numbered_events.filter(col("refunds") > 0).drop("refunds"), count("*")
    )
    last_purchase = previous_non_null(when(is_purchase, _payment_struct()))
    return materialize(
        add_window_aggregates(
            candidate_events,
            [*_PARTIES, "size"],
            order_by,
            n_candidates,
            same_size=last_purchase,
        )
    )
