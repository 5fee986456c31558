"""Rule-based alerts on individual payments. The rules apply to all senders, including high-volume ones."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from ledgerflow.domain import RECIPIENT, SENDER
from ledgerflow.functions.money import WIDE_AMOUNT_TYPE, widen_to_decimal
from ledgerflow.functions.times import seconds_between
from ledgerflow.operators.ordered import (
    previous_non_null,
    running_total,
    add_window_aggregates,
)
from ledgerflow.operators.payments import get_earliest_records, payments
from ledgerflow.operators.percentiles import exact_percentiles
from ledgerflow.operators.skew import find_hot_keys
from ledgerflow.scratch import materialize

# Sort order for events with the same timestamp, so that both bounds of the sliding window are inclusive.
_ENTER, _MEASURE, _LEAVE = range(3)
_SENDER_CURRENCY = [SENDER, "currency_code"]


def detect_double_charges(
    operations: DataFrame, within: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find payments that duplicate the previous one under a different id, which key-based deduplication misses."""
    match_keys = [SENDER, RECIPIENT, "currency_code", "transaction_type", "amount"]
    with_previous = add_window_aggregates(
        materialize(payments(operations).drop("country")),
        match_keys,
        ["transaction_dt", "operation_id"],
        previous_operation_id=previous_non_null(col("operation_id")),
        previous_at=previous_non_null(col("transaction_dt")),
    )
    return with_previous.filter(
        col("transaction_dt") - col("previous_at") <= lit(within)
    ).select(
        "operation_id",
        "previous_operation_id",
        SENDER,
        "amount",
        "transaction_dt",
        seconds_between("previous_at", "transaction_dt").alias("gap_seconds"),
    )


def velocity_alerts(
    operations: DataFrame, window: timedelta = timedelta(minutes=10), threshold: int = 5
) -> DataFrame:
    """Flag operations that bring their sender's count in the trailing ``window`` to ``threshold`` or more.

    Each operation emits +1 when it starts and -1 when it leaves the window, so the count is a running
    sum. To count distinct recipients, an operation's contribution ends early if another to the same
    recipient follows within the window. The cost is linear regardless of the number of rows per window.
    """
    start = col("transaction_dt")
    operation_starts = materialize(
        get_earliest_records(
            operations.select("operation_id", SENDER, RECIPIENT, "transaction_dt")
        )
    )
    with_next = materialize(
        add_window_aggregates(
            operation_starts,
            [SENDER, RECIPIENT],
            [start.desc(), "operation_id"],
            next_at=previous_non_null(start),
        )
    )

    def build_event(
        event_time: Column,
        phase: int,
        operation_delta: Column | int,
        recipient_delta: Column | int,
    ) -> Column:
        fields = {
            "at": event_time,
            "phase": phase,
            "operations": operation_delta,
            "recipients": recipient_delta,
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    end = start + lit(window)
    superseded_at = when(col("next_at") <= end, col("next_at"))
    events = array(
        build_event(start, _ENTER, 1, 1),
        build_event(start, _MEASURE, 0, 0),
        build_event(superseded_at, _ENTER, 0, -1),
        build_event(end, _LEAVE, -1, when(superseded_at.isNull(), -1).otherwise(0)),
    )
    window_counts = add_window_aggregates(
        with_next.select("operation_id", SENDER, inline(events)).filter(
            col("at").isNotNull()
        ),
        [SENDER],
        ["at", "phase", "operation_id"],
        operations_in_window=running_total(col("operations")),
        recipients_in_window=running_total(col("recipients")),
    )
    return window_counts.filter(
        (col("phase") == _MEASURE) & (col("operations_in_window") >= threshold)
    ).select(
        "operation_id",
        SENDER,
        col("at").alias("started_at"),
        "operations_in_window",
        "recipients_in_window",
    )


def detect_amount_outliers(
    operations: DataFrame, factor: int = 10, min_payments: int = 10
) -> DataFrame:
    """Find payments more than ``factor`` median absolute deviations (MAD) from their sender's median in that currency."""

    def find_outliers(
        df: DataFrame, add_median: Callable[[DataFrame, str, str], DataFrame]
    ) -> DataFrame:
        with_median = add_median(df, "amount", "median_amount").filter(
            col("row_count") >= min_payments
        )
        deviations = with_median.withColumn(
            "deviation", F.abs(widen_to_decimal() - widen_to_decimal("median_amount"))
        ).drop("row_count")
        mad = col("median_deviation")
        return (
            add_median(deviations, "deviation", "median_deviation")
            .filter((mad > 0) & (col("deviation") > factor * mad))
            .select(*df.columns, "median_amount", mad.cast(WIDE_AMOUNT_TYPE))
        )

    payments_df = materialize(
        payments(operations).select("operation_id", *_SENDER_CURRENCY, "amount")
    )
    hot_keys = find_hot_keys(payments_df, _SENDER_CURRENCY)
    if not hot_keys:
        return find_outliers(payments_df, _median_by_window)
    is_hot_key = hot_keys.include(_SENDER_CURRENCY)
    return find_outliers(
        payments_df.filter(~is_hot_key), _median_by_window
    ).unionByName(find_outliers(payments_df.filter(is_hot_key), _median_of_hot_groups))


def _median_by_window(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Add the group median for non-skewed keys using a window. Successive medians share one shuffle."""
    rank_window = Window.partitionBy(*_SENDER_CURRENCY).orderBy(value)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = rows.withColumns(
        {
            "_rank": row_number().over(rank_window),
            "row_count": count("*").over(group_window),
        }
    )
    upper_half = when(2 * col("_rank").cast("bigint") >= col("row_count"), col(value))
    return ranked.withColumn(name, F.min(upper_half).over(group_window)).drop("_rank")


def _median_of_hot_groups(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Broadcast-join the medians of groups too large for one task. There is at most one per shuffle partition."""
    medians = materialize(
        exact_percentiles(rows, _SENDER_CURRENCY, value, **{name: 50}).drop(
            "value_count"
        )
    )
    return rows.join(broadcast(medians), _SENDER_CURRENCY)
