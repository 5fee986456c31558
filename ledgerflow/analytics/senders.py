"""Active sender counts and cohort retention.

Both reports first deduplicate payments to one row per sender and day or week. This bounds each
sender's window partition by the number of days or weeks, regardless of payment volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lead,
    least,
    when,
)

from ledgerflow.domain import SENDER
from ledgerflow.functions.money import share
from ledgerflow.functions.times import explode_days, truncate_to_period
from ledgerflow.operators.payments import done_rows
from ledgerflow.scratch import materialize


def rolling_active_senders(
    operations: DataFrame, window_sizes: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Compute exact distinct sender counts for each day over trailing windows of ``window_sizes`` days.

    On any given day only a sender's latest active day contributes, so a plain sum counts each sender once.
    """
    sender_days = (
        done_rows(operations).select(SENDER, col("day").alias("active_day")).distinct()
    )
    next_active_day = lead("active_day").over(
        Window.partitionBy(SENDER).orderBy("active_day")
    )
    valid_through = least(
        date_sub(next_active_day, 1), date_add("active_day", max(window_sizes) - 1)
    )
    interval_counts = materialize(
        sender_days.withColumn("through", valid_through)
        .groupBy("active_day", "through")
        .count()
    )

    last_day = interval_counts.agg(F.max("active_day")).scalar()
    daily_counts = interval_counts.withColumn(
        "through", least("through", last_day)
    ).withColumn("day", explode_days(col("active_day"), col("through")))
    days_since_active = datediff("day", "active_day")
    return daily_counts.groupBy("day").agg(
        *(
            F.sum(when(days_since_active < size, col("count")).otherwise(0)).alias(
                f"senders_{size}d"
            )
            for size in window_sizes
        )
    )


def cohort_retention(operations: DataFrame) -> DataFrame:
    """Compute weekly sender retention, with cohorts defined by the week of first payment."""
    sender_weeks = (
        done_rows(operations)
        .select(SENDER, truncate_to_period("day", "week").alias("week"))
        .distinct()
    )
    cohort_counts = (
        sender_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(SENDER))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_senders"))
    )
    cohort_size = F.max("active_senders").over(Window.partitionBy("cohort_week"))
    return cohort_counts.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": share(col("active_senders"), cohort_size),
        }
    )
