"""Approximate quantiles and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    exists,
    lit,
    percentile_approx,
    posexplode,
)

from ledgerflow.functions.times import to_day
from ledgerflow.operators.conversion import convert_at_daily_rate
from ledgerflow.operators.percentiles import exact_percentiles
from ledgerflow.scratch import materialize

# Below this magnitude, a value with three decimal places round-trips through the sketch's doubles exactly.
_EXACT_DOUBLE_LIMIT = 10**12


def daily_amount_quantiles(
    operations: DataFrame,
    rates: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate daily percentiles of converted amounts, with a relative rank error of at most 1 / ``accuracy``.

    Each result is an actual value from that day. Days where doubles could lose precision use exact percentiles.
    """
    amounts = convert_at_daily_rate(operations, rates).select(
        to_day("transaction_dt").alias("day"), "amount_usd"
    )
    estimates = percentile_approx(
        "amount_usd", [percentile / 100 for percentile in percentiles], accuracy
    )
    quantiles = materialize(
        amounts.groupBy("day").agg(
            count("*").alias("pair_count"), estimates.alias("picks")
        )
    )
    may_lose_precision = exists(
        "picks", lambda value: F.abs(value) >= _EXACT_DOUBLE_LIMIT
    )
    if not quantiles.filter(may_lose_precision).isEmpty():
        named_percentiles = {f"p{percentile}": percentile for percentile in percentiles}
        exact = exact_percentiles(
            amounts.join(quantiles.filter(may_lose_precision), "day", "left_semi"),
            ["day"],
            "amount_usd",
            **named_percentiles,
        )
        quantiles = quantiles.filter(~may_lose_precision).union(
            exact.select("day", "row_count", array(*named_percentiles))
        )
    return quantiles.select(
        "day", "pair_count", posexplode("picks").alias("index", "amount_usd")
    ).select(
        "day",
        lit(list(percentiles))[col("index")].alias("percentile"),
        "pair_count",
        "amount_usd",
    )


def heavy_values(df: DataFrame, column: str, min_share: float = 0.005) -> DataFrame:
    """Return the values of ``column`` that make up at least ``min_share`` of its non-null rows, with exact counts.

    Scans the table once at its existing parallelism. Partial aggregation means a heavy hitter is
    shuffled as one row per task, and the rollup computes the grand total in the same aggregation. At most
    ``1 / min_share`` values can qualify, which bounds the output of each task in the final stage.
    """
    counts = df.filter(col(column).isNotNull()).rollup(column).count()
    top_counts = materialize(
        counts.orderBy(desc("count")).limit(math.ceil(1 / min_share) + 1)
    )
    total_rows = top_counts.agg(F.max("count")).scalar()
    return top_counts.filter(
        col(column).isNotNull() & (col("count") / total_rows >= min_share)
    ).select(
        column, col("count").alias("rows_estimate"), total_rows.alias("total_rows")
    )
