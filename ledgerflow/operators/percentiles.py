"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ledgerflow.operators.ordered import (
    group_total,
    running_total,
    add_window_aggregates,
)
from ledgerflow.scratch import materialize


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_column: str, **percentiles: int
) -> DataFrame:
    """Compute ``row_count``, ``value_count`` (non-null values) and each named percentile per key.

    Uses the nearest-rank method: percentile p of n sorted values has rank ceil(p * n / 100), so 0 gives
    the minimum and 100 the maximum. Spark's ``percentile`` holds a whole group in one task's memory and
    works in doubles. This builds a histogram and uses its cumulative counts instead.
    """
    histogram = materialize(
        df.groupBy(*keys, value_column).agg(
            count("*").alias("_rows"), count(value_column).alias("_values")
        )
    )
    value_count = col("_values")
    cumulative = add_window_aggregates(
        histogram,
        keys,
        [value_column],
        _up_to=running_total(value_count),
        _of=group_total(value_count),
    )
    return cumulative.groupBy(*keys).agg(
        F.sum("_rows").alias("row_count"),
        F.sum(value_count).alias("value_count"),
        *(
            F.min(
                when(col("_up_to") * 100 >= col("_of") * percentile, col(value_column))
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
