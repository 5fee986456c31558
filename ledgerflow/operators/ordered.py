"""Order-dependent calculations that stay parallel under data skew.

A window sends all rows of a key to one task. ``add_window_aggregates`` does that only for non-hot
keys. Hot keys are range-partitioned into consecutive slices, each slice is windowed separately, and
a table with one row per key and slice supplies the carry-over from earlier slices.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from ledgerflow.operators.skew import find_hot_keys
from ledgerflow.scratch import materialize
from ledgerflow.session import get_shuffle_partitions

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate that can be computed by combining partial results from slices."""

    value: Column
    aggregate: Callable[[Column], Column]
    row_frame: tuple[int, int]
    slice_summary: Column
    slice_frame: tuple[int, int]
    combine: Callable[[Column, Column], Column]

    def over_rows(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(window.rowsBetween(*self.row_frame))

    def over_slices(self, summary_column: str, window: WindowSpec) -> Column:
        return self.aggregate(col(summary_column)).over(
            window.rowsBetween(*self.slice_frame)
        )


def running_total(value: Column) -> WindowAggregate:
    """Return the cumulative sum of ``value`` through the current row. ``value`` must not be null."""
    return WindowAggregate(
        value,
        F.sum,
        _CUMULATIVE_FRAME,
        F.sum(value),
        _PRECEDING_FRAME,
        lambda local, carry: local + zeroifnull(carry),
    )


def group_total(value: Column) -> WindowAggregate:
    """Return the sum of ``value`` over all rows with the same key."""
    return WindowAggregate(
        value,
        F.sum,
        _UNBOUNDED_FRAME,
        F.sum(value),
        _UNBOUNDED_FRAME,
        lambda local, carry: coalesce(carry, local),
    )


def previous_non_null(value: Column) -> WindowAggregate:
    """Return the last non-null ``value`` before the current row. Use descending order to get the next one."""
    last_in_slice = max_by(value, when(value.isNotNull(), col("_row")))
    return WindowAggregate(
        value,
        lambda c: last(c, ignorenulls=True),
        _PRECEDING_FRAME,
        last_in_slice,
        _PRECEDING_FRAME,
        coalesce,
    )


def previous_max(value: Column) -> WindowAggregate:
    """Return the maximum ``value`` before the current row."""
    return WindowAggregate(
        value, F.max, _PRECEDING_FRAME, F.max(value), _PRECEDING_FRAME, greatest
    )


def add_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    row_count: float = math.inf,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, partitioned by ``keys`` (global if empty) and sorted by ``order``.

    Ties in ``order`` are broken arbitrarily. ``df`` is read more than once, so materialize it first
    if it is expensive to compute. Passing ``row_count`` makes hot key detection cheaper.
    """
    if not keys:
        return _add_sliced_window_aggregates(
            df.withColumn("_all", lit(0)), ["_all"], lit(True), order, aggregates
        ).drop("_all")
    hot_keys = find_hot_keys(df, keys, row_count)
    if hot_keys:
        return _add_sliced_window_aggregates(
            df, keys, hot_keys.include(keys), order, aggregates
        )
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: agg.over_rows(window) for name, agg in aggregates.items()}
    )


def _add_sliced_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    order: SortOrder,
    aggregates: dict[str, WindowAggregate],
) -> DataFrame:
    num_slices = get_shuffle_partitions(df.sparkSession)
    hot_df = _slice(df.filter(is_hot), [*keys, *order], num_slices)
    carries = _compute_slice_carries(hot_df, keys, aggregates)
    non_hot_df = df.filter(~is_hot).withColumn(
        "_slice", pmod(F.hash(*keys), lit(num_slices))
    )
    repartitioned = non_hot_df.unionByName(hot_df.drop("_row")).repartitionById(
        num_slices, "_slice"
    )

    window = Window.partitionBy("_slice", *keys).orderBy(*order)
    local_results = repartitioned.withColumns(
        {
            "_key": struct(*keys),
            **{name: agg.over_rows(window) for name, agg in aggregates.items()},
        }
    )
    return local_results.join(broadcast(carries), ["_key", "_slice"], "left").select(
        *df.columns,
        *(
            agg.combine(col(name), col(f"_carried_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def assign_ids(df: DataFrame, order: Sequence[str], last_id: int = 0) -> DataFrame:
    """Prepend a sequential ``id`` column starting at ``last_id + 1``, in ascending ``order`` with nulls last.

    The rows are sorted once, in parallel. Only per-slice statistics are collected to the driver.
    """
    sort_columns = [asc_nulls_last(name) for name in order]
    num_slices = get_shuffle_partitions(df.sparkSession)
    # Break ties by input partition ID so a large group of identical rows can span multiple slices.
    sliced = _slice(
        df.withColumn("_origin", spark_partition_id()),
        [*sort_columns, "_origin"],
        num_slices,
    )

    offsets, next_id = [0] * num_slices, last_id + 1
    for slice_id, first_row, row_count in sorted(
        sliced.groupBy("_slice").agg(F.min("_row"), count("*")).collect()
    ):
        offsets[slice_id] = next_id - first_row
        next_id += row_count
    return sliced.select(
        (col("_row") + lit(offsets)[col("_slice")]).alias("id"), *df.columns
    )


def _slice(df: DataFrame, order: SortOrder, num_slices: int) -> DataFrame:
    """Range-partition and sort ``df``, adding a ``_slice`` ID and ``_row`` IDs that are consecutive within a slice.

    Spark recomputes the range boundaries on every evaluation, so the result is materialized to keep it stable.
    """
    sorted_df = df.repartitionByRange(num_slices, *order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def _compute_slice_carries(
    sliced: DataFrame, keys: Sequence[str], aggregates: dict[str, WindowAggregate]
) -> DataFrame:
    """Compute each slice's carry-over from the key's other slices. Returns at most two rows per shuffle partition."""
    summaries = sliced.groupBy(struct(*keys).alias("_key"), "_slice").agg(
        *(agg.slice_summary.alias(name) for name, agg in aggregates.items())
    )
    window = Window.partitionBy("_key").orderBy("_slice")
    return summaries.select(
        "_key",
        "_slice",
        *(
            agg.over_slices(name, window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
