"""Approximate distinct sender counts using HyperLogLog and theta sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from ledgerflow.domain import SENDER
from ledgerflow.functions.times import explode_periods
from ledgerflow.operators.conversion import CURRENCY_DAY_KEY
from ledgerflow.operators.payments import done_rows
from ledgerflow.schema import FileLayout, TableSpec, required
from ledgerflow.scratch import materialize_with_metric

SENDER_SKETCHES = TableSpec(
    "sender_sketches",
    required(day="date", currency_code="int", row_count="bigint", senders="binary"),
    time_column="day",
    key=tuple(CURRENCY_DAY_KEY),
    layout=FileLayout.SINGLE_FILE,
)
# 2**15 entries give a relative standard error of about 0.6%: 16 KB for HyperLogLog, 256 KB for a theta sketch.
_LOG2_SKETCH_ENTRIES = 15
_MERGE_TASKS = 1000


def daily_sender_sketches(operations: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the senders of completed payments for each day and currency."""
    sketch = hll_sketch_agg(SENDER, _LOG2_SKETCH_ENTRIES)
    return (
        done_rows(operations)
        .groupBy(*CURRENCY_DAY_KEY)
        .agg(count("*").alias("row_count"), sketch.alias("senders"))
    )


def roll_up_senders(
    sketches: DataFrame, grains: tuple[str, ...] = ("day", "week", "month")
) -> DataFrame:
    """Estimate distinct senders per period and currency. A null currency code marks the all-currency total."""
    period_key = ["grain", "period_start"]
    return (
        sketches.select("*", explode_periods("day", grains))
        .groupingSets(
            [period_key, [*period_key, "currency_code"]], *period_key, "currency_code"
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("senders")).alias("senders_estimate"),
        )
    )


def estimate_sender_overlap(operations: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of senders for each currency pair.

    The join uses one theta sketch per currency rather than individual senders. Per-partition sketches
    are merged in two stages so that no single task receives all of them.
    """
    sketches = (
        done_rows(operations)
        .withColumn("merger", spark_partition_id() % _MERGE_TASKS)
        .groupBy("currency_code", "merger")
        .agg(theta_sketch_agg(SENDER, _LOG2_SKETCH_ENTRIES).alias("senders"))
        .groupBy("currency_code")
        .agg(theta_union_agg("senders", _LOG2_SKETCH_ENTRIES).alias("senders"))
    )
    sketches, codes = materialize_with_metric(sketches, collect_set("currency_code"))
    higher_codes = F.filter(
        lit(sorted(codes or ())).cast("array<int>"),
        lambda code: code > col("currency_a"),
    )
    exploded_df = sketches.toDF("currency_a", "a").withColumn(
        "currency_b", explode(higher_codes)
    )
    pairs = exploded_df.join(sketches.toDF("currency_b", "b"), "currency_b")
    union_size = theta_sketch_estimate(theta_union("a", "b", _LOG2_SKETCH_ENTRIES))
    overlap = least(theta_sketch_estimate(theta_intersection("a", "b")), union_size)
    return pairs.select(
        "currency_a",
        "currency_b",
        union_size.alias("union_estimate"),
        overlap.alias("shared_estimate"),
    )
