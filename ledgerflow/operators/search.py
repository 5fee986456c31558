"""Find the latest preceding item that meets a size threshold, without cross joining probes and items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_list, floor, struct

from ledgerflow.scratch import materialize

BLOCK_SIZE = 64


def find_latest_at_least(
    items: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Match each probe to the nearest preceding ``item`` whose size is at least the probe's.

    Both inputs have the ``keys``, ``position`` and ``size`` columns. Item positions start at 0 within
    each key, and ``item`` holds the payload. Unmatched probes get null.

    Each probe first searches the block of items just before it. If there is no match, a recursive search
    over the blocks' maximum sizes finds the one earlier block to scan. Each probe therefore scans a
    logarithmic number of blocks, and no task holds more than ``block_size`` items of a key at once.
    """
    keys = list(keys)
    position = col("position")
    blocks = materialize(
        items.groupBy(*keys, floor(position / block_size).alias("block")).agg(
            collect_list(struct("position", "size", "item")).alias("entries"),
            F.max("size").alias("greatest"),
        )
    )

    def search_block(probes_with_block: DataFrame) -> DataFrame:
        candidates = F.filter(
            "entries",
            lambda entry: (entry["position"] < position)
            & (entry["size"] >= col("size")),
        )
        joined = probes_with_block.join(blocks, [*keys, "block"], "left")
        return joined.select(
            *probes.columns, array_max(candidates)["item"].alias("item")
        )

    start_block = floor((position - 1) / block_size)
    initial_results = materialize(search_block(probes.withColumn("block", start_block)))
    needs_fallback = col("item").isNull() & (start_block > 0)
    if initial_results.filter(needs_fallback).isEmpty():
        return initial_results

    earlier_blocks = find_latest_at_least(
        blocks.select(*keys, "block", "greatest", "block").toDF(
            *keys, "position", "size", "item"
        ),
        initial_results.filter(needs_fallback).select(
            *keys,
            start_block.alias("position"),
            "size",
            struct(*probes.columns).alias("probe"),
        ),
        keys,
        block_size,
    )
    fallback_results = search_block(
        earlier_blocks.select("probe.*", col("item").alias("block"))
    )
    return initial_results.filter(~needs_fallback).unionByName(fallback_results)
