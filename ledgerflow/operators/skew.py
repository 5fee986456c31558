"""Hot key detection and salted joins for skewed data.

A single account, operation or account pair can make up a large share of all rows. Aggregations handle
this with map-side combining, but windows and joins need to know the hot keys in advance.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgerflow.session import get_shuffle_partitions

HOT_KEY_SETTING = "spark.ledgerflow.hotKeyRows"
_MIN_HOT_KEY_ROWS = 10_000
_SAMPLE_ROWS_PER_HOT_KEY = 200
_SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. ``parts`` maps each key hash to its number of salt buckets.

    There is at most one hot key per shuffle partition, and the buckets total a few per partition.
    """

    parts: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.parts)

    def include(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true when a row's ``keys`` match a hot key."""
        return xxhash64(*keys).isin(list(self.parts))

    def parts_of(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for a row's ``keys``, or 1 for a non-hot key."""
        buckets_by_hash = map_from_arrays(
            lit(list(self.parts)).cast("array<bigint>"), lit(list(self.parts.values()))
        )
        return when(self.include(keys), buckets_by_hash[xxhash64(*keys)]).otherwise(1)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: float = math.inf
) -> HotKeys:
    """Find keys that exceed the average shuffle partition size, or meet the ``HOT_KEY_SETTING`` threshold if set.

    Key counts are estimated from a sample, which affects only how rows are processed, never the result.
    Passing ``row_count`` skips detection for small tables and limits the sample for large ones to a
    few hundred rows per shuffle partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    configured_min_rows = df.sparkSession.conf.get(HOT_KEY_SETTING, None)
    min_rows = int(configured_min_rows or _MIN_HOT_KEY_ROWS)
    if row_count < min_rows:
        return HotKeys({})
    if not configured_min_rows and math.isfinite(row_count):
        min_rows = max(min_rows, row_count / num_partitions / 2)
    sample_fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / min_rows)
    key_counts = dict(
        df.select(xxhash64(*keys).alias("key_hash"))
        .sample(fraction=sample_fraction, seed=0)
        .rollup("key_hash")
        .count()
        .filter(col("count") >= min_rows * sample_fraction)
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    avg_partition_rows = key_counts.pop(None, 0) / num_partitions
    hot_counts = {
        key_hash: count
        for key_hash, count in key_counts.items()
        if configured_min_rows or count > avg_partition_rows
    }
    return HotKeys(
        {
            key_hash: math.ceil(_SALTS_PER_PARTITION * count / avg_partition_rows)
            for key_hash, count in hot_counts.items()
        }
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to a lookup table of any size with one row per key, salting hot keys.

    A hot key's rows are distributed across tasks and its lookup row is replicated to each. Unless ``hot``
    is provided, ``df`` is read an extra time to detect hot keys, so materialize it if it is expensive.
    ``spread_by`` names the columns hashed for the salt, and defaults to all columns without doubles.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup, list(keys), how)
    # Hash the input partition ID so identical rows are distributed too. Exclude doubles: their last
    # digits may differ when a task is retried, and each row must still get the same salt.
    salt_columns = spread_by or [
        name for name, dtype in df.dtypes if "double" not in dtype
    ]
    num_buckets = hot.parts_of(keys)
    salted_df = df.withColumn(
        "_salt", pmod(F.hash(*salt_columns, spark_partition_id()), num_buckets)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
