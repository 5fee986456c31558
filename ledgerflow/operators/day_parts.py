"""Repartition a keyed table into file-sized *parts*, with the number per day based on that day's volume.

Keys include the timestamp, so all duplicates of a key land in the same part. A single shuffle therefore
serves both deduplication and the day-partitioned write.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    pmod,
    when,
    xxhash64,
)

from ledgerflow.schema import TableSpec

DAY, PART = "_day", "_part"

_SAMPLE_ROWS_PER_PART = 400
# A key is hot if its duplicates would fill at least this fraction of a part.
_HOT_KEY_FRACTION = 0.1


def get_partitioned_key(spec: TableSpec) -> tuple[str, ...]:
    """Return the table's key plus the derived day and part columns, in file sort order.

    A window over this key needs no shuffle after ``repartition_by_day_part``, and the write needs no further sort.
    """
    return tuple(
        dict.fromkeys(
            [DAY, *(name for name in spec.sort_by if name in spec.key), *spec.key, PART]
        )
    )


def repartition_by_day_part(
    df: DataFrame,
    spec: TableSpec,
    days: Iterable[date],
    dedup: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Add ``DAY`` and ``PART`` columns to the rows for ``days`` and shuffle each part into its own partition.

    Hot keys are deduplicated with ``dedup`` first, so their duplicates aren't all shuffled to one task.
    """
    estimated_parts, hot_hashes = _estimate_parts_and_hot_keys(df, spec)
    key_hash = xxhash64(*spec.key)
    if hot_hashes:
        is_hot = key_hash.isin(hot_hashes)
        df = df.filter(~is_hot).unionByName(dedup(df.filter(is_hot)))

    parts_by_day = {day: estimated_parts.get(day) or 1 for day in sorted(days)}
    joined = df.withColumn(DAY, spec.day).join(
        broadcast(_build_partition_lookup(df.sparkSession, parts_by_day)), DAY, "left"
    )
    part_id = (col("_first_part") + pmod(key_hash, "_parts")).cast("int")
    return joined.select(*df.columns, DAY, part_id.alias(PART)).repartitionById(
        sum(parts_by_day.values()), PART
    )


def _estimate_parts_and_hot_keys(
    df: DataFrame, spec: TableSpec
) -> tuple[dict[date, int], list[int]]:
    """Return the number of parts per day and the hashes of the hot keys.

    Both are estimated from a sample of the keys. Sampling affects only partitioning, never the result.
    """
    rows_per_part = _estimate_rows_per_part(df.sparkSession, spec)
    sample_fraction = min(1.0, _SAMPLE_ROWS_PER_PART / rows_per_part)
    part_fraction = col("count") / (sample_fraction * rows_per_part)
    is_hot = part_fraction >= _HOT_KEY_FRACTION
    daily_stats = (
        df.select(*spec.key)
        .sample(fraction=sample_fraction, seed=0)
        .groupBy(spec.day, xxhash64(*spec.key).alias("key_hash"))
        .count()
        .groupBy("day")
        .agg(
            ceil(F.sum(when(~is_hot, part_fraction))).alias("parts"),
            collect_list(when(is_hot, col("key_hash"))).alias("hot"),
        )
        .collect()
    )
    return {row.day: row.parts for row in daily_stats}, [
        key_hash for row in daily_stats for key_hash in row.hot
    ]


def _estimate_rows_per_part(spark: SparkSession, spec: TableSpec) -> int:
    """Estimate how many rows fit the advisory partition size, assuming 20 bytes per string like Spark's planner."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    part_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    return max(
        1,
        part_bytes
        // sum(20 if field.dtype == "string" else 8 for field in spec.fields),
    )


def _build_partition_lookup(
    spark: SparkSession, parts_by_day: Mapping[date, int]
) -> DataFrame:
    """Build a lookup with one row per day: its partition offset (``_first_part``) and count (``_parts``)."""
    offsets = accumulate(parts_by_day.values(), initial=0)
    values = ", ".join(
        f"(DATE '{day}', {offset}, {count})"
        for (day, count), offset in zip(parts_by_day.items(), offsets)
    )
    return spark.sql(f"VALUES {values}").toDF(DAY, "_first_part", "_parts")
