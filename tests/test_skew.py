"""Test that skew-aware operators return the same results as their naive, single-task equivalents."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, spark_partition_id, when, xxhash64

from ledgerflow.operators.ordered import (
    assign_ids,
    group_total,
    previous_non_null,
    previous_max,
    running_total,
    add_window_aggregates,
)
from ledgerflow.operators.percentiles import exact_percentiles
from ledgerflow.operators.search import find_latest_at_least
from ledgerflow.operators.skew import HOT_KEY_SETTING, find_hot_keys, join_lookup
from ledgerflow.session import get_shuffle_partitions
from tests.rows import collect_multiset


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame in which key 0 and the null key each account for a third of the rows."""
    configure(HOT_KEY_SETTING, 150)
    id_col = col("id")
    return spark.range(3000).select(
        when(id_col % 3 == 0, 0).when(id_col % 3 == 1, 1 + id_col % 101).alias("key"),
        xxhash64(id_col).alias("time"),
        (F.hash(id_col) % 50).alias("value"),
        when(F.hash(id_col) % 200 == 0, id_col).alias("rare"),
    )


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def test_find_hot_keys_detects_only_skewed_keys(skewed):
    assert {
        row.key
        for row in skewed.filter(
            find_hot_keys(skewed, ["key"]).include(["key"])
        ).collect()
    } == {0, None}
    assert not find_hot_keys(skewed, ["time"])


def test_hot_key_threshold_defaults_to_average_partition_size(spark):
    df = spark.range(900_000).select(
        when(col("id") < 300_000, -1).otherwise(col("id") % 20).alias("key")
    )
    assert df.filter(
        find_hot_keys(df, ["key"]).include(["key"])
    ).distinct().collect() == [(-1,)]


@pytest.mark.parametrize("n_rows", [900_000, 9_000_000])
def test_sample_size_is_bounded_when_row_count_is_known(spark, monkeypatch, n_rows):
    df = spark.range(n_rows).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 20).alias("key")
    )
    original_sample = type(df).sample
    sample_sizes = []

    def sample_and_count(input_df, **kwargs):
        sample_df = original_sample(input_df, **kwargs)
        sample_sizes.append(sample_df.count())
        return sample_df

    monkeypatch.setattr(type(df), "sample", sample_and_count)
    assert df.filter(
        find_hot_keys(df, ["key"], n_rows).include(["key"])
    ).distinct().collect() == [(-1,)]
    assert 0 < sum(sample_sizes) < 500 * get_shuffle_partitions(spark)


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_aggregates_match_native_window_without_partition_skew(skewed, keys):
    value_col = col("value")
    sparse_col = col("rare")
    aggregates = {
        "a": running_total(value_col),
        "b": group_total(value_col),
        "c": previous_non_null(sparse_col),
        "d": previous_max(sparse_col),
    }
    actual_df = add_window_aggregates(skewed, keys, [desc("time")], **aggregates)

    window = Window.partitionBy(*keys).orderBy(desc("time"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.sum(value_col).over(window),
        F.sum(value_col).over(Window.partitionBy(*keys)),
        last(sparse_col, ignorenulls=True).over(preceding_window),
        F.max(sparse_col).over(preceding_window),
    )
    assert collect_multiset(actual_df) == collect_multiset(expected_df)
    assert largest_task_share(actual_df) < 0.22


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_matches_native_join_without_partition_skew(
    spark, skewed, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    lookup_df = spark.range(0, 100, 2).select(
        col("id").alias("key"), (col("id") * 7).alias("looked_up")
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert collect_multiset(joined_df) == collect_multiset(
        skewed.join(lookup_df, "key", how)
    )
    hot_rows_per_task = Counter(
        row.task
        for row in joined_df.withColumn("task", spark_partition_id()).collect()
        if row.key == 0
    )
    assert max(hot_rows_per_task.values()) < 0.5 * hot_rows_per_task.total()


def test_ids_are_consecutive_and_ordered_when_most_rows_are_duplicates(skewed):
    keys_df = skewed.select("key")
    numbered_df = assign_ids(keys_df.repartition(5), ["key"], last_id=40)
    sorted_keys = sorted(
        (row.key for row in keys_df.collect()), key=lambda key: (key is None, key)
    )
    assert sorted(map(tuple, numbered_df.collect())) == list(
        enumerate(sorted_keys, start=41)
    )
    assert largest_task_share(numbered_df) < 0.22


def test_exact_percentiles_use_nearest_rank_method(skewed):
    groups = {}
    for row in skewed.collect():
        groups.setdefault(row.key, []).append(row.time)
    percentiles = {"least": 0, "p1": 1, "median": 50, "p99": 99, "greatest": 100}
    result = exact_percentiles(skewed, ["key"], "time", **percentiles).collect()
    assert len(result) == len(groups)
    for row in result:
        sorted_values = sorted(groups[row.key])
        for name, percentile in percentiles.items():
            assert (
                row[name]
                == sorted_values[max(1, -(-percentile * len(sorted_values) // 100)) - 1]
            )


def test_block_search_matches_brute_force(spark):
    rng = random.Random(3)
    sizes = {
        key: [int(rng.paretovariate(0.7)) for _ in range(count)]
        for key, count in enumerate([150, 4, 5, 1])
    }
    items = [
        (key, position, size, f"item {position}")
        for key in sizes
        for position, size in enumerate(sizes[key])
    ]
    probes = [
        (key, position, rng.choice([1, 3, 20, 200, 10**9]))
        for key in range(5)
        for position in range(len(sizes.get(key, ())) + 1)
    ]
    actual_df = find_latest_at_least(
        spark.createDataFrame(items, "key int, position long, size long, item string"),
        spark.createDataFrame(probes, "key int, position long, size long"),
        ["key"],
        block_size=4,
    )

    def brute_force_search(key, position, min_size):
        matches = (
            item[3]
            for item in reversed(items)
            if item[0] == key and item[1] < position and item[2] >= min_size
        )
        return next(matches, None)

    assert collect_multiset(actual_df) == Counter(
        (*probe, brute_force_search(*probe)) for probe in probes
    )
