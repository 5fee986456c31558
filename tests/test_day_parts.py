"""Tests for loading multiple new day partitions into the detail layer in one shuffle. All payments are synthetic."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerflow.days import EVERY_DAY
from ledgerflow.operators.cleanse import clean_payments
from ledgerflow.operators.constraints import ConstraintViolation
from ledgerflow.plans.detail import load_detail
from ledgerflow.schema import DDS_OPERATIONS, STG_TRANSACTIONS, OPERATIONS_WITH_LINEAGE
from ledgerflow.sources.keyed import insert_new
from ledgerflow.sources.table import DayTable
from tests.inspection import get_executed_plan, count_rows_shuffled
from tests.rows import at, collect_multiset, make_dataframe, payment

ROWS_PER_PART = 500


@pytest.fixture
def small_parts(configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 128 * ROWS_PER_PART)


def make_daily_payments(day: int, count: int) -> list[dict]:
    return [
        payment(n, f"2022-10-{day:02} {n % 24:02}:{n % 60:02}") for n in range(count)
    ]


def stage_payments(warehouse, rows) -> None:
    warehouse[STG_TRANSACTIONS].append(
        make_dataframe(warehouse.spark, STG_TRANSACTIONS, rows)
    )


def read_timestamps_per_file(warehouse, day: int) -> list[list]:
    (partition_dir,) = warehouse[DDS_OPERATIONS].folders({date(2022, 10, day)})
    return [
        pq.read_table(file)["transaction_dt"].to_pylist()
        for file in Path(partition_dir).glob("part-*.parquet")
    ]


def test_load_shuffles_once_and_writes_one_file_per_day(spark, warehouse):
    stage_payments(
        warehouse, [row for day in (1, 2, 3) for row in make_daily_payments(day, 1_000)]
    )
    assert (
        count_rows_shuffled(spark, partial(load_detail, warehouse, EVERY_DAY)) < 3_100
    )
    assert [
        len(timestamps)
        for day in (1, 2, 3)
        for timestamps in read_timestamps_per_file(warehouse, day)
    ] == [1_000] * 3


def test_deduplication_and_write_share_one_sort(warehouse, monkeypatch):
    stage_payments(warehouse, make_daily_payments(1, 10) + make_daily_payments(2, 10))
    original_save, plans = DayTable._save, {}

    def capture_plan_and_save(table, df):
        plans[table.spec.name] = get_executed_plan(
            df.sortWithinPartitions("day", *table.spec.sort_by)
        )
        return original_save(table, df)

    monkeypatch.setattr(DayTable, "_save", capture_plan_and_save)
    load_detail(warehouse, EVERY_DAY)
    plan = plans[DDS_OPERATIONS.name]
    assert [
        plan.count(f"- {node} ") for node in ("Sort", "Exchange", "BroadcastExchange")
    ] == [1, 1, 1]


def test_large_partitions_split_evenly_despite_timestamp_or_operation_id_skew(
    warehouse, small_parts
):
    same_timestamp_rows = [payment(n, "2022-10-01 00:00") for n in range(2_100)]
    same_operation_rows = [
        payment(7, f"2022-10-02 09:{n // 60:02}:{n % 60:02}") for n in range(2_100)
    ]
    stage_payments(
        warehouse, same_timestamp_rows + same_operation_rows + make_daily_payments(3, 1)
    )
    load_detail(warehouse, EVERY_DAY)
    for day, n_files, n_rows in ((1, 5, 2_100), (2, 5, 2_100), (3, 1, 1)):
        timestamps_per_file = read_timestamps_per_file(warehouse, day)
        assert (len(timestamps_per_file), sum(map(len, timestamps_per_file))) == (
            n_files,
            n_rows,
        )
        assert all(
            len(timestamps) <= ROWS_PER_PART and timestamps == sorted(timestamps)
            for timestamps in timestamps_per_file
        )


def test_hot_key_duplicates_are_dropped_before_shuffle(spark, warehouse, configure):
    duplicates = [payment(9_999, amount=5 + n % 7) for n in range(20_000)]
    stage_payments(
        warehouse,
        make_daily_payments(1, 1_000) + make_daily_payments(2, 1_000) + duplicates,
    )
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")
    assert (
        count_rows_shuffled(spark, partial(load_detail, warehouse, EVERY_DAY)) < 2_200
    )
    assert collect_multiset(warehouse[DDS_OPERATIONS].read().select("amount")) == {
        (100,): 2_000,
        (5,): 1,
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("copies", [2, ROWS_PER_PART])
def test_partitioned_load_matches_clean_payments_on_edge_cases(
    warehouse, configure, small_parts, copies, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    conflicting_rows = [
        payment(1, amount=None),
        payment(1, sender=0),
        payment(1, amount=7),
        payment(1),
    ]
    reloaded_rows = [payment(2), payment(2, loaded_at=at("2023-01-01"))]
    incomplete_rows = [
        payment(3, None),
        payment(4, operation_id=None),
        payment(5, "2022-10-05", country=None),
    ]
    extreme_date_rows = [
        payment(6, "1900-01-01"),
        payment(6, "9999-12-31 23:59:59.999", country=""),
    ]
    stage_payments(
        warehouse,
        (conflicting_rows + reloaded_rows + incomplete_rows + extreme_date_rows)
        * copies,
    )
    load_detail(warehouse, EVERY_DAY)
    actual = collect_multiset(warehouse[OPERATIONS_WITH_LINEAGE].read())
    assert (
        actual == collect_multiset(clean_payments(warehouse[STG_TRANSACTIONS].read()))
        and actual.total() == 4
    )
    assert warehouse[DDS_OPERATIONS].days() == {
        date(1900, 1, 1),
        date(2022, 10, 1),
        date(9999, 12, 31),
    }


def test_duplicate_key_after_cleansing_aborts_entire_insert(spark, warehouse):
    operations_df = make_dataframe(
        spark,
        DDS_OPERATIONS,
        [payment(1), payment(2, "2022-10-02"), payment(1, amount=5)],
    )
    with pytest.raises(ConstraintViolation):
        insert_new(
            warehouse[DDS_OPERATIONS],
            operations_df,
            lambda df, key=(): df,
            in_parts=True,
        )
    assert warehouse[DDS_OPERATIONS].version() == 0
