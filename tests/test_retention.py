"""Test that age-based compaction, archiving and load rollback never lose or duplicate rows, even when interrupted."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import dayofmonth

from ledgerflow.days import EVERY_DAY, DayRange
from ledgerflow.plans.compaction import AgeTiers, compact_by_age_in_place
from ledgerflow.plans.detail import load_detail
from ledgerflow.plans.mart import refresh_mart
from ledgerflow.plans.retention import (
    Archive,
    IncompleteCopy,
    archive_days,
    restore_days,
)
from ledgerflow.plans.rollback import WITHDRAWN_TRANSACTIONS, withdraw_loads
from ledgerflow.schema import (
    CDM_GLOBAL_METRICS,
    DDS_CURRENCIES,
    DDS_OPERATIONS,
    STG_TRANSACTIONS,
    WAREHOUSE_TABLES,
)
from ledgerflow.sources.folder import ManagedFolder
from ledgerflow.sources.keyed import insert, upsert
from tests.inspection import count_rows_on_disk
from tests.rows import (
    Stopped,
    at,
    collect_multiset,
    to_multiset,
    make_dataframe,
    metric,
    payment,
    quote,
    make_uuid,
    values,
)
from tests.test_maintenance import fill


def test_compacted_partitions_support_reads_inserts_and_upserts(spark, warehouse):
    days = ["2021-03-01", "2021-12-31", "2022-10-05", "2022-10-06", "2023-01-02"]
    rows = [payment(number, day) for number, day in enumerate(days)]
    detail = fill(warehouse, DDS_OPERATIONS, rows)
    tiers = AgeTiers(date(2023, 2, 1))
    recent_folders = detail.folders({date(2023, 1, 2)})
    compact_by_age_in_place(warehouse, tiers)
    yearly_folders = detail.folders({date(2021, 3, 1)})
    day_df = detail.read({date(2022, 10, 6)})
    assert values(day_df, "operation_id") == [make_uuid(3)]
    assert all("/day=2022-10-01/" in file for file in day_df.inputFiles())

    rows[2:3] = [payment(2, "2022-10-05", amount=5), payment(9, "2022-10-06")]
    insert(detail, make_dataframe(spark, DDS_OPERATIONS, [rows[3]]))
    upsert(detail, make_dataframe(spark, DDS_OPERATIONS, [rows[2]]))
    compact_by_age_in_place(warehouse, tiers)
    assert collect_multiset(detail.read()) == to_multiset(DDS_OPERATIONS, rows)
    assert (len(detail.folders()), count_rows_on_disk(detail.path)) == (3, len(rows))
    assert {*recent_folders, *yearly_folders} < set(detail.folders())


def test_archive_and_restore_are_idempotent_after_interruption(
    spark, warehouse, tmp_path, stop_before, monkeypatch
):
    expired_rows = [
        payment(1, country=""),
        payment(1, country=""),
        payment(2, "2022-10-02", country=None),
    ]
    retained_rows = [payment(3, "2022-10-03"), payment(4, None)]
    late_row = payment(5)
    staging = fill(warehouse, STG_TRANSACTIONS, expired_rows + retained_rows)
    archive = Archive(spark, str(tmp_path / "archive"))
    expired_days = DayRange.before(date(2022, 10, 3))
    stop_before(STG_TRANSACTIONS)
    with pytest.raises(Stopped):
        archive_days(warehouse, archive, expired_days)
    staging.append(make_dataframe(spark, STG_TRANSACTIONS, [late_row]))
    for _ in range(2):
        archive_days(warehouse, archive, expired_days)
    assert collect_multiset(archive.read(STG_TRANSACTIONS)) == to_multiset(
        STG_TRANSACTIONS, [*expired_rows, late_row]
    )
    assert (
        count_rows_on_disk(staging.path),
        count_rows_on_disk(f"{archive.path}/stg_transactions/day=2022-10-01"),
    ) == (2, 3)

    def raise_stopped(*args):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(ManagedFolder, "retire", raise_stopped)
        restore_days(warehouse, archive, {date(2022, 10, 1)})
    for _ in range(2):
        restore_days(warehouse, archive, {date(2022, 10, 1)})
    assert collect_multiset(staging.read()) == to_multiset(
        STG_TRANSACTIONS, [*expired_rows[:2], late_row, *retained_rows]
    )
    assert count_rows_on_disk(archive.path) == 1


def test_source_rows_are_retained_when_archive_verification_fails(
    spark, warehouse, tmp_path
):
    detail = fill(warehouse, DDS_OPERATIONS, [payment(1)])
    archive = Archive(spark, str(tmp_path / "archive"))
    batch_name = Path(detail.folders()[0]).parent.name
    corrupted_df = make_dataframe(spark, DDS_OPERATIONS, [payment(1, amount=5)])
    corrupted_df.write.parquet(
        f"{archive.path}/dds_operations/day=2022-10-01/{batch_name}"
    )
    with pytest.raises(IncompleteCopy):
        archive_days(warehouse, archive, EVERY_DAY)
    assert detail.read().count() == 1


def test_load_rollback_resumes_after_interruption_and_is_idempotent(
    spark, warehouse, stop_before
):
    bad_load = {"loaded_at": at("2023-01-14")}
    good_load = {"loaded_at": at("2023-01-16")}
    bad_rows = [
        payment(1, **bad_load),
        payment(2, amount=1, **bad_load),
        payment(3, "2022-10-02", **bad_load),
    ]
    fill(
        warehouse,
        STG_TRANSACTIONS,
        [
            *bad_rows,
            payment(2, amount=7, **good_load),
            payment(4, "2022-10-03", **good_load),
        ],
    )
    fill(
        warehouse, DDS_CURRENCIES, [quote(f"2022-10-0{day}", "1") for day in (1, 2, 3)]
    )
    detail = fill(warehouse, DDS_OPERATIONS, [payment(1)])
    mart = warehouse[CDM_GLOBAL_METRICS]
    load_detail(warehouse, EVERY_DAY)
    refresh_mart(warehouse, EVERY_DAY)
    unaffected_folders = [
        table.folders({date(2022, 10, 3)}) for table in (detail, mart)
    ]

    load_filter = dayofmonth("loaded_at") == 14
    for spec in (STG_TRANSACTIONS, CDM_GLOBAL_METRICS):
        stop_before(spec)
        with pytest.raises(Stopped):
            withdraw_loads(warehouse, load_filter)
    withdraw_loads(warehouse, load_filter)
    versions = warehouse.versions(*WAREHOUSE_TABLES)
    withdraw_loads(warehouse, load_filter)

    assert warehouse.versions(*WAREHOUSE_TABLES) == versions
    assert warehouse[WITHDRAWN_TRANSACTIONS].read().count() == 3
    expected = [
        metric("2022-10-01", 410, "107", 2, "2"),
        metric("2022-10-03", 410, "100"),
    ]
    assert collect_multiset(mart.read()) == to_multiset(CDM_GLOBAL_METRICS, expected)
    assert [
        table.folders({date(2022, 10, 3)}) for table in (detail, mart)
    ] == unaffected_folders
