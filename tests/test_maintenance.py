"""Warehouse repair and maintenance jobs recover from crashes and rewrite only the affected data."""

from datetime import date

import pytest

from ledgerflow.days import EVERY_DAY
from ledgerflow.plans.compaction import AgeTiers, compact_by_age, compact_days
from ledgerflow.plans.detail import OPERATION_HISTORY, apply_corrections
from ledgerflow.plans.mart import reprocess_late_days
from ledgerflow.plans.operation_state import (
    OPERATION_STATE,
    compact_operation_state,
    compute_current_state,
    read_operation_state,
    update_operation_state,
)
from ledgerflow.plans.purge import purge_loaded
from ledgerflow.plans.repair import replay_rejects
from ledgerflow.schema import (
    CDM_GLOBAL_METRICS,
    DDS_CURRENCIES,
    DDS_OPERATIONS,
    PAYMENT_FEED,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
    TRANSACTIONS_WITH_LINEAGE,
    TRANSACTION_REJECTS,
)
from ledgerflow.sources.keyed import insert, upsert
from tests.inspection import get_executed_plan, count_rows_on_disk, count_rows_read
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


def fill(warehouse, spec, rows):
    warehouse[spec].reset(make_dataframe(warehouse.spark, spec, rows))
    return warehouse[spec]


def test_late_rows_are_reprocessed_after_crash_before_mart_write(
    spark, warehouse, stop_before
):
    fill(warehouse, DDS_OPERATIONS, [payment(1), payment(2, currency_code=430)])
    fill(
        warehouse,
        DDS_CURRENCIES,
        [quote("2022-10-01", "1"), quote("2022-10-01", "1", code=430)],
    )
    unaffected_metric = metric("2022-10-01", 430, "999")
    mart = fill(warehouse, CDM_GLOBAL_METRICS, [unaffected_metric])
    late_dfs = (
        make_dataframe(spark, STG_TRANSACTIONS, [payment(3, sender=2)]),
        make_dataframe(spark, STG_CURRENCIES, [quote("2022-10-01 12:00", "2")]),
    )
    stop_before(CDM_GLOBAL_METRICS)
    with pytest.raises(Stopped):
        reprocess_late_days(warehouse, *late_dfs, EVERY_DAY)

    assert values(
        reprocess_late_days(warehouse, *late_dfs, EVERY_DAY), "late_pairs"
    ) == [3]
    assert collect_multiset(mart.read()) == to_multiset(
        CDM_GLOBAL_METRICS,
        [unaffected_metric, metric("2022-10-01", 410, "600", 4, "2", 2)],
    )
    assert reprocess_late_days(warehouse, *late_dfs, EVERY_DAY).isEmpty()


def test_corrections_write_each_replaced_row_to_history_once(
    spark, warehouse, stop_before
):
    detail = fill(warehouse, DDS_OPERATIONS, [payment(1), payment(2, "2022-10-02")])
    unaffected_dirs = detail.folders({date(2022, 10, 2)})
    staged_df = make_dataframe(
        spark, STG_TRANSACTIONS, [payment(1, amount=5), payment(2, "2022-10-02")]
    )
    stop_before(DDS_OPERATIONS)
    with pytest.raises(Stopped):
        apply_corrections(warehouse, staged_df)

    assert values(apply_corrections(warehouse, staged_df), "change_kind") == ["updated"]
    assert apply_corrections(warehouse, staged_df).isEmpty()
    apply_corrections(
        warehouse, make_dataframe(spark, STG_TRANSACTIONS, [payment(1, amount=6)])
    )
    assert values(warehouse[OPERATION_HISTORY].read(), "amount") == [5, 100]
    assert values(detail.read(), "amount") == [6, 100]
    assert detail.folders({date(2022, 10, 2)}) == unaffected_dirs


def test_reject_replay_is_idempotent_when_new_rejects_arrive_after_crash(
    spark, warehouse, stop_before
):
    # The malformed lines are synthetic test data.
    def make_comma_delimited_reject(line_id):
        return {
            "line_id": line_id,
            "raw_line": f"{make_uuid(line_id)}, 1 ,9,410,a,done,bill,5,2022-10-01T09:00:00,",
        }

    unrepairable_reject = dict.fromkeys(TRANSACTION_REJECTS.columns) | {
        "line_id": 9,
        "file_name": "f",
        "raw_line": "cut, off",
    }
    older_reject = unrepairable_reject | {"loaded_at": at("2022-10-01")}
    rejects = fill(
        warehouse,
        TRANSACTION_REJECTS,
        [make_comma_delimited_reject(1), unrepairable_reject, older_reject],
    )
    unaffected_dirs = rejects.folders({date(2022, 10, 1)})
    stop_before(TRANSACTION_REJECTS)
    with pytest.raises(Stopped):
        replay_rejects(warehouse, PAYMENT_FEED)
    rejects.append(
        make_dataframe(spark, TRANSACTION_REJECTS, [make_comma_delimited_reject(2)])
    )

    for _ in range(2):
        replay_rejects(warehouse, PAYMENT_FEED)
        assert values(warehouse[TRANSACTIONS_WITH_LINEAGE].read(), "line_id") == [1, 2]
        assert collect_multiset(rejects.read()) == to_multiset(
            TRANSACTION_REJECTS, [unrepairable_reject, older_reject]
        )
    assert rejects.folders({date(2022, 10, 1)}) == unaffected_dirs


def test_purge_deletes_loaded_rows_and_skips_unaffected_partitions(spark, warehouse):
    loaded_rows = [payment(1), payment(2, "2022-10-02"), payment(3, "2022-10-03")]
    remaining_rows = [
        payment(2, "2022-10-02", amount=5),
        payment(3, "2022-10-03", country=None),
        payment(4, None),
    ]
    staging = fill(warehouse, STG_TRANSACTIONS, loaded_rows[:2] * 2 + remaining_rows)
    unaffected_dirs = staging.folders({date(2022, 10, 3), None})
    for _ in range(2):
        purge_loaded(warehouse, make_dataframe(spark, DDS_OPERATIONS, loaded_rows))
        assert collect_multiset(staging.read()) == to_multiset(
            STG_TRANSACTIONS, remaining_rows
        )
    assert (
        staging.folders({date(2022, 10, 1), date(2022, 10, 3), None}) == unaffected_dirs
    )
    assert staging.version() == 2
    assert count_rows_on_disk(staging.path) == len(remaining_rows)


@pytest.mark.parametrize(
    ("as_of", "day", "unit"),
    [
        (date(2024, 4, 15), date(2024, 2, 1), ("day", date(2024, 2, 1))),
        (date(2024, 4, 15), date(2024, 1, 31), ("month", date(2024, 1, 1))),
        (date(2024, 4, 15), date(2023, 1, 1), ("month", date(2023, 1, 1))),
        (date(2024, 4, 15), date(2022, 12, 31), ("year", date(2022, 1, 1))),
        (date(2023, 3, 1), date(2022, 12, 31), ("month", date(2022, 12, 1))),
        (date(2023, 2, 1), date(2030, 5, 5), ("day", date(2030, 5, 5))),
    ],
)
def test_age_tiers(as_of, day, unit):
    assert AgeTiers(as_of).unit(day) == unit


def test_compaction_rewrites_only_aged_or_changed_partitions(spark, warehouse):
    days = [
        "2021-03-01",
        "2021-12-31",
        "2022-10-05",
        "2022-11-30",
        "2022-12-01",
        "2022-12-02",
    ]
    detail = fill(
        warehouse, DDS_OPERATIONS, [payment(n, day) for n, day in enumerate(days)]
    )
    archive = compact_by_age(warehouse, DDS_OPERATIONS, AgeTiers(date(2023, 2, 1)))
    year_partition_dirs = archive.folders({date(2021, 1, 1)})
    assert (
        compact_by_age(warehouse, DDS_OPERATIONS, AgeTiers(date(2023, 2, 1))).version()
        == 1
    )

    insert(detail, make_dataframe(spark, DDS_OPERATIONS, [payment(9, "2022-11-02")]))
    detail.replace_days({date(2022, 10, 5)}, make_dataframe(spark, DDS_OPERATIONS, []))
    compact_by_age(warehouse, DDS_OPERATIONS, AgeTiers(date(2023, 3, 1)))
    assert archive.days() == {date(2021, 1, 1), date(2022, 11, 1), date(2022, 12, 1)}
    assert archive.folders({date(2021, 1, 1)}) == year_partition_dirs
    assert collect_multiset(archive.read().drop("tier", "period")) == collect_multiset(
        detail.read()
    )


def test_compact_days_merges_files_per_partition_and_preserves_rows(spark, warehouse):
    rows = [payment(1), payment(2, None)]
    staging = fill(warehouse, STG_TRANSACTIONS, [*rows, payment(3, "2022-10-02")])
    staging.append(make_dataframe(spark, STG_TRANSACTIONS, rows))
    rows_before = collect_multiset(staging.read())
    unaffected_dirs = staging.folders({date(2022, 10, 2)})

    assert compact_days(staging) == {date(2022, 10, 1), None}
    assert (collect_multiset(staging.read()), len(staging.read().inputFiles())) == (
        rows_before,
        3,
    )
    assert staging.folders({date(2022, 10, 2)}) == unaffected_dirs
    assert compact_days(staging) == set()


def test_incremental_operation_state_matches_full_rebuild_and_reads_without_shuffle(
    spark, warehouse
):
    rows = [
        payment(1, "2022-10-02", status="processing"),
        payment(1, "2022-10-04"),
        payment(2, "2022-11-01"),
    ]
    detail = fill(warehouse, DDS_OPERATIONS, rows)
    state = warehouse[OPERATION_STATE]
    update_operation_state(warehouse)
    initial_dir = state.folders()[0]

    insert(
        detail,
        make_dataframe(
            spark,
            DDS_OPERATIONS,
            [payment(1, "2022-10-01", status="queued"), payment(3, "2022-10-02")],
        ),
    )
    assert count_rows_read(spark, lambda: update_operation_state(warehouse)) == 2
    assert collect_multiset(read_operation_state(warehouse)) == collect_multiset(
        compute_current_state(detail.read())
    )
    upsert(
        detail,
        make_dataframe(spark, DDS_OPERATIONS, [payment(1, "2022-10-04", amount=5)]),
    )
    for _ in range(2):
        update_operation_state(warehouse)
        assert collect_multiset(read_operation_state(warehouse)) == collect_multiset(
            compute_current_state(detail.read())
        )
    assert (state.version(), len(state.folders()), state.folders()[0]) == (
        3,
        2,
        initial_dir,
    )
    assert "Exchange" not in get_executed_plan(read_operation_state(warehouse))

    compact_operation_state(warehouse)
    assert (
        values(state.read(), "status") == ["done"] * 3
        and count_rows_on_disk(state.path) == 3
    )
    assert collect_multiset(read_operation_state(warehouse)) == collect_multiset(
        compute_current_state(detail.read())
    )
