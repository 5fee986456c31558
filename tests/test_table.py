"""Test table storage layout, atomic writes and constraints."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence

from ledgerflow.cli import main
from ledgerflow.days import DayRange
from ledgerflow.operators.constraints import ConstraintViolation
from ledgerflow.quality.constraints import audit_constraints
from ledgerflow.schema import (
    CDM_GLOBAL_METRICS,
    DDS_OPERATIONS,
    STG_TRANSACTIONS,
    TRANSACTION_REJECTS,
    WAREHOUSE_TABLES,
)
from ledgerflow.scratch import create_scratch_folder, scratch_scope
from ledgerflow.session import run_concurrently
from ledgerflow.sources.folder import Folder
from ledgerflow.sources.keyed import insert, insert_new, upsert
from ledgerflow.sources.manifest import Manifest, CommitMarker
from ledgerflow.sources.warehouse import load
from tests.inspection import count_rows_on_disk
from tests.rows import (
    Stopped,
    collect_multiset,
    to_multiset,
    make_dataframe,
    metric,
    payment,
    make_uuid,
    values,
    write_tables,
)

FIRST = date(2022, 10, 1)
SECOND = date(2022, 10, 2)
TWO_DAY_PAYMENTS = [
    payment(2, "2022-10-01 08:00"),
    payment(1, "2022-10-01 09:00"),
    payment(3, "2022-10-02"),
]


@pytest.fixture
def detail(spark, warehouse):
    warehouse[DDS_OPERATIONS].reset(
        make_dataframe(spark, DDS_OPERATIONS, TWO_DAY_PAYMENTS)
    )
    return warehouse[DDS_OPERATIONS]


def test_new_tables_are_empty_with_expected_schema(spark, warehouse):
    warehouse.create()
    for spec in WAREHOUSE_TABLES:
        df = load(spark, warehouse.root, spec)
        assert df.dtypes == [(field.name, field.dtype) for field in spec.fields]
        assert df.isEmpty()


def test_load_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dds_operations"):
        load(spark, str(tmp_path), DDS_OPERATIONS)


def test_create_truncates_tables_but_create_missing_preserves_rows(
    spark, warehouse, detail
):
    warehouse[TRANSACTION_REJECTS].append(
        make_dataframe(spark, TRANSACTION_REJECTS, [{"raw_line": "x"}])
    )
    warehouse.create_missing()
    assert (detail.read().count(), warehouse[TRANSACTION_REJECTS].read().count()) == (
        3,
        1,
    )
    warehouse.create()
    assert (detail.read().count(), warehouse[TRANSACTION_REJECTS].read().count()) == (
        0,
        0,
    )
    assert count_rows_on_disk(warehouse.root) == 0


def test_folders_from_previous_run_are_listed_as_unused_but_not_deleted(
    spark, warehouse, detail, new_run
):
    previous_folders = detail.folders()
    new_run()
    detail.append(make_dataframe(spark, DDS_OPERATIONS, [payment(7)]))
    warehouse.create()
    assert detail.read().isEmpty()
    assert (warehouse.unused_folders(), count_rows_on_disk(warehouse.root)) == (
        previous_folders,
        3,
    )


def test_single_day_read_prunes_other_partitions(detail):
    day_df = detail.read(DayRange.only(SECOND))
    assert values(day_df, "operation_id") == [make_uuid(3)]
    assert all("/day=2022-10-02/" in file for file in day_df.inputFiles())


def test_write_sorts_rows_and_preserves_null_dates(spark, warehouse, detail):
    staging = warehouse[STG_TRANSACTIONS]
    staging.reset(
        make_dataframe(spark, STG_TRANSACTIONS, [*TWO_DAY_PAYMENTS, payment(4, None)])
    )

    def read_stored_ids(table, day):
        (folder,) = table.folders({day})
        (file,) = Path(folder).glob("*.parquet")
        return pq.ParquetFile(file).read()["operation_id"].to_pylist()

    assert read_stored_ids(staging, FIRST) == [make_uuid(1), make_uuid(2)]
    assert read_stored_ids(detail, FIRST) == [make_uuid(2), make_uuid(1)]
    assert read_stored_ids(staging, None) == [make_uuid(4)]


def test_large_partition_is_written_by_multiple_tasks(spark, warehouse, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    base_df = make_dataframe(spark, DDS_OPERATIONS, [payment(1)])
    large_df = base_df.withColumn(
        "amount", explode(sequence(lit(1), lit(100_000)))
    ).repartition(8, "amount")
    warehouse[DDS_OPERATIONS].reset(large_df.checkpoint())
    assert len(warehouse[DDS_OPERATIONS].read().inputFiles()) >= 4


def test_replace_days_with_empty_input_clears_only_target_partition(spark, detail):
    snapshot_df = detail.read()
    first_folders = detail.folders({FIRST})
    second_folders = detail.folders({SECOND})
    detail.replace_days({FIRST}, make_dataframe(spark, DDS_OPERATIONS, []))
    assert detail.folders() == second_folders
    assert detail.unused_folders() == first_folders
    assert snapshot_df.count() == 3


def test_interrupted_write_leaves_table_unchanged(spark, detail, stop_before):
    stop_before(DDS_OPERATIONS)
    with pytest.raises(Stopped):
        upsert(
            detail,
            make_dataframe(spark, DDS_OPERATIONS, [payment(1, amount=5), payment(7)]),
        )
    assert collect_multiset(detail.read()) == to_multiset(
        DDS_OPERATIONS, TWO_DAY_PAYMENTS
    )


def test_append_with_commit_marker_is_idempotent(spark, warehouse):
    staging = warehouse[STG_TRANSACTIONS]
    df = make_dataframe(spark, STG_TRANSACTIONS, [payment(1)])
    for marker in (
        CommitMarker("a", "0"),
        CommitMarker("b", "0"),
        CommitMarker("a", "0"),
        CommitMarker("a", "1"),
    ):
        staging.append(df, marker)
    assert staging.read().count() == 3


def test_manifest_resolves_latest_version_and_rejects_duplicate_publish(
    spark, tmp_path
):
    folder = Folder(spark, str(tmp_path))
    for version in range(1, 19):
        Manifest(version).publish(folder)
        assert Manifest.latest(folder).version == version
    with pytest.raises(FileExistsError):
        Manifest(18).publish(folder)


@pytest.mark.parametrize(
    ("offender", "complaint"),
    [
        (payment(8, country=None), "1 rows with nulls"),
        (payment(7), "1 repeated keys"),
        (payment(1), "already held"),
    ],
)
def test_constraint_violation_rejects_entire_batch_before_writing(
    spark, detail, offender, complaint
):
    with pytest.raises(ConstraintViolation, match=complaint):
        insert(detail, make_dataframe(spark, DDS_OPERATIONS, [payment(7), offender]))
    assert (detail.version(), detail.unused_folders()) == (1, [])


def test_cli_imports_tables_and_enforces_constraints_on_append(warehouse, tmp_path):
    warehouse_args = ["--warehouse", warehouse.root]
    main(
        [
            "create",
            *warehouse_args,
            "--contents",
            write_tables(tmp_path / "old", {DDS_OPERATIONS: TWO_DAY_PAYMENTS}),
        ]
    )
    new_data_dir = write_tables(tmp_path / "more", {DDS_OPERATIONS: [payment(7)]})
    append_args = [
        "append",
        "dds_operations",
        *warehouse_args,
        "--path",
        f"{new_data_dir}/dds_operations.parquet",
    ]
    main(append_args)
    with pytest.raises(ConstraintViolation, match="already held"):
        main(append_args)
    assert collect_multiset(warehouse[DDS_OPERATIONS].read()) == to_multiset(
        DDS_OPERATIONS, [*TWO_DAY_PAYMENTS, payment(7)]
    )


def test_audit_counts_constraint_violations(spark):
    rows = [
        payment(1),
        payment(1, amount=5),
        payment(2, amount=None),
        payment(3, country="x" * 31),
    ]
    rows += [
        payment(4, operation_id=make_uuid(0xABC).upper()),
        payment(5, "2022-10-01 09:00:00.000001"),
    ]
    audit_df = audit_constraints(
        {DDS_OPERATIONS: make_dataframe(spark, DDS_OPERATIONS, rows)}
    )
    assert list(collect_multiset(audit_df)) == [("dds_operations", 6, 1, 3, 1)]


def test_insert_new_leaves_existing_rows_unchanged(spark, detail):
    insert_new(
        detail,
        make_dataframe(spark, DDS_OPERATIONS, [payment(1, amount=5), payment(7)]),
    )
    assert collect_multiset(detail.read()) == to_multiset(
        DDS_OPERATIONS, [*TWO_DAY_PAYMENTS, payment(7)]
    )


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
@pytest.mark.parametrize(
    "offender", [payment(8, country=None), payment(8, None), payment(7, amount=5)]
)
def test_insert_new_rejects_nulls_and_duplicate_keys(
    spark, detail, configure, offender, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    with pytest.raises(ConstraintViolation, match="null or repeats a key"):
        insert_new(
            detail, make_dataframe(spark, DDS_OPERATIONS, [payment(7), offender])
        )
    assert (detail.version(), detail.unused_folders()) == (1, [])


def test_upsert_updates_and_inserts_but_never_deletes(spark, warehouse):
    mart = warehouse[CDM_GLOBAL_METRICS]
    unchanged_rows = [metric("2022-10-01", 470, "2"), metric("2022-10-02", 410, "3")]
    mart.reset(
        make_dataframe(
            spark, CDM_GLOBAL_METRICS, [metric("2022-10-01", 410, "1"), *unchanged_rows]
        )
    )
    unaffected_folders = mart.folders({SECOND})
    upsert_rows = [metric("2022-10-01", 410, "10"), metric("2022-10-01", 430, "20")]
    for _ in range(2):
        upsert(mart, make_dataframe(spark, CDM_GLOBAL_METRICS, upsert_rows))
        assert collect_multiset(mart.read()) == to_multiset(
            CDM_GLOBAL_METRICS, unchanged_rows + upsert_rows
        )
    assert mart.folders({SECOND}) == unaffected_folders
    with pytest.raises(ConstraintViolation):
        upsert(mart, make_dataframe(spark, CDM_GLOBAL_METRICS, upsert_rows * 2))


def test_scratch_scope_deletes_only_folders_created_within_it(spark):
    unscoped_path = create_scratch_folder(spark, "test")
    with scratch_scope():
        scoped_paths = [
            create_scratch_folder(spark, "test"),
            *run_concurrently(spark, lambda: create_scratch_folder(spark, "test")),
        ]
    assert Folder(spark, unscoped_path).exists()
    assert not any(Folder(spark, path).exists() for path in scoped_paths)
