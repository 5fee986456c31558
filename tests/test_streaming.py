"""Test that streaming results are unaffected by micro-batch boundaries or by failures between writes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery
from ledgerflow.cli import main
from ledgerflow.schema import CDM_GLOBAL_METRICS, DDS_CURRENCIES, DDS_OPERATIONS
from ledgerflow.streaming import loading, monitors, queries
from ledgerflow.streaming.replay import replay, process_backlog
from ledgerflow.streaming.runtime import deliver, read_inbox
from tests.awkward import generate_edge_case_tables
from tests.inspection import count_rows_on_disk
from tests.rows import (
    Stopped,
    collect_multiset,
    to_multiset,
    make_dataframe,
    metric,
    payment,
    quote,
    make_uuid,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=2)
    )


@pytest.fixture
def failures(monkeypatch):
    """Record and suppress streaming query failures so that a replay restarts the job on the next input batch."""
    recorded_failures = []
    original_await_termination = StreamingQuery.awaitTermination

    def await_and_record_failure(query):
        try:
            original_await_termination(query)
        except StreamingQueryException as exc:
            recorded_failures.append("Stopped" in str(exc))

    monkeypatch.setattr(StreamingQuery, "awaitTermination", await_and_record_failure)
    return recorded_failures


def test_cli_streams_rates_and_payments_into_mart(spark, warehouse, tmp_path):
    warehouse_args = ["--warehouse", warehouse.root]
    rates_dir = tmp_path / "rates"
    rates_dir.mkdir()
    for number, line in enumerate(
        ["2022-10-01 00:00:00;410;420;0.5", "2022-10-01 12:00:00;410;420;2"]
    ):
        (rates_dir / f"{number}.csv").write_text(line)
        main(
            [
                "stream-files",
                *warehouse_args,
                "--feed",
                "currencies",
                "--inbox",
                str(rates_dir),
            ]
        )
        main(["cleanse", *warehouse_args])
        deliver(
            make_dataframe(spark, DDS_OPERATIONS, [payment(number)]),
            str(tmp_path / DDS_OPERATIONS.name),
        )
        main(["stream", "maintain-mart", *warehouse_args, "--inbox", str(tmp_path)])
    all_pairs_metric = metric("2022-10-01", 410, "500", pairs=4, per_sender="4")
    assert collect_multiset(warehouse[CDM_GLOBAL_METRICS].read()) == to_multiset(
        CDM_GLOBAL_METRICS, [all_pairs_metric]
    )


def test_running_query_emits_overdue_alerts_as_deadlines_pass(
    spark, warehouse, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = monitors.alert_overdue(
        warehouse,
        read_inbox(spark, str(inbox), DDS_OPERATIONS),
        every="100 milliseconds",
    )

    def process_and_get_alerts(*rows):
        deliver(make_dataframe(spark, DDS_OPERATIONS, rows), str(inbox))
        # The first call may return based on a file listing that started just before the new files arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        return values(warehouse[monitors.OVERDUE_ALERTS].read(), "operation_id")

    try:
        queued_rows = [
            payment(number, "2022-10-01 09:00", status="queued") for number in (1, 2)
        ]
        assert (
            process_and_get_alerts(*queued_rows, payment(3, "2022-10-01 10:00")) == []
        )
        assert process_and_get_alerts(
            payment(2, "2022-10-01 10:00"), payment(4, "2022-10-01 10:00:00.001")
        ) == [make_uuid(1)]
        assert process_and_get_alerts(payment(1, "2022-10-01 11:00")) == [make_uuid(1)]
    finally:
        query.stop()


def test_backlog_processing_keeps_only_pending_operations_in_state(
    spark, warehouse, tmp_path
):
    batches = [
        [
            payment(1, "2022-10-01 08:00"),
            payment(2, "2022-10-01 09:00", status="queued"),
        ],
        [
            payment(number, "2022-10-02 09:00", status="queued")
            for number in range(10, 40)
        ],
        [payment(number, "2022-10-02 09:30") for number in range(11, 40)],
        [payment(3, "2022-11-01")],
        [payment(number, "2023-06-01 09:00", status="queued") for number in (1, 2, 4)],
        [payment(5, "2023-06-02")],
    ]
    for rows in batches:
        deliver(
            make_dataframe(spark, DDS_OPERATIONS, rows).repartition(2),
            str(tmp_path / "inbox"),
        )
    pending_counts = []

    def run_monitor(warehouse, operations):
        query = monitors.alert_overdue(warehouse, operations)
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        pending_counts.append(
            count_rows_on_disk(warehouse[monitors.PENDING_OPERATIONS].path)
        )
        return query

    process_backlog(
        run_monitor, warehouse, {DDS_OPERATIONS: str(tmp_path / "inbox")}, max_loads=1
    )
    assert pending_counts == [1, 30, 1, 0, 1, 0]
    assert values(warehouse[monitors.OVERDUE_ALERTS].read(), "operation_id") == [
        make_uuid(n) for n in (2, 4, 10)
    ]
    assert len(warehouse[monitors.KNOWN_OPERATIONS].folders()) == 3


def test_warehouse_reset_discards_previously_streamed_rows(spark, warehouse):
    job = partial(
        loading.maintain_mart,
        rates=make_dataframe(spark, DDS_CURRENCIES, [quote("2022-10-01", "1")]),
    )
    replay(
        job,
        warehouse,
        {
            DDS_OPERATIONS: [
                make_dataframe(spark, DDS_OPERATIONS, [payment(1), payment(2)])
            ]
        },
    )
    warehouse.create()
    replay(
        job,
        warehouse,
        {DDS_OPERATIONS: [make_dataframe(spark, DDS_OPERATIONS, [payment(3)])]},
    )
    assert values(warehouse[CDM_GLOBAL_METRICS].read(), "cnt_transactions") == [1]
