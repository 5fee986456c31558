"""Check that physical query plans scale to large tables."""

import re
from datetime import date

import pytest

from ledgerflow.analytics import queries
from ledgerflow.catalog import named_queries
from ledgerflow.operators.cleanse import clean_payments
from ledgerflow.operators.constraints import enforced
from ledgerflow.schema import (
    DDS_OPERATIONS,
    PAYMENT_FEED,
    STG_TRANSACTIONS,
    TRANSACTION_LINES,
)
from ledgerflow.sketches.queries import approx_heavy_recipients
from ledgerflow.sources.warehouse import load

REPORT_QUERIES = [
    query
    for query in named_queries().values()
    if not re.search("plans|operators", query.__module__)
]


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("query", REPORT_QUERIES)
def test_reports_avoid_python_udfs_cross_joins_and_unpartitioned_windows(
    spark, data_dir, plan, materialized, query
):
    plan_text = plan(query(spark, data_dir)) + "".join(
        table.plan for table in materialized
    )
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan_text
    )


def test_heavy_recipients_uses_single_scan_at_full_parallelism(
    spark, data_dir, materialized
):
    approx_heavy_recipients(spark, data_dir)
    (counts_table,) = materialized
    assert (
        counts_table.plan.count("FileScan") == 1
        and "Coalesce" not in counts_table.plan
        and counts_table.rows <= 201
    )


def test_daily_metrics_prunes_columns_and_pushes_down_filters(spark, data_dir, plan):
    plan_text = plan(queries.daily_metrics(spark, data_dir))
    assert (
        "EqualTo(status,done)" in plan_text
        and "EqualTo(currency_code_with,420)" in plan_text
    )
    assert not re.search(
        "operation_id|country|account_number_to|transaction_type", plan_text
    )


def test_rates_are_broadcast_only_below_size_threshold(
    spark, data_dir, plan, configure
):
    for query in (queries.convert_at_daily_rate, queries.convert_at_latest_rate):
        assert "Exchange hashpartitioning" not in plan(query(spark, data_dir))
    configure("spark.sql.autoBroadcastJoinThreshold", 100)
    assert "Broadcast" not in plan(queries.convert_at_daily_rate(spark, data_dir))


def test_cleansing_and_constraint_checks_share_one_shuffle_with_map_side_deduplication(
    spark, data_dir, plan
):
    with enforced(
        clean_payments(load(spark, data_dir, STG_TRANSACTIONS)), DDS_OPERATIONS
    ) as validated_df:
        plan_text = plan(validated_df)
    assert plan_text.count("Exchange") == 1
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan_text)
