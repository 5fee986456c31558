"""Tests for the source-to-mart load: results, reruns, retries and the CLI."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerflow.cli import main
from ledgerflow.days import BUSINESS_DAYS
from ledgerflow.operators.conversion import daily_metrics
from ledgerflow.plans.catch_up import catch_up
from ledgerflow.plans.daily import run_days, stage_sources
from ledgerflow.plans.mart import merge_metrics
from ledgerflow.schema import (
    CDM_GLOBAL_METRICS,
    DDS_CURRENCIES,
    DDS_OPERATIONS,
    PAYMENT_FEED,
    RATE_FEED,
    SRC_CURRENCIES,
    SRC_TRANSACTIONS,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
    WAREHOUSE_TABLES,
)
from tests import golden
from tests.rows import to_multiset, make_dataframe, payment, quote, values

GOLDEN_MART = to_multiset(CDM_GLOBAL_METRICS, golden.MART)


def count_table_rows(warehouse):
    return [warehouse[spec].read().count() for spec in WAREHOUSE_TABLES]


def collect_reject_reasons(warehouse, spec):
    return [
        tuple(row)
        for row in warehouse[spec].read().select("reason", "column_name").collect()
    ]


def test_avg_transactions_per_account_rounds_half_up(spark):
    operations_df = make_dataframe(
        spark, DDS_OPERATIONS, [payment(n, sender=n % 80) for n in range(323)]
    )
    (row,) = daily_metrics(
        operations_df, make_dataframe(spark, DDS_CURRENCIES, [quote("2022-10-01", "1")])
    ).collect()
    assert row.avg_transactions_per_account == Decimal("4.038")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_total_overflow_raises_and_leaves_mart_unchanged(
    spark, warehouse, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    operations_df = make_dataframe(spark, DDS_OPERATIONS, [payment(1, amount=10**14)])
    with pytest.raises(Exception, match="does not fit"):
        merge_metrics(
            warehouse,
            operations_df,
            make_dataframe(spark, DDS_CURRENCIES, [quote("2022-10-01", "1")]),
            BUSINESS_DAYS,
        )
    assert warehouse[CDM_GLOBAL_METRICS].version() == 0


@pytest.mark.parametrize(
    "day", ["2022-02-30", "20221001", "2022-10-1", "2022-10-01' OR '1"]
)
def test_cli_rejects_malformed_date_before_writing(tmp_path, day):
    with pytest.raises(SystemExit):
        main(
            [
                "run-day",
                "--warehouse",
                str(tmp_path),
                "--source",
                str(tmp_path),
                "--day",
                day,
            ]
        )
    assert list(tmp_path.iterdir()) == []
