"""One small test case per report, with expected results computed by hand rather than from a SQL definition.

Expected rows are written as strings, with ``-`` for null and operation IDs shortened to integers. Dates and
timestamps in October 2022 omit the year and month, so ``01 09:00`` is 2022-10-01 09:00, a Saturday.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerflow.analytics import queries as analytics
from ledgerflow.catalog import named_queries
from ledgerflow.quality import queries as quality
from ledgerflow.schema import (
    CDM_GLOBAL_METRICS,
    DDS_CURRENCIES,
    DDS_OPERATIONS,
    SRC_CURRENCIES,
    SRC_TRANSACTIONS,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
    TRANSACTION_LINES,
    WAREHOUSE_TABLES,
)
from tests.rows import at, metric, payment, quote, make_uuid, write_tables


def shown(value) -> str:
    if value is None:
        return "-"
    if isinstance(value, datetime):
        return value.isoformat(" ").removeprefix("2022-10-").removesuffix(":00")
    if isinstance(value, date):
        return value.isoformat().removeprefix("2022-10-")
    if isinstance(value, (float, Decimal)):
        return f"{round(float(value), 4):g}"
    return (
        str(int(value[-12:], 16))
        if str(value).startswith(make_uuid(0)[:-12])
        else str(value)
    )


def delivery(
    file_name: str, received_at: str, first_line_id: int, *lines: str
) -> list[dict]:
    numbered_lines = enumerate(lines, first_line_id)
    return [
        {
            "line_id": n,
            "file_name": file_name,
            "received_at": at(received_at),
            "line": line,
        }
        for n, line in numbered_lines
    ]


# Amounts converted to currency 420: 200 and -40 on Oct 1, 30 and 50 on Oct 8. Operations 4 and 5 have no matching rate.
TURNOVER_TABLES = {
    DDS_OPERATIONS: [
        payment(1),
        payment(2, sender=2, amount=-20, transaction_type="refund"),
        payment(3, "2022-10-08 09:00", amount=10),
        payment(4, "2022-10-02 09:00", amount=7),
        payment(5, currency_code=420),
        payment(6, status="Done"),
    ],
    DDS_CURRENCIES: [
        quote("2022-10-01", "2"),
        quote("2022-10-08", "3"),
        quote("2022-10-08 12:00", "5"),
        quote("2022-10-02", "4", into=430),
        quote("2022-10-01", "0.7", 420, 410),
    ],
    STG_CURRENCIES: [
        quote("2022-10-08", "9", id=1),
        quote("2022-10-08", "4", id=2),
        quote("2022-10-08", None, id=3),
        quote("2022-10-01", "2", id=4),
    ],
    CDM_GLOBAL_METRICS: [
        metric("2022-10-01", 410, "160", 2, "2", 1),
        metric("2022-10-03", 700, "5"),
    ],
}
# Operation 1 has two "done" rows and is then reversed, 2 is a self-transfer, and 3 never reaches "done".
ACCOUNT_TABLES = {
    DDS_OPERATIONS: [
        payment(1, "2022-10-01 09:00", 1, 2),
        payment(1, "2022-10-02 09:00", 1, 2, amount=999),
        payment(1, "2022-10-03 09:00", 1, 2, status="reversed"),
        payment(2, "2022-12-05 09:00", 2, 2, amount=30),
        payment(3, "2022-10-01 09:00", 3, 1, status="blocked"),
    ],
    DDS_CURRENCIES: [quote("2022-12-05", "2")],
}
LIFECYCLE_TABLES = {
    DDS_OPERATIONS: [
        payment(1, "2022-10-01 23:59:50", status="queued"),
        payment(1, "2022-10-02 00:00:20"),
        payment(2, "2022-10-01 09:00:00", status="queued"),
        payment(2, "2022-10-01 09:00:10"),
        payment(3, "2022-10-01 12:00", status="queued", amount=5),
        payment(4, "2022-10-03 08:00", status="blocked"),
        payment(4, "2022-10-03 08:01", status="processing", amount=1),
    ]
}
SOURCE_TABLES = {
    SRC_TRANSACTIONS: [
        *[payment(1, sender=-1)] * 2,
        payment(2, sender=0, transaction_type="", country="é"),
        payment(3, "2022-10-03", sender=None, transaction_type=None),
        payment(4, "2022-10-03", recipient=-5),
        payment(5, None, transaction_type=None),
    ],
    SRC_CURRENCIES: [
        *[quote("2022-10-01", "1")] * 2,
        quote("2022-10-01 12:00", None, 430),
        quote(None, "1"),
    ],
}
STAGING_TABLES = {
    STG_TRANSACTIONS: [
        payment(1, loaded_at=at("2022-10-02")),
        payment(1, loaded_at=at("2022-10-09"), amount=5),
        payment(1, loaded_at=at("2022-10-09"), sender=-1, country=None),
        payment(2, loaded_at=at("2022-10-02"), sender=-1),
        payment(3, loaded_at=at("2022-10-02"), sender=0),
        *[payment(4, loaded_at=at("2022-10-04"))] * 2,
    ],
    DDS_OPERATIONS: [payment(4)],
}
# The malformed lines are synthetic test data.
DELIVERY_TABLES = {
    TRANSACTION_LINES: [
        *delivery("t_2022-10-01.csv", "2022-10-02", 1, "a", "a", "b"),
        *delivery("t_2022-10-01.csv", "2022-10-05", 4, "a", ";;;;;;;;"),
        *delivery("t_2022-02-30.csv", "2022-10-02", 6, f"{make_uuid(1)};;;;;;;;"),
    ]
}

CASES = {
    analytics.daily_metrics: (TURNOVER_TABLES, ["01|410|160|2|1|2", "08|410|80|2|2|1"]),
    analytics.metrics_by_reporting_currency: (
        TURNOVER_TABLES,
        [
            "01|410|420|160|2|1|2",
            "08|410|420|80|2|2|1",
            "02|410|430|28|1|1|1",
            "01|420|410|70|1|1|1",
        ],
    ),
    analytics.convert_at_daily_rate: (
        TURNOVER_TABLES,
        [
            "1|1|9|410|velmora|done|transfer|100|01 09:00|01 00:00|2|200",
            "2|2|9|410|velmora|done|refund|-20|01 09:00|01 00:00|2|-40",
            "3|1|9|410|velmora|done|transfer|10|08 09:00|08 00:00|3|30",
            "3|1|9|410|velmora|done|transfer|10|08 09:00|08 12:00|5|50",
        ],
    ),
    analytics.convert_at_latest_rate: (
        TURNOVER_TABLES,
        [
            "1|01 09:00|410|100|01 00:00|2|200",
            "2|01 09:00|410|-20|01 00:00|2|-40",
            "3|08 09:00|410|10|08 00:00|3|30",
            "4|02 09:00|410|7|01 00:00|2|14",
            "5|01 09:00|420|100|-|-|-",
        ],
    ),
    analytics.daily_rate_calendar: (
        {
            DDS_CURRENCIES: [
                quote("2022-10-01", "1"),
                quote("2022-10-01 12:00", "0"),
                quote("2022-10-03", "4", 430),
            ]
        },
        [
            "410|420|01|0|2|0",
            "410|420|02|0|0|1",
            "410|420|03|0|0|2",
            "430|420|03|4|1|0",
        ],
    ),
    analytics.constant_currency_turnover: (TURNOVER_TABLES, ["01|410|2|240|200|40"]),
    analytics.period_metrics: (
        TURNOVER_TABLES,
        [
            "week|2022-09-26|410|160|2|1|2",
            "week|03|410|80|2|2|1",
            "month|01|410|240|4|2|2",
            "quarter|01|410|240|4|2|2",
        ],
    ),
    analytics.turnover_cube: (
        TURNOVER_TABLES,
        [
            f"01|{currency}|{country}|{measures}"
            for currency in ("410", "-")
            for country in ("velmora", "-")
            for measures in ("transfer|280|3|1", "refund|-40|1|1", "-|240|4|2")
        ],
    ),
    analytics.turnover_trend: (
        TURNOVER_TABLES,
        ["01|410|160|160|160|-|-", "08|410|80|80|240|160|-0.5"],
    ),
    analytics.net_turnover: (
        ACCOUNT_TABLES,
        ["01|410|1|1|100|0|-", "2022-12-05|410|1|0|30|30|60"],
    ),
    analytics.top_senders: (
        TURNOVER_TABLES,
        ["01|410|1|1|280|3|1.1667", "01|410|2|2|-40|1|-0.1667"],
    ),
    analytics.turnover_concentration: (
        TURNOVER_TABLES,
        ["1|1|280|280|1.1667", "2|2|-40|240|1"],
    ),
    analytics.amount_percentiles: (
        {DDS_OPERATIONS: [payment(n, amount=10 * n) for n in range(1, 12)]},
        ["410|transfer|11|10|60|100|110|110"],
    ),
    analytics.rolling_active_senders: (
        TURNOVER_TABLES,
        ["01|2|2|2", "02|1|2|2", *(f"0{day}|0|2|2" for day in range(3, 8)), "08|1|1|2"],
    ),
    analytics.sender_cohort_retention: (
        TURNOVER_TABLES,
        ["2022-09-26|0|2|2|1", "2022-09-26|1|1|2|0.5"],
    ),
    analytics.account_activity_summary: (
        ACCOUNT_TABLES,
        ["1|01 09:00|01 09:00|1|0|1|1|410", "2|01 09:00|2022-12-05 09:00|1|2|2|1|410"],
    ),
    analytics.account_running_balance: (
        ACCOUNT_TABLES,
        [
            "1|debit|1|410|01 09:00|-100|-100",
            "1|credit|2|410|01 09:00|100|100",
            "2|debit|2|410|2022-12-05 09:00|-30|70",
            "2|credit|2|410|2022-12-05 09:00|30|100",
        ],
    ),
    analytics.monthly_account_statements: (
        ACCOUNT_TABLES,
        [
            "1|410|01|0|0|100|-100",
            "1|410|2022-11-01|-100|0|0|-100",
            "1|410|2022-12-01|-100|0|0|-100",
            "2|410|01|0|100|0|100",
            "2|410|2022-11-01|100|0|0|100",
            "2|410|2022-12-01|100|30|30|100",
        ],
    ),
    analytics.status_transitions: (
        LIFECYCLE_TABLES,
        [
            "transfer|queued|done|2|0.6667|20|30",
            "transfer|queued|-|1|0.3333|-|-",
            "transfer|done|-|2|1|-|-",
            "transfer|blocked|processing|1|1|60|60",
            "transfer|processing|-|1|1|-|-",
        ],
    ),
    analytics.settlement_latency: (LIFECYCLE_TABLES, ["01|transfer|3|2|10|30|30"]),
    analytics.open_operation_backlog: (
        LIFECYCLE_TABLES,
        ["01|410|2|105|01 12:00", "02|410|1|5|01 12:00", "03|410|2|6|01 12:00"],
    ),
    analytics.double_charges: (
        {
            DDS_OPERATIONS: [
                *(
                    payment(n, f"2022-10-01 09:{time}")
                    for n, time in enumerate(("00:00", "00:00", "01:00", "02:01"))
                ),
                payment(9, amount=5),
            ]
        },
        ["1|0|1|100|01 09:00|0", "2|1|1|100|01 09:01|60"],
    ),
    analytics.sender_velocity_alerts: (
        {
            DDS_OPERATIONS: [
                payment(n, f"2022-10-01 09:{minute}", recipient=n % 3, status="queued")
                for n, minute in enumerate(("00", "00", "05", "10", "10", "11"))
            ]
        },
        ["3|1|01 09:10|5|3", "4|1|01 09:10|5|3"],
    ),
    analytics.amount_outliers: (
        {
            DDS_OPERATIONS: [
                payment(n, amount=a)
                for n, a in enumerate((-15, 2, 3, 4, 5, 6, 7, 8, 9, 26))
            ]
        },
        ["9|1|410|26|5|2"],
    ),
    analytics.refund_matching: (
        {
            DDS_OPERATIONS: [
                payment(1, "2022-10-01", amount=50, transaction_type="purchase"),
                payment(2, "2022-10-02", amount=80, transaction_type="purchase"),
                payment(3, "2022-10-31", amount=-50, transaction_type="refund"),
                payment(4, "2022-10-31 00:01", amount=-50, transaction_type="refund"),
                payment(5, "2022-10-02", amount=-80, transaction_type="refund"),
            ]
        },
        [
            "3|31 00:00|-50|1|01 00:00|50",
            "4|31 00:01|-50|2|02 00:00|80",
            "5|02 00:00|-80|-|-|-",
        ],
    ),
    quality.dq_rate_coverage: (SOURCE_TABLES, ["4|2"]),
    quality.dq_test_account_share: (SOURCE_TABLES, ["6|2|33.3333"]),
    quality.dq_type_frequency: (SOURCE_TABLES, ["transfer|3", "-|2", "|1"]),
    quality.source_column_profile: (
        SOURCE_TABLES,
        [
            "operation_id|6|0|5|2|36",
            "account_number_from|6|1|3|2|-",
            "account_number_to|6|0|2|5|-",
            "currency_code|6|0|1|6|-",
            "country|6|0|2|5|7",
            "status|6|0|1|6|4",
            "transaction_type|6|2|2|3|8",
            "amount|6|0|1|6|-",
            "transaction_dt|6|1|2|3|-",
        ],
    ),
    quality.dq_daily_report: (
        SOURCE_TABLES,
        ["01|3|2|0|1|3|1", "02|0|0|0|0|0|0", "03|2|0|1|0|0|0"],
    ),
    quality.type_mix_drift: (SOURCE_TABLES, ["01|3|0|-|2", "03|2|3|0.5|1"]),
    quality.file_delivery_audit: (
        DELIVERY_TABLES,
        [
            "t_2022-10-01.csv|02 00:00|1|3|0|3|0",
            "t_2022-10-01.csv|05 00:00|2|2|3|1|2",
            "t_2022-02-30.csv|02 00:00|1|1|-|1|0",
        ],
    ),
    quality.reject_summary: (
        DELIVERY_TABLES,
        [
            "t_2022-10-01.csv|field_count|-|4|1|0.8",
            "t_2022-10-01.csv|null_required|operation_id|1|5|0.2",
        ],
    ),
    quality.constraint_audit: (
        {
            DDS_OPERATIONS: [
                payment(1),
                payment(1, amount=None),
                payment(2, status="x" * 31),
            ]
        },
        [
            "dds_operations|3|1|1|1",
            *(
                f"{spec.name}|0|0|0|0"
                for spec in WAREHOUSE_TABLES
                if spec != DDS_OPERATIONS
            ),
        ],
    ),
    quality.cleansing_audit: (STAGING_TABLES, ["01|7|1|1|1|2|1|1"]),
    quality.conflicting_duplicates: (
        STAGING_TABLES,
        ["1|01 09:00|3|3|2|account_number_from,country,amount"],
    ),
    quality.late_arrival_profile: (STAGING_TABLES, ["01|1|3|3|0.75", "01|3|1|4|1"]),
    quality.inconsistent_operations: (
        LIFECYCLE_TABLES,
        ["4|03 08:00|2|False|False|True|True"],
    ),
    quality.spelling_variants: (TURNOVER_TABLES, ["status|Done|1|done|5"]),
    quality.suspect_rates: (
        TURNOVER_TABLES,
        [
            "410|01 00:00|2|-|0.7|False|True|2|160",
            "410|08 00:00|3|2|-|True|False|1|30",
            "410|08 12:00|5|3|-|True|False|1|50",
        ],
    ),
    quality.conversion_coverage: (
        TURNOVER_TABLES,
        [
            "01|410|2|80|1|0|0",
            "01|420|1|100|0|1|0",
            "02|410|1|7|0|1|0",
            "08|410|1|10|2|0|1",
        ],
    ),
    quality.reconcile_mart: (
        TURNOVER_TABLES,
        [
            "01|410|stale|160|160|2|2|0",
            "03|700|orphan|5|-|1|-|-5",
            "08|410|missing|-|80|-|2|80",
        ],
    ),
    quality.restate_corrected_rates: (TURNOVER_TABLES, ["08|410|1|80|90|10"]),
}


@pytest.mark.parametrize("query", CASES)
def test_report_returns_expected_rows(spark, tmp_path, query):
    tables, expected = CASES[query]
    actual = [
        "|".join(map(shown, row))
        for row in query(spark, write_tables(tmp_path, tables)).collect()
    ]
    normalize_order = list if query is quality.dq_type_frequency else sorted
    assert normalize_order(actual) == normalize_order(expected)


def test_every_report_has_a_case():
    report_modules = (analytics.__name__, quality.__name__)
    assert CASES.keys() == {
        query
        for query in named_queries().values()
        if query.__module__ in report_modules
    }
