"""Small edge-case tables with ties, boundary values and hot keys. All values and malformed lines are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from ledgerflow import schema
from tests.rows import at, metric, payment, quote, make_uuid

# Day, month and year boundaries, dates that jobs treat specially, and hours skipped or repeated by DST.
_BASE_TIMESTAMPS = [
    at(timestamp)
    for timestamp in (
        "2021-12-31 23:59:00",
        "2022-03-13 02:30:00",
        "2022-09-30 23:50:00",
        "2022-10-01 00:00:00",
        "2022-10-31 23:30:00",
        "2022-11-06 01:30:00",
        "2022-11-15 23:00:00",
        "2022-11-15 23:59:59.999",
        "2022-12-31 23:59:00",
    )
]
# Offsets match the time thresholds in business rules exactly; jitter moves them just off the boundary.
_TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1, 60, 600, 1800, 3600, 48 * 3600, 168 * 3600, 720 * 3600)
]
_TIME_JITTERS = [timedelta(0)] * 4 + [
    timedelta(microseconds=1),
    timedelta(microseconds=500),
    timedelta(milliseconds=-1),
]
_CURRENCIES = [410, 410, 410, 420, 430, 450, 460]
_STATUSES = ["done"] * 5 + [
    "queued",
    "queued",
    "processing",
    "blocked",
    "reversed",
    "Done",
    "done ",
]
_TYPES = (
    ["transfer"] * 4
    + ["purchase"] * 3
    + ["refund", "refund", "cash_out", "bill", "transfer "]
)
_COUNTRIES = [
    "velmora",
    " velmora ",
    "a;b",
    '"marn"',
    "NULL",
    "back\\slash",
    "～",
    "\U0001d4b1" + "é" * 29,
]
_SOURCE_TEXTS = [
    "",
    "x" * 31,
    "two\nlines",
    "carriage\rreturn",
    "next\u0085line",
    ";",
    '"',
]
_RATES_TO_ROUND = ["1.000500", "-1.000500", "99.999499", "99.999500"]
_MALFORMED_FIELDS = [
    *[
        "",
        '""',
        " ",
        '"',
        '"a"b',
        'a"b',
        '"a;b"',
        '"4"',
        " 4 ",
        '" 4"',
        "\t4",
        "4.0",
        "4.00",
        "4.5",
        "+4",
        "-0",
        "007",
    ],
    *[
        "2147483647",
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
        "1e3",
        "٤",
        "4 ",
        "x" * 31,
    ],
    *[
        "99.9994",
        "99.9995",
        "-1.0005",
        ".5",
        "nan",
        "2022-02-29 10:00:00",
        "2020-02-29 10:00:00",
        "2022-10-01",
    ],
    *[
        "2022-10-01 24:00:00",
        "2022-10-01 23:59:60",
        "2022-10-01T10:00:00",
        "2022-10-01 23:59:59.9995",
    ],
    *[
        "2022-10-01 10:00:00.1234567",
        "2022-10-01 10:00:00.",
        "2022-03-13 02:30:00.5",
        make_uuid(0xABC).upper(),
    ],
]


def generate_edge_case_tables(seed: int) -> dict[schema.TableSpec, list[dict]]:
    rng = random.Random(seed)
    operations = _deduplicate(
        [_random_payment(rng) for _ in range(900)], schema.PAYMENT_KEY
    )
    rates = _deduplicate(
        [_random_quote(rng, id=rng.choice([None, 1, 2])) for _ in range(300)],
        schema.RATE_KEY,
    )

    load_times = [at("2023-01-02 00:10:00") + timedelta(hours=13 * i) for i in range(6)]
    duplicate_payments = [
        {**row, **rng.choice([{}, {}, {"amount": 7}])}
        for row in rng.choices(operations, k=150)
    ]
    staged_payments = [
        *duplicate_payments,
        *(_random_payment(rng) for _ in range(250)),
        *[_random_payment(rng)] * 200,
    ]
    staged_payments = [
        {
            **_inject_nulls(rng, row),
            "operation_id": row["operation_id"],
            "loaded_at": rng.choice(load_times),
        }
        for row in staged_payments
    ]
    staged_payments += [
        payment(9000 + day, f"2023-03-0{day}", sender)
        for day, sender in enumerate([1, None, 0], start=1)
    ]
    duplicate_rates = [
        {**row, "currency_with_div": _random_quote(rng)["currency_with_div"]}
        for row in rng.choices(rates, k=80)
    ]
    staged_rates = [*duplicate_rates, *(_random_quote(rng) for _ in range(80))]

    source_payments = [_random_source_payment(rng) for _ in range(400)]
    source_rates = [
        _inject_nulls(rng, _random_quote(rng, _RATES_TO_ROUND)) for _ in range(300)
    ]
    mart = [
        metric(day, code, "5")
        for day in ("2022-09-30", "2022-11-15")
        for code in (410, 700)
    ]
    return {
        schema.SRC_TRANSACTIONS: source_payments
        + rng.choices(source_payments, k=40)
        + [source_payments[0]] * 200,
        schema.SRC_CURRENCIES: source_rates + rng.choices(source_rates, k=20),
        schema.TRANSACTION_LINES: _generate_lines(
            rng, schema.PAYMENT_FEED, [_random_payment(rng) for _ in range(40)]
        ),
        schema.CURRENCY_LINES: _generate_lines(
            rng, schema.RATE_FEED, [_random_quote(rng) for _ in range(40)]
        ),
        schema.STG_TRANSACTIONS: staged_payments,
        schema.STG_CURRENCIES: [
            {**_inject_nulls(rng, row), "id": 3 * i - 50}
            for i, row in enumerate(staged_rates)
        ],
        schema.DDS_OPERATIONS: operations + _extreme_payments(),
        schema.DDS_CURRENCIES: rates,
        schema.CDM_GLOBAL_METRICS: mart,
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return (
        rng.choice(_BASE_TIMESTAMPS)
        + rng.choice(_TIME_OFFSETS)
        + rng.choice(_TIME_JITTERS)
    )


def _random_payment(rng: random.Random) -> dict:
    """Generate a random payment, skewed toward one operation ID, one sender and one account pair."""
    is_hot_pair = rng.random() < 0.35
    return payment(
        0 if rng.random() < 0.3 else rng.randrange(450),
        _random_timestamp(rng),
        sender=1 if is_hot_pair else rng.randint(-1, 7),
        recipient=2 if is_hot_pair else rng.randint(-1, 7),
        currency_code=rng.choice(_CURRENCIES),
        country=rng.choice(_COUNTRIES),
        status=rng.choice(_STATUSES),
        transaction_type=rng.choice(_TYPES),
        amount=rng.choice([-30, -10, 0, 10, 10, 20, 30, 40, 5_000_000_000]),
    )


def _extreme_payments() -> list[dict]:
    """Return payments whose amounts overflow 64 bits when summed or negated, in a currency with no rates."""
    amounts = [2**63 - 1, 2**63 - 1, -(2**63), *range(9)]
    return [
        payment(
            8000 + i,
            f"2022-10-02 10:{i:02d}",
            currency_code=999,
            amount=amount,
            transaction_type=transaction_type,
        )
        for i, amount in enumerate(amounts)
        for transaction_type in ["refund" if amount < 0 else "purchase"]
    ]


def _random_source_payment(rng: random.Random) -> dict:
    row = _random_payment(rng)
    if rng.random() < 0.2:
        row[rng.choice(["operation_id", "country", "status", "transaction_type"])] = (
            rng.choice(_SOURCE_TEXTS)
        )
    elif rng.random() < 0.2:
        row["operation_id"] = row["operation_id"].upper()
    return _inject_nulls(rng, row)


def _random_quote(rng: random.Random, extra_rates=(), **overrides) -> dict:
    rate = rng.choice(
        ["0.000", "-0.500", "0.900", "1.000", "1.100", "1.101", "9.999", *extra_rates]
    )
    return quote(
        _random_timestamp(rng),
        rate,
        rng.choice(_CURRENCIES),
        rng.choice([420, 420, *_CURRENCIES]),
        **overrides,
    )


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.02 else value for name, value in row.items()}


def _deduplicate(rows: list[dict], key_columns: list[str]) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def _generate_lines(
    rng: random.Random, feed: schema.Feed, rows: list[dict]
) -> list[dict]:
    file_names = [
        f"{feed.name}_2022-10-01.csv",
        f"{feed.name}_2022-02-30.csv",
        "_odd name/[é]*=%41.csv",
        "",
    ]
    arrival_times = [
        at("2022-10-02 00:03:00") + timedelta(hours=20 * i) for i in range(4)
    ]
    return [
        {
            "line_id": line_id,
            "file_name": rng.choice(file_names),
            "received_at": rng.choice(arrival_times),
            "line": _generate_line(
                rng, [str(row[field.name]) for field in feed.fields]
            ),
        }
        for line_id, row in enumerate(rng.choices(rows, k=1500))
    ]


def _generate_line(rng: random.Random, values: list[str]) -> str:
    fields = [
        '"' + value.replace('"', '""') + '"' if ";" in value or '"' in value else value
        for value in values
    ]
    if rng.random() < 0.6:
        fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
    line = ";".join(fields)
    return rng.choice(
        [line] * 12
        + ["", line + ";", line + ';""', line + ";x", line[:40], ",".join(fields)]
    )
