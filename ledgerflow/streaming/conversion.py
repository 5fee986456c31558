"""Currency conversion of a payment stream using a stream of exchange rates."""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.domain import RATE, REPORTING_CURRENCY
from ledgerflow.functions.money import convert_amount
from ledgerflow.operators.conversion import CURRENCY_DAY_KEY, select_quotes_for_currency
from ledgerflow.operators.payments import done_rows
from ledgerflow.schema import FileLayout, TableSpec, required
from ledgerflow.session import run_concurrently
from ledgerflow.sources.manifest import CommitMarker
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.runtime import start_job

CONVERTED_PAYMENTS = TableSpec(
    "converted_payments",
    required(
        operation_id="string",
        transaction_dt="timestamp_ntz",
        rate_time="timestamp_ntz",
        currency_code="int",
        amount="bigint",
        amount_usd="decimal(26,3)",
    ),
    time_column="transaction_dt",
)
SEEN_PAYMENTS = TableSpec(
    "conversion_seen_payments",
    required(
        day="date",
        currency_code="int",
        operation_id="string",
        transaction_dt="timestamp_ntz",
        amount="bigint",
    ),
    time_column="day",
)
SEEN_QUOTES = TableSpec(
    "conversion_seen_quotes",
    required(
        day="date",
        currency_code="int",
        rate_time="timestamp_ntz",
        currency_with_div="decimal(5,3)",
    ),
    time_column="day",
    layout=FileLayout.SINGLE_FILE,
)
_WRITER = "paired_versions"


def convert_payments(
    warehouse: Warehouse,
    operations: DataFrame,
    rates: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Join completed payments to quotes on currency and day, appending each match once both sides have arrived.

    Quotes can arrive arbitrarily late, so Spark's stream-stream join would keep every payment in
    executor state, with all rows for a currency and day in one task. Instead, both sides are stored
    in day-partitioned tables, and each micro-batch is joined only with the partitions it touches.
    """

    def process_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        is_quote = col("rate_time").isNotNull()
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse[SEEN_PAYMENTS].append, batch_df.filter(~is_quote), marker
            ),
            partial(warehouse[SEEN_QUOTES].append, batch_df.filter(is_quote), marker),
        )
        _append_new_pairs(warehouse)

    completed_df = done_rows(operations).select(*SEEN_PAYMENTS.columns)
    events = completed_df.unionByName(
        select_quotes_for_currency(rates, REPORTING_CURRENCY), allowMissingColumns=True
    )
    return start_job("convert_payments", events, warehouse, process_batch, every)


def _append_new_pairs(warehouse: Warehouse) -> None:
    """Incrementally join payments and quotes, recording both input versions in the output's commit marker."""
    payments, quotes, converted = (
        warehouse[spec] for spec in (SEEN_PAYMENTS, SEEN_QUOTES, CONVERTED_PAYMENTS)
    )
    last_payments_version, last_quotes_version = json.loads(
        converted.last_token(_WRITER) or "[0, 0]"
    )
    new_payments = payments.read(since=last_payments_version)
    new_quotes = quotes.read(since=last_quotes_version)
    day_quotes = quotes.read(payments.days(since=last_payments_version))
    old_payments = payments.read(
        quotes.days(since=last_quotes_version), until=last_payments_version
    )
    pairs = new_payments.join(day_quotes, CURRENCY_DAY_KEY).unionByName(
        old_payments.join(new_quotes, CURRENCY_DAY_KEY)
    )
    marker = CommitMarker(_WRITER, json.dumps([payments.version(), quotes.version()]))
    converted.append(
        pairs.withColumn("amount_usd", convert_amount("amount", RATE)),
        marker,
        regroup=False,
    )
