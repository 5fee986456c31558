"""Helpers for building small test tables. All accounts, places and amounts are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schema
from ledgerflow.schema import TableSpec

INPUT_TABLES = (
    schema.SRC_TRANSACTIONS,
    schema.SRC_CURRENCIES,
    schema.TRANSACTION_LINES,
    schema.CURRENCY_LINES,
    *schema.WAREHOUSE_TABLES,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,3)": pa.decimal128(5, 3),
    "decimal(12,6)": pa.decimal128(12, 6),
    "decimal(17,3)": pa.decimal128(17, 3),
}


class Stopped(Exception):
    """Raised to simulate an application crash."""


def at(timestamp: str | datetime | None) -> datetime | None:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def make_uuid(number: int) -> str:
    return f"00000000-0000-4000-8000-{number:012x}"


def payment(
    operation_number: int,
    timestamp: str | datetime | None = "2022-10-01 09:00",
    sender=1,
    recipient=9,
    **overrides,
) -> dict:
    return {
        "operation_id": make_uuid(operation_number),
        "account_number_from": sender,
        "account_number_to": recipient,
        "currency_code": 410,
        "country": "velmora",
        "status": "done",
        "transaction_type": "transfer",
        "amount": 100,
        "transaction_dt": at(timestamp),
        "loaded_at": at("2023-01-02 00:00:00"),
        **overrides,
    }


def quote(
    timestamp: str | datetime | None, rate: str | None, code=410, into=420, **overrides
) -> dict:
    return {
        "id": 1,
        "date_update": at(timestamp),
        "currency_code": code,
        "currency_code_with": into,
        "currency_with_div": None if rate is None else Decimal(rate),
        **overrides,
    }


def metric(
    day: str,
    currency: int,
    total: str,
    pairs: int = 1,
    per_sender: str = "1",
    sender_count: int = 1,
) -> dict:
    values = (
        at(day).date(),
        currency,
        Decimal(total),
        pairs,
        Decimal(per_sender),
        sender_count,
    )
    return dict(zip(schema.CDM_GLOBAL_METRICS.columns, values))


def _to_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((field.name, _ARROW_TYPES[field.dtype]) for field in spec.fields),
    )


def make_dataframe(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of ``spec``, ignoring row keys that are not in the schema."""
    return spark.createDataFrame(_to_arrow_table(spec, rows), spec.ddl)


def write_tables(
    output_dir: Path, tables: Mapping[TableSpec, Iterable[Mapping]]
) -> str:
    """Write every input table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for spec in INPUT_TABLES:
        pq.write_table(
            _to_arrow_table(spec, tables.get(spec, ())),
            output_dir / f"{spec.name}.parquet",
        )
    return str(output_dir)


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def to_multiset(spec: TableSpec, rows: Iterable[Mapping]) -> Counter:
    return Counter(tuple(row[name] for name in spec.columns) for row in rows)


def values(df: DataFrame, column: str) -> list:
    return sorted(row[column] for row in df.select(column).collect())
