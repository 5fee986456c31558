"""Schema definitions for the source, staging, detail and mart tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


@dataclass(frozen=True)
class Field:
    """A column definition, with constraints that Spark's data types cannot express."""

    name: str
    dtype: str
    required: bool = False
    is_uuid: bool = False
    max_length: int | None = None
    second_digits: int | None = None


class FileLayout(Enum):
    """Strategy for splitting a day partition into individually sorted files."""

    BALANCED = "files of even size, as many as the day needs"
    RANGED = "files that hold consecutive ranges of the sort order; costs one more pass"
    SINGLE_FILE = (
        "one file, for tables whose days don't grow with the number of payments"
    )


@dataclass(frozen=True)
class TableSpec:
    """The schema, key and storage layout of a table.

    Rows are partitioned by the date of ``time_column``. Without a time column, all rows go to the
    null partition, and the table may instead be bucketed by a hash of the ``bucket_by`` column.
    """

    name: str
    fields: tuple[Field, ...]
    time_column: str | None = None
    key: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    layout: FileLayout = FileLayout.BALANCED
    bucket_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.dtype}" for field in self.fields)

    @property
    def day(self) -> Column:
        return (
            (col(self.time_column) if self.time_column else lit(None))
            .cast("date")
            .alias("day")
        )


@dataclass(frozen=True)
class Feed:
    """Configuration for ingesting a source table into staging. ``fields`` are matched by position."""

    name: str
    source: TableSpec
    fields: tuple[Field, ...]
    staging: TableSpec
    rejects: TableSpec
    id_order: tuple[str, ...] = ()


def optional(**dtypes: str) -> tuple[Field, ...]:
    """Build nullable fields from ``name="type"`` pairs."""
    return tuple(Field(name, dtype) for name, dtype in dtypes.items())


def required(*fields: Field, **dtypes: str) -> tuple[Field, ...]:
    """Return ``fields`` followed by fields built from ``name="type"`` pairs, all marked non-nullable."""
    return tuple(
        replace(field, required=True) for field in (*fields, *optional(**dtypes))
    )


# Payment and rate schemas, in the column order of the source tables and input files.
PAYMENT_FIELDS = (
    Field("operation_id", "string", required=True, is_uuid=True),
    Field("account_number_from", "bigint"),
    Field("account_number_to", "bigint"),
    Field("currency_code", "int"),
    Field("country", "string", max_length=30),
    Field("status", "string", max_length=30),
    Field("transaction_type", "string", max_length=30),
    Field("amount", "bigint"),
    Field("transaction_dt", "timestamp_ntz", second_digits=3),
)
RATE_FIELDS = (
    Field("date_update", "timestamp_ntz", second_digits=0),
    Field("currency_code", "int"),
    Field("currency_code_with", "int"),
    Field("currency_with_div", "decimal(5,3)"),
)

PAYMENT_COLUMNS = [field.name for field in PAYMENT_FIELDS]
PAYMENT_KEY = ["operation_id", "transaction_dt"]
PAYMENT_VALUES = [name for name in PAYMENT_COLUMNS if name not in PAYMENT_KEY]
CURRENCY_PAIR = ["currency_code", "currency_code_with"]
RATE_KEY = [*CURRENCY_PAIR, "date_update"]

SRC_TRANSACTIONS = TableSpec(
    "src_transactions",
    optional(**{field.name: field.dtype for field in PAYMENT_FIELDS}),
    time_column="transaction_dt",
)
SRC_CURRENCIES = TableSpec(
    "src_currencies",
    optional(
        date_update="timestamp_ntz",
        currency_code="int",
        currency_code_with="int",
        currency_with_div="decimal(12,6)",
    ),
    time_column="date_update",
)

_LINE_FIELDS = required(
    line_id="bigint", file_name="string", received_at="timestamp_ntz", line="string"
)
TRANSACTION_LINES = TableSpec(
    "transaction_lines", _LINE_FIELDS, time_column="received_at"
)
CURRENCY_LINES = TableSpec("currency_lines", _LINE_FIELDS, time_column="received_at")

STG_TRANSACTIONS = TableSpec(
    "stg_transactions",
    PAYMENT_FIELDS + required(loaded_at="timestamp_ntz"),
    time_column="transaction_dt",
    sort_by=("operation_id",),
)
STG_CURRENCIES = TableSpec(
    "stg_currencies",
    required(id="bigint") + RATE_FIELDS,
    time_column="date_update",
    sort_by=("id",),
    layout=FileLayout.SINGLE_FILE,
)

LINEAGE_FIELDS = optional(line_id="bigint", file_name="string")
# STG_TRANSACTIONS plus each row's source line and file, where known. Jobs write with this schema.
TRANSACTIONS_WITH_LINEAGE = replace(
    STG_TRANSACTIONS, fields=STG_TRANSACTIONS.fields + LINEAGE_FIELDS
)

ERROR_FIELDS = LINEAGE_FIELDS + optional(
    raw_line="string", reason="string", column_name="string"
)
# Each rejected row records its load and its source file or source day. Rejects are partitioned by load date.
_REJECT_FIELDS = ERROR_FIELDS + optional(
    source_day="date", load_id="string", loaded_at="timestamp_ntz"
)
TRANSACTION_REJECTS = TableSpec(
    "stg_transactions_rejects", _REJECT_FIELDS, time_column="loaded_at"
)
CURRENCY_REJECTS = TableSpec(
    "stg_currencies_rejects", _REJECT_FIELDS, time_column="loaded_at"
)

DDS_OPERATIONS = TableSpec(
    "dds_operations",
    required(*PAYMENT_FIELDS),
    time_column="transaction_dt",
    key=tuple(PAYMENT_KEY),
    sort_by=("transaction_dt",),
)
# DDS_OPERATIONS plus each row's load timestamp, which is null for rows inserted directly.
OPERATIONS_WITH_LINEAGE = replace(
    DDS_OPERATIONS, fields=DDS_OPERATIONS.fields + optional(loaded_at="timestamp_ntz")
)
DDS_CURRENCIES = TableSpec(
    "dds_currencies",
    optional(id="bigint") + required(*RATE_FIELDS),
    time_column="date_update",
    key=tuple(RATE_KEY),
    sort_by=("id",),
    layout=FileLayout.SINGLE_FILE,
)

CDM_GLOBAL_METRICS = TableSpec(
    "cdm_global_metrics",
    required(
        date_update="date",
        currency_from="int",
        amount_total="decimal(17,3)",
        cnt_transactions="bigint",
        avg_transactions_per_account="decimal(17,3)",
        cnt_accounts_make_transactions="bigint",
    ),
    time_column="date_update",
    key=("date_update", "currency_from"),
    sort_by=("currency_from",),
    layout=FileLayout.SINGLE_FILE,
)

WAREHOUSE_TABLES = (
    STG_TRANSACTIONS,
    STG_CURRENCIES,
    DDS_OPERATIONS,
    DDS_CURRENCIES,
    CDM_GLOBAL_METRICS,
)
# The warehouse tables with their full stored schemas, including lineage columns, for jobs that move rows.
STORED_TABLES = (
    TRANSACTIONS_WITH_LINEAGE,
    STG_CURRENCIES,
    OPERATIONS_WITH_LINEAGE,
    DDS_CURRENCIES,
    CDM_GLOBAL_METRICS,
)
REJECT_TABLES = (TRANSACTION_REJECTS, CURRENCY_REJECTS)

PAYMENT_FEED = Feed(
    "transactions",
    SRC_TRANSACTIONS,
    PAYMENT_FIELDS,
    TRANSACTIONS_WITH_LINEAGE,
    TRANSACTION_REJECTS,
)
# Lower rates get lower IDs, and deduplication keeps the lowest ID, so each load's result is deterministic.
RATE_FEED = Feed(
    "currencies",
    SRC_CURRENCIES,
    RATE_FIELDS,
    STG_CURRENCIES,
    CURRENCY_REJECTS,
    id_order=("currency_with_div", *RATE_KEY),
)
FEEDS = (PAYMENT_FEED, RATE_FEED)
