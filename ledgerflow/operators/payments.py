"""Views of the detail table, which holds one row for each status that an operation reached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerflow.domain import DONE, RECIPIENT, SENDER, TRANSFER
from ledgerflow.functions.predicates import has_status, has_type
from ledgerflow.functions.times import to_day
from ledgerflow.operators.cleanse import get_first_per_key


def done_rows(operations: DataFrame) -> DataFrame:
    """Return all completed rows with a ``day`` column. An operation completed twice appears twice."""
    return operations.filter(has_status(DONE)).withColumn(
        "day", to_day("transaction_dt")
    )


def get_earliest_records(operations: DataFrame) -> DataFrame:
    """Return the earliest row for each operation."""
    return get_first_per_key(operations, ["operation_id"], ["transaction_dt"])


def payments(operations: DataFrame) -> DataFrame:
    """Return the earliest completed row for each operation. Later rows, including reversals, are ignored."""
    return get_earliest_records(operations.filter(has_status(DONE))).drop("status")


def filter_completed_transfers(operations: DataFrame) -> DataFrame:
    """Return completed transfer rows, excluding self-transfers."""
    return operations.filter(
        has_status(DONE) & has_type(TRANSFER) & (col(SENDER) != col(RECIPIENT))
    )
