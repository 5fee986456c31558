"""Row predicates shared by cleansing and the data quality reports, which must apply the same rules."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from ledgerflow.domain import SENDER


def any_null(columns: Iterable[str]) -> Column:
    return reduce(operator.or_, (col(name).isNull() for name in columns), lit(False))


def has_status(*statuses: str) -> Column:
    return col("status").isin(*statuses)


def has_type(*types: str) -> Column:
    return col("transaction_type").isin(*types)


def from_test_account() -> Column:
    """Match test senders, which have negative account numbers. Sender 0 is neither test nor real."""
    return col(SENDER) < 0


def from_real_account() -> Column:
    """Match senders with positive account numbers. Only these rows are loaded into the detail layer."""
    return col(SENDER) > 0
