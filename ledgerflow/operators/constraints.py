"""Checks for not-null and primary key constraints, which Parquet tables don't enforce."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, raise_error, when

from ledgerflow.functions.predicates import any_null
from ledgerflow.schema import TableSpec


class ConstraintViolation(Exception):
    """Raised when a batch violates a constraint. None of its rows are written."""


def count_violations_by_day(
    batch: DataFrame, spec: TableSpec, existing: DataFrame | None = None
) -> DataFrame:
    """Count input rows, rows with nulls in required columns, duplicate keys and keys already in ``existing``, per day."""
    key = list(spec.key)
    key_counts = batch.groupBy(*key).agg(
        count("*").alias("copies"), count_if(any_null(spec.required)).alias("with_null")
    )
    if existing is None:
        key_counts = key_counts.withColumn("is_held", lit(False))
    else:
        key_counts = key_counts.join(
            existing.select(*key, lit(True).alias("is_held")), key, "left"
        )
    return key_counts.groupBy(spec.day).agg(
        F.sum("copies").alias("offered_rows"),
        F.sum("with_null").alias("null_rows"),
        count_if(col("copies") > 1).alias("repeated_keys"),
        count_if("is_held").alias("held_keys"),
    )


def validate_batch_days(batch: DataFrame, spec: TableSpec) -> set[date]:
    """Return the days present in ``batch``. Raise on a null in a required column or a duplicate key."""
    report = count_violations_by_day(batch, spec).collect()
    null_rows = sum(row.null_rows for row in report)
    duplicate_keys = sum(row.repeated_keys for row in report)
    if null_rows or duplicate_keys:
        raise ConstraintViolation(
            f"{spec.name}: {null_rows} rows with nulls, {duplicate_keys} repeated keys"
        )
    return {row.day for row in report}


@contextmanager
def enforced(rows: DataFrame, spec: TableSpec) -> Iterator[DataFrame]:
    """Yield ``rows`` with inline checks that fail the job on a null in a required column or a duplicate key.

    This needs no extra pass over the data, and no shuffle or sort if the rows were just deduplicated by key.
    """
    error_message = f"{spec.name}: a row has a null or repeats a key"
    rows_per_key = count("*").over(Window.partitionBy(*spec.key))
    is_invalid = any_null(spec.required) | (col("_copies") > 1)
    constraint_check = when(is_invalid, raise_error(error_message)).otherwise(True)
    try:
        yield rows.withColumn("_copies", rows_per_key).filter(constraint_check).drop(
            "_copies"
        )
    except Exception as exc:
        if error_message in str(exc):
            raise ConstraintViolation(error_message) from exc
        raise
