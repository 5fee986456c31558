"""Inserts and upserts for tables with a primary key.

Every key includes the table's time column, so a batch is compared only with the day partitions it touches.
The input DataFrame is evaluated more than once, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, when

from ledgerflow.days import is_on_days
from ledgerflow.operators.constraints import (
    ConstraintViolation,
    validate_batch_days,
    enforced,
    count_violations_by_day,
)
from ledgerflow.operators.day_parts import repartition_by_day_part, get_partitioned_key
from ledgerflow.scratch import materialize_with_metric
from ledgerflow.sources.table import DayTable, collect_partition_days


def insert(table: DayTable, df: DataFrame) -> None:
    """Append ``df`` atomically. A NOT NULL violation, duplicate key or existing key rejects the whole batch."""
    existing_df = table.read(validate_batch_days(df, table.spec))
    if conflicts := df.join(existing_df, list(table.spec.key), "left_semi").count():
        raise ConstraintViolation(
            f"{table.spec.name}: {conflicts} keys are already held"
        )
    table.append(df)


def insert_new(
    table: DayTable,
    df: DataFrame,
    clean: Callable[..., DataFrame] = lambda df: df,
    days: set[date | None] | None = None,
    in_parts: bool = False,
) -> None:
    """Append the rows of ``clean(df)`` that have new keys. Existing rows are unchanged, so this is idempotent.

    Cleaning, validation and writing run in one pass. ``clean`` may drop rows but must not change the time
    column, and any remaining NOT NULL violation or duplicate key rejects the whole batch. If all
    ``days`` in the input are known, pass them to avoid an extra scan.

    With ``in_parts``, loading several days that are all new takes one shuffle instead of two. ``clean`` must
    then accept the ``key`` to deduplicate by, preserve the columns, and leave already clean rows unchanged.
    """
    key = list(table.spec.key)
    days = collect_partition_days(df, table.spec) if days is None else days
    existing_keys = table.read(days).select(*key, lit(True).alias("_held"))
    all_days_new = not table.folders(days)
    if in_parts and all_days_new and len(days) > 1:
        spec = replace(table.spec, key=get_partitioned_key(table.spec))
        regroup = False
        cleaned_df = clean(
            repartition_by_day_part(df, table.spec, days - {None}, clean), key=spec.key
        )
    else:
        spec = table.spec
        regroup = not (all_days_new and len(days) == 1)
        cleaned_df = clean(df)
    with enforced(cleaned_df, spec) as batch_df:
        # Avoid an anti join: Spark would push it below the deduplication, where duplicate keys still cause skew.
        new_df = batch_df.join(existing_keys, key, "left").filter(col("_held").isNull())
        table.append(new_df, regroup=regroup)


def upsert(table: DayTable, df: DataFrame) -> None:
    """Update existing rows whose key is in ``df`` and insert rows with new keys. Nothing is deleted."""
    days = validate_batch_days(df, table.spec)
    unchanged_df = table.read(days).join(df, list(table.spec.key), "left_anti")
    table.replace_days(days, unchanged_df.unionByName(df.select(*table.spec.columns)))


def insert_valid_days(table: DayTable, df: DataFrame) -> DataFrame:
    """Validate each day of ``df`` independently, appending or rejecting all of that day's rows.

    Return one row per day with its violation counts and an ``appended`` flag.
    """
    existing_df = table.read(collect_partition_days(df, table.spec))
    violation_count = col("null_rows") + col("repeated_keys") + col("held_keys")
    report, valid_days = materialize_with_metric(
        count_violations_by_day(df, table.spec, existing_df).withColumn(
            "appended", violation_count == 0
        ),
        collect_list(when(col("appended"), col("day"))),
    )
    if valid_days:
        table.append(df.filter(is_on_days(table.spec.time_column, valid_days)))
    return report
