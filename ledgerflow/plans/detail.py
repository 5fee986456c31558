"""Load the detail layer from staging, dropping incomplete rows and deduplicating by key."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit, struct, when

from ledgerflow.days import EVERY_DAY, DayRange, is_on_days
from ledgerflow.domain import SENDER
from ledgerflow.functions.predicates import from_real_account
from ledgerflow.operators.cleanse import clean_payments, clean_rates
from ledgerflow.schema import (
    DDS_CURRENCIES,
    DDS_OPERATIONS,
    PAYMENT_COLUMNS,
    PAYMENT_KEY,
    PAYMENT_VALUES,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
    OPERATIONS_WITH_LINEAGE,
    TableSpec,
    required,
)
from ledgerflow.scratch import materialize
from ledgerflow.session import run_concurrently
from ledgerflow.sources.keyed import insert_new, insert_valid_days, upsert
from ledgerflow.sources.table import collect_partition_days
from ledgerflow.sources.warehouse import Warehouse

# Superseded detail rows. ``detail_version`` is the last detail table version that contained the row.
OPERATION_HISTORY = replace(
    DDS_OPERATIONS,
    name="dds_operations_history",
    fields=DDS_OPERATIONS.fields + required(detail_version="bigint"),
    key=(*PAYMENT_KEY, "detail_version"),
)


def load_operations(
    warehouse: Warehouse, staged: DataFrame, days: DayRange = EVERY_DAY
) -> None:
    """Clean the staged payments for ``days`` and insert those with new keys. Existing rows are never updated."""
    insert_new(
        warehouse[OPERATIONS_WITH_LINEAGE],
        staged.filter(days.covers("transaction_dt")),
        clean_payments,
    )


def load_rates(
    warehouse: Warehouse, staged: DataFrame, days: DayRange = EVERY_DAY
) -> None:
    """Clean the staged rates for ``days`` and insert those with new keys, preserving their staging IDs."""
    insert_new(
        warehouse[DDS_CURRENCIES],
        staged.filter(days.covers("date_update")),
        clean_rates,
    )


def load_detail(warehouse: Warehouse, days: DayRange) -> None:
    """Load both detail tables from the warehouse's staging tables."""

    def load_table(
        staging_spec: TableSpec,
        detail_spec: TableSpec,
        clean: Callable[..., DataFrame],
        in_parts: bool,
    ) -> None:
        staged_days = {day for day in warehouse[staging_spec].days() if day in days}
        insert_new(
            warehouse[detail_spec],
            warehouse[staging_spec].read(staged_days),
            clean,
            staged_days,
            in_parts,
        )

    run_concurrently(
        warehouse.spark,
        partial(
            load_table,
            STG_TRANSACTIONS,
            OPERATIONS_WITH_LINEAGE,
            clean_payments,
            in_parts=True,
        ),
        partial(
            load_table, STG_CURRENCIES, DDS_CURRENCIES, clean_rates, in_parts=False
        ),
    )


def load_validated_daily_batches(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Insert each daily batch that satisfies the detail table's constraints, and report every attempt.

    The first attempt only filters out test accounts. A rejected day is retried once with incomplete
    rows and duplicates removed. All days are processed together in these two passes.
    """
    detail = warehouse[OPERATIONS_WITH_LINEAGE]
    candidates_df = staged.filter(
        EVERY_DAY.covers("transaction_dt")
        & (from_real_account() | col(SENDER).isNull())
    )
    days = collect_partition_days(candidates_df, DDS_OPERATIONS)

    def build_attempt_report(attempt: int, report_df: DataFrame) -> DataFrame:
        stored_counts_df = (
            detail.read(days)
            .groupBy(detail.spec.day)
            .agg(count("*").alias("stored_rows"))
        )
        joined_df = report_df.join(stored_counts_df, "day", "left").fillna(0)
        return joined_df.select(
            "day", lit(attempt).alias("attempt"), *joined_df.columns[1:]
        )

    report_df = insert_valid_days(detail, candidates_df)
    first_attempt_df = build_attempt_report(1, report_df)
    rejected_days_df = report_df.filter(~col("appended")).select("day")
    is_rejected_day = is_on_days(
        "transaction_dt", (row.day for row in rejected_days_df.collect())
    )
    report_df = insert_valid_days(
        detail, materialize(clean_payments(candidates_df.filter(is_rejected_day)))
    )
    # A day with no complete rows produces an empty batch, which counts as accepted.
    return first_attempt_df.unionByName(
        build_attempt_report(
            2, rejected_days_df.join(report_df, "day", "left").fillna(True, "appended")
        )
    )


def apply_corrections(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert staged payments into the detail table, using the latest load for each key.

    Superseded rows are written to the history table first, so an interrupted run never loses them.
    Returns the changed keys, with ``change_kind`` set to 'inserted' or 'updated'.
    """
    detail = warehouse[OPERATIONS_WITH_LINEAGE]
    existing_df = detail.read(collect_partition_days(staged, STG_TRANSACTIONS))
    existing_df = existing_df.select(
        *PAYMENT_KEY,
        struct(*PAYMENT_VALUES).alias("held"),
        col("loaded_at").alias("brought_at"),
    )
    latest_df = clean_payments(staged, prefer=[desc("loaded_at")])
    is_changed = ~col("held").eqNullSafe(struct(*PAYMENT_VALUES))
    changes_df = materialize(
        latest_df.join(existing_df, PAYMENT_KEY, "left").filter(is_changed)
    )

    is_update = col("held").isNotNull()
    superseded_df = changes_df.filter(is_update).select(
        *PAYMENT_KEY, "held.*", lit(detail.version()).alias("detail_version")
    )
    insert_new(warehouse[OPERATION_HISTORY], superseded_df)
    first_loaded_at = when(is_update, col("brought_at")).otherwise(col("loaded_at"))
    upsert(
        detail, changes_df.select(*PAYMENT_COLUMNS, first_loaded_at.alias("loaded_at"))
    )
    return changes_df.select(
        *PAYMENT_KEY,
        when(is_update, "updated").otherwise("inserted").alias("change_kind"),
    )
