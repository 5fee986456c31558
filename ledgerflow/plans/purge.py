"""Purge already loaded rows to limit the growth of append-only staging."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.days import is_on_days, count_rows_per_day
from ledgerflow.operators.skew import join_lookup
from ledgerflow.schema import PAYMENT_COLUMNS, TRANSACTIONS_WITH_LINEAGE
from ledgerflow.scratch import materialize
from ledgerflow.sources.warehouse import Warehouse


def purge_loaded(warehouse: Warehouse, operations: DataFrame) -> None:
    """Delete staged payments, including duplicates, that match a detail row on all nine columns.

    Rows that contain a null, or whose key exists in detail with different values, are kept for review.
    Only partitions with deleted rows are rewritten, and their old files are cleaned up.
    """
    staging = warehouse[TRANSACTIONS_WITH_LINEAGE]
    days = staging.days() - {None}
    staged_df = staging.read(days)
    loaded_df = operations.filter(is_on_days("transaction_dt", days))
    remaining_df = materialize(
        join_lookup(staged_df, loaded_df, PAYMENT_COLUMNS, "left_anti")
    )
    counts_before, counts_after = (
        count_rows_per_day(df, "transaction_dt") for df in (staged_df, remaining_df)
    )
    purged_days = {
        day for day, count in counts_before.items() if counts_after.get(day) != count
    }
    staging.replace_days(
        purged_days, remaining_df.filter(is_on_days("transaction_dt", purged_days))
    )
    staging.reclaim()
