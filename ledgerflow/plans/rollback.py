"""Roll back bad payment loads that have already propagated to the mart."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col

from ledgerflow.operators.cleanse import clean_payments
from ledgerflow.operators.conversion import daily_metrics
from ledgerflow.schema import (
    CDM_GLOBAL_METRICS,
    DDS_CURRENCIES,
    PAYMENT_KEY,
    OPERATIONS_WITH_LINEAGE,
    TRANSACTIONS_WITH_LINEAGE,
    TableSpec,
)
from ledgerflow.scratch import materialize
from ledgerflow.sources.manifest import CommitMarker
from ledgerflow.sources.table import collect_partition_days
from ledgerflow.sources.warehouse import Warehouse

WITHDRAWN_TRANSACTIONS = TableSpec(
    "withdrawn_transactions", TRANSACTIONS_WITH_LINEAGE.fields, "transaction_dt"
)


def earliest_payments(staged: DataFrame) -> DataFrame:
    """Return the earliest loaded valid payment for each key."""
    return clean_payments(staged, prefer=[asc("loaded_at")])


def withdraw_loads(
    warehouse: Warehouse,
    load_filter: Column,
    deduplicate: Callable[[DataFrame], DataFrame] = earliest_payments,
) -> None:
    """Quarantine staged payments whose ``loaded_at`` matches ``load_filter``, and repair the downstream layers.

    Detail rows from those loads are deleted, and ``deduplicate`` selects replacements from the remaining
    staged rows with the same keys, so staging must not have been purged since. The mart is recomputed for
    the affected days. Each step derives its work from the stored tables and rewrites only changed
    partitions, so the rollback is idempotent and a rerun completes an interrupted one.
    """
    is_bad_load = load_filter.eqNullSafe(True)
    staging = warehouse[TRANSACTIONS_WITH_LINEAGE]
    withdrawn = warehouse[WITHDRAWN_TRANSACTIONS]
    if staged_days := collect_partition_days(
        staging.read().filter(load_filter), staging.spec
    ):
        withdrawn.append(
            staging.read(staged_days).filter(load_filter),
            CommitMarker("withdrawal", f"{staging.version()} {load_filter}"),
        )
        staging.replace_days(
            staged_days, staging.read(staged_days).filter(~is_bad_load)
        )

    withdrawn_df = withdrawn.read().filter(load_filter)
    days = collect_partition_days(withdrawn_df, withdrawn.spec)
    detail = warehouse[OPERATIONS_WITH_LINEAGE]
    if detail_days := collect_partition_days(
        detail.read(days).filter(load_filter), detail.spec
    ):
        existing_df = detail.read(detail_days)
        candidates_df = staging.read(detail_days).join(
            existing_df.filter(load_filter), PAYMENT_KEY, "left_semi"
        )
        detail.replace_days(
            detail_days,
            existing_df.filter(~is_bad_load).unionByName(deduplicate(candidates_df)),
        )
    _repair_mart(warehouse, days, withdrawn_df)


def _repair_mart(
    warehouse: Warehouse, days: set[date | None], withdrawn_payments: DataFrame
) -> None:
    """Recompute ``days``, deleting mart rows left without payments if a withdrawn payment matches their day and currency."""
    mart = warehouse[CDM_GLOBAL_METRICS]
    key_columns = list(CDM_GLOBAL_METRICS.key)
    recomputed_df = materialize(
        daily_metrics(
            warehouse[OPERATIONS_WITH_LINEAGE].read(days),
            warehouse[DDS_CURRENCIES].read(days),
        )
    )
    stale_keys_df = (
        withdrawn_payments.select(WITHDRAWN_TRANSACTIONS.day, "currency_code")
        .union(recomputed_df.select(*key_columns))
        .distinct()
    )
    existing_df = mart.read(days)
    repaired_df = materialize(
        existing_df.join(
            stale_keys_df.toDF(*key_columns), key_columns, "left_anti"
        ).unionByName(recomputed_df)
    )
    diff_df = (
        existing_df.unionByName(repaired_df)
        .groupBy(*mart.spec.columns)
        .count()
        .filter(col("count") == 1)
    )
    if changed_days := collect_partition_days(diff_df, mart.spec):
        mart.replace_days(
            changed_days, repaired_df.filter(mart.spec.day.isin(changed_days))
        )
