"""Fund tracing from flagged accounts along time-ordered transfers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, sequence, struct

from ledgerflow.domain import BLOCKED, CASH_OUT, RECIPIENT, SENDER
from ledgerflow.functions.predicates import has_status, has_type
from ledgerflow.operators.payments import filter_completed_transfers
from ledgerflow.operators.skew import HotKeys, find_hot_keys
from ledgerflow.scratch import (
    IterationCheckpointer,
    cached,
    materialize,
    materialize_with_metric,
)

_ACCOUNT = "account_number"
_INITIAL_PASSES = 8


def blocked_withdrawals(operations: DataFrame) -> DataFrame:
    """Return each ``account_number`` with a blocked cash withdrawal, and the earliest such time as ``flagged_at``."""
    blocked = operations.filter(has_status(BLOCKED) & has_type(CASH_OUT))
    return blocked.groupBy(col(SENDER).alias("account_number")).agg(
        F.min("transaction_dt").alias("flagged_at")
    )


def trace_funds(operations: DataFrame, flags: DataFrame) -> DataFrame:
    """Return each account's earliest exposure: being flagged, or being paid by a previously exposed account.

    Each pass expands only the frontier, the accounts whose exposure the previous pass updated. Passes run
    until convergence, so path length is unbounded. ``reached_from`` is the lowest sender among the earliest
    exposing transfers, or null if the account itself was flagged at or before that time.

    A pass writes only the updated accounts and shuffles neither the edges nor the merged exposure table.
    At doubling intervals, the updates are merged and edges that can no longer change the result are pruned.
    """
    edge_checkpointer = IterationCheckpointer()
    exposure_checkpointer = IterationCheckpointer()
    flags = materialize(flags)
    initial_exposure = struct(
        col("flagged_at").alias("at"), lit(None).cast("bigint").alias("sender")
    )
    exposure = frontier = flags.select(_ACCOUNT, initial_exposure.alias("best"))
    edges = filter_completed_transfers(operations).select(
        SENDER, RECIPIENT, "transaction_dt"
    )
    passes = _INITIAL_PASSES
    while True:
        edges, n_edges = edge_checkpointer.advance(edges, count("*"))
        updates, converged = _propagate_exposure(
            edges, find_hot_keys(edges, [SENDER], n_edges), exposure, frontier, passes
        )
        merged = (
            reduce(DataFrame.union, updates, exposure)
            .groupBy(_ACCOUNT)
            .agg(F.min("best").alias("best"))
        )
        if converged:
            result = merged.join(flags, _ACCOUNT, "left").select(
                _ACCOUNT, "best.at", "flagged_at", "best.sender"
            )
            return result.toDF(_ACCOUNT, "exposed_at", "flagged_at", "reached_from")
        exposure, _ = exposure_checkpointer.advance(merged, count("*"))
        is_redundant = (col(RECIPIENT) == col(_ACCOUNT)) & (
            col("best") <= _candidate_exposure()
        )
        edges = edges.join(exposure, is_redundant, "left_anti")
        frontier = updates[-1]
        passes = 2 * passes


def _candidate_exposure() -> Column:
    """Return the (time, sender) struct that an exposed sender's edge propagates. The recipient keeps the minimum."""
    return struct(col("transaction_dt").alias("at"), col(SENDER).alias("sender"))


def _propagate_exposure(
    edges: DataFrame,
    hot_keys: HotKeys,
    exposure: DataFrame,
    frontier: DataFrame,
    max_passes: int,
) -> tuple[list[DataFrame], bool]:
    """Run up to ``max_passes`` passes; return the accounts updated by each and whether propagation converged."""
    shards, updates = hot_keys.parts_of([SENDER]), []
    sharded = edges.withColumn(
        "shard", pmod(F.hash(RECIPIENT, "transaction_dt"), shards)
    )
    with (
        cached(
            sharded.repartition(SENDER, "shard").sortWithinPartitions(SENDER, "shard")
        ) as sharded,
        cached(
            exposure.repartition(_ACCOUNT).sortWithinPartitions(_ACCOUNT)
        ) as exposure,
    ):
        for _ in range(max_passes):
            senders = frontier.toDF(SENDER, "exposed").withColumn(
                "shard", explode(sequence(lit(0), shards - 1))
            )
            transfers = sharded.join(senders, [SENDER, "shard"]).filter(
                col("exposed.at") < col("transaction_dt")
            )
            candidates = transfers.groupBy(col(RECIPIENT).alias(_ACCOUNT)).agg(
                F.min(_candidate_exposure()).alias("best")
            )
            for existing in (
                exposure,
                reduce(DataFrame.union, updates, exposure.limit(0)),
            ):
                is_redundant = (col(_ACCOUNT) == col("known_account")) & (
                    col("best") >= col("known")
                )
                candidates = candidates.join(
                    existing.toDF("known_account", "known"), is_redundant, "left_anti"
                )
            frontier, n_updated = materialize_with_metric(candidates, count("*"))
            if not n_updated:
                return updates, True
            updates.append(frontier)
    return updates, False
