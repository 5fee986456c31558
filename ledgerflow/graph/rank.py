"""PageRank centrality of accounts in the payment graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
)

from ledgerflow.domain import RECIPIENT, SENDER
from ledgerflow.operators.payments import done_rows
from ledgerflow.operators.skew import join_lookup
from ledgerflow.scratch import IterationCheckpointer, cached, materialize

LINKS_PER_SHARD = 500_000
_SHARD_KEYS = ["account_number", "shard"]


def account_rank(
    operations: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Return each account's PageRank, weighted by completed payment count, and its number of ``payers``.

    Edges are partitioned once, so only scores are shuffled in each iteration. To mitigate skew, the edges
    of a high-degree sender are split into shards and the sender's score is replicated to each shard.
    """
    edges = materialize(
        done_rows(operations)
        .filter(col(SENDER) != col(RECIPIENT))
        .groupBy(col(SENDER).alias("account_number"), RECIPIENT)
        .count()
    )
    accounts = materialize(_compute_account_stats(edges, links_per_shard))
    account_count = max(accounts.count(), 1)
    weighted_edges = join_lookup(edges, accounts, ["account_number"]).select(
        "account_number",
        pmod(F.hash(RECIPIENT), "shards").alias("shard"),
        RECIPIENT,
        (damping * col("count") / col("sent")).alias("share"),
    )

    # A score is the sum of incoming contributions plus a uniform share of the residual mass. Scores sum
    # to 1, so the residual covers both teleportation and dangling nodes (accounts with no outgoing edges).
    base_state = accounts.select(
        "account_number", lit(0.0).alias("received"), "shards", "payers"
    )
    checkpointer = IterationCheckpointer()
    state = base_state
    residual = 1.0
    with cached(
        weighted_edges.repartition(*_SHARD_KEYS).sortWithinPartitions(*_SHARD_KEYS)
    ) as weighted_edges:
        for _ in range(iterations):
            scores = state.select(
                "account_number",
                explode(sequence(lit(0), col("shards") - 1)).alias("shard"),
                (col("received") + residual / account_count).alias("score"),
            )
            contributions = weighted_edges.join(scores, _SHARD_KEYS).select(
                col(RECIPIENT).alias("account_number"),
                (col("share") * col("score")).alias("received"),
            )
            aggregated = (
                base_state.unionByName(contributions, allowMissingColumns=True)
                .groupBy("account_number")
                .agg(F.sum("received"), F.max("shards"), F.max("payers"))
            )
            state, total_received = checkpointer.advance(
                aggregated.toDF(*base_state.columns), F.sum("received")
            )
            residual = 1 - (total_received or 0)
    return state.select(
        "account_number",
        (col("received") + residual / account_count).alias("score"),
        "payers",
    )


def _compute_account_stats(edges: DataFrame, links_per_shard: int) -> DataFrame:
    """Count each account's payments ``sent``, distinct ``payers`` and ``shards`` needed for its outgoing edges."""
    recipients = edges.select(col(RECIPIENT).alias("account_number"))
    return (
        edges.unionByName(recipients, allowMissingColumns=True)
        .groupBy("account_number")
        .agg(
            F.sum("count").alias("sent"),
            count_if(col("count").isNull()).alias("payers"),
            (floor(count("count") / links_per_shard) + 1).cast("int").alias("shards"),
        )
    )
