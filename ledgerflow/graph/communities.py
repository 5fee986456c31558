"""Community detection: find groups of accounts that mostly pay one another."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from ledgerflow.functions.money import share
from ledgerflow.graph.contraction import Graph, contract_graph, build_transfer_graph
from ledgerflow.scratch import materialize


def transfer_communities(operations: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each account in the transfer graph with its community and share of intra-community transfers.

    Groups are merged while modularity increases, that is, while two groups exchange more transfers
    than expected from their weighted degrees. This prevents a hub that pays everyone from collapsing
    the graph into one group. A higher ``resolution`` gives smaller communities. Each community is
    labelled with its smallest account number, and the result is deterministic.
    """
    graph = build_transfer_graph(operations)
    (total_weight,) = graph.edges.agg(F.sum("weight")).first()
    members = materialize(
        contract_graph(
            graph,
            partial(_choose_merge_targets, chance=resolution / (total_weight or 1)),
        )
    )
    internal_weight = when(
        col("group") == col("neighbour_group"), col("weight")
    ).otherwise(0)
    return (
        graph.with_both_ends(members)
        .groupBy("node", "group", "size")
        .agg(share(F.sum(internal_weight), F.sum("weight")))
        .toDF("account_number", "community", "community_size", "internal_share")
    )


def _choose_merge_targets(graph: Graph, level: int, chance: float) -> DataFrame:
    """Assign merge targets by choosing the neighbour with the highest modularity gain for each node.

    Two nodes that choose each other merge, and a node chosen by no other merges into its choice. The
    rest are deferred to the next level, so simultaneous moves cannot chain distant groups together.
    """
    node = col("node")
    neighbour = col("neighbour")
    degrees = materialize(
        graph.edges.groupBy("node").agg(F.sum("weight").cast("double").alias("degree"))
    )
    gain = col("weight") - chance * (col("degree") * col("neighbour_degree"))
    # Both endpoints rank an edge identically, so the best edge overall is always a mutual choice.
    endpoints = [least(node, neighbour), greatest(node, neighbour)]
    choices = materialize(
        graph.with_both_ends(degrees)
        .filter((node != neighbour) & (gain > 0))
        .groupBy("node")
        .agg(
            max_by(
                neighbour, struct(gain, xxhash64(*endpoints, lit(level)), *endpoints)
            ).alias("choice")
        )
    )

    chosen_nodes = choices.select(
        col("choice").alias("node"), lit(True).alias("named")
    ).distinct()
    paths = (
        choices.join(chosen_nodes, "node", "left")
        .join(choices.toDF("choice", "second"), "choice")
        .join(choices.toDF("second", "third"), "second")
    )
    choice = col("choice")
    merge_target = when(col("third") == choice, least(choice, "second")).otherwise(
        choice
    )
    moves = paths.filter(col("named").isNull() | (col("second") == node)).select(
        node, merge_target.alias("home")
    )
    return degrees.join(moves, "node", "left").select(
        node, coalesce("home", node).alias("target")
    )
