"""Multilevel graph contraction: group the nodes of an undirected graph by iteratively merging neighbours."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from ledgerflow.domain import RECIPIENT, SENDER
from ledgerflow.operators.payments import filter_completed_transfers
from ledgerflow.operators.skew import HotKeys, find_hot_keys, join_lookup
from ledgerflow.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metric,
)


class Graph(NamedTuple):
    """A materialized, symmetric edge list (``node``, ``neighbour``, ``weight``) and its hot node keys."""

    edges: DataFrame
    hubs: HotKeys

    def with_both_ends(self, node_attrs: DataFrame) -> DataFrame:
        """Join ``node_attrs`` to both edge endpoints, prefixing the neighbour's columns with ``neighbour_``."""
        neighbour_columns = (
            "neighbour" if name == "node" else f"neighbour_{name}"
            for name in node_attrs.columns
        )
        with_node_attrs = join_lookup(self.edges, node_attrs, ["node"], hot=self.hubs)
        return join_lookup(
            with_node_attrs,
            node_attrs.toDF(*neighbour_columns),
            ["neighbour"],
            hot=self.hubs,
        )


def _materialize_graph(
    edge_list: DataFrame, checkpointer: IterationCheckpointer
) -> Graph:
    aggregated_edges = edge_list.groupBy("node", "neighbour").agg(
        F.sum("weight").alias("weight")
    )
    edges, edge_count = checkpointer.advance(aggregated_edges, count("*"))
    return Graph(edges, find_hot_keys(edges, ["node"], edge_count))


def build_transfer_graph(operations: DataFrame) -> Graph:
    """Build an undirected graph of accounts, with edges weighted by the number of completed transfers."""
    directions = [(SENDER, RECIPIENT), (RECIPIENT, SENDER)]
    edge_structs = array(
        *(
            struct(col(a).alias("node"), col(b).alias("neighbour"))
            for a, b in directions
        )
    )
    return _materialize_graph(
        filter_completed_transfers(operations).select(
            inline(edge_structs), lit(1).alias("weight")
        ),
        IterationCheckpointer(),
    )


def contract_graph(
    graph: Graph, choose_targets: Callable[[Graph, int], DataFrame]
) -> DataFrame:
    """Merge nodes until convergence. Return each ``node`` with its ``group`` (smallest node ID) and group ``size``.

    ``choose_targets(graph, level)`` assigns each node a ``target``. Nodes with the same target become a
    single node at the next level, and the edges between them become a self-loop. An isolated node
    may be left without a target, in which case its group is final and it is dropped from the graph.
    """
    levels: list[DataFrame] = []
    checkpointer = IterationCheckpointer()
    while True:
        move_count_expr = count_if(col("node") != col("target"))
        targets, move_count = materialize_with_metric(
            choose_targets(graph, len(levels)), move_count_expr
        )
        levels.append(targets)
        if not move_count:
            break
        contracted_edges = graph.with_both_ends(targets).select(
            "target", "neighbour_target", "weight"
        )
        graph = _materialize_graph(
            contracted_edges.toDF("node", "neighbour", "weight"), checkpointer
        )

    groups = levels[0]
    for targets in levels[1:-1]:
        joined = groups.join(targets.toDF("target", "next_target"), "target", "left")
        groups = joined.select(
            "node", coalesce("next_target", "target").alias("target")
        )
    return label_groups(groups)


def label_groups(groups: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest ID (``group``) and count (``size``) of the nodes sharing its ``target``."""
    groups = materialize(groups)
    labels = materialize(
        groups.groupBy("target").agg(
            F.min("node").alias("group"), count("*").alias("size")
        )
    )
    return join_lookup(groups, labels, ["target"]).select("node", "group", "size")
