"""Connected components of any undirected graph with integer nodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from ledgerflow.operators.skew import find_hot_keys, join_lookup
from ledgerflow.scratch import IterationCheckpointer, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` in a two-column edge list to a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each level ranks the nodes randomly and maps every node to the lowest-ranked of
    itself and its neighbours. The number of levels is logarithmic in the component size, even for a path
    graph. Self-loops are dropped before each shuffle, and each level's edges are released after use.
    """
    checkpointer = IterationCheckpointer()
    levels: list[DataFrame] = []
    while True:
        edges, edge_count = checkpointer.advance(
            _symmetrize_edges(edge_list), count("*")
        )
        if not edge_count:
            break
        targets = materialize(_choose_contraction_targets(edges, len(levels)))
        levels.append(targets)
        hot_keys = find_hot_keys(edges, ["node"], edge_count)
        canonical_edges = join_lookup(
            edges.filter(col("node") < col("neighbour")),
            targets,
            ["node"],
            hot=hot_keys,
        )
        contracted_edges = join_lookup(
            canonical_edges,
            targets.toDF("neighbour", "other"),
            ["neighbour"],
            hot=hot_keys,
        )
        edge_list = contracted_edges.select("target", "other")

    # Resolve labels from the smallest level to the largest, so the full node set is joined only once.
    components = levels.pop() if levels else edges
    for targets in reversed(levels):
        joined = targets.join(components.toDF("target", "component"), "target", "left")
        components = joined.select("node", coalesce("component", "target"))
    return components.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    edge_structs = (
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    )
    return edges.select(inline(array(*edge_structs))).distinct()


def _choose_contraction_targets(edges: DataFrame, level: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return xxhash64(lit(level), column)

    min_neighbours = edges.groupBy("node").agg(
        min_by("neighbour", hash_node("neighbour")).alias("first")
    )
    target = when(hash_node("first") < hash_node("node"), col("first")).otherwise(
        col("node")
    )
    return min_neighbours.select("node", target.alias("target"))
