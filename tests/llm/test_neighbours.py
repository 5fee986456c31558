"""Tests for the approximate nearest neighbour index against brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerflow.llm import neighbours
from ledgerflow.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from ledgerflow.llm.neighbours import build_index, search
from tests.llm.corpus import table, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def recall(results, ids: np.ndarray, vectors: np.ndarray, k: int) -> float:
    """Return mean recall@k, asserting that each query has ``k`` correctly ranked results with exact scores."""
    index_by_id = {vec_id: i for i, vec_id in enumerate(ids)}
    recalls = []
    for query_id in {row.query_id for row in results}:
        scores = (vectors.astype(float) * vectors[index_by_id[query_id]]).sum(axis=1)
        hits = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in hits] == list(range(1, k + 1))
        assert hits == sorted(hits, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in hits] == pytest.approx(
            [scores[index_by_id[row.vec_id]] for row in hits], rel=1e-12
        )
        ground_truth = [
            vec_id for vec_id in ids[np.lexsort((ids, -scores))] if vec_id != query_id
        ][:k]
        recalls.append(len(set(ground_truth) & {row.vec_id for row in hits}) / k)
    return np.mean(recalls)


def generate_clustered_vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=(40, 16))[rng.integers(40, size=n)]
        + 0.3 * rng.normal(size=(n, 16))
    ).astype(np.float32)


def test_graph_search_finds_lists_within_distance_ratio_and_prunes_the_rest():
    points = generate_clustered_vectors(8_000)
    graph = CentroidGraph.of(fit_balanced_centroids(points, 250))
    distances = squared_distances(points[:200], graph.centroids)
    expected = set(
        zip(*np.nonzero(distances <= 2 * distances.min(axis=1, keepdims=True)))
    )
    actual = set(zip(*graph.search(points[:200], 2.0)))
    assert (
        len(actual & expected) > 0.97 * len(expected)
        and len(actual) < 0.1 * distances.size
    )

    point_indices, list_ids = graph.lists_of(points, 4, 1.5)
    assert set(np.bincount(point_indices)) <= {1, 2, 3, 4} and len(point_indices) > len(
        points
    )
    assert np.bincount(list_ids).max() < 4 * len(list_ids) / 250


def reference_beam_search(
    graph: CentroidGraph, point: np.ndarray, ratio: float
) -> set[int]:
    """Run beam search for a single query, using 16 entry points and a beam width of 16."""
    distances = ((graph.centroids - point) ** 2).sum(axis=1)
    beam, visited, frontier = (
        [],
        set(),
        set(np.linspace(0, len(distances) - 1, 16).astype(int)),
    )
    while frontier:
        visited |= frontier
        ranked = sorted(beam + sorted(frontier), key=distances.item)
        within_ratio = [
            node
            for node in ranked
            if distances[node] / max(distances[ranked[0]], 1e-12) <= ratio
        ]
        beam = ranked[: max(len(within_ratio), 16)]
        frontier = {
            neighbour
            for node in frontier.intersection(beam)
            for neighbour in graph.neighbours[node]
        } - visited
    return set(within_ratio)


@pytest.mark.parametrize("ratio", [1.0, 1.5, 3.0, 100.0])
def test_batched_search_matches_single_query_search_with_tied_distances(ratio):
    points = np.random.default_rng(0).integers(3, size=(700, 12)).astype(np.float32)
    graph = CentroidGraph.of(points[:600])
    queries = points[590:]
    expected = [
        (query, node)
        for query, point in enumerate(queries)
        for node in sorted(reference_beam_search(graph, point, ratio))
    ]
    assert sorted(zip(*graph.search(queries, ratio, spacing=600))) == expected


def test_search_skips_sorting_when_entire_beam_is_within_ratio(monkeypatch):
    points = generate_clustered_vectors(700)
    lexsort = np.lexsort
    sort_sizes = []
    graph = CentroidGraph.of(points[:600])
    monkeypatch.setattr(
        np, "lexsort", lambda keys: sort_sizes.append(len(keys[0])) or lexsort(keys)
    )
    query_indices, _ = graph.search(points[600:], 1e6)
    assert len(query_indices) == 100 * 600 and sum(sort_sizes) == 0


def test_recall_with_unequal_norms_and_heavily_duplicated_vector(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TILE", 40)
    vectors = generate_clustered_vectors(3_000) * np.random.default_rng(1).uniform(
        0.2, 3, (3_000, 1)
    ).astype(np.float32)
    vectors[::3] = 2 * vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(vectors_df, shard_rows=300)
    assert index.postings.select("vec_id").distinct().count() == 3_000
    actual = search(
        index, vectors_df.filter(col("vec_id") % 20 == 0), 10, calibration_queries=60
    ).collect()
    assert len(actual) == 1_500
    assert recall(actual, np.arange(3_000), vectors, 10) >= 0.9


def recall_among_separate_clusters(spark, n_clusters: int, n_queries: int) -> float:
    """Return recall@20 on 1,000-vector clusters, each with so many centroids that no graph edge crosses clusters."""
    rng = np.random.default_rng(0)
    n = 1_000 * n_clusters
    centres = rng.normal(size=(n_clusters, 64)).repeat(1_000, axis=0)
    vectors = centres + 0.3 * rng.normal(size=(n, 64))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    vectors_df = table(spark, enumerate(vectors), VECTOR_SCHEMA)
    actual = search(
        build_index(vectors_df),
        vectors_df.filter(col("vec_id") % (n // n_queries) == 0),
        20,
    ).collect()
    assert len(actual) == 20 * n_queries
    return recall(actual, np.arange(n), vectors, 20)


def test_recall_with_100_disconnected_clusters(spark):
    assert recall_among_separate_clusters(spark, 100, 400) >= 0.95


def test_search_with_too_few_entry_points_widens_to_reach_target_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "ENTRY_SPACING", 1 << 10)
    assert recall_among_separate_clusters(spark, 40, 200) >= 0.96


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (-20, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        *((20 * i, vector) for i, vector in enumerate(invalid_vectors)),
    ]
    vectors_df = with_conflicting_columns(table(spark, rows, VECTOR_SCHEMA), "rank")
    result_df = search(
        build_index(vectors_df), vectors_df.filter(col("vec_id") % 20 == 0), 20
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (-20, 1, 2, 2.0),
        (-20, 2, 3, 2.0),
        (-20, 3, 4, -1.0),
    ]


def test_empty_index_returns_no_rows(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert search(build_index(empty_df), empty_df, 5).isEmpty()
