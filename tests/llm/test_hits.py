"""Tests for top-k scoring of a block of queries against a block of candidates."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm.hits import Vectors, find_top_k_hits
from ledgerflow.llm.neighbours import _scan_tiles


def brute_force_top_k(
    queries: Vectors, candidates: Vectors, k: int, pair_mask: np.ndarray
) -> list[tuple]:
    scores_by_query = {query_id: {} for query_id in sorted(queries.ids)}
    for query, candidate in zip(*np.nonzero(pair_mask)):
        scores, vec_id = scores_by_query[queries.ids[query]], candidates.ids[candidate]
        score = np.cumsum(queries.values[query] * candidates.values[candidate])[-1]
        if vec_id != queries.ids[query]:
            scores[vec_id] = max(score, scores.get(vec_id, score))
    return [
        (query_id, *hit)
        for query_id, scores in scores_by_query.items()
        for hit in sorted(scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
    ]


VECTOR_TRANSFORMS = {
    "ordinary": lambda values: values,
    "ties": np.round,
    "copies": lambda values: values[np.arange(len(values)) % 3],
    "all products negative": lambda values: -np.abs(values),
    "norms that vanish": lambda values: -1e-200 * np.abs(values),
    "norms far apart": lambda values: values
    * np.logspace(-30, 30, len(values))[:, None],
}


@pytest.mark.parametrize("shape", VECTOR_TRANSFORMS)
@pytest.mark.parametrize("visited_share", [0, 0.3, 1, None])
@pytest.mark.parametrize(
    ("n_candidates", "n_ids"),
    [(0, 1), (1, 1), (4, 4), (503, 503), (503, 400), (503, 7)],
)
def test_top_k_hits_match_brute_force_over_visited_pairs(
    monkeypatch, shape, visited_share, n_candidates, n_ids
):
    monkeypatch.setattr("ledgerflow.llm.hits._CANDIDATES_AT_ONCE", 150)
    rng = np.random.default_rng(0)
    queries = Vectors(np.arange(10) % 8, np.abs(rng.normal(size=(10, 6))).round(1))
    candidates = Vectors(
        rng.permutation(n_candidates) % n_ids,
        VECTOR_TRANSFORMS[shape](rng.normal(size=(n_candidates, 6))),
    )
    pair_mask = np.full((10, n_candidates), visited_share is None)
    visits = None
    if visited_share is not None:
        posting_lists = (
            rng.permutation(n_candidates)[:size] for size in (2, 0, 1, 90, 400, 400)
        )
        visits = [
            (np.flatnonzero(rng.random(10) < visited_share), members)
            for members in posting_lists
        ]
        for visit in visits:
            pair_mask[np.ix_(*visit)] = True
    assert list(
        zip(*find_top_k_hits(queries, candidates, 5, visits))
    ) == brute_force_top_k(queries, candidates, 5, pair_mask)


def test_tile_scan_skips_dot_products_for_unprobed_lists():
    n_postings, n_queries = 8_000, 200
    ids = np.arange(n_postings + n_queries)
    tile = pa.record_batch(
        {
            "vec_id": ids,
            "embedding": np.random.default_rng(0).normal(size=(len(ids), 8)).tolist(),
            "lists": (ids[:, None] % 80).tolist(),
            "is_query": (ids >= n_postings).astype(int),
            "lot": ids,
        }
    )
    tracemalloc.start()
    try:
        (hits,) = _scan_tiles(tile, np.array([0, len(tile)]), dimension=8, k=5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        hits["vec_ids"].flatten().to_numpy() % 80 == hits["query_id"].repeat(5) % 80
    ).all()
    full_score_matrix_bytes = 8 * n_postings * n_queries
    assert peak_bytes < full_score_matrix_bytes / 4
