"""Executor-side steps of a similarity join. A *tile* holds one or two *blocks* of texts, each of bounded size.

A tile represents all pairs across its two blocks, or within its single block. Pairs are materialized
only as arrays inside a task; the output has one row per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerflow.llm.arrays import (
    bounded_slices,
    dense_ids,
    parent_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    window_ids,
)
from ledgerflow.llm.minhash import VALUE_TYPE, SimilarityConfig, padded_shingles
from ledgerflow.llm.tasks import Columns, flat_bytes, lists_of
from ledgerflow.llm.words import Words

_PAIRS_PER_BATCH = 1 << 18
_SHINGLES_PER_BATCH = 1 << 12


def prune(
    rows: pa.RecordBatch, offsets: np.ndarray, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Yield the ``partner_homes`` of the candidate matches for each ``node`` in tiles of LSH band buckets.

    Rows must be sorted by ``block`` within each tile. A pair is compared only in the first band where it collides.
    """
    signatures = (
        flat_bytes(rows["signature"])[0].copy().view(VALUE_TYPE).reshape(len(rows), -1)
    )
    by_band = np.ascontiguousarray(signatures.view(np.uint64).T)
    band, block, low, high = (
        rows[name].to_numpy() for name in ("band", "block", "low", "high")
    )
    node_ids = dense_ids(rows["node"])
    home_ids = dense_ids(rows["home"])
    tile = parent_indices(np.diff(offsets))

    second_block_start = (offsets[:-1] + row_sums(block == low, offsets))[tile]
    first_candidate = np.where(
        low == high, np.arange(len(rows)) + 1, second_block_start
    )
    n_candidates = np.where(block == low, offsets[tile + 1] - first_candidate, 0)
    candidate_keys = [np.empty(0, np.int64)]
    for chunk in bounded_slices(n_candidates, _PAIRS_PER_BATCH):
        left = chunk.start + parent_indices(n_candidates[chunk])
        right = concat_ranges(first_candidate[chunk], n_candidates[chunk])
        for earlier_band, values in enumerate(by_band[: band[chunk].max()]):
            is_new_pair = (values[left] != values[right]) | (band[left] <= earlier_band)
            left = left[is_new_pair]
            right = right[is_new_pair]
        is_candidate = similarity.plausible(signatures, left, right)
        left = left[is_candidate]
        right = right[is_candidate]
        candidate_keys.append(
            np.unique(
                np.concatenate(
                    [
                        node_ids[left] << 32 | home_ids[right],
                        node_ids[right] << 32 | home_ids[left],
                    ]
                )
            )
        )
    node, home = np.divmod(np.unique(np.concatenate(candidate_keys)), 1 << 32)
    node_offsets = run_offsets(node)
    yield {
        "node": rows["node"].unique().take(node[node_offsets[:-1]]),
        "partner_homes": lists_of(rows["home"].unique().take(home), node_offsets),
    }


def verify(
    rows: pa.RecordBatch, offsets: np.ndarray, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Yield, per tile, each matched ``node``, its count of similar documents and the smallest node in its component."""
    node, copies, home, low, high = (
        rows[name].to_numpy() for name in ("node", "copies", "home", "low", "high")
    )
    link_counts = np.zeros(len(rows), np.int64)
    root = node.copy()
    for start, end in zip(offsets, offsets[1:]):
        tile = slice(start, end)
        adjacency = (
            jaccard_matrix(rows["text"][tile], similarity.shingle_words)
            >= similarity.threshold
        )
        np.fill_diagonal(adjacency, False)
        root[tile] = node[tile][_find_component_roots(adjacency)]
        if low[start] != high[start]:
            adjacency &= home[tile, None] != home[None, tile]
        link_counts[tile] = adjacency @ copies[tile]
    yield {
        "node": node[link_counts > 0],
        "links": link_counts[link_counts > 0],
        "root": root[link_counts > 0],
    }


def jaccard_matrix(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute exact pairwise Jaccard similarities from the shingle incidence matrix. Every text must have a word."""
    words = Words(texts)
    padded, starts, counts = padded_shingles(words, words.ids + 1, shingle_words)
    shingle_ids, text_indices = np.divmod(
        np.unique(
            window_ids(padded, shingle_words)[starts] << 32 | parent_indices(counts)
        ),
        1 << 32,
    )
    set_sizes = np.bincount(text_indices, minlength=len(texts))
    doc_freq = np.diff(run_offsets(shingle_ids))
    text_indices = text_indices[np.repeat(doc_freq > 1, doc_freq)]
    shingle_ids = parent_indices(doc_freq[doc_freq > 1])

    intersections = np.zeros((len(texts), len(texts)))
    batch_offsets = run_offsets(shingle_ids // _SHINGLES_PER_BATCH)
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        batch_texts, row = np.unique(text_indices[start:end], return_inverse=True)
        column = shingle_ids[start:end] - shingle_ids[start]
        incidence = np.zeros((len(batch_texts), column[-1] + 1), np.float32)
        incidence[row, column] = 1
        intersections[np.ix_(batch_texts, batch_texts)] += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections / (set_sizes[:, None] + set_sizes[None, :] - intersections)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each row of an adjacency matrix, the smallest row index in its connected component."""
    roots = np.arange(len(adjacency))
    while True:
        next_roots = np.minimum(
            roots, np.where(adjacency, roots, len(roots)).min(axis=1)
        )
        if (next_roots == roots).all():
            return roots
        roots = next_roots[next_roots]
