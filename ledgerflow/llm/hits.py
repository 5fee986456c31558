"""Top-k vector search: exact scoring within a block, and merging of results across blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode

from ledgerflow.llm.arrays import (
    dense_ids,
    first_positions,
    pair_ids,
    concat_ranges,
    run_offsets,
)
from ledgerflow.llm.tasks import Columns, lists_of, map_batches

HITS_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"

# Query indices and the candidate indices to compare each of them with. Neither array contains duplicates.
Visit = tuple[np.ndarray, np.ndarray]

_CANDIDATES_AT_ONCE = 1024
_PAIRS_PER_BATCH = 256


class Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table, dimension: int) -> Vectors:
        values = pc.list_flatten(rows["embedding"]).to_numpy().astype(np.float64)
        return cls(rows["vec_id"].to_numpy(), values.reshape(-1, dimension))


class Hits(NamedTuple):
    query_id: np.ndarray = np.empty(0, np.int64)
    vec_id: np.ndarray = np.empty(0, np.int64)
    score: np.ndarray = np.empty(0)

    def take(self, rows: np.ndarray) -> Hits:
        return Hits(*(column[rows] for column in self))

    def merged(self, other: Hits, k: int) -> Hits:
        """Merge with ``other`` and return the top ``k`` distinct vectors per query, by descending score and then id."""
        hits = Hits(*map(np.concatenate, zip(self, other)))
        hits = hits.take(np.lexsort((hits.vec_id, -hits.score, hits.query_id)))
        hits = hits.take(
            first_positions(pair_ids(dense_ids(hits.query_id), dense_ids(hits.vec_id)))
        )
        offsets = run_offsets(hits.query_id)
        return hits.take(concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k)))

    def packed(self) -> Columns:
        """Group the hits into one ``HITS_SCHEMA`` row per query."""
        offsets = run_offsets(self.query_id)
        list_columns = {
            "vec_ids": lists_of(self.vec_id, offsets),
            "scores": lists_of(self.score, offsets),
        }
        return {"query_id": self.query_id[offsets[:-1]], **list_columns}


def find_top_k_hits(
    queries: Vectors, candidates: Vectors, k: int, probes: Sequence[Visit] | None = None
) -> Hits:
    """Return each query's top ``k`` hits among the candidates in ``probes`` (all by default), excluding self-matches.

    Candidates are shortlisted by matrix multiplication. Its rounding error depends on a vector's position
    in the block, so the shortlist is rescored component by component to give equal vectors identical scores.
    """
    probes = (
        [(np.arange(len(queries.ids)), np.arange(len(candidates.ids)))]
        if probes is None
        else probes
    )
    if not len(candidates.ids):
        return Hits()
    # Request one extra candidate, since a query may match itself.
    query_idx, candidate_idx = _shortlist_candidates(queries, candidates, k + 1, probes)

    scores = np.zeros(len(query_idx))
    for start in range(0, len(query_idx), _PAIRS_PER_BATCH):
        pairs = slice(start, start + _PAIRS_PER_BATCH)
        terms = (
            queries.values[query_idx[pairs]] * candidates.values[candidate_idx[pairs]]
        )
        scores[pairs] += terms.cumsum(axis=1)[:, -1]
    return Hits().merged(
        Hits(queries.ids[query_idx], candidates.ids[candidate_idx], scores), k
    )


def _shortlist_candidates(
    queries: Vectors, candidates: Vectors, top_n: int, probes: Sequence[Visit]
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, candidate) index pairs that may rank in the query's ``top_n`` probed ids, excluding self-matches."""
    tolerance = 1e-12 * _norms(queries.values) * _norms(candidates.values).max()
    # Count each id towards the top scores only once, even if it appears in several candidates or probes.
    is_eligible = np.zeros(len(candidates.ids), bool)
    is_eligible[first_positions(dense_ids(candidates.ids))] = True
    top_scores = np.full((len(queries.ids), top_n), -np.inf)
    partial_results = []
    for query_rows, candidate_rows in probes:
        for start in range(0, len(candidate_rows), _CANDIDATES_AT_ONCE):
            batch_rows = candidate_rows[start : start + _CANDIDATES_AT_ONCE]
            scores = queries.values[query_rows] @ candidates.values[batch_rows].T
            merged = np.concatenate(
                [
                    top_scores[query_rows],
                    scores.compress(is_eligible[batch_rows], axis=1),
                ],
                axis=1,
            )
            merged.partition(-top_n, axis=1)
            top_scores[query_rows], is_eligible[batch_rows] = merged[:, -top_n:], False
            flat_idx = np.flatnonzero(
                scores >= (merged[:, -top_n] - tolerance[query_rows])[:, None]
            )
            partial_results.append(
                (query_rows, batch_rows, flat_idx, scores.take(flat_idx))
            )

    # Filter again with the final cutoff, since later batches may have raised it.
    cutoff = top_scores[:, 0] - tolerance
    is_shortlisted = np.zeros((len(queries.ids), len(candidates.ids)), bool)
    while partial_results:
        query_rows, batch_rows, flat_idx, scores = partial_results.pop()
        row, column = np.divmod(flat_idx, len(batch_rows))
        is_shortlisted[query_rows[row], batch_rows[column]] |= (
            scores >= cutoff[query_rows[row]]
        )
    query_idx, candidate_idx = np.divmod(
        np.flatnonzero(is_shortlisted), len(candidates.ids)
    )
    is_not_self = queries.ids[query_idx] != candidates.ids[candidate_idx]
    return query_idx[is_not_self], candidate_idx[is_not_self]


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def rank_hits(partial_hits: DataFrame, k: int) -> DataFrame:
    """Merge each query's ``HITS_SCHEMA`` rows into its top ``k`` hits: ``query_id``, ``rank``, ``vec_id``, ``score``."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = Hits()
        for batch in batches:
            query_id = np.repeat(
                batch["query_id"].to_numpy(),
                pc.list_value_length(batch["vec_ids"]).to_numpy(),
            )
            batch_hits = Hits(
                query_id,
                batch["vec_ids"].flatten().to_numpy(),
                batch["scores"].flatten().to_numpy(),
            )
            hits = pending.merged(batch_hits, k)
            pending = hits.take(hits.query_id == query_id[-1])
            yield hits.take(hits.query_id != query_id[-1]).packed()
        yield pending.packed()

    merged = map_batches(
        partial_hits.repartition("query_id").sortWithinPartitions("query_id"),
        merge_batches,
        HITS_SCHEMA,
    )
    ranked = merged.select(
        "query_id", posexplode(arrays_zip("vec_ids", "scores")).alias("place", "hit")
    )
    rank = (col("place") + 1).alias("rank")
    return ranked.select(
        "query_id",
        rank,
        col("hit.vec_ids").alias("vec_id"),
        col("hit.scores").alias("score"),
    )
