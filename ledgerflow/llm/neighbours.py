"""Approximate maximum inner product search over balanced posting lists (Chen et al., "SPANN", 2021).

The centroids and their graph are small and are broadcast to every task. The posting lists are stored in a
table split into equal-sized *shards*: short lists share a shard, while a long list, such as that of a heavily
duplicated vector, spans several. Each query is routed only to the shards of the lists it probes.

Vectors are rows with a ``vec_id`` and an ``embedding``. A row is excluded if its id is null, or if its
embedding is null, is all zeros, has a null or non-finite component, or does not match the index dimension.
Rows with the same id count as one candidate or one query, with their best score. Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from ledgerflow.llm.arrays import parent_indices, concat_ranges, run_offsets
from ledgerflow.llm.centroids import (
    ENTRY_SPACING,
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from ledgerflow.llm.columns import bounded_sample, constant_array, join_lookup_table
from ledgerflow.llm.hits import HITS_SCHEMA, Hits, Vectors, find_top_k_hits, rank_hits
from ledgerflow.llm.tasks import (
    Columns,
    batch_to_columns,
    lists_of,
    map_batches,
    map_groups,
)
from ledgerflow.scratch import materialize, materialize_with_metric

_SAMPLE_ROWS_PER_LIST = 32
_QUERIES_PER_BATCH = 256
_QUERIES_PER_TILE = 4096
# Tolerance for distance ratios derived from a matrix product, since the graph computes distances differently.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class _Router:
    """Broadcast state for routing vectors and queries to their posting lists."""

    graph: CentroidGraph
    max_norm: float
    max_replicas: int
    replica_ratio: float

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.graph.lists_of(
            _project_to_unit_sphere(vectors, self.max_norm),
            self.max_replicas,
            self.replica_ratio,
        )


@dataclass(frozen=True)
class VectorIndex:
    """An index of the valid ``vectors`` and their ``postings``, where posting list ``i`` starts at ``offsets[i]``."""

    vectors: DataFrame
    postings: DataFrame
    offsets: np.ndarray
    shard_rows: int
    dimension: int
    router: Broadcast[_Router]


def build_index(
    vectors: DataFrame,
    rows_per_list: int = 32,
    max_sample_values: int = 1 << 24,
    max_replicas: int = 4,
    replica_ratio: float = 1.5,
    shard_rows: int = 8192,
) -> VectorIndex:
    """Index the vectors of the most common dimension by assigning each to its nearest posting list.

    Boundary vectors are replicated to up to ``max_replicas`` lists. One centroid is fitted per
    ``rows_per_list`` vectors, up to the number that a sample of ``max_sample_values`` components supports.
    That limit also bounds the data collected and broadcast; beyond it, the lists grow longer.
    Empty input gives an index that returns no results.
    """
    norm = sqrt(
        aggregate(
            "embedding",
            lit(0.0),
            lambda total, value: total + value.cast("double") * value,
        )
    )
    by_dimension = _filter_valid_vectors(vectors).groupBy(
        size("embedding").alias("dimension")
    )
    most_common = (
        by_dimension.agg(count("*").alias("n"), F.max(norm))
        .orderBy(desc("n"), "dimension")
        .first()
    )
    dimension, n_vectors, max_norm = most_common or (1, 0, 1.0)
    vectors = _filter_valid_vectors(vectors).filter(size("embedding") == dimension)

    sample = _project_to_unit_sphere(
        _sample_vectors(
            vectors, n_vectors, max_sample_values // dimension, dimension
        ).values,
        max_norm,
    )
    n_lists = max(
        1,
        min(
            n_vectors // rows_per_list,
            len(sample) // min(rows_per_list, _SAMPLE_ROWS_PER_LIST),
        ),
    )
    means = (
        fit_balanced_centroids(sample, n_lists)
        if len(sample)
        else np.ones((1, dimension + 1), np.float32)
    )
    # Unnormalized means lie inside the sphere, closer to each other than to any vector, which hides boundary vectors.
    centroids = means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)
    # Deduplicate: repeated vectors produce identical centroids, which would displace other neighbours in the graph.
    centroids = centroids[
        np.sort(np.unique(centroids.round(5), axis=0, return_index=True)[1])
    ]
    router = _Router(CentroidGraph.of(centroids), max_norm, max_replicas, replica_ratio)
    broadcast_router = vectors.sparkSession.sparkContext.broadcast(router)

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            row_indices, list_ids = broadcast_router.value.lists_of(
                Vectors.of(batch, dimension).values
            )
            yield {
                **batch_to_columns(batch),
                "lists": lists_of(list_ids, run_offsets(row_indices)),
            }

    assigned_vectors = materialize(
        map_batches(
            vectors, assign_lists, f"{vectors.schema.toDDL()}, lists array<int>"
        )
    )
    postings = assigned_vectors.select(
        "vec_id", "embedding", explode("lists").alias("list")
    )
    list_sizes = dict(postings.groupBy("list").count().collect())
    offsets = np.cumsum(
        [0, *(list_sizes.get(list_id, 0) for list_id in range(len(centroids)))]
    )
    return VectorIndex(
        assigned_vectors, postings, offsets, shard_rows, dimension, broadcast_router
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    calibration_queries: int = 256,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding the query itself.

    Each result has a ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

    A query traverses the graph and probes the lists whose centroids are within a ratio of its minimum
    centroid distance. The search is widened until a sample of up to ``calibration_queries`` queries reaches
    ``target_recall`` in the probed lists, measured against brute force over all vectors. A query whose lists
    hold too few vectors probes more, so it gets either ``k`` results or all candidates. Ties are broken by
    ascending ``vec_id``.
    """
    queries = _filter_valid_vectors(queries).filter(
        size("embedding") == index.dimension
    )
    router = index.router
    offsets = index.offsets
    shard_rows = index.shard_rows
    dimension = index.dimension
    sample = _sample_vectors(queries, queries.count(), calibration_queries, dimension)
    ratio, spacing = _calibrate(index, sample, k, target_recall)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        list_sizes = np.diff(offsets)
        for batch in _slice_batches(batches, _QUERIES_PER_BATCH):
            query_indices, list_ids = _select_lists(
                router.value,
                Vectors.of(batch, dimension),
                ratio,
                spacing,
                list_sizes,
                k,
            )
            first_shard = offsets[list_ids] // shard_rows
            n_shards = (offsets[list_ids + 1] - 1) // shard_rows - first_shard + 1
            query_indices = query_indices.repeat(n_shards)
            list_ids = list_ids.repeat(n_shards)
            shard_ids = concat_ranges(first_shard, n_shards)
            probe_offsets = run_offsets(query_indices, shard_ids)
            routed_queries = batch.take(query_indices[probe_offsets[:-1]])
            yield {
                **batch_to_columns(routed_queries),
                "shard": shard_ids[probe_offsets[:-1]],
                "lists": lists_of(list_ids, probe_offsets),
            }

    probes = materialize(
        map_batches(
            queries,
            route_queries,
            f"{queries.schema.toDDL()}, shard long, lists array<int>",
        )
    )
    scan = partial(_scan_tiles, dimension=dimension, k=k)
    hits = map_groups(
        _build_tiles(index, probes),
        ["shard", "block"],
        scan,
        HITS_SCHEMA,
        ["is_query", "vec_id", "lot"],
    )
    return rank_hits(hits, k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return vectors.select(col("vec_id").cast("long"), "embedding").filter(is_valid)


def _sample_vectors(
    vectors: DataFrame, n_vectors: int, max_rows: int, dimension: int
) -> Vectors:
    return Vectors.of(
        bounded_sample(vectors, n_vectors, max_rows, _sampling_hash()).toArrow(),
        dimension,
    )


def _sampling_hash() -> Column:
    return xxhash64("vec_id", "embedding")


def _project_to_unit_sphere(
    vectors: np.ndarray, norm: float | np.ndarray
) -> np.ndarray:
    """Divide by ``norm`` and append a component to reach unit length, so smaller distance means larger inner product."""
    scaled = (vectors / norm).astype(np.float32)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", scaled, scaled), 0))]
    )


def _normalize_queries(queries: Vectors) -> np.ndarray:
    # Scale first to avoid overflow or underflow when computing the norm.
    scaled = queries.values / np.abs(queries.values).max(axis=1, keepdims=True)
    return _project_to_unit_sphere(
        scaled, np.linalg.norm(scaled, axis=1, keepdims=True)
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], n_rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + n_rows]
        for batch in batches
        for start in range(0, len(batch), n_rows)
    )


def _find_exact_neighbours(index: VectorIndex, queries: Vectors, k: int) -> list[Row]:
    """Return the exact ``k`` nearest neighbours of each ``query_id``, with the posting ``lists`` that contain them."""
    dimension = index.dimension

    def brute_force(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        top_hits = Hits()
        for batch in _slice_batches(batches, _QUERIES_PER_TILE):
            top_hits = top_hits.merged(
                find_top_k_hits(queries, Vectors.of(batch, dimension), k), k
            )
        yield top_hits.packed()

    ground_truth = materialize(
        rank_hits(map_batches(index.vectors.drop("lists"), brute_force, HITS_SCHEMA), k)
    )
    hits_with_lists = join_lookup_table(
        index.vectors,
        ground_truth,
        40 * k * len(queries.ids),
        ["vec_id"],
        spread_by="lists",
    )
    return (
        hits_with_lists.groupBy("query_id", "vec_id")
        .agg(F.min("lists").alias("lists"))
        .collect()
    )


def _calibrate(
    index: VectorIndex, queries: Vectors, k: int, target_recall: float
) -> tuple[float, int]:
    """Return a distance ratio and entry point spacing at which ``queries`` reach ``target_recall``.

    The ratio starts at the value an exhaustive centroid search would need. While the graph search is below the
    target, the number of entry points is doubled. Once every centroid is an entry point, the ratio is increased
    instead, in the worst case until all lists are probed.
    """
    ground_truth = _find_exact_neighbours(index, queries, k)
    router = index.router.value
    list_sizes = np.diff(index.offsets)
    if not ground_truth:
        return 1 + _ROUNDING_TOLERANCE, 1
    distances = dict(
        zip(
            queries.ids,
            squared_distances(_normalize_queries(queries), router.graph.centroids),
        )
    )
    required_ratios = [
        distances[hit.query_id][hit.lists].min()
        / max(distances[hit.query_id].min(), 1e-12)
        for hit in ground_truth
    ]
    ratio = max(
        1.0, float(np.quantile(required_ratios, target_recall, method="higher"))
    ) * (1 + _ROUNDING_TOLERANCE)
    spacing = ENTRY_SPACING

    def measure_recall(ratio: float, spacing: int) -> float:
        query_indices, list_ids = _select_lists(
            router, queries, ratio, spacing, list_sizes, k
        )
        unique_ids, inverse_indices = np.unique(queries.ids, return_inverse=True)
        probe_masks = np.zeros((len(unique_ids), len(list_sizes)), bool)
        probe_masks[inverse_indices[query_indices], list_ids] = True
        mask_by_query = dict(zip(unique_ids, probe_masks))
        return np.mean(
            [mask_by_query[hit.query_id][hit.lists].any() for hit in ground_truth]
        )

    while measure_recall(ratio, spacing) < target_recall:
        ratio, spacing = (
            (ratio, spacing // 2) if spacing > 1 else (_widen_ratio(ratio), spacing)
        )
    return ratio, spacing


def _widen_ratio(ratio: float) -> float:
    return 1 + 2 * max(ratio - 1, 0.01)


def _select_lists(
    router: _Router,
    queries: Vectors,
    ratio: float,
    spacing: int,
    list_sizes: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (query index, non-empty list id) pairs, widening the ratio for queries with too few postings."""
    min_postings = min((k + 1) * router.max_replicas, list_sizes.sum())
    pending = np.arange(len(queries.ids))
    pairs = []
    points = _normalize_queries(queries)
    while len(pending):
        query_indices, list_ids = router.graph.search(points[pending], ratio, spacing)
        has_min_postings = (
            np.bincount(query_indices, list_sizes[list_ids], len(pending))
            >= min_postings
        )
        pairs.append(
            (pending[query_indices] * len(list_sizes) + list_ids)[
                has_min_postings[query_indices] & (list_sizes[list_ids] > 0)
            ]
        )
        pending = pending[~has_min_postings]
        ratio = _widen_ratio(ratio)
    return np.divmod(np.sort(np.concatenate(pairs)), len(list_sizes))


def _build_tiles(index: VectorIndex, probes: DataFrame) -> DataFrame:
    """Union postings and probes, keyed by ``shard`` and ``block``. Each shard is replicated per block of its queries."""
    block_counts = probes.groupBy("shard").agg(
        ceil(count("*") / _QUERIES_PER_TILE).alias("n_blocks")
    )
    block_counts, lookup_bytes = materialize_with_metric(block_counts, 32 * count("*"))

    offsets = constant_array(index.offsets)
    start = offsets[col("list")]
    end = offsets[col("list") + 1]
    shard = floor((start + pmod(_sampling_hash(), end - start)) / index.shard_rows)
    postings = index.postings.select(
        "vec_id", "embedding", shard.alias("shard"), array("list").alias("lists")
    )
    postings, probes = (
        join_lookup_table(df, block_counts, lookup_bytes, ["shard"], spread_by="vec_id")
        for df in (postings, probes)
    )
    replicated_postings = postings.withColumn(
        "block", explode(sequence(lit(0), col("n_blocks") - 1))
    )
    salted_probes = probes.withColumn("block", pmod(_sampling_hash(), "n_blocks"))
    tiles = replicated_postings.withColumn("is_query", lit(0)).unionByName(
        salted_probes.withColumn("is_query", lit(1))
    )
    return tiles.drop("n_blocks").withColumn("lot", _sampling_hash())


def _scan_tiles(
    rows: pa.RecordBatch, offsets: np.ndarray, dimension: int, k: int
) -> Iterator[Columns]:
    """Score each tile's queries against the postings of the lists they probe."""
    is_query = rows["is_query"].to_numpy()
    for start, end in zip(offsets, offsets[1:]):
        query_start = end - is_query[start:end].sum()
        postings = rows[start:query_start]
        # Deduplicate replicas within a shard so they count as one candidate.
        replica_offsets = run_offsets(
            postings["vec_id"].to_numpy(), postings["lot"].to_numpy()
        )
        candidates = Vectors.of(postings.take(replica_offsets[:-1]), dimension)
        candidates_by_list = _group_positions_by_list(
            postings["lists"], parent_indices(np.diff(replica_offsets))
        )
        for queries in _slice_batches([rows[query_start:end]], _QUERIES_PER_BATCH):
            queries_by_list = _group_positions_by_list(
                queries["lists"], np.arange(len(queries))
            )
            probe_groups = [
                (queries_by_list[list_id], candidates_by_list[list_id])
                for list_id in queries_by_list
                if list_id in candidates_by_list
            ]
            yield find_top_k_hits(
                Vectors.of(queries, dimension), candidates, k, probe_groups
            ).packed()


def _group_positions_by_list(
    lists: pa.ListArray, positions: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each list id to the distinct ``positions`` of the rows whose ``lists`` contain it."""
    list_ids = lists.flatten().to_numpy()
    positions = positions.repeat(pc.list_value_length(lists).to_numpy())
    order = np.lexsort((positions, list_ids))
    order = order[run_offsets(list_ids[order], positions[order])[:-1]]
    starts = run_offsets(list_ids[order])[:-1]
    return dict(
        zip(list_ids[order[starts]].tolist(), np.split(positions[order], starts[1:]))
    )
