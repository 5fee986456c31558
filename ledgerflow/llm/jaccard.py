"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Exact duplicates are collapsed into one *node* with a MinHash signature.
2. Nodes that match on a signature band share an LSH bucket and become candidates.
3. Candidate signatures are compared incrementally, and a pair is pruned as soon as it is too
   unlikely to reach the threshold. No text has been shuffled up to this point.
4. The texts of the remaining pairs are fetched and compared exactly.
5. The links (verified pairs) are counted, and their connected components become clusters.

Pairs are never materialized as rows. Large buckets are split into blocks, and each pair of blocks is a
bounded unit of work (see ``tiles``). For the exact comparison, each node is assigned one *home* block in
its largest bucket by weight. Near duplicates tend to share it, so a text is shuffled once per partner home
block rather than once per partner, and every pair is verified exactly once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    md5,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from ledgerflow.graph.connectivity import connected_components
from ledgerflow.llm import tiles
from ledgerflow.llm.columns import (
    NON_SPACE,
    nest_row,
    join_lookup_table,
    unnest_row,
    sanitized_text,
)
from ledgerflow.llm.minhash import BAND_BYTES, SimilarityConfig
from ledgerflow.llm.tasks import Columns, to_binary_array, map_groups, map_texts
from ledgerflow.llm.words import Words
from ledgerflow.scratch import materialize, materialize_with_metric

# Approximate bytes of text per block. Each text counts as at least _MIN_WEIGHT bytes.
BLOCK_BYTES = 2 << 20
_MIN_WEIGHT = 4096
_ROW_BYTES = 128


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_links`` (the number of other similar rows) and ``class_id`` (the cluster id) to each document.

    A cluster is a connected component of linked documents, identified by its minimum ``doc_id``. Every
    link is verified against the words, so there are no false positives. The threshold is inclusive.
    The false negative probability is on the order of ``tolerance``. ``block_bytes`` sets the size of
    each unit of work. Counting the links among n distinct, mutually similar texts takes O(n^2)
    operations, distributed across all tasks.

    A text shorter than a shingle counts as one shingle; there is no maximum length. Null, empty and blank texts
    have no links. Duplicate rows link to each other. A null ``doc_id`` is included, but becomes the cluster id only
    if the cluster has no other. Empty input gives empty output, and existing columns with these two names are replaced.
    """
    rows = _with_clusters(docs, similarity, block_bytes)
    class_id = coalesce("first.doc_id", col("row.doc_id").cast("long"))
    return unnest_row(rows, class_id=class_id, n_links=zeroifnull("n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` (nulls last) in each cluster from ``cluster_near_duplicates``.

    Ties on the id are broken by text digest. Among duplicate rows, an arbitrary one is kept.
    """
    rows = _with_clusters(docs, similarity, block_bytes)
    is_canonical = col("first.doc_id").eqNullSafe(col("row.doc_id")) & (
        col("first.digest") == col("digest")
    )
    singletons = rows.filter(col("first").isNull())
    canonical_docs = rows.filter(is_canonical).dropDuplicates(["digest"])
    return unnest_row(singletons.unionByName(canonical_docs))


def _text_digest() -> Column:
    return unhex(md5(sanitized_text()))


def _with_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Nest the input rows and, for linked rows, add ``n_links`` and the cluster's canonical document (``first``)."""
    texts = docs.select(
        col("doc_id").cast("long"),
        _text_digest().alias("digest"),
        sanitized_text().alias("text"),
    )
    nodes = materialize(_build_nodes(texts, similarity))
    clusters = _build_clusters(
        nodes,
        _verify_candidates(
            texts, _find_candidate_nodes(nodes, similarity, block_bytes), similarity
        ),
    )
    return _materialize_and_join(
        nest_row(docs, digest=_text_digest()),
        clusters,
        ["digest"],
        spread_by="row.doc_id",
        how="left",
    )


def _materialize_and_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Materialize a narrow lookup table, estimate its size in bytes, and join ``df`` to it."""
    array_bytes = (
        8 * size(name) for name, dtype in lookup_df.dtypes if dtype.startswith("array")
    )
    return join_lookup_table(
        df,
        *materialize_with_metric(lookup_df, F.sum(sum(array_bytes, lit(_ROW_BYTES)))),
        keys,
        spread_by,
        how,
    )


def _build_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct non-blank text, with its minimum ``doc_id`` and its number of ``copies``."""

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        signatures = similarity.signatures(words)
        return {
            "doc_id": batch["doc_id"],
            "digest": batch["digest"],
            "weight": np.maximum(np.diff(words.byte_offsets), _MIN_WEIGHT),
            "signature": to_binary_array(
                signatures, np.arange(len(batch) + 1) * signatures.shape[1]
            ),
        }

    non_blank = texts.filter(col("text").rlike(NON_SPACE))
    with_signatures = map_texts(
        non_blank,
        compute_signatures,
        "doc_id long, digest binary, weight long, signature binary",
    )
    deduplicated = with_signatures.groupBy("digest", "weight", "signature").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return deduplicated.withColumn("node", monotonically_increasing_id())


def _assign_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return the LSH ``buckets`` that each node shares with other nodes, along with its block in each."""
    bands = array(
        *(
            substring("signature", band * BAND_BYTES + 1, BAND_BYTES)
            for band in range(similarity.bands)
        )
    )
    entries = nodes.select("node", "weight", posexplode(bands).alias("band", "values"))
    entries = entries.select("node", "weight", "band", xxhash64("values").alias("key"))
    # Identify buckets by their members to deduplicate them: the same few near duplicates collide in most bands.
    buckets = entries.groupBy("band", "key").agg(
        count("*").alias("size"),
        F.sum("weight").alias("total"),
        bit_xor(xxhash64("node")).alias("bucket"),
    )
    shared_buckets = buckets.filter("size > 1").groupBy("bucket", "total")
    shared_buckets = shared_buckets.agg(
        F.min("band").alias("band"), min_by("key", "band").alias("key")
    )

    n_blocks = ceil(col("total") / block_bytes)
    block = pmod(xxhash64("node", "bucket"), n_blocks)
    membership = struct(
        "total", "bucket", "band", n_blocks.alias("n_blocks"), block.alias("block")
    )
    members = _materialize_and_join(
        entries, shared_buckets, ["band", "key"], spread_by="node"
    )
    return members.groupBy("node").agg(collect_list(membership).alias("buckets"))


def _find_candidate_nodes(
    nodes: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return the nodes that still have a candidate pair after pruning, with their ``home`` and ``partner_homes``."""
    candidates = _assign_home_blocks(
        materialize(
            nodes.join(_assign_buckets(nodes, similarity, block_bytes), "node")
        ),
        block_bytes,
    )
    tiled = candidates.select("node", "home", "signature", inline("buckets"))
    tiled = tiled.withColumn("other", explode(sequence(lit(0), col("n_blocks") - 1)))
    tiled = tiled.select(
        "node",
        "home",
        "signature",
        "bucket",
        "band",
        "block",
        *_tile_key("block", "other"),
    )
    prune = partial(tiles.prune, similarity=similarity)
    partners = map_groups(
        tiled,
        ["bucket", "low", "high"],
        prune,
        "node long, partner_homes array<long>",
        ["block"],
    )
    partner_homes = array_distinct(flatten(collect_set("partner_homes")))
    partners = partners.groupBy("node").agg(partner_homes.alias("partner_homes"))
    return candidates.select("node", "doc_id", "digest", "copies", "home").join(
        partners, "node"
    )


def _assign_home_blocks(candidates: DataFrame, block_bytes: int) -> DataFrame:
    """Group nodes into ``home`` blocks by their largest bucket, splitting groups whose weight exceeds ``block_bytes``."""
    assigned = candidates.withColumn("heaviest", array_max("buckets")["bucket"])
    block_counts = assigned.groupBy("heaviest").agg(
        ceil(F.sum("weight") / block_bytes).alias("n_homes")
    )
    assigned = _materialize_and_join(
        assigned,
        block_counts.filter("n_homes > 1"),
        ["heaviest"],
        spread_by="node",
        how="left",
    )
    return assigned.withColumn(
        "home", xxhash64("heaviest", pmod(xxhash64("node"), "n_homes"))
    )


def _tile_key(block_col: str, other_col: str) -> tuple[Column, Column]:
    return least(block_col, other_col).alias("low"), greatest(
        block_col, other_col
    ).alias("high")


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare candidate texts exactly and return each linked node's ``links`` count and per-tile component ``roots``."""
    # Including doc_id in the join key fetches each text from one copy and keeps the other copies from causing skew.
    join_key = struct("doc_id", "digest").alias("place")
    candidates = candidates.select(join_key, "node", "copies", "home", "partner_homes")
    with_text = _materialize_and_join(
        texts.select(join_key, "text"), candidates, ["place"], spread_by="place"
    ).dropDuplicates(["node"])
    tiled = with_text.withColumn("other", explode("partner_homes"))
    tiled = tiled.select("node", "copies", "home", "text", *_tile_key("home", "other"))
    verify = partial(tiles.verify, similarity=similarity)
    verified = map_groups(
        tiled,
        ["low", "high"],
        verify,
        "node long, links long, root long",
        order=["node"],
    )
    per_node = verified.groupBy("node").agg(
        F.sum("links").alias("links"), collect_set("root").alias("roots")
    )
    return materialize(per_node)


def _build_clusters(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and the cluster's canonical document (``first``) per ``digest``, for duplicated or linked texts."""
    with_root = links.withColumn("root", array_min("roots"))
    root_components = connected_components(
        with_root.select("root", explode("roots"))
    ).toDF("root", "component")
    members = (
        nodes.select("node", "doc_id", "digest", "copies")
        .join(with_root.join(root_components, "root", "left"), "node", "left")
        .select(
            "digest",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("component", "root", "node").alias("component"),
            struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest").alias(
                "document"
            ),
        )
    )
    members = materialize(members.filter("n_links > 0"))
    canonical_docs = members.groupBy("component").agg(F.min("document").alias("first"))
    return _materialize_and_join(
        members, canonical_docs, ["component"], spread_by="digest"
    ).select("digest", "n_links", "first")
