"""Exact substring deduplication using relative Lempel-Ziv factorization.

The corpus is its own reference. It is partitioned into blocks by content, so each document is compared
with exactly the blocks that can match it:

1. The *anchor* of a word window is the minimum hash of its shorter n-grams (a minimizer; Roberts
   et al., 2004). Equal windows have equal anchors. Consecutive windows with the same anchor form a
   *passage*, and all passages with the same anchor form a *reference block*.
2. An anchor index, which holds no text, identifies the passages in blocks with more than one entry.
3. Only those passages are extracted and factorized against the earlier passages in their block.
4. Each document's factors are merged into duplicate spans, and the words they cover are removed.

Hashes are used only for partitioning; matching compares the actual words. Duplicates do not inflate a
block, because each task first factorizes its passages locally and shuffles only those with new content.
The block of a hot anchor is split by partitioning each window on its own hash.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    lit,
    sort_array,
    struct,
)

from ledgerflow.llm.arrays import (
    bounded_slices,
    coverage_mask,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    row_hashes,
    row_sums,
    run_offsets,
    sliding_windows,
)
from ledgerflow.llm.columns import nest_row, unnest_row, sanitized_text
from ledgerflow.llm.factors import Factors, factorize_block
from ledgerflow.llm.tasks import (
    Columns,
    batch_to_columns,
    lists_of,
    map_batches,
    map_groups,
    map_texts,
    to_string_array,
    text_slices,
    with_computed_columns,
)
from ledgerflow.llm.words import Words

# Document sort keys. The variant is a hash of the text that breaks ties between equal ids.
_DOCUMENT_KEYS = ["doc", "variant"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "start"]
_MAX_DOC_ID = 2**63 - 1
# A row shuffled to a block is either a passage (``words`` is set) or an already resolved factor.
_FACTOR_SCHEMA = "doc long, variant int, start int, length int, source_doc long, source_variant int, source_start int"
_ROUTED_SCHEMA = f"anchor long, words string, {_FACTOR_SCHEMA}"
_SPAN_FIELDS = ["start", "length", "source_doc_id", "source_start"]

_WINDOWS_PER_PASSAGE = 64
_WORDS_PER_BATCH = 1 << 20
# Hot anchors are detected from a sample. They affect block sizes, never the result.
_PROBED_SHARE = 0.02
_HOT_ANCHOR_THRESHOLD = 10
_MAX_HOT_ANCHORS = 1 << 20


def _extract_passages(
    batch: pa.RecordBatch, min_words: int, hot_anchors: np.ndarray
) -> Columns:
    """Return the anchor and position of each passage, with a non-zero ``salt`` for hot anchors.

    A passage that contains its anchor twice may match itself, so it is emitted twice to pass the singleton filter.
    """
    # Longer n-grams produce fewer chance matches; shorter ones produce fewer passages.
    words = Words(batch["text"])
    width = math.ceil(0.4 * min_words)
    starts, text_indices = words.window_starts(min_words)
    ngram_hashes = row_hashes(sliding_windows(words.hashes, width)).view(np.int64)
    anchors = _sliding_min(ngram_hashes, min_words - width + 1)[starts]

    anchor_offsets = run_offsets(anchors, text_indices)
    n_parts = -(-np.diff(anchor_offsets) // _WINDOWS_PER_PASSAGE)
    first = (
        anchor_offsets[:-1].repeat(n_parts)
        + concat_ranges(np.zeros_like(n_parts), n_parts) * _WINDOWS_PER_PASSAGE
    )
    length = np.diff(first, append=len(starts)) + min_words - 1

    n_ngrams = length - width + 1
    anchor_counts = row_sums(
        ngram_hashes[concat_ranges(starts[first], n_ngrams)]
        == anchors[first].repeat(n_ngrams),
        counts_to_offsets(n_ngrams),
    )
    output_indices = parent_indices(np.minimum(anchor_counts, 2))
    first, length = first[output_indices], length[output_indices]
    positions = {
        name: batch[name].to_numpy()[text_indices[first]] for name in _DOCUMENT_KEYS
    }
    positions["start"] = starts[first] - words.offsets[text_indices[first]]
    is_hot = np.searchsorted(hot_anchors, anchors[first]) < np.searchsorted(
        hot_anchors, anchors[first], "right"
    )
    return {
        "anchor": anchors[first],
        "salt": np.where(is_hot, _scatter_keys(positions) | 1, 0),
        **positions,
        "length": length,
    }


def _build_passage_index(
    documents: DataFrame, min_words: int, hot_anchors: np.ndarray
) -> DataFrame:
    schema = "anchor long, salt long, doc long, variant int, start int, length int"
    extract_passages = partial(
        _extract_passages, min_words=min_words, hot_anchors=hot_anchors
    )
    return map_texts(
        documents.select(*_DOCUMENT_KEYS, "text"), extract_passages, schema
    )


def _scatter_keys(positions: Columns) -> np.ndarray:
    """Hash positions into shuffle keys that spread rows evenly across tasks."""
    return row_hashes(
        np.column_stack([positions[name] for name in _POSITION_KEYS]).view(np.uint64)
    ).view(np.int64)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def remove_repeated_substrings(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove from ``text`` every word covered by a ``min_words``-word window that has an earlier occurrence.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or earlier in the same document.
    Windows are matched against the original input, before any removal. Each word is removed together with
    its trailing whitespace. Adds ``n_words``, ``n_removed`` and ``spans``. Spans may overlap; each has a
    ``start`` and ``length`` in words, and the ``source_doc_id`` and ``source_start`` of an earlier occurrence.

    Null texts become empty, and texts shorter than a window are unchanged; there is no maximum length.
    Null ids sort last. Different texts with the same id are ordered by hash, and duplicate rows are treated
    as one document and get the same result. Empty input gives empty output, and existing columns with
    these three names are overwritten.
    """
    doc = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    documents = nest_row(docs, doc=doc, variant=F.hash("text"), text=sanitized_text())
    documents = documents.withColumn("row", col("row").withField("text", lit("")))
    index = _build_passage_index(
        documents, min_words, _find_hot_anchors(documents, min_words)
    )
    block_size = count("*").over(Window.partitionBy("anchor", "salt"))
    is_hot = col("salt") != 0
    candidates = index.withColumn("company", block_size).filter(
        (col("company") > 1) | is_hot
    )
    passage = struct("anchor", "start", "length", is_hot.alias("is_hot"))
    candidates_by_doc = candidates.groupBy(*_DOCUMENT_KEYS).agg(
        collect_set(passage).alias("passages")
    )

    # Both joins read all rows and columns of this shuffle, so Spark reuses the exchange.
    partitioned_docs = documents.repartition(*_DOCUMENT_KEYS)
    docs_with_candidates = partitioned_docs.join(
        candidates_by_doc, _DOCUMENT_KEYS, "left"
    )
    routed = map_batches(
        docs_with_candidates,
        partial(_slice_and_deduplicate_passages, min_words=min_words),
        _ROUTED_SCHEMA,
    )
    factors = map_groups(
        routed,
        ["anchor"],
        partial(_factorize_blocks, min_words=min_words),
        _FACTOR_SCHEMA,
        _POSITION_KEYS,
    )

    factor = struct("start", "length", "source_doc", "source_variant", "source_start")
    factors_by_doc = factors.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_list(factor)).alias("factors")
    )
    span_schema = ", ".join(f"{name} long" for name in _SPAN_FIELDS)
    schema = (
        f"text string, n_words long, n_removed long, spans array<struct<{span_schema}>>"
    )
    docs_with_factors = partitioned_docs.join(factors_by_doc, _DOCUMENT_KEYS, "left")
    cleaned = with_computed_columns(
        docs_with_factors,
        _remove_spans,
        schema,
        text=col("text"),
        factors=col("factors"),
    )
    return unnest_row(
        cleaned,
        **{name: col(name) for name in ("text", "n_words", "n_removed", "spans")},
    )


def _find_hot_anchors(documents: DataFrame, min_words: int) -> np.ndarray:
    sampled_docs = documents.sample(_PROBED_SHARE, seed=0)
    anchor_counts = (
        _build_passage_index(sampled_docs, min_words, np.empty(0, np.int64))
        .groupBy("anchor")
        .count()
    )
    hot_anchors = (
        anchor_counts.filter(col("count") >= _HOT_ANCHOR_THRESHOLD)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy())


def _slice_and_deduplicate_passages(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[Columns]:
    """Extract candidate passages from their documents and deduplicate them in bounded batches."""
    for batch in text_slices(
        batch.filter(batch["passages"].is_valid()) for batch in batches
    ):
        words = Words(batch["text"])
        candidates = pa.RecordBatch.from_struct_array(batch["passages"].flatten())
        text_indices = parent_indices(
            pc.list_value_length(batch["passages"]).to_numpy()
        )
        lengths = candidates["length"].to_numpy()
        first_words = words.offsets[text_indices] + candidates["start"].to_numpy()
        for chunk in bounded_slices(lengths, _WORDS_PER_BATCH):
            metadata = {
                **batch_to_columns(
                    batch.select(_DOCUMENT_KEYS).take(text_indices[chunk])
                ),
                **batch_to_columns(candidates[chunk]),
            }
            passages = pa.record_batch(
                {
                    **metadata,
                    "words": words.excerpts(first_words[chunk], lengths[chunk]),
                }
            )
            yield from _deduplicate_locally(
                _PassageBlock(
                    passages.sort_by([(name, "ascending") for name in _POSITION_KEYS])
                ),
                min_words,
            )


def _deduplicate_locally(block: _PassageBlock, min_words: int) -> Iterator[Columns]:
    """Deduplicate before the shuffle, emitting text for new content and only factors for the rest."""
    factors, new_windows = factorize_block(block.words, min_words)
    is_hot = block.passages["is_hot"].to_numpy(zero_copy_only=False)[
        block.passage_of[new_windows]
    ]
    new_passages = np.unique(block.passage_of[new_windows[~is_hot]])
    hot_windows = new_windows[is_hot]
    yield _pad_missing_columns(batch_to_columns(block.passages.take(new_passages)))
    if len(hot_windows):
        hashes = row_hashes(
            sliding_windows(block.words.hashes, min_words)[hot_windows]
        ).view(np.int64)
        yield _pad_missing_columns(
            {
                "anchor": hashes,
                "words": block.words.excerpts(hot_windows, min_words),
                **block.place(hot_windows),
            }
        )
    is_resolved = ~np.isin(block.passage_of[factors.start], new_passages)
    resolved_factors = block.in_documents(
        Factors(*(column[is_resolved] for column in factors))
    )
    yield _pad_missing_columns(
        {"anchor": _scatter_keys(resolved_factors), **resolved_factors}
    )


def _pad_missing_columns(columns: Columns) -> Columns:
    return defaultdict(lambda: pa.nulls(len(columns["anchor"])), columns)


def _factorize_blocks(
    rows: pa.RecordBatch, offsets: np.ndarray, min_words: int
) -> Iterator[Columns]:
    """Pass resolved factors through and factorize all blocks together, which is safe as they share no windows."""
    is_passage = rows["words"].is_valid()
    yield batch_to_columns(rows.filter(pc.invert(is_passage)))
    block = _PassageBlock(rows.filter(is_passage))
    yield block.in_documents(factorize_block(block.words, min_words)[0])


class _PassageBlock:
    """Passages in corpus order, with a mapping from their words to document positions."""

    def __init__(self, passages: pa.RecordBatch) -> None:
        self.passages = passages
        self.words = Words(passages["words"])
        self.passage_of = parent_indices(self.words.counts)

    def place(self, word: np.ndarray) -> dict[str, np.ndarray]:
        passage_indices = self.passage_of[word]
        positions = {
            name: self.passages[name].to_numpy()[passage_indices]
            for name in _POSITION_KEYS
        }
        return {
            **positions,
            "start": positions["start"] + word - self.words.offsets[passage_indices],
        }

    def in_documents(self, factors: Factors) -> Columns:
        target = self.place(factors.start)
        source = self.place(factors.source)
        # Duplicate rows match each other at the same position, which is not an earlier occurrence.
        positions_differ = np.logical_or.reduce(
            [target[name] != source[name] for name in _POSITION_KEYS]
        )
        columns = {
            **target,
            "length": factors.length,
            **{f"source_{name}": source[name] for name in _POSITION_KEYS},
        }
        return {name: column[positions_differ] for name, column in columns.items()}


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    text_indices = parent_indices(
        pc.list_value_length(batch["factors"]).fill_null(0).to_numpy()
    )
    start, length, source_doc, source_variant, source_start = map(
        np.asarray, batch["factors"].flatten().flatten()
    )

    # Merge overlapping or adjacent factors that have the same source document and relative offset.
    end = start + length
    overlap_groups = np.cumsum(start > np.roll(end, 1))
    first_factors = run_offsets(
        text_indices, source_doc, source_variant, source_start - start, overlap_groups
    )[:-1]
    source_ids = pa.array(
        source_doc[first_factors], mask=source_doc[first_factors] == _MAX_DOC_ID
    )
    fields = [
        start[first_factors],
        np.maximum.reduceat(end, first_factors) - start[first_factors],
        source_ids,
        source_start[first_factors],
    ]
    span_offsets = counts_to_offsets(
        np.bincount(text_indices[first_factors], minlength=len(batch))
    )

    word_starts = words.offsets[text_indices] + start
    word_ends = words.offsets[text_indices] + end
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[word_ends],
        words.byte_offsets[text_indices + 1],
    )
    keep_mask = ~coverage_mask(words.starts[word_starts], byte_ends, len(words.data))
    return {
        "text": to_string_array(
            words.data[keep_mask],
            counts_to_offsets(row_sums(keep_mask, words.byte_offsets)),
        ),
        "n_words": words.counts,
        "n_removed": row_sums(
            coverage_mask(word_starts, word_ends, len(words)), words.offsets
        ),
        "spans": lists_of(
            pa.StructArray.from_arrays(fields, _SPAN_FIELDS), span_offsets
        ),
    }
