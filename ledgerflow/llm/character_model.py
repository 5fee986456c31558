"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), estimated with Spark on the full corpus."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    left,
    lit,
    pmod,
    right,
    substr,
    xxhash64,
)

from ledgerflow.llm.arrays import (
    dense_ids,
    first_positions,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    row_hashes,
    row_sums,
    run_offsets,
    sliding_windows,
)
from ledgerflow.llm.tasks import Columns, map_batches, text_slices
from ledgerflow.scratch import materialize

_WORD_SEPARATOR = ord(" ")
# Unigrams back off to a uniform distribution over an alphabet of this size.
_ALPHABET_SIZE = 1 << 17
_POSITIONS_AT_ONCE = 1 << 20
_MAX_BUFFERED_NGRAMS = 500_000
_LEVEL_KEYS = ["lang", "length"]


class NormalizedTexts:
    """Texts normalized for language identification: lowercase letters and marks, with one space after each word."""

    def __init__(self, texts: Sequence[str], order: int) -> None:
        code_points = np.frombuffer(
            " ".join([*texts, ""]).encode("utf-32-le"), np.uint32
        )
        offsets = counts_to_offsets(np.array([len(text) + 1 for text in texts]))
        symbol_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint32)
        symbol_lookup[code_points] = _WORD_SEPARATOR
        is_letter = np.zeros(len(symbol_lookup), bool)
        for code_point in np.flatnonzero(symbol_lookup):
            category = unicodedata.category(chr(code_point))[0]
            is_letter[code_point] = category == "L"
            if category in "LM":
                symbol_lookup[code_point] = ord(chr(code_point).lower()[0])
        symbols = symbol_lookup[code_points]
        keep_mask = symbols != _WORD_SEPARATOR
        keep_mask[1:] |= keep_mask[:-1].copy()

        self.order = order
        self.has_letter = row_sums(is_letter[code_points], offsets) > 0
        self.lengths = row_sums(keep_mask, offsets)
        # Left-pad each text with separators so that its first characters have a full context.
        self._symbols = np.insert(
            symbols[keep_mask],
            np.repeat(counts_to_offsets(self.lengths)[:-1], order - 1),
            _WORD_SEPARATOR,
        )

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield per batch: the distinct n-grams, the ID of the n-gram ending at each symbol, and its text index."""
        offsets = counts_to_offsets(self.lengths)
        windows = sliding_windows(self._symbols, self.order)
        for start in range(0, offsets[-1], _POSITIONS_AT_ONCE):
            text_ids = parent_indices(
                np.diff(offsets.clip(start, start + _POSITIONS_AT_ONCE))
            )
            positions = start + np.arange(len(text_ids)) + text_ids * (self.order - 1)
            ngram_ids = dense_ids(
                row_hashes(windows[positions[0] : positions[-1] + 1])[
                    positions - positions[0]
                ]
            )
            yield windows[positions[first_positions(ngram_ids)]], ngram_ids, text_ids


@dataclass(frozen=True)
class HashTable:
    """An n-gram lookup table, stored as sorted 64-bit n-gram hashes and their corresponding values."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: pa.ChunkedArray, values: pa.ChunkedArray) -> HashTable:
        strings = ngrams.to_numpy().astype(str)
        symbols = strings.view(np.uint32).reshape(len(strings), -1)
        lengths = np.char.str_len(strings)
        keys = np.empty(len(strings), np.uint64)
        for length in np.unique(lengths):
            keys[lengths == length] = row_hashes(symbols[lengths == length, :length])
        order = np.argsort(keys)
        return cls(keys[order], values.to_numpy().astype(np.float32)[order])

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModels:
    """One model per language: P(c | context) = weight(context + c) + backoff(context) * P(c | shorter context)."""

    order: int
    languages: tuple[str, ...]
    weights: tuple[HashTable, ...]
    backoffs: tuple[HashTable, ...]

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last code point given its context, for each language."""
        if not ngrams.shape[1]:
            return np.full((len(self.languages), len(ngrams)), 1 / _ALPHABET_SIZE)
        keys, unique_rows, key_ids = np.unique(
            row_hashes(ngrams), return_index=True, return_inverse=True
        )
        contexts, context_ids = np.unique(
            row_hashes(ngrams[unique_rows, :-1]), return_inverse=True
        )
        weights = np.array([table.get(keys, 0.0) for table in self.weights])
        backoffs = np.array([table.get(contexts, 1.0) for table in self.backoffs])
        return (
            weights
            + backoffs[:, context_ids] * self.probabilities(ngrams[unique_rows, 1:])
        )[:, key_ids]

    def cross_entropies(self, normalized: NormalizedTexts) -> np.ndarray:
        """Return the cross-entropy in bits per character for each text and language."""
        bits = np.zeros((len(normalized.lengths), len(self.languages)))
        for ngrams, ngram_ids, text_ids in normalized.ngrams():
            for language_index, neg_log_probs in enumerate(
                np.ascontiguousarray(-np.log2(self.probabilities(ngrams)))
            ):
                bits[:, language_index] += np.bincount(
                    text_ids, neg_log_probs[ngram_ids], len(bits)
                )
        return bits / np.maximum(normalized.lengths, 1)[:, None]


def count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Return the ``count`` of each ``gram`` of ``order`` characters, grouped by ``lang`` and integer ``fold``."""
    schema = "lang string, fold int, gram string, count long"
    partial_counts = map_batches(
        texts.select("lang", "fold", "text"),
        partial(_count_partition_ngrams, order=order),
        schema,
    )
    return partial_counts.groupBy("lang", "fold", "gram").agg(
        F.sum("count").alias("count")
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[Columns]:
    for batch in batches:
        for group in (
            pa.table(batch).group_by(["lang", "fold"]).aggregate([]).to_pylist()
        ):
            in_group = pc.and_(
                pc.equal(batch["lang"], group["lang"]),
                pc.equal(batch["fold"], group["fold"]),
            )
            for ngrams, counts in _count_batch_ngrams(batch.filter(in_group), order):
                key_columns = {
                    name: pa.repeat(value, len(counts)) for name, value in group.items()
                }
                yield {
                    **key_columns,
                    "gram": ngrams.view(f"U{order}").ravel(),
                    "count": counts.astype(np.int64),
                }


def _count_batch_ngrams(
    batch: pa.RecordBatch, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    buffer = np.empty((0, order), np.uint32)
    counts = np.empty(0)
    for chunk in text_slices([batch]):
        for ngrams, ids, _ in NormalizedTexts(
            chunk["text"].to_pylist(), order
        ).ngrams():
            if len(buffer) > _MAX_BUFFERED_NGRAMS:
                yield buffer, counts
                buffer, counts = buffer[:0], counts[:0]
            merged = np.concatenate([buffer, ngrams])
            merged_ids = dense_ids(row_hashes(merged))
            buffer = merged[first_positions(merged_ids)]
            counts = np.bincount(merged_ids, np.append(counts, np.bincount(ids)))
    yield buffer, counts


def fit_character_models(
    counts: DataFrame, order: int, max_ngrams: int
) -> CharacterModels:
    """Fit smoothed models from a materialized DataFrame with one ``count`` per ``lang`` and ``gram``.

    All n-grams are kept if they fit within ``max_ngrams``. Otherwise each *level* (language and n-gram length)
    gets an equal quota and keeps its most frequent n-grams, at least one. Quota unused by small levels is
    redistributed, and ties are broken by hash. The probability mass of pruned n-grams moves to the backoff
    weights, so each distribution still sums to 1.
    """
    levels = materialize(_with_continuation_counts(counts, order))
    # Small enough to collect: a level with n distinct counts needs at least about n**2 / 2 occurrences.
    histogram = (
        levels.groupBy(*_LEVEL_KEYS, "count").agg(F.count("*").alias("n")).toArrow()
    )
    if not len(histogram):
        return CharacterModels(order, (), (), ())
    summary = _summarize_levels(histogram, max_ngrams)

    count, cutoff = col("count"), col("cutoff")
    weight = (count - col("discount")) / col("context_total")
    tiebreaker = pmod(xxhash64("gram"), lit(1 << 40)) / (1 << 40)
    candidates = (
        levels.join(
            broadcast(levels.sparkSession.createDataFrame(summary)), _LEVEL_KEYS
        )
        .filter(
            (count > cutoff) | ((count == cutoff) & (tiebreaker < col("tied_share")))
        )
        .select(
            "level",
            "lang",
            "gram",
            "context",
            "count",
            tiebreaker.alias("lot"),
            weight.alias("weight"),
        )
        .toArrow()
        .sort_by(
            [
                ("level", "ascending"),
                ("count", "descending"),
                ("lot", "ascending"),
                ("gram", "ascending"),
            ]
        )
    )
    offsets = run_offsets(candidates["level"].to_numpy())
    n_retained = np.minimum(np.diff(offsets), summary["room"].to_numpy())
    retained = candidates.select(["lang", "gram", "context", "weight"]).take(
        concat_ranges(offsets[:-1], n_retained)
    )

    languages = tuple(sorted(retained["lang"].unique().to_pylist()))
    weights, backoffs = [], []
    for language in languages:
        ngrams = retained.filter(pc.equal(retained["lang"], language))
        mass = ngrams.group_by("context", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights.append(HashTable.of(ngrams["gram"], ngrams["weight"]))
        backoffs.append(
            HashTable.of(
                mass["context"],
                pc.max_element_wise(pc.subtract(1, mass["weight_sum"]), 1e-15),
            )
        )
    return CharacterModels(order, languages, tuple(weights), tuple(backoffs))


def _summarize_levels(histogram: pa.Table, max_ngrams: int) -> pa.Table:
    """Compute each level's ``discount``, n-gram quota (``room``) and ``cutoff`` count from the count histogram.

    ``tied_share`` is the fraction of n-grams tied at the cutoff needed to fill the quota, plus a sampling margin.
    """
    histogram = histogram.sort_by(
        [("lang", "ascending"), ("length", "ascending"), ("count", "descending")]
    )
    aggregations = [("count", "list"), ("n", "list"), ("n", "sum")]
    levels = histogram.group_by(_LEVEL_KEYS, use_threads=False).aggregate(aggregations)
    levels = levels.sort_by([(name, "ascending") for name in ("n_sum", *_LEVEL_KEYS)])
    rows = levels.select(_LEVEL_KEYS).to_pylist()
    remaining = max_ngrams
    for level, row in enumerate(rows):
        counts, n = (
            levels[name][level].values.to_numpy() for name in ("count_list", "n_list")
        )
        quota = min(int(n.sum()), max(remaining // (len(rows) - level), 1))
        remaining -= quota
        cutoff_index = np.searchsorted(n.cumsum(), quota)
        n1 = n[counts == 1].sum()
        n2 = n[counts == 2].sum()
        row.update(
            level=level,
            discount=n1 / (n1 + 2 * n2) if n1 and n2 else 0.75,
            room=quota,
            cutoff=counts[cutoff_index],
            tied_share=(1.2 * (quota - n[:cutoff_index].sum()) + 64) / n[cutoff_index],
        )
    return pa.Table.from_pylist(rows)


def _with_continuation_counts(counts: DataFrame, order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (the number of distinct preceding characters)."""
    suffixes = array(
        *(right("gram", lit(length)) for length in range(2, order + 1))
    ).cast("array<string>")
    distinct_suffixes = counts.select(
        "lang", explode(suffixes).alias("gram")
    ).distinct()
    lower_order = distinct_suffixes.groupBy(
        "lang", substr("gram", lit(2)).alias("gram")
    ).count()
    levels = counts.select(lower_order.columns).unionByName(lower_order)
    levels = levels.withColumns(
        {"length": F.length("gram"), "context": left("gram", F.length("gram") - 1)}
    )
    # Window partitions are bounded: a context has at most one row per character.
    return levels.withColumn(
        "context_total", F.sum("count").over(Window.partitionBy("lang", "context"))
    )
