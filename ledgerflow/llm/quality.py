"""Score document quality from text statistics, using two heuristic rules and boosted trees trained on labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from ledgerflow.llm.arrays import (
    coverage_mask,
    dense_ids,
    first_positions,
    parent_indices,
    pair_ids,
    row_sums,
    window_ids,
)
from ledgerflow.llm.boosting import BoostingParams, Forest
from ledgerflow.llm.columns import (
    NON_SPACE,
    bounded_sample,
    join_lookup_table,
    sanitized_text,
)
from ledgerflow.llm.tasks import Columns, with_computed_columns
from ledgerflow.llm.words import Words, is_space
from ledgerflow.scratch import materialize_with_metric

_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!",
    "n_stops": b".,;:?",
}
_STATISTICS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    *_COUNTED_CHARACTERS,
)
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in _STATISTICS)

# Each feature is (statistic, optional denominator, monotonic constraint on the score); 0 means unconstrained.
FEATURES = (
    ("n_words", None, 1),
    ("n_distinct_words", "n_words", 1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words(texts)
    data = words.data
    word_text_indices = parent_indices(words.counts)

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    def count_distinct_per_text(
        text_indices: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        return count_per_text(
            text_indices[first_positions(pair_ids(text_indices, ids))]
        )

    starts, trigram_text_indices = words.window_starts(3)
    trigram_ids = pair_ids(trigram_text_indices, window_ids(words.ids, 3)[starts])
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]

    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.match_substring_regex(lines.flatten(), NON_SPACE)
    line_text_indices = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    line_ids = dense_ids(lines.flatten().filter(is_non_blank))

    is_char_start = data & 0xC0 != 0x80
    byte_values = np.arange(256)
    return {
        "n_words": words.counts,
        "n_distinct_words": count_distinct_per_text(word_text_indices, words.ids),
        "n_repeat_words": row_sums(
            coverage_mask(repeated_starts, repeated_starts + 3, len(words)),
            words.offsets,
        ),
        "word_chars": row_sums(is_char_start & ~is_space(data), words.byte_offsets),
        "n_lines": count_per_text(line_text_indices),
        "n_dup_lines": count_per_text(line_text_indices)
        - count_distinct_per_text(line_text_indices, line_ids),
        **{
            name: row_sums(
                np.isin(byte_values, list(characters))[data], words.byte_offsets
            )
            for name, characters in _COUNTED_CHARACTERS.items()
        },
    }


def _build_feature_matrix(statistics: Columns) -> np.ndarray:
    columns = [
        statistics[name]
        / (np.maximum(statistics[denominator], 1) if denominator else 1)
        for name, denominator, _ in FEATURES
    ]
    return np.column_stack(columns)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a ``quality`` (0 or 1) classifier on up to ``max_examples`` documents joined to ``labels`` on ``doc_id``.

    Examples are sampled by a hash of the id, and only their statistics are collected to the driver.
    Labels containing a null are ignored, and conflicting labels resolve to the minimum. With no labels,
    the model rejects nothing.
    """
    valid_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = bounded_sample(
        *materialize_with_metric(valid_labels, count("*")),
        max_examples,
        xxhash64("doc_id"),
    )
    examples = join_lookup_table(
        docs.select("doc_id", "text"),
        sampled_labels,
        32 * max_examples,
        ["doc_id"],
        spread_by="text",
    )
    example_statistics = with_computed_columns(
        examples,
        lambda batch: compute_text_statistics(batch["text"]),
        _STATISTICS_SCHEMA,
        text=sanitized_text(),
    )
    training_table = (
        example_statistics.drop("text")
        .distinct()
        .orderBy("doc_id", *_STATISTICS)
        .limit(max_examples)
        .toArrow()
    )

    features = _build_feature_matrix(
        {name: training_table[name].to_numpy() for name in _STATISTICS}
    )
    monotonic_constraints = np.array([constraint for _, _, constraint in FEATURES])
    return boosting_params.fit(
        features,
        (training_table["quality"].to_numpy() > 0).astype(float),
        monotonic_constraints,
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the statistics of each full ``text``, ``base_failed``, the model's ``quality_score``, and ``kept``.

    A text fails the base rules if it has fewer than ``min_words`` words, or if ``n_repeat_words`` (words
    covered by trigrams repeated within the text) exceeds ``max_repeat_percent`` of its words. It is kept if
    it passes both rules and scores at least ``min_score``. A value exactly at any of these thresholds passes.

    ``word_chars`` counts code points in words, ``n_lines`` counts non-blank lines, and ``n_dup_lines``
    counts those that duplicate an earlier line. The remaining counts are ``n_words``, ``n_distinct_words``,
    ``n_symbols`` (``#*$%&|<>``), ``n_capitals``, ``n_digits``, ``n_exclamations`` and ``n_stops`` (``.,;:?``).

    Null and empty texts have all counts 0 and are not kept. Texts may have any length, duplicate rows get
    identical results, empty input gives empty output, and existing columns with these names are overwritten.
    No shuffle is required.
    """

    def score_batch(batch: pa.RecordBatch) -> Columns:
        statistics = compute_text_statistics(batch["text"])
        n_words = statistics["n_words"]
        score = model.probabilities(_build_feature_matrix(statistics))
        base_failed = (n_words < min_words) | (
            100 * statistics["n_repeat_words"] > max_repeat_percent * n_words
        )
        return {
            **statistics,
            "base_failed": base_failed,
            "quality_score": score,
            "kept": ~base_failed & (score >= min_score),
        }

    schema = (
        f"{_STATISTICS_SCHEMA}, base_failed boolean, quality_score double, kept boolean"
    )
    return with_computed_columns(docs, score_batch, schema, text=sanitized_text())
