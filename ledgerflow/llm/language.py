"""Language identification: predict the language whose character model gives the lowest cross-entropy."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, median, pmod, when, xxhash64

from ledgerflow.llm.character_model import (
    CharacterModels,
    NormalizedTexts,
    count_ngrams,
    fit_character_models,
)
from ledgerflow.llm.columns import sanitized_text
from ledgerflow.llm.tasks import Columns, with_computed_columns
from ledgerflow.scratch import materialize_with_metric

UNDETERMINED = "und"
_TRAINING, _CALIBRATION = 0, 1
# Increase in the log-odds that a text is in the language for each bit per character below the threshold.
_SCORE_STEEPNESS = 2.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Character models with per-language cross-entropy thresholds (``ceilings``) above which a text is rejected."""

    models: CharacterModels
    ceilings: np.ndarray

    def classify(self, texts: list[str]) -> Columns:
        normalized = NormalizedTexts(texts, self.models.order)
        if self.models.languages:
            unknown = ~normalized.has_letter
            entropies = self.models.cross_entropies(normalized)
            thresholds = self.ceilings
        else:
            unknown = np.ones(len(texts), bool)
            entropies = np.zeros((len(texts), 1))
            thresholds = np.zeros(1)
        best_idx = entropies.argmin(axis=1)
        entropy = entropies.min(axis=1)
        # Characters are strongly correlated, so scale the evidence by only the square root of the text length.
        softmax_denominator = np.exp2(
            (entropy[:, None] - entropies) * np.sqrt(normalized.lengths)[:, None]
        ).sum(axis=1)
        fit_score = (
            1 + np.tanh(_SCORE_STEEPNESS * (thresholds[best_idx] - entropy) / 2)
        ) / 2
        return {
            "lang_pred": pa.array([UNDETERMINED, *self.models.languages]).take(
                np.where(unknown, 0, best_idx + 1)
            ),
            "score": np.where(unknown, 0.0, fit_score / softmax_denominator),
            "cross_entropy": pa.array(entropy, mask=unknown),
            "rejected": unknown | (entropy > thresholds[best_idx]),
        }


def fit_identifier(
    labelled_docs: DataFrame,
    order: int = 5,
    max_ngrams: int = 1_000_000,
    calibration_folds: int = 10,
) -> LanguageIdentifier:
    """Train a language identifier on the full ``text`` of every row with a non-null ``lang``.

    ``max_ngrams`` limits the combined size of the models, and therefore how much is collected and broadcast.

    One in ``calibration_folds`` texts is held out, along with its duplicates, and scored twice: as is,
    and reversed, as a negative sample with the same letters. The rejection threshold is the midpoint of
    the two medians. A language with no held-out texts uses the highest threshold of the others, or
    rejects nothing if there is none. A language with only held-out texts is trained on those.
    """
    fold = when(
        pmod(xxhash64(sanitized_text()), lit(calibration_folds)) == 0, _CALIBRATION
    ).otherwise(_TRAINING)
    texts = labelled_docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string").alias("lang"),
        fold.alias("fold"),
        sanitized_text().alias("text"),
    )
    is_training = col("fold") == _TRAINING
    training_langs_metric = collect_set(when(is_training, col("lang")))
    counts, training_langs = materialize_with_metric(
        count_ngrams(texts, order), training_langs_metric
    )
    models = fit_character_models(
        counts.filter(is_training | ~col("lang").isin(list(training_langs or ()))),
        order,
        max_ngrams,
    )
    return LanguageIdentifier(
        models, _calibrate_entropy_thresholds(texts.filter(~is_training), models)
    )


def _calibrate_entropy_thresholds(
    texts: DataFrame, models: CharacterModels
) -> np.ndarray:
    models_bc = texts.sparkSession.sparkContext.broadcast(models)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        originals = batch["text"].to_pylist()
        local_models = models_bc.value
        label_idx = (
            np.arange(len(originals)),
            pc.index_in(batch["lang"], pa.array(local_models.languages)).to_numpy(),
        )

        def compute_entropy(samples: list[str]) -> pa.Array:
            normalized = NormalizedTexts(samples, local_models.order)
            return pa.array(
                local_models.cross_entropies(normalized)[label_idx],
                mask=~normalized.has_letter,
            )

        return {
            "genuine": compute_entropy(originals),
            "decoy": compute_entropy([text[::-1] for text in originals]),
        }

    supported_texts = texts.filter(col("lang").isin(list(models.languages)))
    scored = with_computed_columns(
        supported_texts,
        score_batch,
        "genuine double, decoy double",
        text=col("text"),
        lang=col("lang"),
    )
    # Round to limit the number of distinct values that the exact median keeps in memory.
    midpoint = (median(F.round("genuine", 2)) + median(F.round("decoy", 2))) / 2
    thresholds = dict(
        scored.filter(col("genuine").isNotNull())
        .groupBy("lang")
        .agg(midpoint)
        .collect()
    )
    max_threshold = max(thresholds.values(), default=math.inf)
    return np.array(
        [thresholds.get(language, max_threshold) for language in models.languages]
    )


def identify_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, its ``cross_entropy`` in bits per character, a ``score`` from 0 to 1, and ``rejected``.

    Reads only ``text`` and needs no shuffle. A rejected text is a poor fit even for its closest language
    and scores below 0.5. Ties between languages are broken in code point order. Null texts, texts with no
    letters, and all texts if no language was trained, are ``und``: rejected, with score 0 and null entropy.
    Duplicate rows get identical results, very long texts are scored in blocks, empty input gives
    empty output, and existing columns with these four names are replaced.
    """
    identifier_bc = docs.sparkSession.sparkContext.broadcast(identifier)
    schema = "lang_pred string, score double, cross_entropy double, rejected boolean"
    return with_computed_columns(
        docs,
        lambda batch: identifier_bc.value.classify(batch["text"].to_pylist()),
        schema,
        text=sanitized_text(),
    )
