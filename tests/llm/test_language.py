"""Tests for language identification: smoothing, held-out accuracy and rejection of unknown languages."""

from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import character_model
from ledgerflow.llm.arrays import row_hashes
from ledgerflow.llm.character_model import (
    NormalizedTexts,
    count_ngrams,
    fit_character_models,
)
from ledgerflow.llm.language import fit_identifier, identify_language
from ledgerflow.scratch import materialize, scratch_scope
from tests.inspection import get_executed_plan
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_text(seed, 80, language), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    edge_cases = [
        (None, None, "aa"),
        (1, "", "empty"),
        (2, generate_text(0, 50, "bb"), None),
        rows[0],
    ]
    with scratch_scope():
        return fit_identifier(with_conflicting_columns(table(spark, rows + edge_cases)))


def kneser_ney(text: str, order: int):
    """Return a reference n-gram probability function using interpolated Kneser-Ney smoothing."""
    padded = " " * (order - 1) + text + " "
    counts = {
        order: Counter(padded[i : i + order] for i in range(len(padded) - order + 1))
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / character_model._ALPHABET_SIZE
        ngram_counts = counts[len(ngram)]
        count_freqs = Counter(counts[len(ngram)].values())
        discount = (
            count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            if count_freqs[1] and count_freqs[2]
            else 0.75
        )
        successor_counts = [
            count for other, count in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return probability


def to_code_points(ngrams: list[str]) -> np.ndarray:
    return np.array(
        [[ord(character) for character in ngram] for ngram in ngrams], np.uint32
    )


def test_models_match_kneser_ney_and_stay_normalized_when_pruned(spark):
    text = generate_text(1, 60)
    counts = materialize(
        count_ngrams(
            table(spark, [("aa", 0, text)], "lang string, fold int, text string"), 3
        )
    )
    ngrams = [a + b + c for a in "k s" for b in "aih" for c in "rk x"]
    actual = fit_character_models(counts, 3, 10**6).probabilities(
        to_code_points(ngrams)
    )[0]
    assert actual == pytest.approx(list(map(kneser_ney(text, 3), ngrams)), rel=1e-5)

    pruned = fit_character_models(counts, 3, 60)
    assert len(pruned.weights[0].keys) <= 63
    all_continuations = to_code_points(
        ["ka" + chr(code_point) for code_point in range(character_model._ALPHABET_SIZE)]
    )
    assert pruned.probabilities(all_continuations).sum() == pytest.approx(1, abs=1e-5)


def test_pruning_fills_budget_with_most_frequent_ngrams(spark):
    rows = [(language, 0, generate_text(1, 400, language)) for language in SYLLABLES]
    counts = materialize(
        count_ngrams(table(spark, rows, "lang string, fold int, text string"), 5)
    )
    padded = [f"    {text} " for _, _, text in rows]
    five_gram_counts = [
        Counter(text[i : i + 5] for i in range(len(text) - 4)) for text in padded
    ]
    n_ngrams = sum(
        len({ngram[start:] for ngram in ngrams for start in range(5)})
        for ngrams in five_gram_counts
    )

    for max_ngrams in (n_ngrams, n_ngrams - 1, n_ngrams // 2):
        models = fit_character_models(counts, 5, max_ngrams)
        assert sum(len(weights.keys) for weights in models.weights) == max_ngrams

    for ngrams, weights in zip(five_gram_counts, models.weights):
        is_retained = np.isin(row_hashes(to_code_points(list(ngrams))), weights.keys)
        frequencies = np.array(list(ngrams.values()))
        assert frequencies[is_retained].min() >= frequencies[~is_retained].max()
    assert [
        len(weights.keys) for weights in fit_character_models(counts, 5, 1).weights
    ] == [5, 5, 5]


def test_identifies_and_accepts_held_out_texts(identifier):
    for language in SYLLABLES:
        predictions = identifier.classify(
            [
                generate_text(seed, 12, language).title() + ", 42!"
                for seed in range(100, 200)
            ]
        )
        assert set(predictions["lang_pred"].to_pylist()) == {language}
        assert not predictions["rejected"].any() and predictions["score"].min() > 0.5


def test_rejects_unknown_languages(identifier):
    predictions = identifier.classify(
        [
            "the quick brown fox jumps over the lazy dog",
            "日本語の文章です",
            generate_text(1, 40)[::-1],
        ]
    )
    assert predictions["rejected"].all() and predictions["score"].max() < 0.5
    assert set(predictions["lang_pred"].to_pylist()) <= set(SYLLABLES)


def test_cross_entropy_is_independent_of_block_size(identifier, monkeypatch):
    normalized = NormalizedTexts(
        [generate_text(1, 300), "", generate_text(2, 3, "cc"), "7"],
        identifier.models.order,
    )
    expected = identifier.models.cross_entropies(normalized)
    monkeypatch.setattr(character_model, "_POSITIONS_AT_ONCE", 37)
    assert identifier.models.cross_entropies(normalized) == pytest.approx(expected)


def test_edge_case_rows(spark, identifier):
    mostly_cc = generate_text(1, 2_000) + " " + generate_text(1, 200_000, "cc")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \0"),
        (None, mostly_cc, "aa"),
        (5, generate_text(9, 30)),
        (5, generate_text(9, 30)),
    ]
    result_df = identify_language(
        with_conflicting_columns(table(spark, rows), "SCORE", "lang_pred"), identifier
    )
    actual = result_df.collect()
    assert [row.lang_pred for row in actual] == ["und", "und", "und", "cc", "aa", "aa"]
    assert [(row.score, row.cross_entropy, row.rejected) for row in actual[:3]] == [
        (0, None, True)
    ] * 3
    assert actual[4] == actual[5]
    assert_conflicting_columns_preserved(actual[0])
    assert get_executed_plan(result_df.filter("not rejected")).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)


def test_learns_language_whose_only_text_is_in_calibration_fold(spark):
    model = fit_identifier(
        table(spark, [(1, generate_text(1, 50), "aa")]), calibration_folds=1
    )
    assert model.classify([generate_text(2, 50)])["lang_pred"].to_pylist() == ["aa"]


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_df = table(spark, [])
    model = fit_identifier(empty_df)
    assert model.classify(["some words"])["lang_pred"].to_pylist() == ["und"]
    assert identify_language(empty_df, model).isEmpty()
