"""Tests for document statistics and for the accuracy and monotonic constraints of the boosted trees."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.boosting import BoostingParams
from ledgerflow.llm.quality import (
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_unique_words,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, quality int"


def reference_statistics(text: str | None) -> dict[str, int]:
    text, tokens = text or "", words(text)
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    lines = [line for line in text.split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + n
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for n in range(3)
            }
        ),
    }


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text("aab  \n\n\r\x0b\x1c\u00a0é\U0001f600#<", max_size=60),
        min_size=1,
        max_size=4,
    )
)
def test_statistics_match_python_reference(texts):
    actual = compute_text_statistics(pa.array(texts))
    for i, text in enumerate(texts):
        assert {
            name: actual[name][i] for name in reference_statistics(text)
        } == reference_statistics(text)


def test_trees_learn_feature_interaction_and_respect_monotonic_constraints():
    rng = np.random.default_rng(0)
    features = rng.uniform(size=(6_000, 3))
    true_labels = (features[:, 0] > features[:, 1]) & (abs(features[:, 2] - 0.5) < 0.3)
    noisy_labels = true_labels ^ (rng.uniform(size=6_000) < 0.1)
    model = BoostingParams().fit(
        features[:4_000], noisy_labels[:4_000].astype(float), np.array([1, -1, 0])
    )
    assert (
        (model.probabilities(features[4_000:]) > 0.5) == true_labels[4_000:]
    ).mean() > 0.95

    for feature, direction in ((0, 1), (1, -1)):
        feature_grid = np.repeat(features[:50], 100, axis=0)
        feature_grid[:, feature] = np.tile(np.linspace(0, 1, 100), 50)
        assert (
            direction * np.diff(model.probabilities(feature_grid).reshape(50, 100))
            >= -1e-12
        ).all()


def test_drops_unlabelled_low_quality_texts_and_keeps_clean_ones(spark):
    # Synthetic low-quality text: words are followed by symbols, or uppercased with exclamation marks.
    transforms = [
        lambda text: text,
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
    ]
    docs = table(
        spark,
        [
            (doc_id, transforms[doc_id % 3](generate_text(doc_id, 60 + doc_id)))
            for doc_id in range(300)
        ],
    )
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(200)] + [
        (None, 1),
        (1, None),
        (1, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        with_conflicting_columns(docs, "quality"),
        table(spark, labels, LABEL_SCHEMA),
        max_examples=150,
    )
    assert {
        row.doc_id for row in score_quality(docs, model).filter("kept").collect()
    } == set(range(0, 300, 3))


def test_edge_case_rows_and_base_rule_thresholds(spark):
    repeated_text = (
        f"{generate_unique_words('r', 0, 15)} {generate_unique_words('r', 0, 15)}"
    )
    expected_kept = {
        None: False,
        "": False,
        generate_unique_words("w", 0, 49): False,
        generate_unique_words("w", 0, 50): True,
        f"{repeated_text} {generate_unique_words('w', 0, 30)}": True,
        f"{repeated_text} {generate_unique_words('w', 0, 29)}": False,
        generate_unique_words("w", 0, 300_000): True,
    }
    untrained_model = fit_quality_model(
        table(spark, []), table(spark, [], LABEL_SCHEMA)
    )
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in [*expected_kept, ""]]), "KEPT", "n_words"
    )
    actual = score_quality(docs, untrained_model).collect()
    assert [(row.kept, row.base_failed) for row in actual] == [
        (kept, not kept) for kept in [*expected_kept.values(), False]
    ]
    assert all(
        row[name] == count
        for row in actual
        for name, count in reference_statistics(row.text).items()
    )
    assert_conflicting_columns_preserved(actual[0])
    assert score_quality(table(spark, []), untrained_model).isEmpty()
