"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pyarrow as pa
import pytest

from ledgerflow.llm import substrings
from ledgerflow.llm.factors import factorize_block
from ledgerflow.llm.substrings import remove_repeated_substrings
from ledgerflow.llm.words import Words
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_unique_words,
    table,
    with_conflicting_columns,
    words,
)


def get_retained_words(rows: list[tuple], width: int) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        tokens, removed_positions = words(text), set()
        for start in range(len(tokens) - width + 1):
            window = tuple(tokens[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        retained_words[doc_id] = [
            word for i, word in enumerate(tokens) if i not in removed_positions
        ]
    return retained_words


def test_factorization_is_greedy_and_finds_repeats_across_factor_boundaries():
    factors, new_windows = factorize_block(
        Words(pa.array(["a b c d e", "d e f g", "a b c d e f g", "b c d"])), 3
    )
    assert sorted(zip(*factors)) == [(9, 5, 0), (12, 4, 5), (16, 3, 1)]
    assert new_windows.tolist() == [0, 1, 2, 5, 6]


@pytest.mark.parametrize(
    ("width", "probed_share"), [(1, 0.0), (6, 0.0), (6, 1.0), (20, 1.0)]
)
def test_removal_matches_brute_force(
    spark, monkeypatch, configure, width, probed_share
):
    monkeypatch.setattr(substrings, "_PROBED_SHARE", probed_share)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(width)
    passage = generate_unique_words("p", 0, 45).split()

    def generate_segment() -> list[str]:
        noise = rng.choices(
            ["a", "b", "é", "A", f"n{rng.randrange(500)}"], k=rng.randrange(40)
        )
        excerpt = passage[rng.randrange(25) :][: rng.randrange(15, 45)]
        return rng.choice([noise, noise, excerpt, ["ha"] * rng.randrange(200)])

    doc_ids = rng.sample(range(-50, 200), 90)
    rows = [
        (
            doc_id,
            rng.choice([" ", "\n", " \t"]).join(
                generate_segment() + generate_segment() + generate_segment()
            ),
        )
        for doc_id in doc_ids
    ]
    actual = remove_repeated_substrings(
        table(spark, rows).repartition(4), width
    ).collect()
    assert {row.doc_id: words(row.text) for row in actual} == get_retained_words(
        rows, width
    )

    original_words = {doc_id: words(text) for doc_id, text in rows}
    for row in actual:
        assert (
            row.n_words
            == len(original_words[row.doc_id])
            == row.n_removed + len(words(row.text))
        )
        assert (
            len(
                {
                    span.start + offset
                    for span in row.spans
                    for offset in range(span.length)
                }
            )
            == row.n_removed
        )
        for start, length, source, source_start in row.spans:
            assert (source, source_start) < (row.doc_id, start)
            assert (
                original_words[row.doc_id][start:][:length]
                == original_words[source][source_start:][:length]
            )


def test_edge_case_rows(spark):
    long_text = generate_unique_words("w", 0, 200_000)
    short_text = generate_unique_words("o", 0, 30)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"before\n{long_text}\n\nafter"),
        (5, short_text),
        (5, short_text),
        (None, short_text),
    ]
    rows += [
        (6, generate_unique_words("w", 7, 26)),
        (7, generate_unique_words("w", 7, 27)),
    ]
    docs = with_conflicting_columns(table(spark, rows), "N_WORDS", "factors")
    actual = remove_repeated_substrings(docs).orderBy("doc_id").collect()
    assert [(row.text, list(map(tuple, row.spans))) for row in actual] == [
        ("", [(0, 30, 5, 0)]),
        ("", []),
        ("", []),
        (long_text, []),
        ("before\nafter", [(1, 200_000, 3, 0)]),
        (short_text, []),
        (short_text, []),
        (generate_unique_words("w", 7, 26), []),
        ("", [(0, 20, 3, 7)]),
    ]
    assert_conflicting_columns_preserved(actual[0])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(table(spark, [])).count() == 0
