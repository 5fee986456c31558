"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from ledgerflow.llm.jaccard import (
    BLOCK_BYTES,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ledgerflow.llm.minhash import SimilarityConfig
from ledgerflow.llm.words import Words
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_unique_words,
    table,
    with_conflicting_columns,
    words,
)


def brute_force(rows: list[tuple]) -> list[tuple]:
    tokenized = [words(text) for _, text in rows]
    shingles = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    links = [
        [
            j
            for j, right in enumerate(shingles)
            if j != i and 5 * len(left & right) >= 4 * len(left | right)
        ]
        for i, left in enumerate(shingles)
    ]
    class_ids = [doc_id for doc_id, _ in rows]
    while class_ids != (
        updated := [
            min(class_ids[j] for j in [i, *linked]) for i, linked in enumerate(links)
        ]
    ):
        class_ids = updated
    return sorted(
        (doc_id, class_ids[i], len(links[i])) for i, (doc_id, _) in enumerate(rows)
    )


def test_signatures_estimate_similarity_and_only_unlikely_pairs_are_pruned():
    config = SimilarityConfig()
    pairs = np.arange(0, 600, 2)
    for shift, jaccard, expected_candidates in ((10, 0.8, 300), (45, 1 / 3, 0)):
        texts = [
            generate_unique_words(f"t{pair}_", start, start + 94)
            for pair in pairs
            for start in (0, shift)
        ]
        signatures = config.signatures(Words(pa.array(texts)))
        agreement = (signatures[pairs] == signatures[pairs + 1]).mean(axis=1)
        assert agreement.mean() == pytest.approx(jaccard, abs=0.01)
        assert agreement.var() == pytest.approx(
            jaccard * (1 - jaccard) / signatures.shape[1], rel=0.3
        )
        assert (
            len(config.plausible(signatures, pairs, pairs + 1)) == expected_candidates
        )


def test_clusters_and_link_counts_match_brute_force(spark, configure, join_style):
    block_bytes = 50_000 if join_style == "salted" else BLOCK_BYTES
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(0)

    def replace_random_words(text: str, n_edits: int) -> str:
        tokens = text.split()
        for i in rng.sample(range(len(tokens)), n_edits):
            tokens[i] = f"edit{rng.randrange(3)}"
        return " ".join(tokens)

    texts = [
        replace_random_words(generate_unique_words("crowd", 0, 150), rng.randrange(4))
        for _ in range(150)
    ]
    texts += [
        generate_unique_words("chain", 8 * step, 8 * step + 100) for step in range(40)
    ]
    texts += [
        f"{generate_unique_words('passage', 0, 60)} {generate_unique_words(f'own{i}_', 0, 5 + i)}"
        for i in range(60)
    ]
    texts += [
        replace_random_words(generate_unique_words(f"pair{i // 2}_", 0, 90), 1)
        for i in range(60)
    ]
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts))
    result_df = cluster_near_duplicates(
        table(spark, rows), block_bytes=block_bytes
    ).select("doc_id", "class_id", "n_links")
    assert sorted(map(tuple, result_df.collect())) == brute_force(rows)


EDGE_CASES = [
    (None, "a b", 4, 2),
    (1, None, 1, 0),
    (2, "", 2, 0),
    (3, "", 3, 0),
    (4, "a\tb\n", 4, 2),
    (5, "a b", 4, 2),
    (6, "a b c", 6, 0),
    *[(7, "twice the same row", 7, 1)] * 2,
    (8, generate_unique_words("tie", 0, 8), 8, 1),
    (9, generate_unique_words("tie", 0, 9), 8, 1),
    (10, generate_unique_words("long", 0, 200_000), 10, 1),
    (11, generate_unique_words("long", 20_000, 200_000), 10, 1),
    (12, generate_unique_words("long", 0, 100_000), 12, 0),
]


def test_edge_case_rows(spark):
    docs = with_conflicting_columns(
        table(spark, [row[:2] for row in EDGE_CASES]), "CLASS_ID", "first"
    )
    actual = cluster_near_duplicates(docs).orderBy("doc_id").collect()
    assert [
        (row.doc_id, row.text, row.class_id, row.n_links) for row in actual
    ] == EDGE_CASES
    assert_conflicting_columns_preserved(actual[0])
    assert sorted(row.doc_id for row in drop_near_duplicates(docs).collect()) == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        12,
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(table(spark, [])).isEmpty()
