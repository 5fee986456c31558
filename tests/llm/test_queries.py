"""Tests for the queries on the sample tables, against reference SQL where possible and plain Python otherwise.

Every test simulates the loss of executor shuffle output and cached rows before each write.
"""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerflow.catalog import sql_definition
from ledgerflow.llm import queries, recipe
from tests.comparison import assert_matches_sql
from tests.llm.corpus import words
from tests.llm.test_mixing import sum_sampled_by_source
from tests.llm.test_neighbours import recall
from tests.llm.test_quality import reference_statistics
from tests.llm.test_tokens import reference_token_ids

pytestmark = pytest.mark.usefixtures("losses")

QUERIES_WITH_SQL = [
    queries.texts_without_boilerplate,
    queries.url_verdicts,
    queries.repeated_substrings,
    queries.near_duplicate_classes,
]


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def documents(tables) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), sql_definition(query), tables)


def test_language_accuracy_on_held_out_documents(spark, tables, documents):
    actual = queries.document_languages(spark, tables).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in documents
    }
    assert (
        np.mean(
            [
                row.lang_pred == documents[row.doc_id]["lang"]
                for row in actual
                if row.held_out
            ]
        )
        > 0.97
    )
    assert np.mean([row.rejected for row in actual]) < 0.01


def test_source_mix_size_matches_corpus_size(spark, tables, documents):
    actual = queries.source_mix(spark, tables).collect()
    assert {row.doc_id: row.size for row in actual} == {
        i: len(words(row["text"])) for i, row in documents.items()
    }
    targets = {row.source: row.target for row in actual}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in actual))
    assert sum_sampled_by_source(actual) == pytest.approx(targets, abs=0.5)
    assert all(0 <= row.taken <= 3 * row.size for row in actual)


def test_nearest_embeddings_reach_target_recall(spark, data_root):
    embeddings = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    actual = queries.nearest_embeddings(spark, str(data_root / "sf0.1")).collect()
    assert {row.query_id for row in actual} == set(ids[ids % 20 == 0])
    assert recall(actual, ids, vectors, 20) >= 0.93


def test_packed_pieces_fill_sequences_without_gaps(spark, tables, documents):
    encoded = {
        i: [*reference_token_ids(recipe.TRAINING_TOKENIZER, row["text"]), 1]
        for i, row in documents.items()
    }
    sequence_lengths = defaultdict(int)
    doc_lengths = Counter()
    for piece in sorted(
        queries.packed_pieces(spark, tables).collect(), key=lambda piece: piece.offset
    ):
        ids = np.array(
            encoded[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.offset) == (
            zlib.crc32(ids.tobytes()),
            sequence_lengths[piece.sequence_id],
        )
        sequence_lengths[piece.sequence_id] += piece.length
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in encoded.items()}
    assert (
        max(sequence_lengths.values()) <= 2_048
        and np.mean(list(sequence_lengths.values())) > 0.98 * 2_048
    )


def test_token_counts_match_reference_tokenizer(spark, tables, documents):
    counts = {
        i: len(reference_token_ids(recipe.COUNTING_TOKENIZER, row["text"]))
        for i, row in documents.items()
    }
    actual = queries.token_counts(spark, tables).collect()
    assert {row.doc_id: (row.n_tokens, row.over_limit) for row in actual} == {
        i: (n, n > 512) for i, n in counts.items()
    }


def test_quality_predictions_match_labels(spark, tables, documents):
    actual = {
        row.doc_id: row for row in queries.quality_verdicts(spark, tables).collect()
    }
    for doc_id, document in documents.items():
        assert (
            reference_statistics(document["text"]).items()
            <= actual[doc_id].asDict().items()
        )
    labels = pq.read_table(f"{tables}/labels.parquet").to_pylist()
    labels = [label for label in labels if not actual[label["doc_id"]].base_failed]
    assert (
        np.mean([actual[label["doc_id"]].kept == label["quality"] for label in labels])
        > 0.97
    )
