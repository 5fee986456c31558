"""Tests that sequence packing preserves every token and adds little padding."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.differencing import pack_windows, partition
from ledgerflow.llm.encoder import ID_TYPE
from ledgerflow.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from ledgerflow.llm.recipe import TRAINING_TOKENIZER
from ledgerflow.llm.tokens import tokenizer_path
from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.llm.test_tokens import reference_token_ids


def compute_bin_loads(sizes: list[int], n_bins: int) -> list[int]:
    return sorted(
        int(load) for load in np.bincount(partition(sizes, n_bins), sizes) if load
    )


def test_differencing_matches_known_partitions():
    # Greedy partitioning gives 13 and 17 for two bins.
    assert compute_bin_loads([8, 7, 6, 5, 4], 2) == [14, 16]
    assert compute_bin_loads([8, 7, 6, 5, 4], 3) == [8, 11, 11]
    assert compute_bin_loads([3, 3], 5) == [3, 3]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), max_size=80))
def test_no_window_overflows(sizes):
    sizes = np.array(sizes, np.int64)
    loads = np.bincount(pack_windows(sizes, 50), sizes)
    assert ((loads > 0) & (loads <= 50)).all()


def test_packing_uses_no_more_windows_than_needed():
    assert pack_windows(np.full(30, 35), 100).max() + 1 == 15
    sizes = (
        np.random.default_rng(0).lognormal(6.3, 0.9, 2_000).astype(np.int64) % 2_048 + 1
    )
    assert sizes.sum() / (2_048 * (pack_windows(sizes, 2_048).max() + 1)) > 0.98
    with pytest.raises(ValueError, match="doesn't fit"):
        pack_windows(np.array([5, 11]), 10)


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(150)]
    rows += [
        (None, None),
        (200, "a " * 63),
        (201, "a " * 64),
        (202, generate_text(0, 45_000)),
        *[(203, "twice over")] * 2,
    ]
    pieces = tokenize_and_split(
        with_conflicting_columns(table(spark, rows), "ids"),
        tokenizer_path(TRAINING_TOKENIZER),
        64,
        1,
    )
    packed = pack_pieces(
        pieces.withColumn("OFFSET", pieces.start).withColumn("number", pieces.start),
        64,
        group_size=500,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 64).collect()
    }

    actual = Counter()
    for piece in packed.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)[
            piece.offset : piece.offset + piece.length
        ]
        actual[piece.doc_id, piece.start, piece.doc_tokens, tuple(ids)] += 1
    encoded = [
        (doc_id, [*reference_token_ids(TRAINING_TOKENIZER, text), 1])
        for doc_id, text in rows
    ]
    assert actual == Counter(
        (doc_id, start, len(ids), tuple(ids[start : start + 64]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    )
    for sequence in sequences.values():
        assert len(sequence.ids) == 64 * 4 and not any(
            sequence.ids[4 * sum(sequence.lengths) :]
        )


def test_empty_input_returns_no_rows(spark):
    pieces = tokenize_and_split(
        table(spark, []), tokenizer_path(TRAINING_TOKENIZER), 64, 1
    )
    assert assemble_sequences(pack_pieces(pieces, 64), 64).isEmpty()
