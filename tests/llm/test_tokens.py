"""Tests that chunked and cached encodings match the reference tokenizer's output."""

from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerflow.llm.encoder import Encoder
from ledgerflow.llm.recipe import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from ledgerflow.llm.splicing import spliced_ids
from ledgerflow.llm.tokens import count_tokens, tokenizer_path
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

TOKENIZERS = [COUNTING_TOKENIZER, TRAINING_TOKENIZER]
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x85",
    "\x1c",
    "a",
    "The",
    "'",
    "re",
    "ll",
    "s",
    "7",
    ".",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "e\u0301",
    "ΟΣ",
    "İ",
    "日本",
    "\U0001f600",
    "\0",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|endof",
]
repeated_fragments = st.tuples(
    st.sampled_from(EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 90])
).map(lambda run: run[0] * run[1])
edge_case_texts = st.lists(repeated_fragments, max_size=60).map("".join)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@cache
def encoder(name: str) -> Encoder:
    return Encoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8"),
        chunk_chars=700,
        overlap_chars=100,
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=150, database=None)
@given(text=edge_case_texts, chunk=st.integers(1, 80), overlap=st.integers(1, 120))
def test_chunked_encoding_matches_reference_tokenizer(name, text, chunk, overlap):
    assert list(
        chain.from_iterable(spliced_ids(library(name), text, chunk, overlap))
    ) == reference_token_ids(name, text)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=150, database=None)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=4))
def test_batch_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_encodes_one_and_two_byte_characters_in_every_word_position(name):
    texts = [
        f"go {char} {char}x x{char}. Ab{char}{char}c, {char}"
        for char in map(chr, range(0x800))
    ]
    ids, _ = encoder(name).encode(pa.array(texts))
    assert ids.tolist() == [
        token for text in texts for token in reference_token_ids(name, text)
    ]


def test_overlap_grows_for_long_word_then_shrinks():
    text = f"{generate_text(1, 500)} {'ab' * 3_000} {generate_text(2, 5_000)}"
    token_chunks = list(spliced_ids(library(COUNTING_TOKENIZER), text, 500, 128))
    assert list(chain.from_iterable(token_chunks)) == reference_token_ids(
        COUNTING_TOKENIZER, text
    )
    assert (
        max(map(len, token_chunks)) > 1_000 and max(map(len, token_chunks[-10:])) < 400
    )


def test_edge_case_rows(spark):
    texts = [
        None,
        "",
        " ",
        "é <|endoftext|>",
        "twice",
        "twice",
        generate_text(3, 40_000, "cc"),
    ]
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "N_TOKENS"
    )
    actual = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER)).collect()
    expected = [
        (len((text or "").encode()), len(reference_token_ids(COUNTING_TOKENIZER, text)))
        for text in texts
    ]
    assert [(row.n_bytes, row.n_tokens) for row in actual] == expected
    assert_conflicting_columns_preserved(actual[0])
    assert count_tokens(table(spark, []), tokenizer_path(COUNTING_TOKENIZER)).isEmpty()
