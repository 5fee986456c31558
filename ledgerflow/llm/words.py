"""Whitespace tokenization of a batch of texts into flat arrays."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from ledgerflow.llm.arrays import counts_to_offsets, parent_indices, concat_ranges
from ledgerflow.llm.tasks import to_binary_array, flat_bytes, to_string_array


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """Word boundaries in a batch. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word ``offsets[t]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = flat_bytes(texts)
        is_word_byte = ~is_space(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _dictionary(self) -> pa.DictionaryArray:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        words_and_gaps = to_binary_array(self.data, boundaries)
        return words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()

    @cached_property
    def ids(self) -> np.ndarray:
        """The dictionary-encoded id of each word, comparable only within this batch."""
        return self._dictionary.indices.to_numpy().astype(np.int64)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        vocabulary = self._dictionary.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[self.ids]

    def excerpts(self, first_words: np.ndarray, length: np.ndarray | int) -> pa.Array:
        """Return the substring of ``length`` words starting at each index in ``first_words``."""
        n_bytes = self.ends[first_words + length - 1] - self.starts[first_words]
        return to_string_array(
            self.data[concat_ranges(self.starts[first_words], n_bytes)],
            counts_to_offsets(n_bytes),
        )

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of every ``width``-word window within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), parent_indices(counts)
