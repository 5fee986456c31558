"""Batch text encoding within a task, producing the same ids as the ``tokenizers`` library with far fewer calls."""

from __future__ import annotations

import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from ledgerflow.llm.arrays import bounded_slices
from ledgerflow.llm.splicing import spliced_ids
from ledgerflow.llm.tasks import flat_bytes, lists_of, to_string_array

ID_TYPE = np.dtype("<u4")

_ID_LISTS = pa.list_(pa.uint32())
_BYTES_PER_CALL = 1 << 15
_END_OF_LATIN = 0x250
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 40

# Byte classes used to detect word boundaries.
_PUNCTUATION = ".,;:!?#$%&*"
_VISIBLE, _LETTER, _MARK = 1, 2, 3
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[0x21:0x7F] = _VISIBLE
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(_PUNCTUATION.encode())] = _MARK
# Sample text used to check whether a tokenizer produces tokens that span word boundaries.
_PROBE_TEXT = "It's one of the  things,\n\n e.g. 12 345 . . . é \u0301 ΟΔΟΣ a  b\t c ;\n  x = 1 \r\nend "


class Encoder:
    """Encodes batches of texts with bounded memory, without special tokens, truncation or padding.

    Texts longer than a chunk are encoded in overlapping chunks and spliced. Shorter texts need no
    splicing; if the tokenizer treats words independently, their words are encoded once and cached.
    """

    def __init__(
        self, tokenizer_json: str, chunk_chars: int, overlap_chars: int
    ) -> None:
        if min(chunk_chars, overlap_chars) < 1:
            raise ValueError("chunks and overlaps need at least one character")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._chunk_chars = chunk_chars
        self._overlap_chars = overlap_chars
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _ID_LISTS)
        self._by_word = self._words_are_independent()
        self._plain = _LatinWordEncoder(self._tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the per-text offsets. ``texts`` must not contain nulls."""
        is_short = pc.utf8_length(texts).to_numpy() <= self._chunk_chars
        parts, part_offsets = _split_into_words(texts, is_short & self._by_word)
        dict_array = pa.concat_arrays([self._known_words, parts]).dictionary_encode()
        n_cached = len(self._known_words)
        distinct = dict_array.dictionary
        ids = pa.concat_arrays([self._known_ids, self._encode_new(distinct[n_cached:])])
        if n_cached < _WORD_CACHE_SIZE:
            is_cacheable = pc.less_equal(
                pc.binary_length(distinct), _MAX_CACHED_WORD_LENGTH
            )
            self._known_words, self._known_ids = distinct.filter(
                is_cacheable
            ), ids.filter(is_cacheable)
        encoded = ids.take(dict_array.indices[n_cached:])
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[
            part_offsets
        ].astype(np.int64)

    def _encode_new(self, parts: pa.Array) -> pa.Array:
        is_latin_word = self._plain.include(parts)
        encoded = [pa.array([], _ID_LISTS)]
        for encode, mask in (
            (self._plain.encode, is_latin_word),
            (self._encode_fully, ~is_latin_word),
        ):
            group = parts.filter(mask)
            encoded += (
                encode(group[rows])
                for rows in bounded_slices(pc.binary_length(group), _BYTES_PER_CALL)
            )
        return pa.concat_arrays(encoded).take(
            np.argsort(~is_latin_word, kind="stable").argsort()
        )

    def _encode_fully(self, parts: pa.Array) -> pa.Array:
        def encode_chunked(part: str) -> list[int]:
            return list(
                chain.from_iterable(
                    spliced_ids(
                        self._tokenizer, part, self._chunk_chars, self._overlap_chars
                    )
                )
            )

        texts = parts.to_pylist()
        single_chunks = [
            text if len(text) <= self._chunk_chars else "" for text in texts
        ]
        encodings = self._tokenizer.encode_batch_fast(
            single_chunks, add_special_tokens=False
        )
        results = zip(texts, single_chunks, encodings)
        return pa.array(
            [
                encoding.ids if chunk else encode_chunked(text)
                for text, chunk, encoding in results
            ],
            _ID_LISTS,
        )

    def _words_are_independent(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        may_span_words = any(
            token.rstrip or set(token.content) & set(f" {_PUNCTUATION}")
            for token in added_tokens
        )
        if may_span_words or self._tokenizer.pre_tokenizer is None:
            return False
        words, _ = _split_into_words(pa.array([_PROBE_TEXT]), np.array([True]))
        expected, *per_word = self._tokenizer.encode_batch_fast(
            [_PROBE_TEXT, *words.to_pylist()], add_special_tokens=False
        )
        return expected.ids == [token for word in per_word for token in word.ids]


class _LatinWordEncoder:
    """Fast path for a space followed by Latin letters. Using only the tokenizer's model halves the encoding time.

    Such a word is a single pre-token. The character normalisation map is derived from the tokenizer once.
    Letters that cause the tokenizer to split a word, or that could form an added token, are excluded.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        def pre_tokenize(text: str) -> list[str]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            parts = (
                tokenizer.pre_tokenizer.pre_tokenize_str(text)
                if tokenizer.pre_tokenizer
                else []
            )
            return [part for part, _ in parts]

        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        prefix = "".join(pre_tokenize(" a")).removesuffix("a")
        self._spelling = {}
        if not any(
            token.content.strip().isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        ):
            for letter in filter(str.isalpha, map(chr, range(_END_OF_LATIN))):
                if match := re.fullmatch(
                    rf"(?!\s){re.escape(prefix)}a(\S+)a",
                    " ".join(pre_tokenize(f" a{letter}a")),
                ):
                    self._spelling[ord(letter)] = match[1]
        letters = "".join(map(chr, self._spelling))
        self._pattern = (
            rf"^ [{letters}]{{1,{_MAX_CACHED_WORD_LENGTH}}}$" if letters else None
        )
        self._spelling[ord(" ")] = f" {prefix}"

    def include(self, parts: pa.Array) -> np.ndarray:
        if self._pattern is None:
            return np.zeros(len(parts), bool)
        return pc.match_substring_regex(parts, self._pattern).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> pa.Array:
        joined = flat_bytes(words)[0].tobytes().decode().translate(self._spelling)
        encoding = self._model.encode(joined, add_special_tokens=False)
        return lists_of(
            np.array(encoding.ids, ID_TYPE),
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
        )


def _split_into_words(
    texts: pa.Array, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts selected by ``split_mask`` between a visible character and a space, or a letter and punctuation.

    Returns the parts and the offsets of each text's parts.
    """
    data, offsets = flat_bytes(texts)
    prev_class = _BYTE_CLASSES[data[1:-1]]
    next_class = _BYTE_CLASSES[data[2:]]
    # Two-byte UTF-8 characters from U+00C0 upwards are never whitespace, so they count as visible.
    is_visible = (prev_class >= _VISIBLE) | ((data[:-2] >= 0xC3) & (data[:-2] <= 0xDF))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (is_visible & (data[2:] == ord(" "))) | (
        (prev_class == _LETTER) & (next_class == _MARK)
    )
    is_boundary[:-1] &= np.repeat(split_mask, np.diff(offsets))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)
