"""Encode a very large text in overlapping chunks, producing exactly the same tokens as a single pass.

A tokenizer uses about 100 times the memory of its input, so very large texts are encoded in chunks.
It first splits the text into pre-tokens in a forward scan, then encodes each independently. Tokens near
chunk boundaries can therefore be incorrect. Two chunks are spliced at a character offset where:

1. The left chunk, which is correct so far, starts a pre-token more than the lookahead distance from
   its end. The full text also starts a pre-token there, so all preceding tokens are correct.
2. The right chunk starts a pre-token. The scan is stateless between pre-tokens, so from that offset
   it matches the scan of the full text.
3. Both chunks have the same token.

If the overlap contains no such offset, for example inside a very long word, it is doubled until it does.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

from tokenizers import Encoding, Tokenizer

# Maximum lookahead of normalization and pre-tokenization, in characters, excluding special tokens.
_LOOKAHEAD = 32


class _Chunk(NamedTuple):
    start: int
    end: int
    tokens: Encoding

    def boundaries(self, low: int, high: int) -> dict[int, int]:
        """Map each character offset of the text in ``[low, high)`` that starts a pre-token to its token index."""
        tokens, token_index_by_offset = self.tokens, {}
        first_index = bisect_left(
            range(len(tokens)),
            low - self.start,
            key=lambda token_index: tokens.token_to_chars(token_index)[0],
        )
        for token_index in range(max(first_index, 1), len(tokens)):
            offset = self.start + tokens.token_to_chars(token_index)[0]
            if offset >= high:
                break
            if tokens.token_to_word(token_index) != tokens.token_to_word(
                token_index - 1
            ):
                token_index_by_offset.setdefault(offset, token_index)
        return token_index_by_offset


def spliced_ids(
    tokenizer: Tokenizer, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield the token ids of ``text``, one list per segment between splice points."""
    max_special_chars = max(
        (len(token.content) for token in tokenizer.get_added_tokens_decoder().values()),
        default=0,
    )
    margin = _LOOKAHEAD + max_special_chars

    def encode_chunk(start: int, end: int) -> _Chunk:
        return _Chunk(
            start,
            min(end, len(text)),
            tokenizer.encode(text[start:end], add_special_tokens=False),
        )

    left = encode_chunk(0, chunk_chars + overlap_chars)
    first_token = 0
    overlap = overlap_chars
    while left.end < len(text):
        right = encode_chunk(left.end - overlap, left.end + chunk_chars)
        left_boundaries = left.boundaries(right.start + margin, left.end - margin)
        right_boundaries = right.boundaries(right.start + margin, left.end - margin)
        left_ids, right_ids = left.tokens.ids, right.tokens.ids
        splice_offset = next(
            (
                offset
                for offset in left_boundaries
                if offset in right_boundaries
                and left_ids[left_boundaries[offset]]
                == right_ids[right_boundaries[offset]]
            ),
            None,
        )
        if splice_offset is None or left_boundaries[splice_offset] < first_token:
            left = encode_chunk(left.start, left.end + overlap)
            overlap = 2 * overlap
        else:
            yield left_ids[first_token : left_boundaries[splice_offset]]
            left = right
            first_token = right_boundaries[splice_offset]
            overlap = overlap_chars
    yield left.tokens.ids[first_token:]
