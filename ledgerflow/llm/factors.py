"""Word-level relative Lempel-Ziv parsing of passages against a reference block (Kuruppu et al., 2010)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from ledgerflow.llm.arrays import dense_ids, first_positions, window_ids
from ledgerflow.llm.words import Words


class Factors(NamedTuple):
    """Back-references in a block: ``length`` words at offset ``start`` repeat those at the earlier offset ``source``."""

    start: np.ndarray
    length: np.ndarray
    source: np.ndarray


def factorize_block(block: Words, min_words: int) -> tuple[Factors, np.ndarray]:
    """Greedily factorize each passage against all preceding words in the block, keeping factors of ``min_words`` or more.

    An index maps every window of ``min_words`` words to its first occurrence. A factor starts at the
    first repeated window and is extended word by word while it matches. Parsing resumes at the first
    window that crosses the factor's end, rather than after it, so repeats spanning a factor boundary
    are also found. Words are compared exactly, and parsing is vectorized across passages.

    Also returns the start offsets of first-occurrence windows, the only ones useful as references.
    """
    starts, passages = block.window_starts(min_words)
    content_ids = dense_ids(window_ids(block.ids, min_words)[starts])
    first_occurrence = first_positions(content_ids)[content_ids]
    is_repeat = first_occurrence < np.arange(len(starts))

    repeat_starts = starts[is_repeat]
    repeat_sources = starts[first_occurrence[is_repeat]]
    source_ends = block.offsets[passages[first_occurrence[is_repeat]] + 1]
    factor_batches = [np.empty((3, 0), np.int64)]
    cursors = block.offsets[:-1]
    ends = block.offsets[1:]
    while len(ends):
        next_repeat = np.searchsorted(repeat_starts, cursors)
        has_next = next_repeat < np.searchsorted(repeat_starts, ends)
        next_repeat = next_repeat[has_next]
        ends = ends[has_next]
        start = repeat_starts[next_repeat]
        source = repeat_sources[next_repeat]
        max_length = np.minimum(ends - start, source_ends[next_repeat] - source)
        length = _extend_matches(block.ids, start, source, min_words, max_length)
        factor_batches.append(np.array([start, length, source]))
        cursors = start + length - min_words + 1
    return Factors(*np.concatenate(factor_batches, axis=1)), starts[~is_repeat]


def _extend_matches(
    ids: np.ndarray,
    start: np.ndarray,
    source: np.ndarray,
    min_length: int,
    max_length: np.ndarray,
) -> np.ndarray:
    length = np.full(len(start), min_length)
    active = np.flatnonzero(length < max_length)
    while len(active):
        active = active[
            ids[start[active] + length[active]] == ids[source[active] + length[active]]
        ]
        length[active] += 1
        active = active[length[active] < max_length[active]]
    return length
