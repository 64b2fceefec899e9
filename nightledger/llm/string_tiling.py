"""Greedy string tiling with running Karp-Rabin hashes (Wise, 1993), for one pair of word sequences."""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np

from nightledger.llm.words import RollingHash, counts_to_bounds


class _Sequence:
    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._rolling = RollingHash(words)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of all windows of `length` unmarked words."""
        marked_prefix_sums = counts_to_bounds(self.marked)
        starts = np.flatnonzero(
            marked_prefix_sums[length:] == marked_prefix_sums[:-length]
        )
        return starts, self._rolling.of(starts, length)


def _has_common_window(pattern: _Sequence, text: _Sequence, length: int) -> bool:
    return not set(pattern.windows(length)[1].tolist()).isdisjoint(
        text.windows(length)[1].tolist()
    )


def _mark_matches(
    pattern: _Sequence, text: _Sequence, length: int
) -> Iterator[tuple[int, int, int]]:
    text_starts, text_hashes = text.windows(length)
    pattern_starts, pattern_hashes = pattern.windows(length)
    is_shared = np.isin(pattern_hashes, text_hashes)
    for pattern_start, window_hash in zip(
        pattern_starts[is_shared].tolist(), pattern_hashes[is_shared], strict=True
    ):
        pattern_span = slice(pattern_start, pattern_start + length)
        if pattern.marked[pattern_span].any():
            continue
        for text_start in text_starts[text_hashes == window_hash].tolist():
            text_span = slice(text_start, text_start + length)
            if not text.marked[text_span].any() and np.array_equal(
                pattern.words[pattern_span], text.words[text_span]
            ):
                pattern.marked[pattern_span] = text.marked[text_span] = True
                yield pattern_start, text_start, length
                break


def find_greedy_tiles(
    pattern_words: np.ndarray, text_words: np.ndarray, min_length: int
) -> list[tuple[int, int, int]]:
    """Return tiles as (pattern start, text start, length) tuples, in the order they are marked.

    Each tile is the longest match among words still unmarked in both sequences. Ties are broken by earliest position
    in the pattern, then in the text.
    """
    pattern = _Sequence(pattern_words)
    text = _Sequence(text_words)
    tiles = []
    lengths = range(min_length, min(len(pattern_words), len(text_words)) + 1)
    while lengths and _has_common_window(pattern, text, min_length):
        max_length = lengths[
            bisect_left(
                lengths, True, key=lambda n: not _has_common_window(pattern, text, n)
            )
            - 1
        ]
        tiles += _mark_matches(pattern, text, max_length)
        lengths = range(min_length, max_length)
    return tiles
