"""Greedy string tiling of two word sequences using rolling Karp-Rabin hashes (Wise, 1993)."""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np

from roadbeat.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, isin_sorted

_GOLDEN_RATIO_MOD_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class Tile(NamedTuple):
    """A match of `length` words, starting at `item_start` in the item and `start` in the text."""

    item_start: int
    start: int
    length: int


class _RollingHash:
    """Rolling hash over hashed words, computing any window's hash from two prefix sums."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(
            words * np.full(len(words), GOLDEN_RATIO_64).cumprod(), out=self._sums[1:]
        )
        self._unshift = np.full(len(words), _GOLDEN_RATIO_MOD_INVERSE).cumprod()

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of the windows that contain no marked words."""
        cumulative_marks = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )


def greedy_string_tiling(
    item_words: np.ndarray, text_words: np.ndarray, min_length: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest common unmarked run, down to `min_length` words.

    Ties are broken by the earliest position in the item, then the earliest position in the text.
    """
    item = _RollingHash(item_words)
    text = _RollingHash(text_words)

    def has_common_run(length: int) -> bool:
        return isin_sorted(
            text.free_windows(length)[1], np.sort(item.free_windows(length)[1])
        ).any()

    tiles = []
    lengths = range(min(len(item_words), len(text_words)), min_length - 1, -1)
    while lengths and has_common_run(min_length):
        lengths = lengths[bisect_left(lengths, True, key=has_common_run) :]
        tiles += _mark_runs(item, text, lengths[0])
        lengths = lengths[1:]
    return tiles


def _mark_runs(item: _RollingHash, text: _RollingHash, length: int) -> list[Tile]:
    item_starts, item_hashes = item.free_windows(length)
    text_starts, text_hashes = text.free_windows(length)
    is_shared = isin_sorted(text_hashes, np.sort(item_hashes))
    starts_by_hash: dict[int, list[int]] = {}
    for text_start, window_hash in zip(
        text_starts[is_shared][::-1].tolist(), text_hashes[is_shared][::-1].tolist()
    ):
        starts_by_hash.setdefault(window_hash, []).append(text_start)

    tiles = []
    for item_start, window_hash in zip(item_starts.tolist(), item_hashes.tolist()):
        item_slice = slice(item_start, item_start + length)
        while starts_by_hash.get(window_hash) and not item.marked[item_slice].any():
            text_start = starts_by_hash[window_hash].pop()
            text_slice = slice(text_start, text_start + length)
            is_unmarked = not text.marked[text_slice].any()
            if is_unmarked and np.array_equal(
                item.words[item_slice], text.words[text_slice]
            ):
                item.marked[item_slice] = text.marked[text_slice] = True
                tiles.append(Tile(item_start, text_start, length))
    return tiles
