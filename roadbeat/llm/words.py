"""Vectorised tokenisation and word hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadbeat.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix_hash64,
    expand_segments,
)

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Byte translation table that lower-cases A-Z and maps every word separator to a space.
WHITESPACE_TRANSLATION = bytes.maketrans(
    WHITESPACE.encode(), b" " * len(WHITESPACE)
).lower()


class Words(NamedTuple):
    """Word hashes for a batch of texts; text `i` maps to `hashes[bounds[i] : bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray


def tokenize_and_hash(
    texts: pa.Array, translation: bytes = WHITESPACE_TRANSLATION
) -> Words:
    """Return the 64-bit hash of each word in `texts`, in order. Null texts are treated as empty."""
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(
        b" ".join([b"", *encoded, b" " * 8]).translate(translation), np.uint8
    )
    in_word = data != ord(" ")
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in encoded]))
    return Words(
        _hash_words(data, starts, ends - starts), np.searchsorted(starts, text_starts)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words, indexed by the position of its first word."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for shift in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[shift : shift + num_windows]
    return windows


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in eight-byte chunks, so most words need only one read."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def read_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return uint64_view[offsets] << (8 * (8 - remaining).clip(min=0)).view(np.uint64)

    hashes = mix_hash64(read_chunks(starts, lengths)) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    segment_idx, chunk_idx = expand_segments((lengths[long_words] - 1) // 8)
    word_idx = long_words[segment_idx]
    byte_offsets = 8 * (chunk_idx + 1)
    tail_chunks = read_chunks(
        starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
    )
    np.add.at(hashes, word_idx, mix_hash64(tail_chunks ^ mix_hash64(byte_offsets)))
    return mix_hash64(hashes)
