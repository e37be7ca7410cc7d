"""Word shingling, with MinHash and parity sketches of the shingle sets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from roadbeat.llm.arrays import hash_rows, sorted_unique
from roadbeat.llm.words import tokenize_and_hash, window_hashes

PARITY_BITS = 2048

# Number of shingles permuted at a time, chosen so that the permuted values fit in the CPU cache.
_SHINGLES_PER_STEP = 1024


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's `width`-word shingles.

    A text with fewer than `width` words forms a single shingle, or none if it has no words.
    """
    hashes, offsets = tokenize_and_hash(texts)
    shingle_hashes = window_hashes(hashes, width)
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            yield sorted_unique(shingle_hashes[start : end - width + 1])
        else:
            yield window_hashes(hashes[start:end], max(end - start, 1))


def generate_hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd multipliers, each of which defines a permutation of the 32-bit integers."""
    return hash_rows([np.array([seed]), np.arange(count)]).astype(np.uint32) | 1


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Return a bitmap of the bins with an odd shingle count (Mitzenmacher, Pagh and Pham, 2014)."""
    bins = (shingles >> 16).astype(np.int64) % PARITY_BITS
    return np.packbits(
        np.bincount(bins, minlength=PARITY_BITS).astype(np.uint8) & 1
    ).tobytes()


def compute_minhash_tokens(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the shingle with the minimum value under each permutation.

    The probability that two sets produce the same token equals their Jaccard similarity.
    """
    while len(shingles) > _SHINGLES_PER_STEP:
        chunks = np.split(
            shingles, range(_SHINGLES_PER_STEP, len(shingles), _SHINGLES_PER_STEP)
        )
        shingles = sorted_unique(
            np.concatenate(
                [compute_minhash_tokens(chunk, multipliers) for chunk in chunks]
            )
        )
    permuted = multipliers[:, None] * ((shingles >> 32).astype(np.uint32) | 1)
    return shingles[permuted.argmin(axis=1)]
