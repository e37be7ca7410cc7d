"""NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The arrays made from a text are some dozen times its size.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], *columns: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, into pieces with about `size` bytes in the given text columns."""
    for batch in batches:
        lengths = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        for start, end in pairwise(run_bounds(np.cumsum(lengths) // size)):
            yield batch.slice(start, end - start)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one, evenly spread 64-bit hash of each integer."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of equally long integer columns."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix_hash64(hashes ^ column.astype(np.uint64, copy=False))
    return hashes


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the end of the last one."""
    is_bound = np.ones(len(values) + 1, bool)
    is_bound[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_bound)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive pieces of these lengths: its piece, and its place in it."""
    piece = np.repeat(np.arange(len(lengths)), lengths)
    return piece, np.arange(len(piece)) - lengths_to_offsets(lengths)[piece]


def isin_sorted(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value occurs in the sorted array `ordered`."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered.take(np.searchsorted(ordered, values), mode="clip") == values


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """The distinct values, in order."""
    ordered = np.sort(values)
    return ordered[run_bounds(ordered)[:-1]]
