"""Lookup tables from 64-bit hashes to numeric rows, as sorted arrays that workers memory-map."""

import mmap
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import SparkFiles

from roadbeat.llm.arrays import lengths_to_offsets, hash_rows
from roadbeat.sources.filesystem import locate

_KEYS_PER_BUCKET = 8


@dataclass(frozen=True)
class HashArrays:
    """A hash table with keys sorted within buckets and `ranks` indexing into deduplicated `rows`.

    A key's upper 32 bits select its bucket, and `directory` holds each bucket's offset in `keys`.
    Storing only the lower 32 bits then gives about one collision per 500 million lookups. N-gram
    counts are so repetitive that an entry takes about six bytes.
    """

    directory: np.ndarray
    keys: np.ndarray
    ranks: np.ndarray
    rows: np.ndarray

    @classmethod
    def build(
        cls, keys: np.ndarray, columns: Sequence[np.ndarray], whole_keys: bool
    ) -> Self:
        """Map distinct `keys` to the rows of 64-bit `columns`; `whole_keys` stores all 64 bits."""
        n_buckets = len(keys) // _KEYS_PER_BUCKET + 1
        bucket_ids = _bucket_index(keys, n_buckets)
        if whole_keys:
            order = np.lexsort((keys, bucket_ids))
        else:
            keys = keys.astype(np.uint32)
            order = np.argsort(bucket_ids << 32 | keys)
        ranks, unique_hashes = pd.factorize(
            hash_rows(column.view(np.uint64) for column in columns)
        )
        row_idx = np.empty(len(unique_hashes), np.int64)
        row_idx[ranks] = np.arange(len(ranks))
        # Rank 0 is reserved for the all-zero row returned for missing keys.
        rows = np.pad(
            np.column_stack([column[row_idx] for column in columns]), ((1, 0), (0, 0))
        )
        offsets = lengths_to_offsets(np.bincount(bucket_ids, minlength=n_buckets))
        return cls(
            _downcast_unsigned(offsets),
            keys[order],
            _downcast_unsigned(ranks[order] + 1),
            _downcast_unsigned(rows),
        )

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's row (zeros if missing) by vectorised binary search within buckets."""
        if not len(self.keys) or not len(keys):
            return self.rows[np.zeros(len(keys), np.int64)]
        bucket_ids = _bucket_index(keys, len(self.directory) - 1)
        query_keys = keys.astype(self.keys.dtype)
        first = self.directory[bucket_ids].astype(np.int64)
        last = self.directory[bucket_ids + 1].astype(np.int64) - 1
        position = np.minimum(first, last)
        for bit in reversed(range(int((last - position).max()).bit_length())):
            probe = np.minimum(position + (1 << bit), last)
            position += (probe - position) * (self.keys[probe] <= query_keys)
        found = (self.keys[position] == query_keys) & (first <= last)
        return self.rows.take(self.ranks[position] * found, axis=0)

    def save(self, uri: str) -> None:
        """Write the arrays to a single file atomically, so that task retries are safe."""
        filesystem, path = locate(uri)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            for array in (self.directory, self.keys, self.ranks, self.rows):
                np.lib.format.write_array(
                    file, np.ascontiguousarray(array), version=(1, 0)
                )
                file.write(bytes(-file.tell() % 8))
        filesystem.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> Self:
        """Memory-map a saved file; the operating system loads pages on demand."""
        with open(_resolve_local_path(uri), "rb") as file:
            buffer = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False)
        arrays = []
        while buffer.tell() < len(buffer):
            np.lib.format.read_magic(buffer)
            shape, _, dtype = np.lib.format.read_array_header_1_0(buffer)
            arrays.append(np.ndarray(shape, dtype, buffer, buffer.tell()))
            end = buffer.tell() + arrays[-1].nbytes
            buffer.seek(end + -end % 8)
        return cls(*arrays)


def _bucket_index(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((keys >> 32).astype(np.uint32) % np.uint32(n_buckets)).astype(np.int64)


def _downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits; leave floats unchanged."""
    if values.dtype.kind == "f":
        return values
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _resolve_local_path(uri: str) -> str:
    """Return a local path for `uri`, downloading remote files once per executor.

    Files on a shared mount are used in place. Downloads are cached in the executor's SparkFiles
    directory, which is removed when the application ends.
    """
    filesystem, path = locate(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return path
    cache_key = f"{uri}#{filesystem.get_file_info(path).mtime_ns}"
    local_path = SparkFiles.get(uuid.uuid5(uuid.NAMESPACE_URL, cache_key).hex)
    if not os.path.exists(local_path):
        temp_path = f"{local_path}.{uuid.uuid4().hex}"
        fs.copy_files(path, temp_path, source_filesystem=filesystem)
        os.replace(temp_path, local_path)
    return local_path
