"""Aggregation of billions of small counts by shuffling compressed blocks.

As Spark rows, a corpus's n-grams would be ten times the size of the corpus. Each task therefore
pre-aggregates its counts and emits one row of compressed columns per shard. Shards are ranges of
the full n-gram hash, so frequent words and contexts do not cause skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadbeat.llm.arrays import lengths_to_offsets, hash_rows, run_bounds

BLOCKS_DDL = "shard int, size int, columns array<array<binary>>"

_BLOCKS_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "size": pa.int32(),
        "columns": pa.list_(pa.list_(pa.binary())),
    }
)


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each hash to one of `num_shards` equal-width hash ranges."""
    return ((hashes >> 32) * np.uint64(num_shards) >> 32).astype(
        np.min_scalar_type(num_shards)
    )


@dataclass(frozen=True)
class NgramCounts:
    """Distinct n-grams sorted by `hashes`, stored column-wise in `words` and `sums`."""

    hashes: np.ndarray
    words: list[np.ndarray]
    sums: list[np.ndarray]

    @classmethod
    def of(cls, words: list[np.ndarray], values: list[np.ndarray]) -> Self:
        """Group by the `words` columns and sum each column of `values`."""
        hashes = hash_rows(words)
        sort_order = np.argsort(hashes)
        group_starts = run_bounds(hashes[sort_order])[:-1]
        first_indices = sort_order[group_starts]
        zeros = np.zeros(len(group_starts), np.uint64)
        sums = [
            (
                np.add.reduceat(column[sort_order], group_starts, dtype=np.uint64)
                if column.any()
                else zeros
            )
            for column in values
        ]
        return cls(
            hashes[first_indices], [column[first_indices] for column in words], sums
        )

    def blocks(self, num_shards: int) -> pa.RecordBatch:
        """Serialize the counts as one compressed `BLOCKS_DDL` row per non-empty shard."""
        shard_ids = hash_to_shard(self.hashes, num_shards)
        codec = pa.Codec("zstd", compression_level=1)
        blocks = []
        for start, end in pairwise(run_bounds(shard_ids)):
            sort_order = start + np.argsort(self.words[0][start:end])
            first_col, *other_cols = (
                column[sort_order].astype("<u8") for column in self.words + self.sums
            )
            columns = [np.diff(first_col, prepend=np.uint64(0)), *other_cols]
            compressed = [_compress_column(column, codec) for column in columns]
            blocks.append(
                {"shard": shard_ids[start], "size": end - start, "columns": compressed}
            )
        return pa.RecordBatch.from_pylist(blocks, _BLOCKS_ARROW_SCHEMA)


def reduce_shards(
    blocks: DataFrame,
    num_shards: int,
    column_counts: tuple[int, int],
    finalize: Callable[[int, NgramCounts], Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Call `finalize` with every shard's id and merged counts, and return the blocks it yields.

    `column_counts` gives the number of word columns and the number of sum columns in `blocks`.
    """

    def reduce_shard(group: pa.Table) -> pa.Table:
        merged_counts = _merge_blocks(group.drop_null(), *column_counts)
        return pa.Table.from_batches(
            finalize(group["shard"][0].as_py(), merged_counts), _BLOCKS_ARROW_SCHEMA
        )

    all_shards = blocks.sparkSession.range(num_shards, numPartitions=1).selectExpr(
        "INT(id) AS shard"
    )
    padded_blocks = blocks.unionByName(all_shards, allowMissingColumns=True)
    return (
        padded_blocks.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(reduce_shard, BLOCKS_DDL)
    )


def _compress_column(column: np.ndarray, codec: pa.Codec) -> list[bytes]:
    """Split a column into byte planes, least significant first, and compress each separately."""
    byte_width = (int(column.max()).bit_length() + 7) // 8
    planes = column.view(np.uint8).reshape(-1, 8).T[:byte_width]
    return [codec.compress(plane.tobytes(), asbytes=True) for plane in planes]


def _merge_blocks(
    blocks: pa.Table, num_word_cols: int, num_sum_cols: int
) -> NgramCounts:
    codec = pa.Codec("zstd")
    offsets = lengths_to_offsets(blocks["size"].to_numpy())
    columns = np.zeros((num_word_cols + num_sum_cols, offsets[-1]), "<u8")
    column_bytes = columns.view(np.uint8).reshape(*columns.shape, 8)
    for (start, end), compressed in zip(
        pairwise(offsets.tolist()), blocks["columns"].to_pylist()
    ):
        for col_idx, planes in enumerate(compressed):
            for byte_idx, plane in enumerate(planes):
                decompressed = codec.decompress(plane, end - start, asbytes=True)
                column_bytes[col_idx, start:end, byte_idx] = np.frombuffer(
                    decompressed, np.uint8
                )
        np.cumsum(columns[0, start:end], out=columns[0, start:end])
    return NgramCounts.of(list(columns[:num_word_cols]), list(columns[num_word_cols:]))
