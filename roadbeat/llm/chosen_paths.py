"""Candidate generation for a Chosen Path set similarity join (Christiani, Pagh and Sivertsen, 2018).

All sets start in the root of a tree. Each node samples `1 / similarity` MinHash permutations on
average and, for each one, partitions its sets into child nodes by their token. Two sets at the
threshold therefore share one node per level on average, while dissimilar sets separate quickly.
Small nodes are compared by brute force, and independent trees recover pairs that one tree misses.

Spark splits nodes that are too large for one task, and the remaining recursion runs within tasks.
Each set carries the `label` of its known cluster, and pairs with equal labels are skipped. This
avoids quadratic cost on large clusters of near-duplicates.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.llm.arrays import hash_rows, run_bounds, sorted_unique
from roadbeat.llm.shingles import PARITY_BITS
from roadbeat.operators.grouping import with_group_aggregates
from roadbeat.operators.lookup import Lookup
from roadbeat.sources.scratch import ScratchTable

# Number of permutations in a sketch, which stores one byte of the token for each.
SKETCH_SIZE = 128

# Nodes that reach this depth are compared by brute force, regardless of size.
MAX_DEPTH = 6

# Number of root permutations used to find spanning pairs for dense clusters.
_SPANNING_CHOICES = 3

# A true match's sketches fall this many standard deviations below the threshold 1 in 30,000 times.
_SKETCH_DEVIATIONS = 4

_PAIRS_PER_STEP = 1 << 14
_TILE_KEYS = ("node", "depth", "tile")
_MEMBER_HASH_EXPR = "xxhash64(node, vertex)"


@dataclass(frozen=True)
class ForestConfig:
    """Settings for a forest that finds a pair at exactly `similarity` with probability `recall`.

    Nodes of up to `leaf_size` sets are compared by brute force, and a task holds two blocks of
    about `block_size` sets from one node. Both settings affect cost but not the recall guarantee.
    """

    similarity: float = 0.75
    recall: float = 0.999
    leaf_size: int = 128
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.2 <= self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "similarity must be from 0.2 to 1, and recall between 0 and 1"
            )

    @property
    def trees(self) -> int:
        """Number of trees needed, given the probability that a pair shares a node at `MAX_DEPTH`.

        All trees use the same sketches, so this assumes they underestimate the pair's similarity.
        """
        extra_choice_prob, num_choices = math.modf(1 / self.similarity)
        miss_prob = 0.0
        for _ in range(MAX_DEPTH):
            choice_miss_prob = 1 - (self.similarity - self._deviation) * (1 - miss_prob)
            miss_prob = choice_miss_prob**num_choices * (
                1 - extra_choice_prob + extra_choice_prob * choice_miss_prob
            )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    @property
    def root_choices(self) -> int:
        """Total number of permutations used by the roots, assigned in order from the first."""
        return min(math.ceil(self.trees / self.similarity), SKETCH_SIZE)

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching sketch positions for a candidate pair."""
        return math.floor(
            SKETCH_SIZE * (self.similarity - _SKETCH_DEVIATIONS * self._deviation)
        )

    @property
    def _deviation(self) -> float:
        return math.sqrt(self.similarity * (1 - self.similarity) / SKETCH_SIZE)


class _Members(NamedTuple):
    vertex: np.ndarray
    label: np.ndarray
    n_shingles: np.ndarray
    sketch: np.ndarray
    parity: np.ndarray


def build_first_level_nodes(sets: DataFrame) -> DataFrame:
    """Return `node`, `choice` and `vertex` for first-level nodes that contain more than one set.

    `sets` has a `vertex` and its `tokens` for the root permutations. Most sets end up as singletons.
    """
    assignments = sets.selectExpr(
        "vertex", "posexplode(tokens) AS (choice, token)"
    ).selectExpr("xxhash64(choice, token) AS node", "choice", "vertex")
    with_counts = with_group_aggregates(
        assignments, "node", "vertex", F.count("*").alias("members")
    )
    return with_counts.filter("members > 1").drop("members")


def find_spanning_pairs(
    nodes: DataFrame, sets: DataFrame, forest: ForestConfig
) -> ScratchTable:
    """Return a few candidate pairs (`a`, `b`) per set, enough to connect near-duplicate clusters.

    Nodes are hash-partitioned into leaves, where each set pairs with its most similar predecessor.
    """
    spanning_nodes = nodes.filter(F.col("choice") < _SPANNING_CHOICES)
    node_sizes = spanning_nodes.groupBy("node").agg(F.count("*").alias("row_count"))
    oversized = Lookup(
        node_sizes.filter(F.col("row_count") > forest.leaf_size), ["node"]
    )
    num_leaves_expr = f"ceil(coalesce(row_count, 1) / {forest.leaf_size})"
    tiles = oversized.join(
        spanning_nodes, "left", key_counts=oversized.table
    ).selectExpr(
        "node",
        "1 AS depth",
        f"pmod({_MEMBER_HASH_EXPR}, {num_leaves_expr}) AS tile",
        "vertex",
        "vertex AS label",
    )
    return ScratchTable(_search_tiles(tiles, sets, forest, _iter_spanning_candidates))


def find_cross_label_pairs(
    nodes: DataFrame, sets: DataFrame, labels: DataFrame, forest: ForestConfig
) -> ScratchTable:
    """Return all candidates (`a`, `b`) whose `labels` differ. Missing labels default to `vertex`."""
    level = nodes.join(labels, "vertex", "left").selectExpr(
        "node", "vertex", "coalesce(label, vertex) AS label"
    )
    tile_dfs, scratch_tables = [], []
    for depth in range(1, MAX_DEPTH + 1):
        members = ScratchTable(level)
        oversized = _find_oversized_nodes(members.rows, forest, depth)
        scratch_tables += [members, oversized.stored]
        small_nodes = oversized.join(
            members.rows, "left_anti", key_counts=oversized.table
        )
        large_nodes = oversized.join(members.rows, key_counts=oversized.table)
        for tiles in (
            small_nodes.withColumn("tile", F.lit(0)),
            _assign_tiles(large_nodes.filter("NOT branches")),
        ):
            tile_dfs.append(
                tiles.selectExpr("node", f"{depth} AS depth", "tile", "vertex", "label")
            )
        if not oversized.stored.measures["branching"]:
            break
        level = large_nodes.filter("branches").select(*members.rows.columns)
        if depth == 1:
            level = level.join(sets.select("vertex", "sketch"), "vertex")
        level = _split_nodes(level, forest)
    tile_window = Window.partitionBy(*_TILE_KEYS)
    mixed_label_tiles = (
        reduce(DataFrame.unionByName, tile_dfs)
        .withColumn(
            "is_mixed",
            F.min("label").over(tile_window) < F.max("label").over(tile_window),
        )
        .filter("is_mixed")
    )
    pairs = ScratchTable(
        _search_tiles(mixed_label_tiles, sets, forest, _iter_subtree_candidates)
    )
    for table in scratch_tables:
        table.drop()
    return pairs


def _find_oversized_nodes(
    members: DataFrame, forest: ForestConfig, depth: int
) -> Lookup:
    """Find nodes too large for one task, with block counts for their most common label and the rest."""
    oversized = (
        members.groupBy("node", "label")
        .count()
        .groupBy("node")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("max(struct(count, label)).label AS commonest"),
            F.expr(
                f"ceil((sum(count) - max(count)) / {forest.block_size}) AS rare_blocks"
            ),
            F.expr(f"ceil(max(count) / {forest.block_size}) AS common_blocks"),
        )
        .filter(F.col("row_count") > 2 * forest.block_size)
        .withColumn("branches", F.expr(f"rare_blocks > 2 AND {depth} < {MAX_DEPTH}"))
    )
    return Lookup(oversized, ["node"], branching=F.count_if("branches"))


def _split_nodes(members: DataFrame, forest: ForestConfig) -> DataFrame:
    """Split nodes of any size into children in Spark, as `_iter_subtree_candidates` does locally."""
    num_choices_expr = (
        f"floor({1 / forest.similarity}D + pmod(xxhash64(node), 1024) / 1024)"
    )
    choices_expr = f"transform(sequence(1, {num_choices_expr}), n -> INT(pmod(xxhash64(node, n), {SKETCH_SIZE})))"
    return (
        members.withColumn("choice", F.expr(f"explode(array_distinct({choices_expr}))"))
        .withColumn(
            "node", F.expr("xxhash64(node, choice, substring(sketch, choice + 1, 1))")
        )
        .drop("choice")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles (block pairs), skipping pairs within the node's most common label."""
    is_rare_expr = "label != commonest"
    block_expr = f"IF({is_rare_expr}, pmod({_MEMBER_HASH_EXPR}, rare_blocks), rare_blocks + pmod({_MEMBER_HASH_EXPR}, common_blocks))"
    other_blocks_expr = (
        f"sequence(0, rare_blocks + IF({is_rare_expr}, common_blocks, 0) - 1)"
    )
    return (
        members.filter("rare_blocks > 0")
        .selectExpr(
            "*", f"{block_expr} AS own", f"explode({other_blocks_expr}) AS other"
        )
        .filter("own != other")
        .withColumn("tile", F.expr("xxhash64(least(own, other), greatest(own, other))"))
    )


def _search_tiles(
    tiles: DataFrame, sets: DataFrame, forest: ForestConfig, search: Callable
) -> DataFrame:
    return (
        tiles.join(sets, "vertex")
        .groupBy(*_TILE_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct(*_Members._fields))).alias("members"))
        .mapInArrow(partial(_search_batches, forest, search), "a bigint, b bigint")
        .distinct()
    )


def _search_batches(
    forest: ForestConfig, search: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *numeric_columns, sketch, parity = batch["members"].flatten().flatten()
        members = _Members(
            *(column.to_numpy() for column in numeric_columns),
            np.frombuffer(b"".join(sketch.to_pylist()), np.uint8).reshape(
                len(sketch), -1
            ),
            np.frombuffer(b"".join(parity.to_pylist()), np.uint64).reshape(
                len(parity), -1
            ),
        )
        bounds = (
            batch["members"].offsets.to_numpy() - batch["members"].offsets[0].as_py()
        )
        nodes = batch["node"].to_numpy().view(np.uint64)
        depths = batch["depth"].to_pylist()
        for node, depth, (start, end) in zip(nodes, depths, pairwise(bounds)):
            candidates = list(
                search(forest, members, np.arange(start, end), node, depth)
            )
            pairs = sorted_unique(
                np.concatenate([[], *candidates], dtype=np.int64, casting="unsafe")
            )
            if len(pairs):
                a, b = np.divmod(pairs, len(sketch))
                yield pa.record_batch({"a": members.vertex[a], "b": members.vertex[b]})


def _count_sketch_matches(
    forest: ForestConfig, members: _Members, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Count matching sketch positions for each pair in `a` x `b`. Filtered-out pairs get 0."""
    is_equal = members.sketch[a, None] == members.sketch[b]
    match_counts = np.bitwise_count(is_equal.view(np.uint64)).sum(
        axis=2, dtype=np.int16
    )
    match_counts *= members.label[a, None] != members.label[b]
    match_counts *= match_counts >= forest.least_agreement
    row, column = np.nonzero(match_counts)
    match_counts[row, column] *= _passes_parity_filter(
        forest, members, a[row], b[column]
    )
    return match_counts


def _passes_parity_filter(
    forest: ForestConfig, members: _Members, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs whose parity Hamming distance is small enough for a match.

    Near the threshold this is much more selective than comparing sketches. Each shingle in the
    symmetric difference flips one bit, and two shingles occasionally collide on the same bit.
    """
    size_a = members.n_shingles[a]
    size_b = members.n_shingles[b]
    max_diff = (size_a + size_b) * (1 - forest.similarity) / (
        1 + forest.similarity
    ) + 1e-6
    bit_bias = np.exp(-2 * max_diff / PARITY_BITS)
    variance = PARITY_BITS / 4 * (1 - bit_bias**2) - max_diff * bit_bias**2
    upper_bound = PARITY_BITS / 2 * (1 - bit_bias) + _SKETCH_DEVIATIONS * np.sqrt(
        variance + 1
    )
    hamming_distance = np.bitwise_count(members.parity[a] ^ members.parity[b]).sum(
        axis=1
    )
    return (hamming_distance <= np.minimum(max_diff, upper_bound)) & (
        abs(size_a - size_b) <= max_diff
    )


def _iter_spanning_candidates(
    forest: ForestConfig, members: _Members, rows: np.ndarray, *_
) -> Iterator[np.ndarray]:
    match_counts = np.tril(_count_sketch_matches(forest, members, rows, rows))
    matched = np.flatnonzero(match_counts.any(axis=1))
    yield rows[match_counts[matched].argmax(axis=1)] * len(members.vertex) + rows[
        matched
    ]


def _iter_subtree_candidates(
    forest: ForestConfig,
    members: _Members,
    rows: np.ndarray,
    node: np.uint64,
    depth: int,
) -> Iterator[np.ndarray]:
    """Yield a subtree's candidate pairs, each encoded as `first * len(members.vertex) + second`."""
    labels, counts = np.unique(members.label[rows], return_counts=True)
    rare_rows = rows[members.label[rows] != labels[counts.argmax()]]
    if len(rare_rows) <= forest.leaf_size or depth == MAX_DEPTH:
        chunk_size = _PAIRS_PER_STEP // len(rows) + 1
        for chunk in (
            rare_rows[start : start + chunk_size]
            for start in range(0, len(rare_rows), chunk_size)
        ):
            a, b = np.nonzero(_count_sketch_matches(forest, members, chunk, rows))
            endpoints = chunk[a], rows[b]
            yield np.minimum(*endpoints) * len(members.vertex) + np.maximum(*endpoints)
        return
    rng = np.random.default_rng(node)
    num_choices = math.floor(1 / forest.similarity + rng.random())
    for choice in rng.choice(SKETCH_SIZE, num_choices, replace=False):
        sorted_rows = rows[np.argsort(members.sketch[rows, choice], kind="stable")]
        tokens = members.sketch[sorted_rows, choice]
        children = hash_rows([np.array([node]), np.array([choice]), tokens])
        for start, end in pairwise(run_bounds(children)):
            if end - start > 1:
                yield from _iter_subtree_candidates(
                    forest, members, sorted_rows[start:end], children[start], depth + 1
                )
