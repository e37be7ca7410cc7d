"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. A tree over a bounded sample of pivots partitions the
vectors into blocks, and traversing it identifies the block pairs that may contain links. Each block
gets its own tree, and each candidate block pair takes one traversal. A task runs all traversals
between two bundles of blocks, so a block is shuffled once per bundle rather than once per block
pair. Pivots and bundles affect only the cost: a pair is linked if and only if its cosine similarity
is at or above the threshold.

Pruning depends on the data. Vectors spread uniformly over many dimensions cannot be pruned, and the
cost is then quadratic in the number of vectors, as for any exact method.

Edge cases: a vector that is null, empty or zero, or has a null or non-finite component, has no
links. Vectors of different lengths are never linked. Every row counts as a separate vector, even if
it duplicates another. Null ids sort last.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.llm.arrays import lengths_to_offsets, expand_segments
from roadbeat.llm.cover_tree import (
    CoverTree,
    RangePairs,
    build_tree_layout,
    find_ranges_within_distance,
)
from roadbeat.llm.rows import join_results_to_duplicates
from roadbeat.operators.components import connected_components, find_component_roots
from roadbeat.operators.grouping import with_group_aggregates
from roadbeat.sources.scratch import ScratchTable, materialize

_IS_VALID_EMBEDDING = """
    forall(embedding, x -> coalesce(abs(x) < DOUBLE('inf'), false))
    AND exists(embedding, x -> x != 0)
"""

# Maximum number of vector components in a multi-block bundle (64 MB in double precision).
_VALUES_PER_BUNDLE = 1 << 23
_TASKS_PER_CORE = 3


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the similarity search.

    Vectors with a similarity of at least `cosine` are linked. Each tree indexes one block of about
    `block_size` vectors.
    """

    cosine: float = 0.95
    pivots: int = 512
    block_size: int = 8192

    def __post_init__(self) -> None:
        if not -1 < self.cosine <= 1 - 1e-9:
            raise ValueError("cosine must be above -1 and below 1")

    @property
    def distance(self) -> float:
        """The cosine threshold as a Euclidean distance between unit vectors."""
        return math.sqrt(2 - 2 * self.cosine)


def cluster_embeddings(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the cluster's smallest id) and `kept` per row.

    Tasks return counts and spanning trees, so near-duplicate clusters are never expanded to pairs.
    """
    unique_vectors = _deduplicate_vectors(vectors)
    link_counts = materialize(
        _search_block_pairs(
            unique_vectors,
            config,
            _count_links,
            "vertex bigint, links bigint, root bigint",
        )
    )
    components = connected_components(
        link_counts.selectExpr("vertex AS a", "root AS b")
    )
    labelled = (
        unique_vectors.join(
            link_counts.groupBy("vertex").agg(F.expr("sum(links) - 1 AS n_links")),
            "vertex",
        )
        .join(components.toDF("vertex", "label"), "vertex", "left")
        .selectExpr("vertex", "first_id", "n_links", "coalesce(label, vertex) AS label")
    )
    clustered = with_group_aggregates(
        labelled, "label", "vertex", F.min("first_id").alias("leader")
    )
    return (
        join_results_to_duplicates(
            _with_vertex(vectors).select("vec_id", "vertex"),
            clustered,
            unique_vectors,
            "vertex",
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def find_similar_pairs(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `vec_id`, the larger `other_id` and `cosine` for each linked pair of distinct vectors.

    Identical vectors are represented by their smallest id.
    """
    unique_vectors = _deduplicate_vectors(vectors)
    ids = unique_vectors.select("vertex", "first_id")
    return (
        _search_block_pairs(
            unique_vectors, config, _list_links, "a bigint, b bigint, cosine double"
        )
        .join(ids.toDF("a", "id_a"), "a")
        .join(ids.toDF("b", "id_b"), "b")
        .selectExpr("array_sort(array(id_a, id_b)) AS ids", "cosine")
        .selectExpr("ids[0] AS vec_id", "ids[1] AS other_id", "cosine")
    )


def _with_vertex(vectors: DataFrame) -> DataFrame:
    """Add `is_usable` and `vertex`. Invalid vectors hash by id to match nothing and avoid skew."""
    return vectors.selectExpr(
        "vec_id", "embedding", f"coalesce({_IS_VALID_EMBEDDING}, false) AS is_usable"
    ).withColumn(
        "vertex", F.expr("IF(is_usable, xxhash64(embedding), xxhash64('none', vec_id))")
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return materialize(
        _with_vertex(vectors)
        .filter("is_usable")
        .groupBy("vertex", F.size("embedding").alias("length"))
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )


def _search_block_pairs(
    unique_vectors: DataFrame, config: SearchConfig, build_result: Callable, schema: str
) -> DataFrame:
    """Search the candidate block pairs and convert their matches to rows with `build_result`."""

    def traverse_bundles(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        rows = rows.sort_by([("block", "ascending"), ("place", "ascending")])
        return build_result(
            rows, _find_similar_row_ranges(rows, pairs, config.distance)
        )

    spark = unique_vectors.sparkSession
    result_dfs = [spark.createDataFrame([], schema).limit(0)]
    target_bundle_count = math.sqrt(
        2 * _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    for length, count in unique_vectors.groupBy("length").count().collect():
        blocks, pairs = _partition_into_blocks(
            unique_vectors.filter(F.col("length") == length), config
        )
        block_count = math.ceil(count / config.block_size)
        max_blocks_per_bundle = max(
            _VALUES_PER_BUNDLE // (config.block_size * length), 1
        )
        blocks_per_bundle = min(
            math.ceil(block_count / target_bundle_count), max_blocks_per_bundle
        )
        task_count = math.ceil(block_count / blocks_per_bundle) ** 2
        grouped_rows, grouped_pairs = (
            df.repartition(min(task_count, 8 * block_count), "bundles").groupBy(
                "bundles"
            )
            for df in _bundle_block_pairs(blocks, pairs, blocks_per_bundle)
        )
        result_dfs.append(
            grouped_rows.cogroup(grouped_pairs).applyInArrow(traverse_bundles, schema)
        )
    return reduce(DataFrame.union, result_dfs)


def _bundle_block_pairs(
    blocks: DataFrame, pairs: DataFrame, blocks_per_bundle: int
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct vectors and the block pairs each bundle pair needs, keyed by `bundles`."""
    bundle_key_expr = f"shiftleft(left DIV {blocks_per_bundle}, 32) + right DIV {blocks_per_bundle} AS bundles"
    bundle_blocks = pairs.selectExpr(
        bundle_key_expr, "explode(array(left, right)) AS block"
    ).distinct()
    # Use a sort-merge join, because Spark's size estimate ignores the rows added by explode.
    return blocks.join(bundle_blocks.hint("merge"), "block"), pairs.selectExpr(
        bundle_key_expr, "left", "right"
    )


def _find_similar_row_ranges(
    rows: pa.Table, pairs: pa.Table, max_distance: float
) -> Iterator[RangePairs]:
    """Yield row ranges within `max_distance` for each block pair. `rows` must be sorted by block."""
    block_index = np.unique(
        rows["block"].to_numpy(), return_index=True, return_counts=True
    )
    trees = {
        block: (start, _load_block_tree(rows.slice(start, size)))
        for block, start, size in zip(*block_index)
    }
    for pair in zip(pairs["left"].to_pylist(), pairs["right"].to_pylist()):
        if all(block in trees for block in pair):
            (left_offset, left_tree), (right_offset, right_tree) = (
                trees[block] for block in pair
            )
            for (
                left_starts,
                left_ends,
                right_starts,
                right_ends,
            ) in find_ranges_within_distance(left_tree, right_tree, max_distance):
                yield RangePairs(
                    left_starts + left_offset,
                    left_ends + left_offset,
                    right_starts + right_offset,
                    right_ends + right_offset,
                )


def _partition_into_blocks(
    vectors: DataFrame, config: SearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Partition equal-length vectors into block trees, returned with the block pairs to traverse.

    Each vector is assigned to the Voronoi cell of its nearest pivot. Cells are concatenated in
    pivot tree order, and that sequence is split into blocks. A large cell therefore spans many
    blocks, while small cells share a block with their neighbours.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vertex", "copies", "embedding")
    pivots = _to_unit_vectors(vectors.orderBy("vertex").limit(config.pivots).toArrow())
    order, levels = build_tree_layout(pivots)
    pivots = pivots[order]
    vector_schema = vectors.schema.toDDL()
    routed = ScratchTable(
        vectors.mapInArrow(
            partial(_route, pivots), f"{vector_schema}, cell bigint, distance double"
        )
    )
    counts = np.zeros(len(pivots), np.int64)
    radii = np.zeros(len(pivots))
    cell_stats = routed.rows.groupBy("cell").agg(F.count("*"), F.max("distance"))
    for cell, count, radius in cell_stats.collect():
        counts[cell], radii[cell] = count, radius + 1e-6

    bounds = lengths_to_offsets(counts)
    cells = pa.table(
        {"cell": np.arange(len(counts)), "start": bounds[:-1], "size": counts}
    )
    block_expr = f"(start + pmod(vertex, size)) DIV {config.block_size} AS block"
    blocks = materialize(
        routed.rows.join(F.broadcast(spark.createDataFrame(cells)), "cell")
        .selectExpr(*vectors.columns, block_expr)
        .groupBy("block")
        .applyInArrow(
            _build_block_tree, f"{vector_schema}, block bigint, place bigint, level int"
        )
    )
    routed.drop()

    pivot_tree = CoverTree.of(pivots, levels, radii)
    a, b = np.hstack(
        [
            _expand_range_pairs(ranges)
            for ranges in find_ranges_within_distance(
                pivot_tree, pivot_tree, config.distance
            )
        ]
    )
    block_spans = np.column_stack([bounds[:-1], bounds[1:] - 1]) // config.block_size
    candidate_spans = np.unique(
        np.hstack([block_spans[a], block_spans[b]])[counts[a] * counts[b] > 0], axis=0
    )
    pairs = (
        spark.createDataFrame(
            pa.table(
                list(candidate_spans.T), ["a_first", "a_last", "b_first", "b_last"]
            )
        )
        .selectExpr("explode(sequence(a_first, a_last)) AS left", "b_first", "b_last")
        .distinct()
        .selectExpr("left", "explode(sequence(b_first, b_last)) AS right")
    )
    return blocks, pairs.filter("left <= right").distinct()


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    flat = pc.list_flatten(rows["embedding"]).cast(pa.float64()).to_numpy()
    points = flat.reshape(len(rows), len(flat) // max(len(rows), 1))
    points = points / np.abs(points).max(axis=1, keepdims=True, initial=0)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _route(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = _to_unit_vectors(batch)
        cells = (points @ pivots.T).argmax(axis=1)
        distances = np.linalg.norm(points - pivots[cells], axis=1)
        yield batch.append_column("cell", cells).append_column("distance", distances)


def _build_block_tree(block: pa.Table) -> pa.Table:
    block = block.sort_by("vertex")
    order, levels = build_tree_layout(_to_unit_vectors(block))
    ordered_block = block.take(order).append_column("place", [np.arange(len(order))])
    return ordered_block.append_column("level", [levels])


def _load_block_tree(block: pa.Table) -> CoverTree:
    return CoverTree.of(_to_unit_vectors(block), block["level"].to_numpy())


def _expand_range_pairs(ranges: RangePairs) -> np.ndarray:
    widths = ranges.right_ends - ranges.right_starts
    segment_ids, offsets = expand_segments(
        (ranges.left_ends - ranges.left_starts) * widths
    )
    row, column = np.divmod(offsets, widths[segment_ids])
    return np.stack(
        [
            ranges.left_starts[segment_ids] + row,
            ranges.right_starts[segment_ids] + column,
        ]
    )


def _list_links(rows: pa.Table, found: Iterator[RangePairs]) -> pa.Table:
    pairs = np.hstack([np.zeros((2, 0), np.int64), *map(_expand_range_pairs, found)])
    a, b = pairs[:, pairs[0] < pairs[1]]
    points = _to_unit_vectors(rows)
    vertices = rows["vertex"].to_numpy()
    chunks = zip(
        *(np.array_split(indices, len(a) // (len(rows) + 1) + 1) for indices in (a, b))
    )
    cosines = [
        np.einsum("ij,ij->i", points[chunk_a], points[chunk_b])
        for chunk_a, chunk_b in chunks
    ]
    return pa.table(
        {"a": vertices[a], "b": vertices[b], "cosine": np.concatenate(cosines)}
    )


def _count_links(rows: pa.Table, found: Iterator[RangePairs]) -> pa.Table:
    """Return each linked vector's local count of similar rows (itself included) and component root.

    Counts and links within a range are stored in difference arrays, so each range costs O(1).
    """
    blocks = rows["block"].to_numpy()
    cumulative_copies = lengths_to_offsets(rows["copies"].to_numpy())
    links, adjacency_deltas = np.zeros((2, len(rows) + 1), np.int64)
    roots = np.arange(len(rows))
    pending_edges = []
    pending_count = 0
    for ranges in found:
        sides = [ranges[:2], ranges[2:]]
        # Within a single block, every pair is already found in both directions.
        is_same_block = blocks[ranges.left_starts[0]] == blocks[ranges.right_starts[0]]
        directions = [sides] if is_same_block else [sides, sides[::-1]]
        for (starts, ends), (other_starts, other_ends) in directions:
            neighbour_counts = (
                cumulative_copies[other_ends] - cumulative_copies[other_starts]
            )
            np.add.at(links, starts, neighbour_counts)
            np.subtract.at(links, ends, neighbour_counts)
            np.add.at(adjacency_deltas, starts, 1)
            np.subtract.at(adjacency_deltas, ends - 1, 1)
        pending_edges.append((ranges.left_starts, ranges.right_starts))
        pending_count += len(ranges.left_starts)
        # Each merge scans all rows, so buffer at least that many edges to amortize the cost.
        if pending_count >= len(rows):
            roots = _merge_components(roots, *np.hstack(pending_edges))
            pending_edges = []
            pending_count = 0
    linked_to_next = np.flatnonzero(np.cumsum(adjacency_deltas))
    roots = _merge_components(
        roots, *np.hstack([*pending_edges, (linked_to_next, linked_to_next + 1)])
    )
    links = links.cumsum()[:-1]
    vertices = rows["vertex"].to_numpy()
    return pa.table(
        {"vertex": vertices, "links": links, "root": vertices[roots]}
    ).filter(links > 0)


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    is_cross_component = roots[a] != roots[b]
    return find_component_roots(
        len(roots), roots[a[is_cross_component]], roots[b[is_cross_component]]
    )[roots]
