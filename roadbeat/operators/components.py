"""Connected components for general graphs and for adjacent cells in a space-time grid."""

from collections.abc import Iterator, Mapping
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.geohash import GRID_SIZE
from roadbeat.operators.tiles import group_by_tile, find_neighbour_indices
from roadbeat.sources.scratch import ScratchTable, materialize

TILE_SHAPE = {"x": 64, "y": 64, "t": 256}

# Number of edges a task processes at once, using about 200 MB of working memory.
EDGES_PER_TASK = 1_000_000

_FORWARD_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
]


def label_grid_components(
    df: DataFrame, tile_shape: Mapping[str, int] = TILE_SHAPE
) -> DataFrame:
    """Add a `component` label, treating rows that differ by at most 1 per axis as adjacent.

    `df` must have at most one row per geohash grid position `x`, `y` and layer `t`. Components are
    first labelled within each tile; only those that meet at a tile border enter the global graph.
    """
    nodes = df.withColumn(
        "node", F.expr(f"(BIGINT(t) * {GRID_SIZE} + x) * {GRID_SIZE} + y")
    )
    output_cols = [*nodes.columns, "is_home", "is_shared"]

    def label_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        neighbours = find_neighbour_indices(table, ("x", "y", "t"), _FORWARD_OFFSETS)
        offset_idx, row_idx = np.nonzero(neighbours >= 0)
        roots = find_component_roots(
            len(table), row_idx, neighbours[offset_idx, row_idx]
        )
        return table.select(output_cols).append_column(
            "piece", table["node"].take(roots)
        )

    schema = f"{nodes.schema.toDDL()}, is_home boolean, is_shared boolean, piece bigint"
    local_components = materialize(
        group_by_tile(nodes, tile_shape).applyInArrow(
            label_tile, schema.replace(" NOT NULL", "")
        )
    )
    border_edges = (
        local_components.filter("is_shared")
        .groupBy("node")
        .agg(F.collect_set("piece").alias("pieces"))
        .selectExpr("array_min(pieces) AS a", "explode(pieces) AS b")
    )
    global_components = connected_components(border_edges).withColumnRenamed(
        "node", "piece"
    )
    return (
        local_components.filter("is_home")
        .join(global_components, "piece", "left")
        .selectExpr(*df.columns, "coalesce(component, piece) AS component")
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `node` and `component` for every node with an edge (`a`, `b`) to another node.

    In each iteration, every task finds the components of its local edges, each node is assigned
    its lowest-ranked root across all tasks, and the graph is contracted. With new pseudo-random
    ranks per iteration, this is at least as fast as randomised contraction (Bögeholz, Brand and
    Todor, 2020), so the iteration count is logarithmic in the length of the longest path.
    Each component is labelled with the id of one of its nodes.
    """
    mappings = []
    remaining = ScratchTable(edges.filter("a != b").select("a", "b"))
    while remaining.count > edges_per_task:
        roots = _find_roots_by_chunk(remaining.rows, edges_per_task, len(mappings))
        mapping = materialize(
            roots.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
        )
        mappings.append(mapping)
        contracted = ScratchTable(
            remaining.rows.join(mapping.toDF("a", "root_a"), "a")
            .join(mapping.toDF("b", "root_b"), "b")
            .filter("root_a != root_b")
            .selectExpr("least(root_a, root_b) AS a", "greatest(root_a, root_b) AS b")
            .distinct()
        )
        remaining.drop()
        remaining = contracted
    roots = _find_roots_by_chunk(
        remaining.rows.coalesce(1), edges_per_task, len(mappings)
    )
    components = materialize(roots.selectExpr("node", "root AS component"))
    remaining.drop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("root", "component"), "root", "left"
        ).selectExpr("node", "coalesce(component, root) AS component")
    return components


def _find_roots_by_chunk(edges: DataFrame, chunk_size: int, seed: int) -> DataFrame:
    """Find each node's lowest-ranked root within each chunk of a partition's edges."""

    def label_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield from _find_local_roots(pa.Table.from_batches(chunk)).to_batches()
                chunk = []
        if chunk:
            yield from _find_local_roots(pa.Table.from_batches(chunk)).to_batches()

    ranked = edges.selectExpr(
        "a", "b", *(f"xxhash64({seed}, {end}) AS rank_{end}" for end in "ab")
    )
    return ranked.mapInArrow(label_chunks, "node bigint, root bigint, rank bigint")


def _find_local_roots(edges: pa.Table) -> pa.Table:
    a, b, rank_a, rank_b = (
        edges[name].to_numpy() for name in ("a", "b", "rank_a", "rank_b")
    )
    ranks, first_idx, endpoints = np.unique(
        np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
    )
    # The hash of a single 64-bit integer is one-to-one, so a rank uniquely identifies its node.
    nodes = np.concatenate([a, b])[first_idx]
    roots = find_component_roots(len(nodes), *endpoints.reshape(2, -1))
    return pa.table({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each node from 0 to `num_nodes` - 1 to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[a] != roots[b]
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
    return roots
