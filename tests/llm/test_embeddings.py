"""Test the cover-tree similarity join against the full cosine similarity matrix."""

import math

import numpy as np
import pytest

from roadbeat.llm import embeddings
from roadbeat.llm.cover_tree import (
    CoverTree,
    build_tree_layout,
    find_ranges_within_distance,
)
from roadbeat.llm.embeddings import SearchConfig, cluster_embeddings, find_similar_pairs
from tests.llm.made_up import to_multiset, max_partition_share, find_component_ids


def make_vectors(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id bigint, embedding array<double>")
    return df.selectExpr("*", "1 AS label", "2 AS vertex", "3 AS block")


def generate_points(dimensions: int) -> np.ndarray:
    """Generate unit vectors: random points, clusters of varying spread, and exact duplicates."""
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(150, dimensions))
    noise_levels = enumerate([0, 0.001, 0.05, 0.15, 0.25, 0.4])
    clusters = [
        centres[n] + noise * rng.normal(size=(70, dimensions))
        for n, noise in noise_levels
    ]
    points = rng.permutation(np.vstack([centres, *clusters]))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("dimensions", [2, 5, 64])
@pytest.mark.parametrize("cosine", [-0.5, 0.95, 0.9999])
def test_traversal_finds_each_similar_pair_exactly_once(dimensions, cosine):
    trees = []
    for points in np.array_split(generate_points(dimensions), 2):
        order, levels = build_tree_layout(points)
        trees.append(CoverTree.of(points[order], levels))
        assert all(
            level.radii.max() <= 2 / 2**n + 1e-9
            for n, level in enumerate(trees[-1].levels)
        )
    match_counts = np.zeros([len(tree.points) for tree in trees], int)
    for ranges in find_ranges_within_distance(*trees, SearchConfig(cosine).distance):
        for left_start, left_end, right_start, right_end in zip(*ranges):
            match_counts[left_start:left_end, right_start:right_end] += 1
    assert (match_counts == (trees[0].points @ trees[1].points.T >= cosine)).all()


@pytest.mark.parametrize(
    "dimensions, search",
    [(3, SearchConfig(0.99, 40, 30)), (32, SearchConfig(0.95, 8, 200))],
)
def test_clusters_and_pairs_match_brute_force(large_cluster, dimensions, search):
    points = generate_points(dimensions)
    adjacency = points @ points.T >= search.cosine
    component_ids = find_component_ids(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    vectors = make_vectors(large_cluster, enumerate(points.tolist()))
    assert to_multiset(cluster_embeddings(vectors, search)) == to_multiset(
        (n, adjacency[n].sum() - 1, component_id, n == component_id)
        for n, component_id in component_ids.items()
    )

    representative_ids = set(np.unique(points, axis=0, return_index=True)[1])
    pairs = find_similar_pairs(vectors, search).collect()
    assert to_multiset(row[:2] for row in pairs) == to_multiset(
        (a, b)
        for a, b in np.argwhere(adjacency)
        if a < b and {a, b} <= representative_ids
    )
    assert all(math.isclose(cosine, points[a] @ points[b]) for a, b, cosine in pairs)


def test_distant_block_pairs_are_pruned(spark):
    circle = [[math.cos(step / 100), math.sin(step / 100)] for step in range(600)]
    distinct_vectors = embeddings._deduplicate_vectors(
        make_vectors(spark, enumerate(circle))
    )
    _, pairs = embeddings._partition_into_blocks(
        distinct_vectors, SearchConfig(pivots=100, block_size=30)
    )
    assert pairs.count() < 20 * 21 / 2 / 2.5


def test_blocks_are_replicated_once_per_bundle(spark):
    points = np.random.default_rng(0).normal(size=(600, 64))
    distinct_vectors = embeddings._deduplicate_vectors(
        make_vectors(spark, enumerate(points.tolist()))
    )
    blocks, pairs = embeddings._partition_into_blocks(
        distinct_vectors, SearchConfig(pivots=8, block_size=50)
    )
    replicated_vectors, bundled_pairs = embeddings._bundle_block_pairs(blocks, pairs, 4)
    assert (replicated_vectors.count(), bundled_pairs.count()) == (600 * 3, 12 * 13 / 2)


def test_handles_empty_blocks(spark):
    circle = [[math.cos(step / 4), math.sin(step / 4)] for step in range(6)]
    result = cluster_embeddings(
        make_vectors(spark, enumerate(circle)), SearchConfig(pivots=1, block_size=1)
    )
    assert to_multiset(result, "n_links", "component_id") == to_multiset(
        [(1, 0)] * 2 + [(2, 0)] * 4
    )


@pytest.mark.parametrize("used", [slice(0, 20), slice(40, 64), slice(0, 64)])
def test_pairs_near_threshold_are_compared_in_double_precision(used):
    points, orthogonal = np.zeros((2, 1100, 64))
    points[:, used], orthogonal[:, used] = np.random.default_rng(0).normal(
        size=(2, 1100, 64)
    )[..., used]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    orthogonal -= points * (points * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = 0.95 + np.resize([1e-11, -1e-11], (1100, 1))
    trees = []
    for side in (points, cosines * points + np.sqrt(1 - cosines**2) * orthogonal):
        order, levels = build_tree_layout(side)
        trees.append(CoverTree.of(side[order], levels))
    result = np.hstack(
        [
            *map(
                embeddings._expand_range_pairs,
                find_ranges_within_distance(*trees, SearchConfig().distance),
            )
        ]
    )
    expected = np.argwhere(trees[0].points @ trees[1].points.T >= 0.95)
    assert len(expected) == 550 and to_multiset(result.T) == to_multiset(expected)


def test_handles_invalid_duplicate_and_extreme_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 0.0]),
        (None, [1e-300, -0.0]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [-1.0, 0.0])]
    expected = [(20, 3, 20, True)] * 2 + [(21, 3, 20, False), (None, 3, 20, False)]
    expected += [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22, 23)]
    assert to_multiset(
        cluster_embeddings(make_vectors(spark, [*enumerate(invalid_vectors), *rows]))
    ) == to_multiset(expected)


def test_duplicate_vectors_do_not_skew_partitions(large_cluster):
    vectors = large_cluster.range(9000).selectExpr(
        "id AS vec_id", "array(sign(id), 1) AS embedding"
    )
    result = cluster_embeddings(vectors)
    assert to_multiset(result, "n_links", "component_id") == to_multiset(
        [(0, 0)] + [(8998, 1)] * 8999
    )
    assert max_partition_share(result) < 0.6
