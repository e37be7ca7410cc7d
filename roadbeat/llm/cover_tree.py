"""Cover trees of unit vectors (Beygelzimer, Kakade and Langford, 2006) and their traversal."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, product
from typing import NamedTuple, Self

import numpy as np

from roadbeat.llm.arrays import run_bounds, expand_segments

# The root covers the whole sphere with radius 2, and each level halves the radius. The last level
# holds the individual points.
NUM_LEVELS = 8

# Traversal skips from the root to this level, as larger nodes are rarely pruned in high dimensions.
_FIRST_LEVEL = 3

# Distances derived from dot products have an error of up to 1e-8, which the bounds must allow for.
_TOLERANCE = 1e-6

# The prefilter rejects distant pairs using a third of the dimensions, but no fewer than this
# minimum. It sums in single precision, and each term adds less error than the per-term tolerance.
_MIN_PREFILTER_DIMS = 29
_TOLERANCE_PER_TERM = 4e-6

_PAIRS_PER_STEP = 1 << 15
_MATMUL_BLOCK_SIZE = 512
_MIN_MATMUL_SIZE = 256


def build_tree_layout(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the tree order of the points and the first level at which each is a centre.

    In this order every node is a contiguous range starting at its centre, so a centre remains one
    at all deeper levels. A node's children cover it, and no child's centre lies within a sibling.
    """
    order = np.arange(len(points))
    levels = np.full(len(points), NUM_LEVELS - 1, np.int32)
    levels[:1] = 0
    for level in range(1, NUM_LEVELS - 1):
        min_dot = 1 - (2 / 2**level) ** 2 / 2
        bounds = np.append(np.flatnonzero(levels < level), len(points))
        for node in np.flatnonzero(np.diff(bounds) > 1):
            start, end = bounds[node : node + 2]
            for child in _greedy_cover(points, order[start:end].copy(), min_dot):
                order[start : start + len(child)] = child
                levels[start] = min(levels[start], level)
                start += len(child)
    return order, levels


def _greedy_cover(
    points: np.ndarray, members: np.ndarray, min_dot: float
) -> Iterator[np.ndarray]:
    """Yield the members covered by each centre, greedily making each uncovered member a centre."""
    member_points = points[members]
    is_uncovered = np.ones(len(members), bool)
    for start in range(0, len(members), 64):
        centres = start + np.flatnonzero(is_uncovered[start : start + 64])
        for centre, is_near in zip(
            centres, member_points[centres] @ member_points[start:].T >= min_dot
        ):
            if is_uncovered[centre]:
                covered = start + np.flatnonzero(is_near & is_uncovered[start:])
                is_uncovered[covered] = False
                yield members[covered]


class _Level(NamedTuple):
    bounds: np.ndarray
    radii: np.ndarray
    children: np.ndarray


@dataclass(frozen=True)
class CoverTree:
    """Points in `build_tree_layout` order, with each level's node bounds, radii and child bounds."""

    points: np.ndarray
    levels: list[_Level]

    @classmethod
    def of(
        cls,
        points: np.ndarray,
        first_levels: np.ndarray,
        point_radii: np.ndarray | float = 0,
    ) -> Self:
        """Build a tree with exact covering radii. A point with a nonzero radius represents a ball."""
        levels = []
        for level in range(NUM_LEVELS):
            starts = np.flatnonzero(first_levels <= level)
            bounds = np.append(starts, len(points))
            covered = np.flatnonzero(first_levels > level)
            offsets = points[covered] - points[starts.repeat(np.diff(bounds))[covered]]
            distances = np.zeros(len(points))
            distances[covered] = np.linalg.norm(offsets, axis=1)
            children = np.searchsorted(
                np.flatnonzero(first_levels <= level + 1), bounds
            )
            levels.append(
                _Level(
                    bounds,
                    np.maximum.reduceat(distances + point_radii, starts),
                    children,
                )
            )
        return cls(points, levels)

    def children(
        self, level: int, parents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each parent's first child index and child count at the given traversal level."""
        root_bounds = np.array([0, len(self.levels[level].radii)])
        bounds = (
            root_bounds if level == _FIRST_LEVEL else self.levels[level - 1].children
        )
        return bounds[parents], bounds[parents + 1] - bounds[parents]


class RangePairs(NamedTuple):
    """Pairs of index ranges where every left point is within the threshold of every right point."""

    left_starts: np.ndarray
    left_ends: np.ndarray
    right_starts: np.ndarray
    right_ends: np.ndarray


def find_ranges_within_distance(
    left: CoverTree, right: CoverTree, max_distance: float
) -> Iterator[RangePairs]:
    """Yield ranges that cover every left/right point pair within `max_distance` exactly once.

    Uses dual-tree traversal. A node pair is pruned if its centres are further apart than
    `max_distance` plus both radii, and accepted in full if even its furthest points are in range.
    """

    def traverse(level: int, a: np.ndarray, b: np.ndarray) -> Iterator[RangePairs]:
        left_level = left.levels[level]
        right_level = right.levels[level]
        for a, b, dots in _iter_child_pairs(left, right, level, a, b, max_distance):
            distance = np.sqrt((2 - 2 * dots).clip(min=0))
            radius_sum = left_level.radii[a] + right_level.radii[b]
            is_leaf = level == NUM_LEVELS - 1
            accepted = (
                distance - radius_sum <= max_distance
                if is_leaf
                else distance + radius_sum + _TOLERANCE <= max_distance
            )
            if accepted.any():
                yield RangePairs(
                    *(left_level.bounds[a[accepted] + offset] for offset in (0, 1)),
                    *(right_level.bounds[b[accepted] + offset] for offset in (0, 1)),
                )
            undecided = ~accepted & (distance - radius_sum - _TOLERANCE <= max_distance)
            if undecided.any() and not is_leaf:
                yield from traverse(level + 1, a[undecided], b[undecided])

    return traverse(_FIRST_LEVEL, np.zeros(1, np.int64), np.zeros(1, np.int64))


def _iter_child_pairs(
    left: CoverTree,
    right: CoverTree,
    level: int,
    a: np.ndarray,
    b: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the child pairs of nodes `a` and `b` with their dot products, in bounded batches.

    Parents with many children use matrix multiplication, which also filters out distant pairs.
    """
    left_level = left.levels[level]
    right_level = right.levels[level]
    (first_a, count_a), (first_b, count_b) = left.children(level, a), right.children(
        level, b
    )
    pair_counts = count_a * count_b

    for parent in np.flatnonzero(pair_counts >= _MIN_MATMUL_SIZE):
        rows = first_a[parent] + np.arange(count_a[parent])
        columns = first_b[parent] + np.arange(count_b[parent])
        left_balls = (
            left.points[left_level.bounds[rows]],
            left_level.radii[rows] + max_distance + _TOLERANCE,
        )
        right_balls = (
            right.points[right_level.bounds[columns]],
            right_level.radii[columns],
        )
        for row, column, dots in _find_overlapping_balls(*left_balls, *right_balls):
            yield rows[row], columns[column], dots

    small_parents = np.flatnonzero(pair_counts < _MIN_MATMUL_SIZE)
    for start, end in pairwise(
        run_bounds(np.cumsum(pair_counts[small_parents]) // _PAIRS_PER_STEP)
    ):
        segment_ids, offsets = expand_segments(pair_counts[small_parents[start:end]])
        parents = small_parents[start + segment_ids]
        row, column = np.divmod(offsets, count_b[parents])
        rows = first_a[parents] + row
        columns = first_b[parents] + column
        centres = (
            left.points[left_level.bounds[rows]],
            right.points[right_level.bounds[columns]],
        )
        yield rows, columns, np.einsum("ij,ij->i", *centres)


def _find_overlapping_balls(
    left_centres: np.ndarray,
    left_radii: np.ndarray,
    right_centres: np.ndarray,
    right_radii: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield pairs of balls that may overlap with their centres' dot products, in bounded batches.

    Dropping dimensions can only reduce a distance, so a cheap prefilter on a subset of them has no
    false negatives. Pairs that pass are evaluated on all dimensions in double precision.
    """
    left_matrix = _build_prefilter_matrix(left_centres, left_radii, 1)
    right_matrix = _build_prefilter_matrix(right_centres, right_radii, -1)
    for a, b in product(
        *(
            range(0, len(matrix), _MATMUL_BLOCK_SIZE)
            for matrix in (left_matrix, right_matrix)
        )
    ):
        left_slice = slice(a, a + _MATMUL_BLOCK_SIZE)
        right_slice = slice(b, b + _MATMUL_BLOCK_SIZE)
        is_candidate = (
            left_matrix[left_slice] @ right_matrix[right_slice].T
            >= -_TOLERANCE_PER_TERM * left_matrix.shape[1]
        )
        candidates = np.flatnonzero(is_candidate)
        if not len(candidates):
            continue
        is_dense = len(candidates) > is_candidate.size // 64
        if is_dense:
            dots = left_centres[left_slice] @ right_centres[right_slice].T
            candidates = np.flatnonzero(
                dots
                >= 1
                - (left_radii[left_slice, None] + right_radii[right_slice]) ** 2 / 2
            )
        row, column = np.divmod(candidates, is_candidate.shape[1])
        if is_dense:
            yield a + row, b + column, dots[row, column]
        else:
            yield a + row, b + column, np.einsum(
                "ij,ij->i", left_centres[a + row], right_centres[b + column]
            )


def _build_prefilter_matrix(
    centres: np.ndarray, radii: np.ndarray, side: int
) -> np.ndarray:
    """Encode each ball as a matrix row, using only its leading dimensions.

    The dot product of rows built with `side` 1 and -1 is ((r1 + r2) ** 2 - distance ** 2) / 2.
    """
    leading_dims = centres[:, : max(_MIN_PREFILTER_DIMS, centres.shape[1] // 3)]
    bias = (radii**2 - np.einsum("ij,ij->i", leading_dims, leading_dims)) / 2
    return np.column_stack(
        [leading_dims, radii, *[bias, np.ones(len(bias))][::side]]
    ).astype(np.float32)
