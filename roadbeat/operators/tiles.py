"""Spatial partitioning of a grid into tiles of bounded size.

Each grid position has at most one row, so tile size is bounded regardless of data distribution.
Graph searches run within each tile in NumPy, and Spark exchanges only data that crosses borders.
This takes a few shuffles, whereas iterative joins would take one for every cell of a path.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def group_by_tile(df: DataFrame, sizes: Mapping[str, int]) -> GroupedData:
    """Assign rows to tiles using `with_tiles` and group them by tile."""
    return with_tiles(df, sizes).groupBy(*(f"tile_{axis}" for axis in sizes))


def with_tiles(df: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Replicate each row to its own tile (`tile_AXIS`) and those whose one-cell halo contains it.

    `sizes` maps each integer axis column to the tile size along it. Adds two flags: `is_home` is
    false for halo rows, and `is_shared` is true for rows that are in more than one tile.
    """
    for axis, size in sizes.items():
        tile_range = (
            f"sequence(floor(({axis} - 1) / {size}), floor(({axis} + 1) / {size}))"
        )
        df = df.withColumn(f"tile_{axis}", F.expr(f"explode({tile_range})"))
    is_home = " AND ".join(
        f"tile_{axis} = floor({axis} / {size})" for axis, size in sizes.items()
    )
    is_shared = " OR ".join(
        f"pmod({axis} + 1, {size}) <= 1" for axis, size in sizes.items()
    )
    return df.withColumns({"is_home": F.expr(is_home), "is_shared": F.expr(is_shared)})


def find_neighbour_indices(
    tile: pa.Table, axes: Sequence[str], offsets: Sequence[Sequence[int]]
) -> np.ndarray:
    """Return the neighbour's row index for each offset and row, or -1 if there is none."""
    positions = np.column_stack([tile[axis].to_numpy() for axis in axes]).astype(
        np.int64
    )
    positions -= positions.min(axis=0) - 1
    strides = np.cumprod([1, *(positions.max(axis=0)[:-1] + 2)])
    cell_ids = positions @ strides
    order = np.argsort(cell_ids)
    neighbour_ids = cell_ids + (np.array(offsets) @ strides)[:, None]
    indices = order[
        np.searchsorted(cell_ids[order], neighbour_ids).clip(max=len(cell_ids) - 1)
    ]
    return np.where(cell_ids[indices] == neighbour_ids, indices, -1)
