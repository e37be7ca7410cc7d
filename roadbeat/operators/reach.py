"""All-pairs shortest travel times between geohash grid cells, up to a time limit."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.functions.earth import EARTH_RADIUS_M
from roadbeat.functions.geohash import (
    CELL_HEIGHT,
    CELL_WIDTH,
    GRID_SIZE,
    NEIGHBOUR_OFFSETS,
)
from roadbeat.operators.tiles import find_neighbour_indices, with_tiles
from roadbeat.sources.scratch import ScratchTable, materialize

TILE_SIZE = 32

_ORIGIN_KEYS = ["origin_x", "origin_y"]
_SEARCH_KEYS = ["tile_x", "tile_y", "from_x", "from_y"]

# Each row is either a travel time from an origin to a cell, or a tile summary: the number of
# `cells` reachable from the origin in the tile at `x`, `y`, and the sum of their travel times.
_SEARCH_RESULT_SCHEMA = """origin_x bigint, origin_y bigint, x bigint, y bigint,
    minutes double, is_news boolean, cells bigint"""


def compute_reachability(
    cells: DataFrame, minutes: float, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Count the other cells reachable from each cell within `minutes`, with their `mean_minutes`.

    `cells` must have `geohash`, `x`, `y` and a `speed` in km/h. The travel time between adjacent
    cells is the distance between their centres divided by the mean of their speeds.

    Each task searches one tile and its halo for the origins of one tile, regardless of speed, and
    emits only totals and border times. A tile is searched again only for origins whose travel time
    to its border has improved, so the result is exact for routes of any length.
    """
    cells = materialize(cells)
    tiles = with_tiles(
        cells.select("x", "y", "speed"), {"x": tile_size, "y": tile_size}
    )
    state = cells.selectExpr(
        "x AS origin_x", "y AS origin_y", "x", "y", "0D AS minutes", "true AS is_news"
    ).withColumn("cells", F.expr("BIGINT(NULL)"))
    checkpoint = None
    while checkpoint is None or checkpoint.measures["news"]:
        updates = _search_tiles(
            state.filter("cells IS NULL"), tiles, minutes, tile_size
        )
        # Searching a tile again reaches more cells, or the same cells in less time.
        merged = (
            updates.unionByName(state.withColumn("is_news", F.lit(False)))
            .groupBy(*_ORIGIN_KEYS, "x", "y", F.isnull("cells"))
            .agg(F.expr("min(struct(-cells AS rank, minutes, is_news, cells)) AS best"))
            .select(
                *_ORIGIN_KEYS, "x", "y", "best.minutes", "best.is_news", "best.cells"
            )
        )
        previous = checkpoint
        checkpoint = ScratchTable(merged, news=F.count_if("is_news"))
        if previous:
            previous.drop()
        state = checkpoint.rows
    return (
        state.filter("cells IS NOT NULL")
        .groupBy(F.col("origin_x").alias("x"), F.col("origin_y").alias("y"))
        .agg(
            F.expr("sum(cells) - 1 AS reachable_cells"), F.sum("minutes").alias("total")
        )
        .join(cells, ["x", "y"])
        .selectExpr(
            "geohash",
            "reachable_cells",
            "try_divide(total, reachable_cells) mean_minutes",
        )
    )


def _search_tiles(
    times: DataFrame, tiles: DataFrame, minutes: float, tile_size: int
) -> DataFrame:
    key_axes = dict(zip(_SEARCH_KEYS, ["x", "y", *_ORIGIN_KEYS]))
    starts = (
        times.withColumns(
            {key: F.floor(F.col(axis) / tile_size) for key, axis in key_axes.items()}
        )
        .repartition(*_SEARCH_KEYS)
        .withColumn(
            "is_news",
            F.max("is_news").over(Window.partitionBy(*_SEARCH_KEYS, *_ORIGIN_KEYS)),
        )
        .filter("is_news")
    )
    active_tiles = tiles.join(
        starts.select(*_SEARCH_KEYS).distinct(), ["tile_x", "tile_y"]
    )

    def search_tile(starts: pa.Table, area: pa.Table) -> pa.Table:
        return _search_tile(starts, area, minutes)

    grouped = (
        df.toDF(*df.columns).groupBy(*_SEARCH_KEYS) for df in (starts, active_tiles)
    )
    return (
        next(grouped)
        .cogroup(next(grouped))
        .applyInArrow(search_tile, _SEARCH_RESULT_SCHEMA)
    )


def _search_tile(starts: pa.Table, area: pa.Table, limit: float) -> pa.Table:
    def to_cell_ids(table: pa.Table, x_col: str, y_col: str) -> np.ndarray:
        return table[x_col].to_numpy() * GRID_SIZE + table[y_col].to_numpy()

    area = area.sort_by([("x", "ascending"), ("y", "ascending")])
    origins, origin_idx = np.unique(
        to_cell_ids(starts, *_ORIGIN_KEYS), return_inverse=True
    )
    times = np.full((len(origins), len(area)), np.inf)
    start_idx = np.searchsorted(
        to_cell_ids(area, "x", "y"), to_cell_ids(starts, "x", "y")
    )
    times[origin_idx, start_idx] = starts["minutes"].to_numpy()
    neighbours = find_neighbour_indices(area, ("x", "y"), NEIGHBOUR_OFFSETS)
    _relax_edges(
        times.reshape(-1), neighbours, _compute_edge_minutes(area, neighbours), limit
    )

    def build_result(
        origin_ids: np.ndarray, *columns: np.ndarray | pa.Array
    ) -> pa.Table:
        names = [*_ORIGIN_KEYS, "x", "y", "minutes", "is_news", "cells"]
        return pa.table([*np.divmod(origin_ids, GRID_SIZE), *columns], names)

    is_home = area["is_home"].to_numpy()
    reached = np.isfinite(times)
    origin_idx, cell_idx = np.nonzero(reached & area["is_shared"].to_numpy())
    border = (
        *area.select(["x", "y"]).take(cell_idx),
        times[origin_idx, cell_idx],
        ~is_home[cell_idx],
    )
    tile_coords = (
        pa.repeat(area[axis][0], len(origins)) for axis in ("tile_x", "tile_y")
    )
    total = times.sum(axis=1, where=reached & is_home)
    count = (reached & is_home).sum(axis=1)
    return pa.concat_tables(
        [
            build_result(
                origins[origin_idx], *border, pa.nulls(len(cell_idx), pa.int64())
            ),
            build_result(
                origins, *tile_coords, total, np.zeros(len(origins), bool), count
            ),
        ]
    )


def _compute_edge_minutes(area: pa.Table, neighbours: np.ndarray) -> np.ndarray:
    """Return the travel time from each cell to each neighbour, or infinity if there is none."""
    dx, dy = np.array(NEIGHBOUR_OFFSETS).T[:, :, None]
    latitude = np.radians((area["y"].to_numpy() + 0.5) * CELL_HEIGHT - 90)
    dlat = np.radians(dy * CELL_HEIGHT)
    dlon = np.radians(dx * CELL_WIDTH)
    haversine = (
        np.sin(dlat / 2) ** 2
        + np.cos(latitude) * np.cos(latitude + dlat) * np.sin(dlon / 2) ** 2
    )
    distance_km = 2 * EARTH_RADIUS_M / 1000 * np.arcsin(np.sqrt(np.abs(haversine)))
    speed = area["speed"].to_numpy()
    return np.where(
        neighbours >= 0, 60 * distance_km / ((speed + speed[neighbours]) / 2), np.inf
    )


def _relax_edges(
    times: np.ndarray, neighbours: np.ndarray, moves: np.ndarray, limit: float
) -> None:
    """Update `times` in place with the shortest travel times that do not exceed `limit`.

    `times` is a flattened origin-by-cell matrix, and `moves` holds the edge weights.
    """
    num_cells = neighbours.shape[1]
    frontier = np.flatnonzero(np.isfinite(times))
    while len(frontier):
        cell_idx = frontier % num_cells
        improved = []
        for targets, weights in zip(neighbours, moves):
            arrival = times[frontier] + weights[cell_idx]
            target_idx = frontier - cell_idx + targets[cell_idx]
            is_shorter = (arrival <= limit) & (arrival < times[target_idx])
            times[target_idx[is_shorter]] = arrival[is_shorter]
            improved.append(target_idx[is_shorter])
        frontier = np.unique(np.concatenate(improved))
