"""Label propagation on a grid, assigning each cell its nearest label."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.geohash import NEIGHBOUR_OFFSETS
from roadbeat.operators.lookup import Lookup
from roadbeat.operators.tiles import find_neighbour_indices, with_tiles
from roadbeat.sources.scratch import ScratchTable, materialize

TILE_SIZE = 64

_STATE_SCHEMA = (
    "geohash string, x bigint, y bigint, label string, hops int, news boolean"
)
_UNREACHED = 1 << 60


def propagate_labels(cells: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Assign each cell (`geohash`, `x`, `y`, `label`) the nearest label by `hops` between cells.

    Ties go to the smallest label; `label` and `hops` are null if no label is reachable.
    Every tile, including its halo, is relaxed to convergence in the first and last pass. The passes
    in between exchange only border cells, and process only the tiles whose halo was updated.
    """
    sizes = {"x": tile_size, "y": tile_size}
    tile_keys = ["tile_x", "tile_y"]

    def relax_tiles(tiled: DataFrame) -> DataFrame:
        return tiled.groupBy(*tile_keys).applyInArrow(_settle_tile, _STATE_SCHEMA)

    initial = cells.withColumn("hops", F.expr("IF(label IS NOT NULL, 0, NULL)"))
    first_pass = materialize(relax_tiles(with_tiles(initial, sizes)))
    # Seed cells have now propagated to all their neighbours, so later passes can skip them.
    non_seeds = first_pass.filter("hops IS DISTINCT FROM 0")
    borders = ScratchTable(non_seeds.filter("news"), news=F.count_if("news"))
    while borders.measures["news"]:
        halo_updates = with_tiles(borders.rows.filter("news"), sizes).filter(
            "NOT is_home"
        )
        active_tiles = Lookup(halo_updates.select(*tile_keys).distinct(), tile_keys)
        relaxed = relax_tiles(
            active_tiles.join(
                with_tiles(non_seeds.union(borders.rows), sizes), "left_semi"
            )
        )
        candidates = borders.rows.withColumn("news", F.lit(False)).union(
            relaxed.filter("news")
        )
        best = (
            candidates.groupBy("geohash", "x", "y")
            .agg(F.expr("min(struct(hops, label, news)) AS best"))
            .select("geohash", "x", "y", "best.label", "best.hops", "best.news")
        )
        previous_borders = borders
        borders = ScratchTable(best, news=F.count_if("news"))
        previous_borders.drop()
        active_tiles.stored.drop()
    final_pass = relax_tiles(with_tiles(non_seeds.union(borders.rows), sizes))
    return (
        first_pass.filter("hops = 0")
        .union(final_pass)
        .select("geohash", "label", "hops")
    )


def _settle_tile(cells: pa.Table) -> pa.Table:
    # Updated border cells appear twice; deduplicate by geohash, keeping the best candidate.
    cells = cells.sort_by(
        [(name, "ascending") for name in ("geohash", "hops", "label")]
    )
    cells = cells.take(np.unique(cells["geohash"].to_numpy(), return_index=True)[1])
    labels = pc.unique(cells["label"]).drop_null().sort()
    # Encode each candidate as one integer cost that sorts by hops, then by label.
    hop_cost = max(len(labels), 1)
    encoded = pc.add(
        pc.multiply(cells["hops"].cast(pa.int64()), hop_cost),
        pc.index_in(cells["label"], labels),
    )
    initial = encoded.fill_null(_UNREACHED).to_numpy()
    best = initial.copy()
    neighbours = find_neighbour_indices(cells, ("x", "y"), NEIGHBOUR_OFFSETS)
    while True:
        candidates = (
            np.where(neighbours >= 0, best[neighbours], _UNREACHED).min(axis=0)
            + hop_cost
        )
        if not (candidates < best).any():
            break
        best = np.minimum(best, candidates)
    unreached = best == _UNREACHED
    return (
        cells.select(["geohash", "x", "y"])
        .append_column("label", labels.take(pa.array(best % hop_cost, mask=unreached)))
        .append_column(
            "hops", pa.array((best // hop_cost).astype(np.int32), mask=unreached)
        )
        .append_column(
            "news", pa.array((best < initial) & cells["is_shared"].to_numpy())
        )
        .filter(cells["is_home"])
    )
