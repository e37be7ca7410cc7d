"""Exact geospatial nearest-neighbour search within a radius."""

from collections.abc import Iterable
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.functions.earth import to_cartesian_m, haversine_distance_m
from roadbeat.operators.lookup import Lookup
from roadbeat.sources.scratch import materialize

POINTS_PER_CUBE = 2048

_AXES = ("x", "y", "z")
_SPLIT_FACTOR = 8
# Rounding tolerance for comparing distances with bounds. Cubes this small are not subdivided.
_TOLERANCE_M = 1e-6


def find_nearest_within_radius(
    origins: DataFrame,
    points: DataFrame,
    key: str,
    radius_m: float,
    points_per_cube: int = POINTS_PER_CUBE,
) -> DataFrame:
    """Find the nearest point within `radius_m` of each origin, breaking ties by smallest id.

    `origins` must have a unique `key`, `points` a `point_id`, and both a valid `latitude` and
    `longitude`. Returns `key`, `point_id` and `distance_m`; unmatched origins are omitted.

    Space is partitioned into cubes as wide as the search diameter, so each origin probes only
    eight. Dense cubes are subdivided recursively, and sub-cubes that cannot contain an origin's
    nearest point are pruned. Dense areas thus cost a few more iterations, not a join explosion.
    """
    cube_size = 2 * (radius_m + _TOLERANCE_M)
    probes = _build_probes(origins, key, cube_size)
    deduped = points.groupBy("latitude", "longitude").agg(
        F.min("point_id").alias("point_id")
    )
    cubes = Lookup(
        deduped.withColumns(to_cartesian_m()).withColumn("cube", _cube_key(cube_size)),
        ["cube"],
    )

    def join_candidates(probes: DataFrame, cubes: Lookup) -> DataFrame:
        if cubes.is_small:
            # Each probe fans out to many points, so repartition even small inputs across all cores.
            probes = probes.repartition(
                probes.sparkSession.sparkContext.defaultParallelism, key
            )
        return cubes.join(probes, rows_per_shard=points_per_cube)

    pairs = []
    while cube_size > _TOLERANCE_M:
        dense = Lookup(
            _find_dense_cubes(cubes.table, probes, points_per_cube), ["cube"]
        )
        if not dense.row_count:
            break
        pairs.append(
            join_candidates(
                probes, Lookup(dense.join(cubes.table, "left_anti"), ["cube"])
            )
        )
        cube_size /= _SPLIT_FACTOR
        subcubes = materialize(
            dense.join(cubes.table).withColumn("part", _cube_key(cube_size))
        )
        probes = materialize(_refine_probes(probes, subcubes, key, radius_m))
        cubes = Lookup(
            subcubes.drop("cube").withColumnRenamed("part", "cube"), ["cube"]
        )
    pairs.append(join_candidates(probes, cubes))

    distance = haversine_distance_m(
        "from_latitude", "from_longitude", "latitude", "longitude"
    )
    return (
        reduce(DataFrame.unionByName, pairs)
        .filter(_euclidean_norm(_offsets()) <= radius_m + _TOLERANCE_M)
        .groupBy(key)
        .agg(F.min(F.struct(distance.alias("distance_m"), "point_id")).alias("best"))
        .select(key, "best.point_id", "best.distance_m")
        .filter(F.col("distance_m") <= radius_m)
    )


def _cube_key(cube_size: float) -> Column:
    # Hash collisions are harmless: the colliding cubes are simply searched together.
    return F.xxhash64(*(F.floor(F.col(axis) / cube_size) for axis in _AXES))


def _find_dense_cubes(
    points: DataFrame, probes: DataFrame, points_per_cube: int
) -> DataFrame:
    """Return cubes that exceed both the point limit and the limit on point-probe pairs."""
    return (
        points.selectExpr("cube", "true AS is_point")
        .union(probes.selectExpr("cube", "false"))
        .groupBy("cube")
        .agg(
            F.expr("count_if(is_point) AS points"),
            F.expr("count_if(NOT is_point) AS probes"),
        )
        .filter(
            f"points > {points_per_cube} AND DOUBLE(points) * probes > {points_per_cube**2}"
        )
        .select("cube")
    )


def _offsets(prefix: str = "") -> list[Column]:
    """Return the offset of column `{prefix}{axis}` from the search origin along each axis."""
    return [F.col(f"{prefix}{axis}") - F.col(f"from_{axis}") for axis in _AXES]


def _euclidean_norm(components: Iterable[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))


def _build_probes(origins: DataFrame, key: str, cube_size: float) -> DataFrame:
    """Explode each origin into one row per cube that its search radius may intersect."""
    min_indices = [F.floor(F.col(axis) / cube_size - 0.5) for axis in _AXES]
    cubes = [
        F.xxhash64(*cube)
        for cube in product(*((index, index + 1) for index in min_indices))
    ]
    return origins.withColumns(to_cartesian_m()).select(
        key,
        *(
            F.col(name).alias(f"from_{name}")
            for name in ("latitude", "longitude", *_AXES)
        ),
        F.explode(F.array(*cubes)).alias("cube"),
    )


def _refine_probes(
    probes: DataFrame, subcubes: DataFrame, key: str, radius_m: float
) -> DataFrame:
    """Assign probes to sub-cubes, pruning those entirely beyond the radius or another sub-cube."""
    bounding_boxes = subcubes.groupBy("cube", "part").agg(
        *(
            F.expr(f"{agg}({axis}) AS {agg}_{axis}")
            for axis in _AXES
            for agg in ("min", "max")
        )
    )
    box_offsets = list(zip(_offsets("min_"), _offsets("max_"), strict=True))
    min_distance = _euclidean_norm(
        F.greatest(low, -high, F.lit(0.0)) for low, high in box_offsets
    )
    max_distance = _euclidean_norm(F.greatest(-low, high) for low, high in box_offsets)
    upper_bound = F.least(
        F.min(max_distance).over(Window.partitionBy(key)), F.lit(radius_m)
    )
    return (
        Lookup(bounding_boxes, ["cube"])
        .join(probes)
        .withColumn("bound", upper_bound)
        .filter(min_distance <= F.col("bound") + _TOLERANCE_M)
        .withColumn("cube", F.col("part"))
        .select(*probes.columns)
    )
