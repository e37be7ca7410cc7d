"""Map layers on the geohash grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions import geohash
from roadbeat.functions.clock import extract_time_parts
from roadbeat.functions.measures import (
    mean_from_totals,
    report_means,
    sum_and_count_aggs,
)
from roadbeat.operators.grouping import sum_by_key
from roadbeat.operators.site_hours import filter_dated_readings
from roadbeat.plans.core.sites import load_readings_and_sites
from roadbeat.sources.scratch import materialize, resolve_output_dir
from roadbeat.sources.tables import read_table


def build_tile_pyramid(
    readings: DataFrame, zoom_levels: Sequence[int] = (3, 4, 5, 6)
) -> DataFrame:
    """Aggregate yearly traffic per map tile. A tile is a geohash prefix of length `zoom`."""
    tiles_sql = ", ".join(f"left(geohash, {zoom})" for zoom in zoom_levels)
    cell_totals = (
        filter_dated_readings(readings)
        .filter(geohash.is_valid_geohash())
        .groupBy("geohash", *extract_time_parts("year"))
        .agg(*sum_and_count_aggs(["number_of_vehicles", "average_speed"]))
        .selectExpr(
            "* EXCEPT (geohash)", "1 AS sites", f"explode(array({tiles_sql})) AS tile"
        )
    )
    return geohash.with_grid(sum_by_key(cell_totals, ["tile", "year"]), "tile").select(
        "tile",
        "year",
        F.length("tile").alias("zoom"),
        *geohash.geohash_centre("length(tile)"),
        "sites",
        "row_count",
        mean_from_totals("number_of_vehicles").alias("avg_vehicles"),
        mean_from_totals("average_speed").alias("avg_speed"),
    )


def compute_smoothed_traffic(readings: DataFrame) -> DataFrame:
    """Smooth each cell's yearly traffic over its neighbourhood and compare it to the city mean."""
    cells = materialize(
        filter_dated_readings(readings)
        .filter(geohash.is_valid_geohash())
        .filter("number_of_vehicles >= 0")
        .groupBy("geohash", *extract_time_parts("year"))
        .agg(F.avg("number_of_vehicles").alias("avg_vehicles"))
        .transform(geohash.with_grid)
    )
    area_means = (
        cells.select("*", geohash.explode_offsets(((0, 0), *geohash.NEIGHBOUR_OFFSETS)))
        .groupBy("year", F.expr("x + dx AS x"), F.expr("y + dy AS y"))
        .agg(
            F.expr("INT(count(*)) AS area_cells"),
            F.avg("avg_vehicles").alias("area_vehicles"),
        )
    )
    # Safe to broadcast: one row per year.
    city_means = F.broadcast(
        cells.groupBy("year").agg(F.avg("avg_vehicles").alias("city_vehicles"))
    )
    return (
        cells.join(area_means, ["year", "x", "y"])
        .join(city_means, "year")
        .selectExpr(
            "geohash",
            "year",
            "avg_vehicles",
            "area_cells",
            "area_vehicles",
            "try_divide(area_vehicles, city_vehicles) AS city_ratio",
        )
    )


def build_geojson_features(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Build a GeoJSON `feature` per site and district with its polygon, address and four means.

    Sites with an invalid geohash have no cell and are excluded.
    """
    cell_totals = readings.groupBy("geohash").agg(*sum_and_count_aggs())
    labels = sites.filter(geohash.is_valid_geohash()).select(
        "geohash", "district", "location"
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Polygon").alias("type"),
            F.array(geohash.cell_polygon_ring()).alias("coordinates"),
        ).alias("geometry"),
        F.struct(*labels.columns, "row_count", *report_means()).alias("properties"),
    )
    return geohash.with_grid(cell_totals.join(labels, "geohash")).select(
        F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature")
    )


def map_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly traffic into map tiles at four zoom levels."""
    return build_tile_pyramid(read_table(spark, data_dir, "readings"))


def traffic_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each neighbourhood's yearly traffic to the city mean to identify hot spots."""
    return compute_smoothed_traffic(read_table(spark, data_dir, "readings"))


def export_site_geojson(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export sites and their mean traffic as newline-delimited GeoJSON for mapping tools."""
    geojson_dir = f"{resolve_output_dir(spark, out_dir)}/sites-geojson"
    build_geojson_features(*load_readings_and_sites(spark, data_dir)).write.mode(
        "overwrite"
    ).text(geojson_dir)
    return spark.read.text(geojson_dir).toDF("feature")
