"""Data quality checks for incorrectly geocoded sites.

Sites are geocoded at their mean position. A single outlier at 0 or 999 degrees shifts that mean by
kilometres, and all of the site's traffic is then attributed to another district.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.earth import (
    haversine_distance_m,
    has_known_position,
    is_valid_coordinate,
)
from roadbeat.functions.geohash import is_valid_geohash, neighbour_pairs
from roadbeat.functions.measures import count_weighted_mean
from roadbeat.plans.core.sites import address_districts
from roadbeat.sources.scratch import materialize
from roadbeat.sources.tables import read_table, read_tables


def compute_modal_positions(readings: DataFrame) -> DataFrame:
    """Return each site's most frequent valid position and its distance from the mean position.

    Ties are broken by highest latitude, then longitude. `share` is the fraction of the site's
    readings at that position. `mean_offset_m` is null if the mean coordinates are out of range.
    Sites with no valid position are returned with nulls; their addresses are the least reliable.
    """
    candidate = F.when(has_known_position(), F.struct("count", "latitude", "longitude"))
    offset_m = haversine_distance_m(
        "mean_latitude", "mean_longitude", "latitude", "longitude"
    )
    can_compare = has_known_position() & is_valid_coordinate(
        "mean_latitude", "mean_longitude"
    )
    return (
        readings.groupBy("geohash", "latitude", "longitude")
        .count()
        .groupBy("geohash")
        .agg(
            F.max(candidate)["latitude"].cast("double").alias("latitude"),
            F.max(candidate)["longitude"].cast("double").alias("longitude"),
            (F.max(candidate)["count"] / F.sum("count")).alias("share"),
            count_weighted_mean("latitude").alias("mean_latitude"),
            count_weighted_mean("longitude").alias("mean_longitude"),
        )
        .filter(
            "geohash IS NOT NULL AND mean_latitude IS NOT NULL AND mean_longitude IS NOT NULL"
        )
        .withColumn("mean_offset_m", F.when(can_compare, offset_m))
        .drop("mean_latitude", "mean_longitude")
    )


def find_district_outliers(
    geocodes: DataFrame, districts: DataFrame, min_votes: int = 2
) -> DataFrame:
    """Find cells whose `district` no neighbour shares while at least `min_votes` agree on another.

    `likely_district` is the most common district among the neighbours, with ties broken by name.
    """
    cell_districts = materialize(
        address_districts(geocodes.filter(is_valid_geohash()), districts).drop(
            "location"
        )
    )
    votes = (
        neighbour_pairs(cell_districts.select("geohash").distinct())
        .join(
            cell_districts.selectExpr("geohash AS neighbour", "district AS theirs"),
            "neighbour",
        )
        .groupBy("geohash", "theirs")
        .count()
    )
    return (
        cell_districts.join(votes, "geohash")
        .groupBy("geohash", "district")
        .agg(
            F.expr("min_by(theirs, struct(-count, theirs)) AS likely_district"),
            F.expr("max(count) AS votes"),
            F.expr("bool_or(theirs = district) AS shared"),
        )
        .filter(f"NOT shared AND votes >= {min_votes}")
        .drop("shared")
    )


def site_usual_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's modal position, which is robust to outliers, and the mean's offset."""
    return compute_modal_positions(read_table(spark, data_dir, "readings"))


def doubtful_site_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sites whose geocoded district differs from that of every neighbour."""
    return find_district_outliers(
        *read_tables(spark, data_dir, "geocodes", "districts")
    )
