"""Offline reverse geocoding against an address register."""

from pyspark.sql import DataFrame, SparkSession

from roadbeat.functions.earth import is_valid_coordinate
from roadbeat.operators.lookup import Lookup
from roadbeat.operators.nearest import find_nearest_within_radius
from roadbeat.plans.core.sites import site_positions
from roadbeat.sources.scratch import materialize
from roadbeat.sources.tables import read_tables


def find_nearest_addresses(
    sites: DataFrame, address_points: DataFrame, radius_m: float = 1000
) -> DataFrame:
    """Return each site's nearest address within `radius_m`, or nulls if there is none."""
    sites = materialize(sites.select("geohash", "latitude", "longitude"))
    valid_points = address_points.filter(is_valid_coordinate()).filter(
        "formatted_address IS NOT NULL"
    )
    nearest = find_nearest_within_radius(
        sites.filter(is_valid_coordinate()), valid_points, "geohash", radius_m
    )
    # Keep the long address strings out of the search and join them back for matched points only.
    nearest = materialize(nearest)
    matched_points = valid_points.join(
        nearest.select("point_id").distinct(), "point_id", "left_semi"
    )
    address_lookup = Lookup(
        matched_points.selectExpr("point_id", "formatted_address AS location"),
        ["point_id"],
    )
    return sites.join(address_lookup.join(nearest), "geohash", "left").select(
        "geohash", "point_id", "location", "distance_m"
    )


def reverse_geocode_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each site to the nearest registered address within 1 km of its mean position."""
    readings, address_points = read_tables(
        spark, data_dir, "readings", "address_points"
    )
    return find_nearest_addresses(site_positions(readings), address_points)
