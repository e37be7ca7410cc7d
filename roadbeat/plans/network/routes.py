"""Shortest-path and reachability queries on the graph of reporting cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.geohash import is_valid_geohash, with_grid
from roadbeat.operators.reach import compute_reachability
from roadbeat.operators.spreading import propagate_labels
from roadbeat.plans.core.sites import address_districts
from roadbeat.sources.tables import read_table, read_tables


def find_nearest_districts(
    readings: DataFrame, geocodes: DataFrame, districts: DataFrame
) -> DataFrame:
    """Assign each reporting cell the district of the nearest labelled cell, measured in `hops`."""
    seed_labels = (
        address_districts(geocodes, districts)
        .groupBy("geohash")
        .agg(F.min("district").alias("label"))
    )
    cells = (
        readings.select("geohash")
        .filter(is_valid_geohash())
        .distinct()
        .join(seed_labels, "geohash", "left")
    )
    return propagate_labels(with_grid(cells)).withColumnRenamed("label", "district")


def compute_reachability_at_hour(
    readings: DataFrame, hour: int = 8, max_minutes: float = 10
) -> DataFrame:
    """Compute each cell's reachability within `max_minutes` at the mean speeds for `hour` of day."""
    speeds = (
        readings.filter(f"hour(date_time) = {hour} AND average_speed > 0")
        .filter(is_valid_geohash())
        .groupBy("geohash")
        .agg(F.avg("average_speed").alias("speed"))
    )
    return compute_reachability(with_grid(speeds), max_minutes)


def spread_districts_to_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing districts from the closest site along the road that has one."""
    return find_nearest_districts(
        *read_tables(spark, data_dir, "readings", "geocodes", "districts")
    )


def rush_hour_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells reachable from each cell within ten minutes at 08:00."""
    return compute_reachability_at_hour(read_table(spark, data_dir, "readings"))
