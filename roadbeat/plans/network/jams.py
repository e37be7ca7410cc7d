"""Connected components of slow traffic: recurring congestion zones and individual jams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts, epoch_hour_to_timestamp
from roadbeat.functions.geohash import is_valid_geohash, with_grid
from roadbeat.functions.measures import SLOW_SPEED_KM_H
from roadbeat.operators.components import label_grid_components
from roadbeat.operators.lookup import Lookup
from roadbeat.operators.site_hours import (
    filter_dated_readings,
    each_hour,
    build_daily_speed_arrays,
)
from roadbeat.sources.scratch import materialize
from roadbeat.sources.tables import read_table


def find_slow_zones(
    readings: DataFrame, speed_threshold: float = SLOW_SPEED_KM_H
) -> DataFrame:
    """Return the cells that are slow on average at each hour of day, with their connected zone.

    A zone's ID is its smallest geohash.
    """
    slow_cells = (
        filter_dated_readings(readings)
        .filter(is_valid_geohash())
        .filter("average_speed > 0")
        .groupBy("geohash", *extract_time_parts("hour"))
        .agg(F.avg("average_speed").alias("speed"))
        .filter(f"speed < {speed_threshold}")
    )
    # Doubling the hour leaves a gap on the time axis, so zones never connect across hours.
    cells = label_grid_components(
        with_grid(slow_cells).selectExpr("hour", "geohash", "x", "y", "2 * hour AS t")
    )
    zones = cells.groupBy("component").agg(
        F.min("geohash").alias("zone_id"), F.count("*").alias("zone_cells")
    )
    zone_members = Lookup(zones, ["component"]).join(cells)
    return zone_members.select("hour", "geohash", "zone_id", "zone_cells")


def find_jam_cells(
    readings: DataFrame, speed_threshold: float = SLOW_SPEED_KM_H
) -> DataFrame:
    """Return `first` and `last` hour, `hours` and minimum `speed` per jam (`component`) and cell.

    A jam is a set of slow site-hours that are connected through adjacent cells and hours.
    """
    slow_hours = each_hour(
        build_daily_speed_arrays(readings.filter(is_valid_geohash())), "speed"
    ).filter(f"speed < {speed_threshold}")
    return (
        label_grid_components(
            with_grid(slow_hours).selectExpr(
                "geohash", "speed", "x", "y", "hour_no AS t"
            )
        )
        .groupBy("component", "geohash")
        .agg(
            F.min("t").alias("first"),
            F.max("t").alias("last"),
            F.count("*").alias("hours"),
            F.min("speed").alias("speed"),
        )
    )


def detect_jams(
    readings: DataFrame, speed_threshold: float = SLOW_SPEED_KM_H
) -> DataFrame:
    """Return one row per jam, with the smallest geohash in its first hour as `origin`."""
    return (
        find_jam_cells(readings, speed_threshold)
        .groupBy("component")
        .agg(
            F.expr("min(struct(first, geohash)).geohash AS origin"),
            epoch_hour_to_timestamp("min(first)").alias("first_hour"),
            epoch_hour_to_timestamp("max(last)").alias("last_hour"),
            F.count("*").alias("cells"),
            F.sum("hours").alias("site_hours"),
            F.min("speed").alias("lowest_speed"),
        )
        .drop("component")
    )


def find_bottlenecks(
    readings: DataFrame, speed_threshold: float = SLOW_SPEED_KM_H
) -> DataFrame:
    """Find the origin cells of jams that later spread to other cells.

    `jams_begun` counts those jams and `jams_joined` the ones that reached the cell from elsewhere.
    `spread_hours` sums the slow hours of the cells the jams spread to. If a jam began in several
    cells in the same hour, those hours are split equally among them.
    """
    jam_cells = materialize(find_jam_cells(readings, speed_threshold))
    spreading_jams = (
        jam_cells.groupBy("component", "first")
        .agg(F.count("*").alias("cells"), F.sum("hours").alias("hours"))
        .groupBy("component")
        .agg(
            F.expr("min(first) AS began"),
            F.expr(
                "(sum(hours) - min_by(hours, first)) / min_by(cells, first) AS blame"
            ),
        )
        .filter("blame > 0")
    )
    return (
        Lookup(spreading_jams, ["component"])
        .join(jam_cells)
        .groupBy("geohash")
        .agg(
            F.expr("count_if(first = began) AS jams_begun"),
            F.expr("count_if(first > began) AS jams_joined"),
            F.expr("sum(blame) FILTER (WHERE first = began) AS spread_hours"),
        )
        .filter("jams_begun > 0")
    )


def congested_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected areas that are typically congested at each hour of the day."""
    return find_slow_zones(read_table(spark, data_dir, "readings"))


def track_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each jam's origin, spatial extent and duration."""
    return detect_jams(read_table(spark, data_dir, "readings"))


def recurring_bottlenecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells that jams repeatedly spread from, where road improvements would help most."""
    return find_bottlenecks(read_table(spark, data_dir, "readings"))
