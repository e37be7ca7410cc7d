"""Slowdown detection per site, against a fixed threshold or the site's own baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import timestamp_to_slot
from roadbeat.functions.measures import SLOW_SPEED_KM_H
from roadbeat.operators.lookup import Lookup
from roadbeat.operators.runs import as_hour_spans, merge_intervals
from roadbeat.operators.site_hours import (
    filter_dated_readings,
    each_hour,
    build_daily_speed_arrays,
)
from roadbeat.plans.congestion.speeds import compute_speed_percentiles
from roadbeat.sources.tables import read_table


def find_slow_episodes(
    readings: DataFrame, speed_threshold: float = SLOW_SPEED_KM_H
) -> DataFrame:
    """Find each site's consecutive hours below `speed_threshold`; a missing hour ends a run."""
    slow_hours = (
        each_hour(build_daily_speed_arrays(readings), "speed")
        .filter(f"speed < {speed_threshold}")
        .selectExpr("geohash", "speed", "hour_no AS first", "hour_no AS last")
    )
    runs = merge_intervals(
        slow_hours, ["geohash"], F.lit(1), F.min("speed").alias("lowest_speed")
    )
    return as_hour_spans(runs, "slow_hours").select(
        "geohash", "first_hour", "last_hour", "slow_hours", "lowest_speed"
    )


def find_slow_outliers(
    readings: DataFrame, ratio: float = 0.5, min_readings: int = 5
) -> DataFrame:
    """Find readings below `ratio` times the median speed for their site, hour and day type."""
    keys = ["geohash", "slot"]
    valid_readings = (
        filter_dated_readings(readings)
        .filter("average_speed > 0")
        .select(
            "geohash", "date_time", "average_speed", timestamp_to_slot().alias("slot")
        )
    )
    threshold = F.col("usual_speed") * ratio
    # Only groups that contain an outlier need to be joined back.
    baselines = Lookup(
        compute_speed_percentiles(
            valid_readings,
            keys,
            {"usual_speed": 0.5},
            F.min("average_speed").alias("lowest"),
        )
        .filter((F.col("row_count") >= min_readings) & (F.col("lowest") < threshold))
        .drop("lowest"),
        keys,
    )
    return (
        baselines.join(valid_readings, key_counts=baselines.table)
        .filter(F.col("average_speed") < threshold)
        .select("geohash", "date_time", "average_speed", "usual_speed")
    )


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every run of consecutive hours in which a site's speed stayed below 30 km/h."""
    return find_slow_episodes(read_table(spark, data_dir, "readings"))


def unusually_slow_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable incidents: readings below half the median speed of their site and time slot."""
    return find_slow_outliers(read_table(spark, data_dir, "readings"))
