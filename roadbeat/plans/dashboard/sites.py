"""Site views: like-for-like growth, top and bottom sites, and peak hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts, is_weekend
from roadbeat.operators.site_hours import filter_dated_readings
from roadbeat.plans.core.sites import extract_addresses
from roadbeat.schema import CALENDAR_COLUMNS
from roadbeat.sources.tables import read_table, read_tables


def compute_like_for_like_growth(readings: DataFrame) -> DataFrame:
    """Compute monthly year-over-year traffic ratios for (site, hour) pairs seen in both years."""
    # The window and the following groupBy share one shuffle on site and month.
    site_month_window = Window.partitionBy("geohash", "month").orderBy("hour", "year")
    return (
        filter_dated_readings(readings)
        .filter("number_of_vehicles >= 0")
        .groupBy("geohash", *extract_time_parts(*CALENDAR_COLUMNS))
        .agg(F.avg("number_of_vehicles").alias("vehicles"))
        .withColumn(
            "before",
            F.lag(F.struct("hour", "year", "vehicles")).over(site_month_window),
        )
        .filter("before.hour = hour AND before.year = year - 1")
        .groupBy("geohash", "year", "month")
        .agg(
            F.count("*").alias("slots"),
            F.sum("vehicles").alias("now"),
            F.sum("before.vehicles").alias("earlier"),
        )
        .groupBy("year", "month")
        .agg(
            F.sum("slots").alias("matched_slots"),
            F.count("*").alias("sites"),
            F.try_divide(F.sum("now"), F.sum("earlier")).alias("vehicles_ratio"),
        )
    )


def find_top_and_bottom_sites(
    readings: DataFrame, geocodes: DataFrame, top_n: int = 10, min_readings: int = 24
) -> DataFrame:
    """Return each year's sites with the `most` and `least` vehicles per reading, with addresses."""
    # Spark pushes the rank limit down to each task, so no task sorts all the sites of a year.
    rank_window = Window.partitionBy("year", "side").orderBy("score", "geohash")
    return (
        filter_dated_readings(readings)
        .filter("number_of_vehicles IS NOT NULL")
        .groupBy("geohash", *extract_time_parts("year"))
        .agg(
            F.avg("number_of_vehicles").alias("avg_vehicles"),
            F.count("*").alias("row_count"),
        )
        .filter(f"row_count >= {min_readings}")
        .selectExpr(
            "*",
            "stack(2, 'most', -avg_vehicles, 'least', avg_vehicles) AS (side, score)",
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .join(extract_addresses(geocodes), "geohash", "left")
        .select("year", "side", "place", "geohash", "avg_vehicles", "location")
    )


def find_peak_hours(readings: DataFrame) -> DataFrame:
    """Return the peak hour (earliest on ties) and peak-to-mean ratio per site and day type."""
    day_type = F.when(is_weekend(), "weekend").otherwise("weekday")
    return (
        filter_dated_readings(readings)
        .filter("number_of_vehicles >= 0")
        .groupBy("geohash", day_type.alias("day_type"), *extract_time_parts("hour"))
        .agg(F.avg("number_of_vehicles").alias("vehicles"))
        .groupBy("geohash", "day_type")
        .agg(
            F.expr("max_by(hour, struct(vehicles, -hour)) AS peak_hour"),
            F.expr("max(vehicles) AS peak_vehicles"),
            F.expr("try_divide(max(vehicles), avg(vehicles)) AS peak_ratio"),
        )
    )


def same_site_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like-for-like yearly growth, unaffected by added or removed sites."""
    return compute_like_for_like_growth(read_table(spark, data_dir, "readings"))


def busiest_and_quietest_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten sites by traffic for each year."""
    return find_top_and_bottom_sites(
        *read_tables(spark, data_dir, "readings", "geocodes")
    )


def site_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's weekday and weekend peak hours."""
    return find_peak_hours(read_table(spark, data_dir, "readings"))
