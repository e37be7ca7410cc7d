"""Deduplicate readings and consolidate multiple detectors at the same site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import to_epoch_hour, epoch_hour_to_timestamp
from roadbeat.functions.measures import has_moving_traffic
from roadbeat.operators.site_hours import filter_dated_readings, reduce_by_site_day
from roadbeat.schema import SOURCE_FIELDS
from roadbeat.sources import sinks
from roadbeat.sources.scratch import resolve_output_dir
from roadbeat.sources.tables import read_table


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, adding the occurrence count (`copies`) and first source (`first_file`)."""
    return reduce_by_site_day(
        readings.select(*SOURCE_FIELDS, "source_file"), _count_duplicates
    )


def _count_duplicates(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*SOURCE_FIELDS, "day_no").agg(
        F.count("*").alias("copies"), F.min("source_file").alias("first_file")
    )


def aggregate_by_site_hour(readings: DataFrame) -> DataFrame:
    """Aggregate distinct readings across detectors into one row per site and clock hour.

    Sums vehicle counts, takes the min and max speeds, and weights average speed by vehicle count.
    """
    return reduce_by_site_day(
        filter_dated_readings(readings).select(*SOURCE_FIELDS), _combine_detectors
    )


def _combine_detectors(readings: DataFrame) -> DataFrame:
    return (
        readings.distinct()
        .withColumn(
            "weight", F.when(has_moving_traffic(), F.expr("DOUBLE(number_of_vehicles)"))
        )
        .groupBy("geohash", "day_no", to_epoch_hour().alias("hour_no"))
        .agg(
            epoch_hour_to_timestamp().alias("hour_start"),
            F.count("*").alias("row_count"),
            F.min("minimum_speed").alias("minimum_speed"),
            F.max("maximum_speed").alias("maximum_speed"),
            F.expr("sum(average_speed * weight) / sum(weight)").alias("average_speed"),
            F.sum("number_of_vehicles").alias("number_of_vehicles"),
        )
        .drop("hour_no")
    )


def deduplicate_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the readings without the exact duplicates caused by rerunning an append-mode load."""
    deduplicated_df = distinct_readings(read_table(spark, data_dir, "readings"))
    return sinks.overwrite(
        deduplicated_df, f"{resolve_output_dir(spark, out_dir)}/distinct-readings"
    )


def consolidate_site_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate readings to one row per site and hour, combining each site's detectors."""
    return aggregate_by_site_hour(read_table(spark, data_dir, "readings"))
