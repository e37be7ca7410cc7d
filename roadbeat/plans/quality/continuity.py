"""Reporting continuity per site: coverage, outages, flatlines and short gaps."""

from calendar import monthrange
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import (
    extract_time_parts,
    day_of,
    to_epoch_hour,
    epoch_hour_to_timestamp,
)
from roadbeat.operators.runs import as_hour_spans, find_long_gaps, find_long_runs
from roadbeat.operators.site_hours import (
    filter_dated_readings,
    each_hour,
    build_daily_speed_arrays,
)
from roadbeat.schema import MEASURES, YEARS
from roadbeat.sources.tables import read_table


def compute_monthly_coverage(
    readings: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Return the count and fraction of hours with a reading per geohash and month of `years`."""
    month_structs = ", ".join(
        f"struct({year} AS year, {month} AS month, {24 * monthrange(year, month)[1]} AS hours)"
        for year in years
        for month in range(1, 13)
    )
    return (
        readings.filter("geohash IS NOT NULL")
        .groupBy("geohash", day_of().alias("day"))
        .agg(F.expr("bit_count(bit_or(shiftleft(1, hour(date_time)))) AS reported"))
        .repartition("geohash")
        .groupBy("geohash", *extract_time_parts("year", "month", time="day"))
        .agg(F.sum("reported").alias("reported"))
        .groupBy("geohash")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(year * 12 + month, reported))"
                " FILTER (WHERE year IS NOT NULL)) AS by_month"
            )
        )
        .selectExpr("geohash", "by_month", f"inline(array({month_structs}))")
        .selectExpr(
            "geohash",
            "year",
            "month",
            "coalesce(try_element_at(by_month, year * 12 + month), 0) AS hours_reported",
            "hours_reported / hours AS coverage",
        )
    )


def find_outages(readings: DataFrame, min_hours: int = 3) -> DataFrame:
    """Find gaps of at least `min_hours` missing hours between a site's consecutive readings."""
    site_hours = filter_dated_readings(readings).withColumn("hour_no", to_epoch_hour())
    return as_hour_spans(
        find_long_gaps(site_hours, ["geohash"], min_hours), "missing_hours"
    )


def find_flatline_runs(readings: DataFrame, min_hours: int = 4) -> DataFrame:
    """Find runs of at least `min_hours` in which a site repeats the same four measures."""
    site_hours = (
        filter_dated_readings(readings)
        .dropna(subset=MEASURES)
        .withColumn("hour_no", to_epoch_hour())
    )
    return as_hour_spans(
        find_long_runs(site_hours, ["geohash", *MEASURES], min_hours), "run_hours"
    )


def interpolate_speeds(readings: DataFrame, max_gap_hours: int = 3) -> DataFrame:
    """Return each site's hourly speeds, linearly interpolating gaps of up to `max_gap_hours`."""
    offsets = range(1, max_gap_hours + 2)
    # Offset to the next reported hour; null if the gap is too long to interpolate.
    next_offset = F.coalesce(
        *(
            F.expr(f"nvl2(get(hours, hour + {offset}), {offset}, NULL)")
            for offset in offsets
        )
    )
    return (
        each_hour(build_daily_speed_arrays(readings, ahead=len(offsets)), "speed")
        .withColumn("step", next_offset)
        .withColumn("rise", F.expr("get(hours, hour + step) - speed"))
        .withColumn("ahead", F.expr("explode(sequence(0, coalesce(step, 1) - 1))"))
        .select(
            "geohash",
            epoch_hour_to_timestamp("hour_no + ahead").alias("hour_start"),
            F.expr("IF(ahead = 0, speed, speed + rise * ahead / step) AS speed"),
            F.expr("ahead > 0 AS filled"),
        )
    )


def site_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of hours covered per site and month, including months with no readings."""
    return compute_monthly_coverage(read_table(spark, data_dir, "readings"))


def site_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods when a site sent no readings for three hours or more."""
    return find_outages(read_table(spark, data_dir, "readings"))


def stuck_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods when a site sent identical values for four hours or more."""
    return find_flatline_runs(read_table(spark, data_dir, "readings"))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's hourly speeds for charting, interpolating gaps of up to three hours."""
    return interpolate_speeds(read_table(spark, data_dir, "readings"))
