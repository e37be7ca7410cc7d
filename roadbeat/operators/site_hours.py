"""Hourly time series per site, stored as one row per site and day.

Each row has `geohash`, `day_no` and `hours`, an array of the day's 24 hourly means with null
for hours without readings. Partial aggregation before the shuffle removes the skew from sites
with many detectors, and shuffles a twentieth of the rows that an hourly grain would.
Windows and joins by site then process at most one row per calendar day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts, to_epoch_day
from roadbeat.operators.parts import Reduce, reduce_by_partition


def filter_dated_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null geohash and timestamp."""
    return readings.filter("geohash IS NOT NULL AND date_time IS NOT NULL")


def reduce_by_site_day(readings: DataFrame, reduce: Reduce) -> DataFrame:
    """Aggregate in bounded partitions. The keys of `reduce` must include `geohash` and `day_no`."""
    dated = readings.withColumn("day_no", to_epoch_day())
    return reduce_by_partition(dated, ["geohash", "day_no"], reduce).drop("day_no")


def build_daily_speed_arrays(readings: DataFrame, ahead: int = 0) -> DataFrame:
    """Return one row per site and day with the hourly means of positive average speeds.

    `hours` extends `ahead` hours past midnight, so each day can be processed independently.
    A day without readings also gets a row if any of its lookahead hours has data.
    """
    return _build_daily_arrays(
        readings.filter("average_speed > 0"), "average_speed", ahead
    )


def build_daily_vehicle_arrays(readings: DataFrame) -> DataFrame:
    """Return one row per site and day with the hourly means of non-negative vehicle counts."""
    return _build_daily_arrays(
        readings.filter("number_of_vehicles >= 0"), "number_of_vehicles"
    )


def each_hour(days: DataFrame, name: str) -> DataFrame:
    """Explode each day into its non-null hours, adding `hour`, `hour_no` and the mean as `name`."""
    return (
        days.select("*", F.posexplode("hours").alias("hour", name))
        .filter(f"hour < 24 AND {name} IS NOT NULL")
        .withColumn("hour_no", F.expr("day_no * 24L + hour"))
    )


def _build_daily_arrays(readings: DataFrame, measure: str, ahead: int = 0) -> DataFrame:
    if not 0 <= ahead <= 24:
        raise ValueError("a day can look ahead by at most 24 hours")
    rows = filter_dated_readings(readings).select(
        "geohash", measure, to_epoch_day().alias("day_no"), *extract_time_parts("hour")
    )
    if ahead:
        days_back = F.expr(f"explode(IF(hour < {ahead}, array(0, 1), array(0)))")
        rows = rows.withColumn("back", days_back).withColumns(
            {"day_no": F.expr("day_no - back"), "hour": F.expr("hour + 24 * back")}
        )
    means = [
        F.expr(f"avg({measure}) FILTER (WHERE hour = {hour})")
        for hour in range(24 + ahead)
    ]
    return rows.groupBy("geohash", "day_no").agg(F.array(*means).alias("hours"))
