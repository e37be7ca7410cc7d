"""District-level dashboard views.

Each view first aggregates the readings by district and calendar key. Window functions then run
over that small result, whose row count depends on the date range rather than the input volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts, day_of
from roadbeat.functions.measures import (
    has_moving_traffic,
    mean_from_totals,
    report_means,
    sum_and_count_aggs,
    vehicle_total_aggs,
)
from roadbeat.plans.core.sites import (
    compute_fine_grained_totals,
    compute_enriched_totals,
    load_readings_and_sites,
)
from roadbeat.schema import CALENDAR_COLUMNS, YEARS

_HAS_TIMESTAMP = "date_time IS NOT NULL"
_TRAFFIC_MEASURES = {"vehicles": "number_of_vehicles", "speed": "average_speed"}


def filter_cube(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """The four means for all 16 subsets of district, year, month and hour.

    The bits of `rolled_up` (8, 4, 2 and 1, in that order) mark the columns that a row sums over,
    and so tell a total from the group of readings without a time.
    """
    keys = ["district", *CALENDAR_COLUMNS]
    base_totals_df = compute_fine_grained_totals(
        readings, sites, extract_time_parts(*CALENDAR_COLUMNS), sum_and_count_aggs()
    )
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in base_totals_df.columns
        if name not in keys
    ]
    return (
        base_totals_df.cube(*keys)
        .agg(F.expr("INT(grouping_id()) AS rolled_up"), *sum_exprs)
        .select("rolled_up", *keys, "row_count", *report_means())
    )


def compare_hours_across_years(
    readings: DataFrame, sites: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Pivot means per district and hour of day into `vehicles_YEAR` and `speed_YEAR` columns."""
    filtered_df = readings.filter(F.year("date_time").isin(*years))
    pivot_cols = [
        F.max(F.when(F.expr(f"year = {year}"), mean_from_totals(measure))).alias(
            f"{label}_{year}"
        )
        for label, measure in _TRAFFIC_MEASURES.items()
        for year in years
    ]
    hourly_df = compute_fine_grained_totals(
        filtered_df,
        sites,
        extract_time_parts("year", "hour"),
        sum_and_count_aggs(_TRAFFIC_MEASURES.values()),
    )
    return hourly_df.groupBy("district", "hour").agg(*pivot_cols)


def year_over_year(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each district's monthly means and their ratios to the same month of the prior year."""
    prev_year_window = (
        Window.partitionBy("district", "month").orderBy("year").rangeBetween(-1, -1)
    )
    means = {
        label: mean_from_totals(measure) for label, measure in _TRAFFIC_MEASURES.items()
    }
    monthly_df = compute_enriched_totals(
        readings.filter(_HAS_TIMESTAMP),
        sites,
        extract_time_parts("year", "month"),
        sum_and_count_aggs(_TRAFFIC_MEASURES.values()),
    )
    return monthly_df.select(
        "district",
        "year",
        "month",
        *(mean.alias(f"avg_{label}") for label, mean in means.items()),
        *(
            F.try_divide(mean, F.max(mean).over(prev_year_window)).alias(
                f"{label}_ratio"
            )
            for label, mean in means.items()
        ),
    )


def compute_weekly_profile(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute vehicles, weighted speed and weekly share by district, weekday (Monday = 1) and hour."""
    keys = [F.expr("weekday(date_time) + 1 AS weekday"), *extract_time_parts("hour")]
    moving_traffic_df = readings.filter(_HAS_TIMESTAMP).filter(has_moving_traffic())
    return compute_fine_grained_totals(
        moving_traffic_df, sites, keys, vehicle_total_aggs()
    ).selectExpr(
        "district",
        "weekday",
        "hour",
        "row_count",
        "vehicles",
        "speed_sum / vehicles AS weighted_speed",
        "vehicles / sum(vehicles) OVER (PARTITION BY district) AS vehicle_share",
    )


def compute_daily_trend(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute daily and 7-day rolling mean speed and year-to-date vehicle count per district."""
    rolling_7d_window = (
        Window.partitionBy("district").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("district", F.year("day")).orderBy("day")
    daily_df = compute_enriched_totals(
        readings.filter(_HAS_TIMESTAMP),
        sites,
        [day_of().alias("day")],
        sum_and_count_aggs(_TRAFFIC_MEASURES.values()),
    )
    return daily_df.select(
        "district",
        "day",
        mean_from_totals("average_speed").alias("avg_speed"),
        F.try_divide(
            F.sum("sum_average_speed").over(rolling_7d_window),
            F.sum("n_average_speed").over(rolling_7d_window),
        ).alias("avg_speed_7d"),
        F.sum("sum_number_of_vehicles").over(ytd_window).alias("vehicles_ytd"),
    )


def rank_districts_by_month(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Rank districts by monthly mean speed, slowest first, and include the previous month's rank."""
    valid_df = readings.filter(f"{_HAS_TIMESTAMP} AND average_speed IS NOT NULL")
    rank_window = Window.partitionBy("year", "month").orderBy("avg_speed")
    prev_month_window = (
        Window.partitionBy("district")
        .orderBy(F.expr("year * 12 + month"))
        .rangeBetween(-1, -1)
    )
    return (
        compute_enriched_totals(
            valid_df,
            sites,
            extract_time_parts("year", "month"),
            sum_and_count_aggs(["average_speed"]),
        )
        .select(
            "district",
            "year",
            "month",
            mean_from_totals("average_speed").alias("avg_speed"),
        )
        .withColumn("speed_rank", F.rank().over(rank_window))
        .withColumn("previous_rank", F.max("speed_rank").over(prev_month_window))
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work out the means for every setting of the district, year, month and hour filters."""
    return filter_cube(*load_readings_and_sites(spark, data_dir))


def hour_of_day_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot traffic means by year for each district and hour of day."""
    return compare_hours_across_years(*load_readings_and_sites(spark, data_dir))


def district_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's monthly means year over year."""
    return year_over_year(*load_readings_and_sites(spark, data_dir))


def district_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each district's traffic profile by weekday and hour."""
    return compute_weekly_profile(*load_readings_and_sites(spark, data_dir))


def district_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each district's daily trend, with a rolling mean speed and a running vehicle total."""
    return compute_daily_trend(*load_readings_and_sites(spark, data_dir))


def district_month_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by speed in each month, alongside their rank in the previous month."""
    return rank_districts_by_month(*load_readings_and_sites(spark, data_dir))
