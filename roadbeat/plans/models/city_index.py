"""Daily like-for-like index of citywide traffic volume.

Sites report intermittently, so a simple mean mostly reflects which sites were reporting. Here each
site is compared only with its own baseline. All levels are log vehicle counts, so site baselines,
citywide seasonality and other effects are additive. Every site-day is weighted by its observed
hours, however few sites there are, and a level with no supporting data is null.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadbeat.functions.clock import (
    is_weekend,
    epoch_day_to_month_index,
    epoch_hour_to_slot,
)
from roadbeat.functions.measures import FAULT_CODE
from roadbeat.operators.components import find_component_roots
from roadbeat.operators.parts import repartition_by_size
from roadbeat.operators.site_hours import each_hour, build_daily_vehicle_arrays
from roadbeat.plans.corrections.repeats import aggregate_by_site_hour
from roadbeat.plans.models.habits import compute_slot_means, compute_slot_baselines
from roadbeat.schema import YEARS
from roadbeat.sources.scratch import ScratchTable, materialize
from roadbeat.sources.tables import read_table

# One site-day array uses about as much memory as this many readings.
_READINGS_PER_DAY = 5


def filter_measured_counts(readings: DataFrame, years: Sequence[int]) -> DataFrame:
    """Keep readings from `years` whose vehicle count is positive and not the fault code."""
    has_valid_count = F.expr(
        f"number_of_vehicles > 0 AND number_of_vehicles != {FAULT_CODE}"
    )
    return readings.filter(has_valid_count & F.year("date_time").isin(*years))


def compute_site_levels(site_days: DataFrame) -> DataFrame:
    """Compute and materialize the traffic level of each site-day (`geohash`, `day_no`).

    `level` is the day's deviation from the site's mean for the same hours, computed separately for
    weekdays and the `weekend`. `seen` counts the hours also observed on another day of that type.
    `view` is the site's estimate of the city level: `level`, adjusted for the months it reported in.
    """
    daily_levels = ScratchTable(_compute_daily_levels(site_days))
    site_window = Window.partitionBy("geohash")
    weighted_residual = F.col("seen") * (
        F.col("level") - _estimate_month_level(daily_levels.rows)
    )
    offset = F.try_divide(
        F.sum(weighted_residual).over(site_window), F.sum("seen").over(site_window)
    )
    site_levels = materialize(
        daily_levels.rows.withColumn("view", F.col("level") - offset)
    )
    daily_levels.drop()
    return site_levels


def compute_city_levels(site_levels: DataFrame) -> DataFrame:
    """Return each day's number of `sites` and `city_level`, the hour-weighted median of `view`."""
    return site_levels.groupBy("day_no").agg(
        F.count("*").alias("sites"),
        _weighted_median("view", "seen").alias("city_level"),
    )


def _weighted_median(value_expr: str, weight_expr: str) -> Column:
    # Rounding limits cardinality to a few thousand values, regardless of the number of sites.
    return F.expr(f"percentile(round({value_expr}, 3), 0.5, {weight_expr})")


def _compute_daily_levels(site_days: DataFrame) -> DataFrame:
    day_type_window = Window.partitionBy("geohash", "weekend")
    hourly_levels = [F.expr(f"ln(hours[{hour}])") for hour in range(24)]
    deviations = (
        F.when(
            F.count(level).over(day_type_window) > 1,
            level - F.avg(level).over(day_type_window),
        )
        for level in hourly_levels
    )
    return (
        site_days.withColumn("weekend", is_weekend("date_from_unix_date(day_no)"))
        .withColumn("deviations", F.array(*deviations))
        .withColumn("deviation", F.explode_outer("deviations"))
        .groupBy("geohash", "weekend", "day_no")
        .agg(F.avg("deviation").alias("level"), F.count("deviation").alias("seen"))
    )


def _estimate_month_level(daily_levels: DataFrame) -> Column:
    """Estimate the city level for the month of `day_no`; null if no sites link it to the rest.

    This is the repeat-sales index of Bailey, Muth and Nourse (1963). Each site contributes its
    change in traffic between successive reporting months. Spark aggregates these to one median per
    pair of months, at most 666 for three years, and NumPy fits the monthly levels to them.
    """
    current = F.struct("month", "level", "seen")
    # A site's first month is paired with itself, which includes the month without constraining it.
    previous = F.coalesce(
        F.lag(current).over(Window.partitionBy("geohash").orderBy("month")), current
    )
    weight_expr = "least(seen, before.seen)"
    month_pairs = (
        daily_levels.filter("seen > 0")
        .groupBy("geohash", epoch_day_to_month_index().alias("month"))
        .agg(
            F.expr("sum(seen * level) / sum(seen) AS level"),
            F.expr("sum(seen) AS seen"),
        )
        .withColumn("before", previous)
        .groupBy(F.col("before.month").alias("earlier"), "month")
        .agg(
            F.expr(f"sum({weight_expr})"),
            _weighted_median("level - before.level", weight_expr),
        )
        .collect()
    )
    if not month_pairs:
        return F.lit(None).cast("double")
    months, fitted = _fit_month_levels(np.array(sorted(month_pairs)))
    return F.try_element_at(
        F.map_from_arrays(F.lit(months), F.lit(fitted)), epoch_day_to_month_index()
    )


def _fit_month_levels(month_pairs: np.ndarray) -> tuple[list[int], list[float]]:
    """Return connected months and zero-mean levels, fitted to (month, later month, hours, change).

    Iteratively reweighted least squares minimizes absolute error, so one outlier site cannot skew
    the fit. If the months form several connected components, the one with the most hours is returned.
    """
    months, month_indices = np.unique(
        month_pairs[:, :2].astype(int), return_inverse=True
    )
    (earlier, later), (hours, change) = month_indices.T, month_pairs[:, 2:].T
    weights = hours
    for _ in range(20):
        adjacency = np.zeros((len(months), len(months)))
        adjacency[earlier, later] = adjacency[later, earlier] = weights * (
            earlier != later
        )
        change_sums = [
            np.bincount(indices, weights * change, len(months))
            for indices in (later, earlier)
        ]
        fitted = np.linalg.lstsq(
            np.diag(adjacency.sum(axis=0)) - adjacency, change_sums[0] - change_sums[1]
        )[0]
        weights = hours / np.maximum(
            np.abs(fitted[later] - fitted[earlier] - change), 0.02
        )
    roots = find_component_roots(len(months), earlier, later)
    in_main_component = roots == np.bincount(roots[later], hours).argmax()
    return (
        months[in_main_component].tolist(),
        (fitted[in_main_component] - fitted[in_main_component].mean()).tolist(),
    )


def traffic_index(readings: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Return the reporting `sites` and `traffic_index` (100 in an average month) per `day`."""
    return compute_city_levels(
        compute_site_levels(
            build_daily_vehicle_arrays(filter_measured_counts(readings, years))
        )
    ).select(
        F.date_from_unix_date("day_no").alias("day"),
        "sites",
        (100 * F.exp("city_level")).alias("traffic_index"),
    )


def estimate_annual_daily_traffic(
    readings: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """Estimate average `daily_vehicles` per site and year, with `hours_counted` as the sample size.

    Readings are deduplicated and summed across a site's detectors. Following road agency practice
    for short counts, each count is seasonally adjusted by the ratio of that day's city traffic to
    the annual mean, and the weekday and weekend baselines are weighted 5 to 2. If `has_full_day` is
    false, some hour of the day was never counted and the estimate is unreliable.
    """
    hourly = aggregate_by_site_hour(filter_measured_counts(readings, years))
    daily_table = ScratchTable(
        build_daily_vehicle_arrays(hourly.withColumnRenamed("hour_start", "date_time"))
    )
    site_days = repartition_by_size(
        daily_table.rows, ["geohash"], daily_table.count * _READINGS_PER_DAY
    )
    year = F.year(F.date_from_unix_date("day_no"))
    relative_volume = F.exp("city_level")
    # Small enough to broadcast: one row per day of the selected years.
    seasonal_factors = F.broadcast(
        compute_city_levels(compute_site_levels(site_days)).select(
            "day_no",
            (
                relative_volume / F.avg(relative_volume).over(Window.partitionBy(year))
            ).alias("season"),
        )
    )
    site_hours = (
        site_days.join(seasonal_factors, "day_no", "left")
        .withColumn("year", year)
        .transform(each_hour, "vehicles")
        .withColumn("slot", epoch_hour_to_slot())
    )
    keys = ["geohash", "year"]
    slot_means = compute_slot_means(
        site_hours, F.expr("vehicles / coalesce(season, 1)"), keys=keys
    )
    hour_coverage = site_hours.groupBy(*keys).agg(
        F.expr("bit_or(shiftleft(1, hour)) AS hours_of_day")
    )
    weekday_total, weekend_total = (
        F.aggregate(F.slice("usual", start, 24), F.lit(0.0), lambda acc, x: acc + x)
        for start in (1, 25)
    )
    return (
        compute_slot_baselines(slot_means, keys)
        .join(hour_coverage, keys)
        .select(
            *keys,
            F.col("rows").alias("hours_counted"),
            F.expr("bit_count(hours_of_day) = 24 AS has_full_day"),
            ((5 * weekday_total + 2 * weekend_total) / 7).alias("daily_vehicles"),
        )
    )


def city_traffic_index(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Compute the daily citywide traffic index, controlling for which sites report."""
    return traffic_index(read_table(spark, data_dir, "readings"), years)


def site_annual_daily_traffic(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Estimate each site's annual average daily traffic (AADT) from the days it was counted."""
    return estimate_annual_daily_traffic(read_table(spark, data_dir, "readings"), years)
