"""Speed correlation between neighbouring cells."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.geohash import is_valid_geohash, neighbour_pairs
from roadbeat.operators.site_hours import each_hour, build_daily_speed_arrays
from roadbeat.sources.tables import read_table


def compute_neighbour_correlations(
    readings: DataFrame, max_lag: int = 1, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of neighbouring cells' speeds at lags of 0 to `max_lag` hours.

    Pairs with fewer than `min_hours` common hours are excluded; a constant series gives null.
    The join uses daily arrays and only existing neighbours. The arrays are then exploded into hours
    and partially aggregated in the same task, so hourly pairs are never shuffled.
    """
    readings = readings.filter(is_valid_geohash())
    site_days = build_daily_speed_arrays(readings, ahead=max_lag)
    neighbour_days = site_days.selectExpr(
        "geohash AS neighbour", "day_no", "hours AS their_hours"
    )
    lags = range(max_lag + 1)
    return (
        site_days.join(
            neighbour_pairs(readings.select("geohash").distinct()), "geohash"
        )
        .join(neighbour_days, ["neighbour", "day_no"])
        .transform(each_hour, "speed")
        .withColumns(
            {f"after_{lag}": F.get("their_hours", F.col("hour") + lag) for lag in lags}
        )
        .groupBy("geohash", "neighbour")
        .agg(F.array(*map(_correlation_at_lag, lags)).alias("lags"))
        .select("geohash", "neighbour", F.inline("lags"))
        .filter(F.col("paired_hours") >= min_hours)
    )


def _correlation_at_lag(lag: int) -> Column:
    neighbour_speed = F.col(f"after_{lag}")
    speed = F.when(neighbour_speed.isNotNull(), F.col("speed"))
    # Compare min and max, because the floating-point variance of a constant may not be exactly 0.
    both_vary = (F.min(speed) < F.max(speed)) & (
        F.min(neighbour_speed) < F.max(neighbour_speed)
    )
    pearson = F.try_divide(
        F.covar_pop(speed, neighbour_speed),
        F.sqrt(F.var_pop(speed) * F.var_pop(neighbour_speed)),
    )
    return F.struct(
        F.lit(lag).alias("lag_hours"),
        F.count(neighbour_speed).alias("paired_hours"),
        F.when(both_vary, F.greatest(F.lit(-1), F.least(F.lit(1), pearson))).alias(
            "correlation"
        ),
    )


def neighbour_speed_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each cell's speed with its neighbours' speeds in the same hour and the next."""
    return compute_neighbour_correlations(read_table(spark, data_dir, "readings"))
