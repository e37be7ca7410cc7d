"""Models that estimate a reading's average speed from its other fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import timestamp_to_slot
from roadbeat.functions.measures import FAULT_CODE, has_moving_traffic
from roadbeat.operators.lookup import Lookup
from roadbeat.operators.regression import fit_linear
from roadbeat.operators.site_hours import filter_dated_readings
from roadbeat.plans.models.habits import compute_slot_means, compute_slot_baselines
from roadbeat.sources.tables import read_table

# Fallback speed in km/h when there is no training data.
TOWN_SPEED = 50.0


def fit_speed_volume_regressions(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of speed on vehicle count per site; null where undefined."""
    x = F.col("number_of_vehicles")
    y = F.col("average_speed")
    # Compare min and max, because the floating-point variance of a constant may not be exactly 0.
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    slope = F.when(x_varies, F.covar_pop(x, y) / F.var_pop(x))
    return (
        readings.filter("geohash IS NOT NULL")
        .filter(has_moving_traffic())
        .groupBy("geohash")
        .agg(
            F.count("*").alias("row_count"),
            slope.alias("slope"),
            (F.avg(y) - slope * F.avg(x)).alias("intercept"),
            F.when(y_varies, slope * F.covar_pop(x, y) / F.var_pop(y)).alias(
                "r_squared"
            ),
        )
    )


def impute_speeds(readings: DataFrame, is_holdout: Column) -> DataFrame:
    """Return an `estimate` for each reading that lacks a positive average speed or is `held_out`.

    The remaining readings train the model: the site's baseline speed for the time slot, plus a
    linear correction that uses the reading's minimum and maximum speeds where available.
    """
    has_speed = F.expr("(average_speed > 0) IS TRUE")
    examples = filter_dated_readings(readings).select(
        "geohash",
        "date_time",
        "average_speed",
        (has_speed & is_holdout).alias("held_out"),
        timestamp_to_slot().alias("slot"),
        _valid_speed_or_null("minimum_speed").alias("minimum"),
        _valid_speed_or_null("maximum_speed").alias("maximum"),
    )
    is_train = has_speed & ~F.col("held_out")
    slot_means = compute_slot_means(examples.filter(is_train), F.col("average_speed"))
    baselines = Lookup(
        compute_slot_baselines(slot_means.repartition("geohash")), ["geohash"]
    )
    city_speed = baselines.table.agg(F.avg("overall")).first()[0] or TOWN_SPEED

    def with_features(df: DataFrame) -> DataFrame:
        # Minimum and maximum are often swapped, so identify them by value rather than column name.
        return baselines.join(df, "left").selectExpr(
            "*",
            f"coalesce(usual[slot], {city_speed}D) AS habit",
            "minimum IS NOT NULL AND maximum IS NOT NULL AS has_both",
            "IF(has_both OR least(minimum, maximum) < habit, least(minimum, maximum), NULL) AS low",
            "IF(has_both OR low IS NULL, greatest(minimum, maximum), NULL) AS high",
        )

    correction = fit_linear(
        with_features(examples.filter(is_train)),
        ["habit", "low", "high"],
        "average_speed - habit",
    )
    estimate = F.greatest(F.col("habit") + correction, F.lit(1.0))
    return with_features(examples.filter(~is_train)).select(
        "geohash", "date_time", "average_speed", "held_out", estimate.alias("estimate")
    )


def _valid_speed_or_null(speed_col: str) -> Column:
    return F.when(
        (F.col(speed_col) > 0) & (F.col(speed_col) != FAULT_CODE), F.col(speed_col)
    )


def site_speed_volume_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's change in speed per additional vehicle, with the goodness of fit."""
    return fit_speed_volume_regressions(read_table(spark, data_dir, "readings"))


def impute_missing_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing average speeds, holding out every fifth day's known speeds for validation."""
    is_holdout_day = F.dayofmonth("date_time").isin(5, 10, 15, 20, 25, 30)
    return impute_speeds(read_table(spark, data_dir, "readings"), is_holdout_day)
