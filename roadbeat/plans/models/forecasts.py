"""Forecasts trained on earlier years and evaluated on later ones."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import (
    year_start_epoch_hour,
    epoch_hour_to_timestamp,
    epoch_hour_to_slot,
    year_start,
)
from roadbeat.functions.measures import SLOW_SPEED_KM_H
from roadbeat.operators.regression import fit_logistic
from roadbeat.operators.site_hours import (
    each_hour,
    build_daily_speed_arrays,
    build_daily_vehicle_arrays,
)
from roadbeat.plans.models.habits import compute_slot_means, compute_slot_baselines
from roadbeat.sources.scratch import materialize
from roadbeat.sources.tables import read_table

HALF_LIFE_HOURS = 180 * 24

# Keeps a weighted mean defined when all of its readings have timestamps centuries in the past.
_MIN_WEIGHT = 1e-15


def forecast_volume(readings: DataFrame, test_start_year: int = 2022) -> DataFrame:
    """Return `actual` and `predicted` vehicle counts per site-hour from `test_start_year` onward.

    The prediction is the site's historical mean for that hour and day type, exponentially weighted
    toward recent months to track growth and level shifts. Sites without history are excluded.
    """
    is_train = F.col("date_time") < year_start(test_start_year)
    # Partition by site so that the hourly aggregations need no further shuffle.
    train_days = build_daily_vehicle_arrays(readings.filter(is_train)).repartition(
        "geohash"
    )
    train_hours = each_hour(train_days, "vehicles").withColumn(
        "slot", epoch_hour_to_slot()
    )
    half_lives = (
        year_start_epoch_hour(test_start_year) - F.col("hour_no")
    ) / HALF_LIFE_HOURS
    weight = F.greatest(F.exp(half_lives * math.log(0.5)), F.lit(_MIN_WEIGHT))
    baselines = compute_slot_baselines(
        compute_slot_means(train_hours, F.col("vehicles"), weight)
    )
    test_days = build_daily_vehicle_arrays(readings.filter(~is_train)).join(
        baselines, "geohash"
    )
    return each_hour(test_days, "actual").select(
        "geohash",
        epoch_hour_to_timestamp().alias("hour_start"),
        "actual",
        F.get("usual", epoch_hour_to_slot()).alias("predicted"),
    )


def forecast_congestion(
    readings: DataFrame,
    test_start_year: int = 2022,
    speed_threshold: float = SLOW_SPEED_KM_H,
) -> DataFrame:
    """Return the next-hour congestion `probability` and label per site-hour from `test_start_year`.

    Fits a logistic regression on two log-scale features: the site's baseline speed for the next
    hour, and its current deviation from baseline. A site without history is assumed to be at its
    baseline speed. Only site-hours with a reading in the following hour are scored.
    """

    def build_examples(site_days: DataFrame) -> DataFrame:
        return (
            each_hour(site_days, "speed")
            .withColumn(
                "slow_next", F.expr(f"get(hours, hour + 1) < {speed_threshold}")
            )
            .filter("slow_next IS NOT NULL")
            .withColumns(
                {
                    "level": F.ln(F.col("speed") / speed_threshold),
                    "slot": epoch_hour_to_slot(),
                }
            )
        )

    is_train = F.col("date_time") < year_start(test_start_year)
    train_days = build_daily_speed_arrays(readings.filter(is_train), ahead=1)
    slot_means = compute_slot_means(
        build_examples(train_days.repartition("geohash")), F.col("level")
    )
    baselines = materialize(compute_slot_baselines(slot_means))
    features = {
        "expected": F.coalesce(
            F.get("usual", epoch_hour_to_slot("hour_no + 1")), "level"
        ),
        "surprise": F.expr("coalesce(level - usual[slot], 0)"),
    }

    def with_features(site_days: DataFrame) -> DataFrame:
        return build_examples(site_days.join(baselines, "geohash", "left")).withColumns(
            features
        )

    probability = fit_logistic(
        with_features(train_days), list(features), "slow_next", step=0.05, limit=3
    )
    return with_features(
        build_daily_speed_arrays(readings.filter(~is_train), ahead=1)
    ).select(
        "geohash",
        epoch_hour_to_timestamp().alias("hour_start"),
        "slow_next",
        probability.alias("probability"),
    )


def forecast_site_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's hourly vehicle counts in 2022 from prior years, alongside actuals."""
    return forecast_volume(read_table(spark, data_dir, "readings"))


def predict_next_hour_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of congestion in the next hour for each site-hour of 2022."""
    return forecast_congestion(read_table(spark, data_dir, "readings"))
