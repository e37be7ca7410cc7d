"""Level-of-service metrics: travel time reliability and road capacity."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts, is_weekend
from roadbeat.functions.measures import has_moving_traffic
from roadbeat.operators import histograms
from roadbeat.plans.core.sites import compute_enriched_totals, load_readings_and_sites


def _time_period() -> Column:
    """Classify a reading as weekday morning, midday, evening or weekend; null at night."""
    hour = F.hour("date_time")
    return (
        F.when(~hour.between(6, 19), None)
        .when(is_weekend(), "weekend")
        .when(hour < 10, "morning")
        .when(hour < 16, "midday")
        .when(hour < 20, "evening")
    )


def compute_travel_reliability(
    readings: DataFrame,
    sites: DataFrame,
    max_ratio: float = 1.5,
    min_readings: int = 10,
) -> DataFrame:
    """Compute reliable site counts and vehicle shares per district, year and daytime `period`.

    A site's level of travel time reliability (LOTTR) is the ratio of its 80th percentile travel
    time to its median. The site is reliable if that ratio is below `max_ratio`.
    """
    keys = ["geohash", "year", "period"]
    histogram = (
        readings.filter(has_moving_traffic())
        .groupBy(
            "geohash",
            *extract_time_parts("year"),
            _time_period().alias("period"),
            "average_speed"
        )
        .agg(F.count("*").alias("count"), F.sum("number_of_vehicles").alias("vehicles"))
        .filter("period IS NOT NULL")
    )
    ratio = histograms.discrete_percentile(
        "average_speed", 0.5
    ) / histograms.discrete_percentile("average_speed", 0.2)
    is_reliable = F.col("ratio") < max_ratio
    reliable_vehicles = F.sum(F.when(is_reliable, F.col("vehicles")).otherwise(0))
    return (
        histograms.group_cumulative_histogram(histogram, keys, "average_speed")
        .agg(ratio.alias("ratio"), F.sum("vehicles").alias("vehicles"))
        .filter(F.col("row_count") >= min_readings)
        .join(sites.select("geohash", "district"), "geohash")
        .groupBy("district", "year", "period")
        .agg(
            F.count("*").alias("sites"),
            F.count_if(is_reliable).alias("reliable_sites"),
            (reliable_vehicles / F.sum("vehicles")).alias("reliable_vehicle_share"),
            F.max("ratio").alias("worst_ratio"),
        )
    )


def compute_flow_by_density(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each district's fundamental diagram: mean `flow` and `speed` per density band.

    Density, in vehicles per kilometre, is a reading's hourly vehicle count divided by its speed.
    Bands start at powers of two. `speed` is the band's flow / density, as the diagram requires.
    """
    density = F.col("number_of_vehicles") / F.col("average_speed")
    # The epsilon keeps exact powers of two in the right band despite floating-point error in log2.
    band = F.floor(F.log2(density) + 1e-12).alias("band")
    aggs = [
        F.count("*").alias("row_count"),
        F.sum("number_of_vehicles").alias("vehicles"),
        F.sum(density).alias("densities"),
    ]
    return compute_enriched_totals(
        readings.filter(has_moving_traffic()), sites, [band], aggs
    ).selectExpr(
        "district",
        "pow(2, band) AS density_from",
        "row_count",
        "densities / row_count AS density",
        "vehicles / row_count AS flow",
        "vehicles / densities AS speed",
    )


def district_travel_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each district's traffic that has reliable travel times."""
    return compute_travel_reliability(*load_readings_and_sites(spark, data_dir))


def district_flow_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flow and speed by density, showing where each district's roads reach capacity."""
    return compute_flow_by_density(*load_readings_and_sites(spark, data_dir))
