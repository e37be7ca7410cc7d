"""Speed distributions and delays relative to free flow."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts
from roadbeat.functions.measures import has_moving_traffic, vehicle_total_aggs
from roadbeat.operators import histograms
from roadbeat.plans.core.enrich import join_sites
from roadbeat.plans.core.sites import compute_enriched_totals, load_readings_and_sites
from roadbeat.sources.tables import read_table

PERCENTILES = {"p15": 0.15, "p50": 0.5, "p85": 0.85}
FREE_FLOW_PERCENTILE = 0.85


def compute_speed_percentiles(
    readings: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, float],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute `row_count` and named, interpolated percentiles of positive average speeds per key.

    `extra_aggs` are evaluated over each key's distinct values of `average_speed`.
    """
    histogram = (
        readings.filter("average_speed > 0").groupBy(*keys, "average_speed").count()
    )
    columns = [
        histograms.continuous_percentile("average_speed", quantile).alias(name)
        for name, quantile in percentiles.items()
    ]
    return histograms.group_cumulative_histogram(histogram, keys, "average_speed").agg(
        *columns, *extra_aggs
    )


def compute_speed_histogram(
    readings: DataFrame, sites: DataFrame, width: int = 10, last_band: int = 120
) -> DataFrame:
    """Count readings and vehicles per district, year and speed band, including empty bands."""
    band = F.expr(
        f"INT(least(average_speed DIV {width} * {width}, {last_band})) AS band"
    )
    moving = readings.filter("date_time IS NOT NULL").filter(has_moving_traffic())
    return (
        compute_enriched_totals(
            moving, sites, [*extract_time_parts("year"), band], vehicle_total_aggs()
        )
        .groupBy("district", "year")
        .agg(
            F.expr(
                "map_from_entries(collect_list((band, struct(row_count, vehicles)))) AS bands"
            ),
            F.expr("sum(vehicles) AS total"),
        )
        .withColumn("band_from", F.expr(f"explode(sequence(0, {last_band}, {width}))"))
        .selectExpr(
            "district",
            "year",
            "band_from",
            "coalesce(try_element_at(bands, band_from).row_count, 0) AS row_count",
            "coalesce(try_element_at(bands, band_from).vehicles, 0) AS vehicles",
            "vehicles / total AS vehicle_share",
        )
    )


def compute_congestion_index(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute vehicle-weighted mean travel time relative to free flow per district, year and hour.

    A site's free-flow speed is its 85th percentile speed. Higher speeds count as no delay.
    """
    free_flow = compute_speed_percentiles(
        readings, ["geohash"], {"free_speed": FREE_FLOW_PERCENTILE}
    )
    moving = (
        readings.filter("date_time IS NOT NULL")
        .filter(has_moving_traffic())
        .select(
            "geohash",
            *extract_time_parts("year", "hour"),
            "average_speed",
            "number_of_vehicles",
        )
    )
    vehicles = F.col("number_of_vehicles")
    travel_time_ratio = F.expr("greatest(free_speed / average_speed, 1D)")
    return (
        join_sites(
            moving,
            sites.join(free_flow.drop("row_count"), "geohash"),
            "district",
            "free_speed",
        )
        .groupBy("district", "year", "hour")
        .agg(
            F.sum(vehicles).alias("vehicles"),
            (F.sum(travel_time_ratio * vehicles) / F.sum(vehicles)).alias(
                "congestion_index"
            ),
        )
    )


def site_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each site's exact 15th (slow), 50th (median) and 85th (free-flow) percentile speed."""
    readings = read_table(spark, data_dir, "readings").filter("geohash IS NOT NULL")
    return compute_speed_percentiles(readings, ["geohash"], PERCENTILES)


def district_speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each district's yearly speed distribution in bands of 10 km/h."""
    return compute_speed_histogram(*load_readings_and_sites(spark, data_dir))


def district_congestion_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ratio of actual to free-flow travel time per district, year and hour."""
    return compute_congestion_index(*load_readings_and_sites(spark, data_dir))
