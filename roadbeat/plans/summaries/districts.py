"""Summaries of each district's enriched rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts
from roadbeat.operators import histograms
from roadbeat.operators.lookup import Lookup
from roadbeat.operators.sampling import sample_per_stratum
from roadbeat.plans.congestion.speeds import PERCENTILES
from roadbeat.plans.core.enrich import join_sites
from roadbeat.plans.core.sites import (
    compute_fine_grained_totals,
    compute_enriched_totals,
    load_readings_and_sites,
)
from roadbeat.schema import MEASURES
from roadbeat.sources.scratch import materialize
from roadbeat.sources.tables import with_row_id

_STRATUM_COLUMNS = ("district", "year", "month")


def compute_monthly_quantiles(
    readings: DataFrame, sites: DataFrame, quantiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Compute discrete speed quantiles per district and month.

    A histogram of integer km/h values is exact, mergeable and smaller than a quantile sketch.
    """
    valid_readings = readings.filter("date_time IS NOT NULL AND average_speed > 0")
    keys = [*extract_time_parts("year", "month"), "average_speed"]
    histogram = compute_fine_grained_totals(
        valid_readings, sites, keys, [F.count("*").alias("count")]
    )
    return histograms.group_cumulative_histogram(
        histogram, _STRATUM_COLUMNS, "average_speed"
    ).agg(
        *(
            histograms.discrete_percentile("average_speed", p).alias(name)
            for name, p in quantiles.items()
        )
    )


def find_heavy_hitter_sites(sites: DataFrame, percent: int = 5) -> DataFrame:
    """Return the sites that account for at least `percent` percent of their district's rows.

    The site dimension already holds each site's row count, so `estimated_rows` is exact.
    """
    site_counts = materialize(sites.select("district", "geohash", "row_count"))
    district_totals = site_counts.groupBy("district").agg(
        F.sum("row_count").alias("district_rows")
    )
    return (
        Lookup(district_totals, ["district"])
        .join(site_counts)
        .filter(f"row_count * 100 >= district_rows * {percent}")
        .selectExpr(
            "district", "geohash", "row_count AS estimated_rows", "district_rows"
        )
    )


def sample_enriched_rows(
    readings: DataFrame, sites: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` enriched rows per district and month, with a sampling `weight`.

    `readings` must have a `row_id`; the same ids and seed give the same sample.
    """
    fields = ["date_time", "geohash", *MEASURES]
    month_columns = extract_time_parts("year", "month")
    sites = materialize(sites.select("geohash", "row_count", "district"))
    stratum_sizes = compute_enriched_totals(
        readings, sites, month_columns, [F.count("*").alias("row_count")]
    )
    enriched = join_sites(
        readings.select("row_id", *fields, *month_columns), sites, "district"
    )
    # Rehash the id so that a reading matched to two districts is sampled independently in each.
    enriched = enriched.withColumn("row_id", F.xxhash64("row_id", "district"))
    sampled = sample_per_stratum(
        enriched, stratum_sizes, _STRATUM_COLUMNS, sample_size, seed
    )
    return sampled.select(*_STRATUM_COLUMNS, "weight", *fields)


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lower, median and upper speed quantiles for each district and month."""
    return compute_monthly_quantiles(*load_readings_and_sites(spark, data_dir))


def approx_heavy_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sites with enough rows to skew their district's unweighted means."""
    _, sites = load_readings_and_sites(spark, data_dir)
    return find_heavy_hitter_sites(sites)


def sample_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, reproducible stratified sample of detail rows with weights for dashboards."""
    readings, sites = load_readings_and_sites(spark, data_dir)
    return sample_enriched_rows(with_row_id(readings), sites)
