"""Reconciliation of rows that the enrichment's inner joins silently drop or duplicate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts
from roadbeat.plans.core.sites import (
    address_districts,
    extract_addresses,
    compute_mean_positions,
    load_readings_and_sites,
)
from roadbeat.sources.tables import read_tables

_OUTCOME_SQL = """
    CASE WHEN geohash IS NULL THEN 'no_geohash'
         WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
         WHEN has_address IS NULL THEN 'not_looked_up'
         WHEN NOT has_address THEN 'no_address'
         WHEN districts IS NULL THEN 'no_district'
         WHEN districts > 1 THEN 'several_districts'
         ELSE 'ok' END"""


def classify_enrichment_outcomes(
    readings: DataFrame, geocodes: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return each geohash's first failing enrichment step and its input and output row counts."""
    geocode_status = extract_addresses(geocodes).selectExpr(
        "geohash", "location IS NOT NULL AS has_address"
    )
    return (
        compute_mean_positions(readings)
        .join(geocode_status, "geohash", "left")
        .join(
            _count_districts_per_geohash(address_districts(geocodes, districts)),
            "geohash",
            "left",
        )
        .selectExpr(
            "geohash",
            f"{_OUTCOME_SQL} AS outcome",
            "row_count",
            "IF(outcome IN ('ok', 'several_districts'), row_count * districts, 0) AS enriched_rows",
        )
    )


def reconcile_monthly_counts(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Reconcile monthly counts: `enriched_rows` = `input_rows` - `dropped_rows` + `extra_rows`."""
    return (
        readings.groupBy("geohash", *extract_time_parts("year", "month"))
        .count()
        .join(_count_districts_per_geohash(sites), "geohash", "left")
        .fillna({"districts": 0})
        .groupBy("year", "month")
        .agg(
            F.expr("sum(count) AS input_rows"),
            F.expr("sum(IF(districts = 0, count, 0)) AS dropped_rows"),
            F.expr("sum(count * greatest(districts - 1, 0)) AS extra_rows"),
            F.expr("sum(count * districts) AS enriched_rows"),
        )
    )


def _count_districts_per_geohash(matches: DataFrame) -> DataFrame:
    return matches.groupBy("geohash").agg(F.count("*").alias("districts"))


def site_enrichment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why enrichment keeps, drops or duplicates each geohash's readings."""
    return classify_enrichment_outcomes(
        *read_tables(spark, data_dir, "readings", "geocodes", "districts")
    )


def reconcile_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly row counts before and after enrichment."""
    return reconcile_monthly_counts(*load_readings_and_sites(spark, data_dir))
