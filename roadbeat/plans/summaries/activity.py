"""Approximate distinct site and site-hour counts for any period, from stored monthly sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts, to_epoch_hour
from roadbeat.operators.site_hours import filter_dated_readings
from roadbeat.sources import sinks
from roadbeat.sources.scratch import resolve_output_dir
from roadbeat.sources.tables import read_table

# HyperLogLog sketches of 2^15 registers take 32 KB and have a standard error of about 0.6 percent.
SKETCH_BITS = 15


def build_monthly_sketches(readings: DataFrame) -> DataFrame:
    """Compute the exact `row_count` and `sites` and `site_hours` sketches per year and month."""
    return (
        filter_dated_readings(readings)
        .groupBy(*extract_time_parts("year", "month"))
        .agg(
            F.count("*").alias("row_count"),
            # Hash first because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("geohash"), SKETCH_BITS).alias("sites"),
            F.hll_sketch_agg(F.xxhash64("geohash", to_epoch_hour()), SKETCH_BITS).alias(
                "site_hours"
            ),
        )
    )


def summarize_activity(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge monthly sketches into estimates by `keys`, or overall. Pre-filter to pick a period."""
    return sketches.groupBy(*keys).agg(
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sites)) AS sites"),
        F.expr("hll_sketch_estimate(hll_union_agg(site_hours)) AS site_hours"),
    )


def approx_active_sites(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of active sites and site-hours per month, per year and overall."""
    sketches = sinks.overwrite(
        build_monthly_sketches(read_table(spark, data_dir, "readings")),
        f"{resolve_output_dir(spark, out_dir)}/activity-sketches",
    )
    return (
        summarize_activity(sketches, "year", "month")
        .unionByName(summarize_activity(sketches, "year"), allowMissingColumns=True)
        .unionByName(summarize_activity(sketches), allowMissingColumns=True)
    )
