"""Streaming jobs over the readings: site registry, district report and congestion alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadbeat.functions.clock import extract_time_parts, to_epoch_hour
from roadbeat.functions.measures import (
    MEAN_NAMES,
    SLOW_SPEED_KM_H,
    report_means,
    sum_and_count_aggs,
)
from roadbeat.operators.runs import merge_intervals
from roadbeat.operators.site_hours import filter_dated_readings
from roadbeat.plans.core.enrich import join_sites
from roadbeat.plans.core.publish import DISTRICT
from roadbeat.plans.core.sites import (
    IS_SITE,
    extract_addresses,
    compute_mean_positions,
    load_readings_and_sites,
)
from roadbeat.schema import MEASURES
from roadbeat.sources.month_tables import MONTH_COLUMN, with_month
from roadbeat.sources.tables import read_or_create_table, read_table
from roadbeat.streaming.runner import (
    StreamTarget,
    run_available_now,
    stream_table,
    resolve_stream_target,
)
from roadbeat.streaming.sinks import (
    build_foreach_batch_writer,
    read_latest_snapshot,
    merge_into_months,
    build_overwrite_writer,
)

REGISTRY_SCHEMA = "geohash string, row_count bigint, latitude double, longitude double, needs_address boolean"
DISTRICT_REPORT_SCHEMA = (
    "district string, month int, year int, row_count bigint, "
    + ", ".join(f"{name} double" for name in MEAN_NAMES.values())
)
EPISODES_SCHEMA = "geohash string, first timestamp_ntz, last timestamp_ntz, row_count bigint, lowest_speed int"


def build_site_registry_writer(
    readings: DataFrame, geocodes: DataFrame, target: StreamTarget
) -> DataStreamWriter:
    """Build a writer that tracks each site's mean position and whether it needs an address."""

    def flag_missing_addresses(positions_df: DataFrame) -> DataFrame:
        address_status_df = extract_addresses(geocodes).selectExpr(
            "geohash", "location IS NOT NULL AS found"
        )
        return (
            positions_df.filter(IS_SITE)
            .join(address_status_df, "geohash", "left")
            .selectExpr(*positions_df.columns, "found IS NOT TRUE AS needs_address")
        )

    return build_overwrite_writer(
        compute_mean_positions(readings), target, flag_missing_addresses
    )


def build_district_report_writer(
    readings: DataFrame, sites: DataFrame, target: StreamTarget
) -> DataStreamWriter:
    """Build the district report writer for a static site dimension (one state row per report row)."""
    report_df = (
        join_sites(
            readings.select("geohash", "date_time", *MEASURES), sites, "district"
        )
        .groupBy("district", *extract_time_parts(*DISTRICT.calendar_keys))
        .agg(*sum_and_count_aggs())
        .select(*DISTRICT.keys, "row_count", *report_means())
    )
    return build_overwrite_writer(report_df, target)


def build_slow_episodes_writer(
    readings: DataFrame, target: StreamTarget
) -> DataStreamWriter:
    """Build a writer that tracks each site's episodes: slow readings at most an hour apart.

    Short episodes are kept too, since a late reading can extend or merge them. Episodes are split
    at month boundaries, so that a batch needs only its own months; `get_alerts` merges the parts.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Readings in one clock hour always share an episode; pre-aggregate to bound a hot key's rows.
        hourly_df = batch_df.groupBy("geohash", to_epoch_hour().alias("hour_no")).agg(
            F.min("date_time").alias("first"),
            F.max("date_time").alias("last"),
            F.count("*").alias("row_count"),
            F.min("average_speed").alias("lowest_speed"),
        )
        changes_df = with_month(hourly_df.drop("hour_no"), "first")
        merge_into_months(
            changes_df,
            batch_id,
            lambda df: _merge_episodes(df, "geohash", MONTH_COLUMN),
            target,
        )

    slow_df = filter_dated_readings(readings).filter(
        f"average_speed > 0 AND average_speed < {SLOW_SPEED_KM_H}"
    )
    return build_foreach_batch_writer(
        slow_df.select("geohash", "date_time", "average_speed"), process_batch, target
    )


def get_alerts(episodes_df: DataFrame, min_hours: int = 2) -> DataFrame:
    """Return the episodes that have lasted at least `min_hours`, including ongoing ones."""
    return (
        _merge_episodes(episodes_df, "geohash")
        .filter(f"last >= first + INTERVAL '{min_hours}' HOUR")
        .withColumnsRenamed({"first": "first_time", "last": "last_time"})
    )


def _merge_episodes(episodes_df: DataFrame, *keys: str) -> DataFrame:
    return merge_intervals(
        episodes_df,
        keys,
        F.expr("INTERVAL '1' HOUR"),
        F.sum("row_count").alias("row_count"),
        F.min("lowest_speed").alias("lowest_speed"),
    )


def stream_site_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the site registry as readings arrive, flagging sites that have no address yet."""
    target = resolve_stream_target(spark, out_dir, "site-registry")
    geocodes = read_table(spark, data_dir, "geocodes")
    run_available_now(
        build_site_registry_writer(
            stream_table(spark, data_dir, "readings"), geocodes, target
        )
    )
    return read_latest_snapshot(spark, target, REGISTRY_SCHEMA)


def stream_district_month_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the district report as readings arrive, whichever month they belong to."""
    target = resolve_stream_target(spark, out_dir, "live-districts")
    _, sites = load_readings_and_sites(spark, data_dir)
    run_available_now(
        build_district_report_writer(
            stream_table(spark, data_dir, "readings"), sites, target
        )
    )
    return read_latest_snapshot(spark, target, DISTRICT_REPORT_SCHEMA)


def stream_congestion_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track slow traffic as readings arrive, and alert on every episode of two hours or more."""
    target = resolve_stream_target(spark, out_dir, "slow-spells")
    run_available_now(
        build_slow_episodes_writer(stream_table(spark, data_dir, "readings"), target)
    )
    return get_alerts(read_or_create_table(spark, target.table_dir, EPISODES_SCHEMA))
