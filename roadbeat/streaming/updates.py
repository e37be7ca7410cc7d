"""Streaming jobs over the correction feed, whose messages may be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from roadbeat.functions.clock import extract_time_parts
from roadbeat.functions.measures import has_moving_traffic, vehicle_total_aggs
from roadbeat.operators.grouping import sum_by_key
from roadbeat.operators.lookup import Lookup
from roadbeat.operators.site_hours import filter_dated_readings
from roadbeat.plans.core.sites import address_districts
from roadbeat.plans.corrections.upsert import UPDATE_ORDER, winning_updates
from roadbeat.schema import CALENDAR_COLUMNS, MEASURES, TABLE_SCHEMAS, schema_of
from roadbeat.sources.month_tables import MONTH_COLUMN, with_month
from roadbeat.sources.tables import read_or_create_table, read_tables
from roadbeat.streaming.runner import (
    StreamTarget,
    run_available_now,
    stream_table,
    resolve_stream_target,
)
from roadbeat.streaming.sinks import (
    append_batch,
    build_foreach_batch_writer,
    read_latest_snapshot,
    merge_into_months,
    build_overwrite_writer,
)

ENRICHED_MESSAGES_SCHEMA = schema_of(
    "update_id",
    "district",
    "date_time",
    *CALENDAR_COLUMNS,
    "geohash",
    "location",
    *MEASURES,
)
SITE_STATUS_SCHEMA = (
    "geohash string, first_time timestamp_ntz, last_time timestamp_ntz, average_speed int,"
    " number_of_vehicles int"
)
WINDOW_TOTALS_SCHEMA = "area string, window_start timestamp_ntz, row_count bigint, vehicles bigint, speed_sum double"


def deduplicate_across_batches(
    batch_df: DataFrame, batch_id: int, target: StreamTarget
) -> DataFrame:
    """Deduplicate messages by `update_id`, within the batch and against all earlier batches.

    A message can be redelivered at any time, so a state store would have to keep every ID forever.
    Messages are journaled in the checkpoint folder instead. A duplicate keeps the original's
    `received_at`, so the journal scan skips anything older than the batch's oldest message.
    """
    journal_dir = f"{target.checkpoint_dir}/journal"
    deduplicated_df = batch_df.dropDuplicates(["update_id"])
    if batch_id > 0:
        journal_schema = StructType(
            [*batch_df.schema, StructField("batch", LongType())]
        )
        min_received_at = batch_df.agg(F.min("received_at").cast("string")).first()[0]
        seen_df = read_or_create_table(
            batch_df.sparkSession, journal_dir, journal_schema
        ).filter(
            (F.col("batch") < batch_id)
            & (F.col("received_at") >= F.lit(min_received_at).cast("timestamp_ntz"))
        )
        deduplicated_df = deduplicated_df.join(seen_df, "update_id", "left_anti")
    return append_batch(deduplicated_df, batch_id, journal_dir)


def build_enriched_messages_writer(
    updates_df: DataFrame, locations_df: DataFrame, target: StreamTarget
) -> DataStreamWriter:
    """Build a writer that appends deduplicated messages with their `location` and each `district`."""
    lookup = Lookup(locations_df, ["geohash"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = lookup.join(deduplicate_across_batches(batch_df, batch_id, target))
        enriched_df = joined_df.select(
            "*", *extract_time_parts(*CALENDAR_COLUMNS)
        ).select(*ENRICHED_MESSAGES_SCHEMA.names)
        append_batch(enriched_df, batch_id, target.table_dir)

    return build_foreach_batch_writer(
        updates_df.drop("latitude", "longitude"), process_batch, target
    )


def build_current_readings_writer(
    updates_df: DataFrame, target: StreamTarget
) -> DataStreamWriter:
    """Build a writer that upserts the latest message per geohash and time, partitioned by month."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_into_months(batch_df, batch_id, winning_updates, target)

    return build_foreach_batch_writer(
        with_month(filter_dated_readings(updates_df)), process_batch, target
    )


def build_site_status_writer(
    updates_df: DataFrame, target: StreamTarget
) -> DataStreamWriter:
    """Build a writer that tracks each site's time range and the latest values of its last reading."""
    latest_update = F.max(
        F.struct("date_time", *UPDATE_ORDER, "average_speed", "number_of_vehicles")
    )
    status_df = (
        filter_dated_readings(updates_df)
        .groupBy("geohash")
        .agg(F.min("date_time").alias("first_time"), latest_update.alias("newest"))
        .selectExpr(
            "geohash",
            "first_time",
            "newest.date_time AS last_time",
            "newest.average_speed",
            "newest.number_of_vehicles",
        )
    )
    return build_overwrite_writer(status_df, target)


def flag_silent_sites(status_df: DataFrame, max_inactive_days: int = 30) -> DataFrame:
    """Flag as `silent` the sites that lag the latest reading overall by over `max_inactive_days`."""
    latest_time = status_df.select(F.max("last_time")).scalar()
    return status_df.withColumn(
        "silent",
        F.expr(f"last_time + INTERVAL '{max_inactive_days}' DAY") < latest_time,
    )


def build_area_windows_writer(
    updates_df: DataFrame,
    target: StreamTarget,
    late_dir: str,
    max_delay_hours: int = 48,
) -> DataStreamWriter:
    """Build a writer for totals per area (five-character geohash) in 3-hour windows sliding hourly.

    Messages are deduplicated. Those received more than `max_delay_hours` after their event time go
    to `late_dir` instead. Lateness depends only on the message itself, so batching cannot change it.
    """
    is_late = F.expr(
        f"(received_at > date_time + INTERVAL '{max_delay_hours}' HOUR) IS TRUE"
    )
    area = F.substring("geohash", 1, 5).alias("area")

    def merge_totals(df: DataFrame) -> DataFrame:
        return sum_by_key(df, ["area", "window_start", MONTH_COLUMN])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = deduplicate_across_batches(batch_df, batch_id, target)
        append_batch(deduplicated_df.filter(is_late), batch_id, late_dir)
        window_totals_df = (
            filter_dated_readings(
                deduplicated_df.filter(~is_late & has_moving_traffic())
            )
            .groupBy(area, F.window("date_time", "3 hours", "1 hour"))
            .agg(F.col("window.start").alias("window_start"), *vehicle_total_aggs())
            .drop("window")
        )
        merge_into_months(
            with_month(window_totals_df, "window_start"), batch_id, merge_totals, target
        )

    return build_foreach_batch_writer(updates_df, process_batch, target)


def stream_enrich_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed's messages as they arrive and enrich them with address and district."""
    target = resolve_stream_target(spark, out_dir, "enriched-messages")
    updates_df = stream_table(spark, data_dir, "reading_updates")
    locations_df = address_districts(
        *read_tables(spark, data_dir, "geocodes", "districts")
    )
    run_available_now(build_enriched_messages_writer(updates_df, locations_df, target))
    return read_or_create_table(spark, target.table_dir, ENRICHED_MESSAGES_SCHEMA).drop(
        "batch"
    )


def stream_upsert_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the current version of every corrected reading as updates arrive."""
    target = resolve_stream_target(spark, out_dir, "current-readings")
    run_available_now(
        build_current_readings_writer(
            stream_table(spark, data_dir, "reading_updates"), target
        )
    )
    return read_or_create_table(
        spark, target.table_dir, TABLE_SCHEMAS["reading_updates"]
    ).drop(MONTH_COLUMN)


def stream_site_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a status table of each site's latest reading, and flag inactive sites."""
    target = resolve_stream_target(spark, out_dir, "site-board")
    run_available_now(
        build_site_status_writer(
            stream_table(spark, data_dir, "reading_updates"), target
        )
    )
    return flag_silent_sites(read_latest_snapshot(spark, target, SITE_STATUS_SCHEMA))


def stream_sliding_area_speed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each area's speed in sliding three-hour windows, storing late messages separately."""
    target = resolve_stream_target(spark, out_dir, "area-speeds")
    updates_df = stream_table(spark, data_dir, "reading_updates")
    run_available_now(
        build_area_windows_writer(updates_df, target, f"{target.table_dir}-late")
    )
    return read_or_create_table(
        spark, target.table_dir, WINDOW_TOTALS_SCHEMA
    ).selectExpr(
        "area",
        "window_start",
        "row_count AS messages",
        "vehicles",
        "speed_sum / vehicles AS weighted_speed",
    )
