"""Upsert the correction feed into the stored readings, and report its impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from roadbeat.functions.clock import extract_time_parts
from roadbeat.functions.measures import mean_from_totals
from roadbeat.operators.bloom import split_by_bloom_filter
from roadbeat.operators.grouping import latest_per_key
from roadbeat.operators.lookup import Lookup
from roadbeat.operators.site_hours import filter_dated_readings
from roadbeat.plans.core.sites import compute_enriched_totals, load_readings_and_sites
from roadbeat.schema import SOURCE_FIELDS, schema_of
from roadbeat.session import concurrently
from roadbeat.sources import sinks
from roadbeat.sources.month_tables import MONTH_COLUMN, with_month
from roadbeat.sources.scratch import resolve_output_dir
from roadbeat.sources.swaps import recover_pending_replace, replace_via_staging
from roadbeat.sources.tables import read_parquet, read_table, read_tables

READING_KEY = ("geohash", "date_time")
UPDATE_ORDER = ("received_at", "update_id")

_STORED_SCHEMA = schema_of(*SOURCE_FIELDS, "update_id", "received_at").add(
    MONTH_COLUMN, DateType()
)


def winning_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per geohash and timestamp, ignoring updates missing either."""
    return latest_per_key(filter_dated_readings(updates), READING_KEY, UPDATE_ORDER)


def write_by_month(readings: DataFrame, table_dir: str) -> None:
    """Write readings partitioned by event-time month, with the columns needed for upserts."""
    initial_df = readings.selectExpr(
        *SOURCE_FIELDS,
        "BIGINT(NULL) AS update_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
    )
    sinks.overwrite(
        sinks.gathered_if_scattered(with_month(initial_df), MONTH_COLUMN),
        table_dir,
        MONTH_COLUMN,
    )


def read_stored_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the stored readings. Corrected rows carry their update's `update_id` and `received_at`."""
    return read_parquet(spark, table_dir, _STORED_SCHEMA)


def upsert_readings(updates: DataFrame, table_dir: str) -> None:
    """Upsert the latest update per key, replacing all its readings and rewriting only affected months.

    New updates are ranked against stored corrections, so the merge is idempotent and independent of
    batching and arrival order. An interrupted merge is completed by the next run.
    """
    _merge_latest_updates(_materialize_latest_updates(updates), table_dir)


def _materialize_latest_updates(updates: DataFrame) -> Lookup:
    affected_months = F.collect_set(F.col(MONTH_COLUMN).cast("string"))
    return Lookup(
        with_month(winning_updates(updates)), READING_KEY, months=affected_months
    )


def _merge_latest_updates(latest_updates: Lookup, table_dir: str) -> None:
    spark = latest_updates.table.sparkSession
    affected_months = latest_updates.stored.measures["months"]
    recover_pending_replace(spark, table_dir, _replace_month_partitions)
    stored_df = read_stored_readings(spark, table_dir).filter(
        F.col(MONTH_COLUMN).cast("string").isin(affected_months)
    )
    uncorrected_df = stored_df.filter("update_id IS NULL")
    shuffled_df = winning_updates(
        stored_df.filter("update_id IS NOT NULL").unionByName(latest_updates.table)
    )
    # In both branches, most stored rows stay clustered by month and are rewritten without a shuffle.
    if latest_updates.is_small:
        passthrough_df = latest_updates.join(uncorrected_df, "left_anti")
    else:
        update_keys_df = latest_updates.table.select(*READING_KEY)
        candidates_df, passthrough_df = split_by_bloom_filter(
            uncorrected_df, update_keys_df, latest_updates.row_count
        )
        shuffled_df = shuffled_df.unionByName(
            latest_updates.join(candidates_df, "left_anti")
        )
    merged_df = passthrough_df.unionByName(
        sinks.gathered(shuffled_df, MONTH_COLUMN)
    ).select(*_STORED_SCHEMA.names)
    replace_via_staging(merged_df, table_dir, _replace_month_partitions)


def _replace_month_partitions(rows: DataFrame, table_dir: str) -> None:
    sinks.replace_partitions(rows, table_dir, MONTH_COLUMN)


def compute_restatement(
    readings: DataFrame, updates: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute row count and mean speed before and after updates, per affected district and month."""
    latest_updates = Lookup(
        winning_updates(
            updates.select(*READING_KEY, *UPDATE_ORDER, "average_speed")
        ).selectExpr(*READING_KEY, "update_id", "average_speed AS new_speed"),
        READING_KEY,
    )
    existing_df = latest_updates.join(
        filter_dated_readings(readings).select(*READING_KEY, "average_speed"), "left"
    )
    combined_df = existing_df.selectExpr(
        *READING_KEY,
        "average_speed AS speed",
        "true AS before",
        "update_id IS NULL AS after",
    ).union(latest_updates.table.selectExpr(*READING_KEY, "new_speed", "false", "true"))
    agg_exprs = [F.expr("count_if(NOT before) AS updates")] + [
        F.expr(f"{agg_sql} FILTER (WHERE {snapshot}) AS {name}_{snapshot}")
        for snapshot in ("before", "after")
        for name, agg_sql in (
            ("rows", "count(*)"),
            ("sum", "sum(speed)"),
            ("n", "count(speed)"),
        )
    ]
    return (
        compute_enriched_totals(
            combined_df, sites, extract_time_parts("year", "month"), agg_exprs
        )
        .filter("updates > 0")
        .select(
            "district",
            "year",
            "month",
            "rows_before",
            "rows_after",
            mean_from_totals("before").alias("speed_before"),
            mean_from_totals("after").alias("speed_after"),
        )
    )


def upsert_reading_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write readings by month, upsert corrections and late-arriving rows, and return the table."""
    table_dir = f"{resolve_output_dir(spark, out_dir)}/readings-by-month"
    readings, updates = read_tables(spark, data_dir, "readings", "reading_updates")
    _, latest_updates = concurrently(
        spark,
        lambda: write_by_month(readings, table_dir),
        lambda: _materialize_latest_updates(updates),
    )
    _merge_latest_updates(latest_updates, table_dir)
    return read_stored_readings(spark, table_dir).select(*SOURCE_FIELDS, "update_id")


def restate_report_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare district metrics before and after corrections, without persisting the merge."""
    readings, sites = load_readings_and_sites(spark, data_dir)
    return compute_restatement(
        readings, read_table(spark, data_dir, "reading_updates"), sites
    )
