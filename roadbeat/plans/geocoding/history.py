"""Address history: current-address upserts, version history and point-in-time lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.addresses import first_address
from roadbeat.functions.clock import day_of
from roadbeat.operators.grouping import latest_per_key
from roadbeat.operators.lookup import Lookup
from roadbeat.operators.timeline import as_of_join, build_version_history
from roadbeat.schema import schema_of
from roadbeat.sources import sinks
from roadbeat.sources.scratch import materialize, resolve_output_dir
from roadbeat.sources.swaps import recover_pending_replace, replace_via_staging
from roadbeat.sources.tables import read_parquet, read_tables

ADDRESS_SCHEMA = schema_of("geohash", "location", "fetched_at", "lookup_id", "results")


def normalize_responses(responses: DataFrame) -> DataFrame:
    """Conform `geocodes` or `geocode_updates` to `ADDRESS_SCHEMA`.

    Rows from `geocodes` get a null `lookup_id`, which ranks lowest.
    """
    if "lookup_id" not in responses.columns:
        responses = responses.withColumn("lookup_id", F.expr("BIGINT(NULL)"))
    return responses.withColumn("location", first_address()).select(
        *ADDRESS_SCHEMA.names
    )


def union_responses(geocodes: DataFrame, updates: DataFrame) -> DataFrame:
    """Union all geocoder responses, including those without an address."""
    return normalize_responses(geocodes).unionByName(normalize_responses(updates))


def upsert_lookups(updates: DataFrame, table_dir: str) -> DataFrame:
    """Upsert lookups into the address table and return the updated table.

    Responses with an address take precedence, then the most recent. The table keeps `results` so
    it can be used in place of `geocodes`. An interrupted upsert is completed by the next run.
    """
    spark = updates.sparkSession
    recover_pending_replace(spark, table_dir, sinks.overwrite)
    existing = read_parquet(spark, table_dir, ADDRESS_SCHEMA)
    order_by = ["location IS NOT NULL", "fetched_at", "lookup_id"]
    merged = latest_per_key(
        existing.unionByName(normalize_responses(updates)), ["geohash"], order_by
    )
    replace_via_staging(merged, table_dir, sinks.overwrite)
    return read_parquet(spark, table_dir, ADDRESS_SCHEMA)


def get_address_changes(responses: DataFrame) -> DataFrame:
    """Return the non-null `location` from the latest lookup per `geohash` and `fetched_at`."""
    with_address = responses.filter("location IS NOT NULL").drop("results")
    return latest_per_key(with_address, ["geohash", "fetched_at"], ["lookup_id"]).drop(
        "lookup_id"
    )


def count_readings_by_address_as_of(
    readings: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count readings per geohash and address as of the reading time (null if none was known).

    On most days no address is fetched for a site, so all its readings share one. Those days are
    pre-aggregated to one span before the as-of join; only fetch days keep exact timestamps.
    """
    changes = materialize(
        get_address_changes(responses).withColumnRenamed("fetched_at", "first_time")
    )
    fetch_days = changes.select("geohash", day_of("first_time").alias("day")).distinct()
    spans = (
        Lookup(fetch_days.withColumn("fetched", F.lit(True)), ["geohash", "day"])
        .join(readings.select("geohash", "date_time", day_of().alias("day")), "left")
        .groupBy("geohash", "day", F.expr("IF(fetched, date_time, NULL) AS moment"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
        )
        .drop("day", "moment")
    )
    return (
        as_of_join(materialize(spans), changes, "geohash", "first_time", "location")
        .groupBy("geohash", "location")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )
    )


def merge_geocode_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert geocode updates; failed or stale lookups never overwrite a stored address."""
    table_dir = f"{resolve_output_dir(spark, out_dir)}/addresses"
    geocodes, updates = read_tables(spark, data_dir, "geocodes", "geocode_updates")
    sinks.overwrite(normalize_responses(geocodes), table_dir)
    return upsert_lookups(updates, table_dir).drop("results")


def site_address_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each site's addresses as numbered versions with validity intervals (SCD Type 2)."""
    responses = union_responses(
        *read_tables(spark, data_dir, "geocodes", "geocode_updates")
    )
    versions = build_version_history(
        get_address_changes(responses), "geohash", "fetched_at", "location"
    )
    return sinks.overwrite(
        versions, f"{resolve_output_dir(spark, out_dir)}/address-history"
    )


def locate_readings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by their site's address as of the reading time."""
    readings, *response_tables = read_tables(
        spark, data_dir, "readings", "geocodes", "geocode_updates"
    )
    return count_readings_by_address_as_of(readings, union_responses(*response_tables))
