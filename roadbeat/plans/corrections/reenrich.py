"""Apply address changes to the stored full table without re-enriching every reading.

An address change affects a site's rows in every month. The table is therefore partitioned by site
hash bucket, and only buckets with a changed site are rewritten. `publish` can read it as usual.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from roadbeat.operators.lookup import Lookup
from roadbeat.plans.core.enrich import enrich_partitioned_by
from roadbeat.plans.core.sites import address_districts, site_dimension, site_positions
from roadbeat.plans.geocoding.history import normalize_responses, upsert_lookups
from roadbeat.schema import ENRICHED_SCHEMA, SOURCE_FIELDS, schema_of
from roadbeat.session import concurrently
from roadbeat.sources import sinks
from roadbeat.sources.scratch import ScratchTable, materialize, resolve_output_dir
from roadbeat.sources.swaps import recover_pending_replace, replace_via_staging
from roadbeat.sources.tables import list_partition_dirs, read_parquet, read_tables

log = logging.getLogger(__name__)

# Use far more buckets than the number of sites that change per run. This never affects the results.
NUM_SITE_BUCKETS = 32

_BUCKET_COLUMN = "site_group"
_STORED_SCHEMA = schema_of(*ENRICHED_SCHEMA.names).add(_BUCKET_COLUMN, IntegerType())
_ASSIGNMENT_COLUMNS = ("geohash", "district", "location")


def enrich_partitioned_by_site(
    readings: DataFrame, sites: DataFrame, site_groups: int = NUM_SITE_BUCKETS
) -> DataFrame:
    """Return enriched rows with their `site_group`, clustered to write one partition per bucket."""
    return enrich_partitioned_by(
        readings.withColumn(_BUCKET_COLUMN, _site_bucket(site_groups)),
        sites,
        _BUCKET_COLUMN,
    )


def write_by_site(
    enriched_df: DataFrame, full_dir: str, site_groups: int = NUM_SITE_BUCKETS
) -> DataFrame:
    """Overwrite and return the full table, partitioned by site bucket to support address updates.

    Output of `enrich_partitioned_by_site` is already clustered by bucket and is not reshuffled.
    """
    bucketed_df = enriched_df.withColumn(_BUCKET_COLUMN, _site_bucket(site_groups))
    if _BUCKET_COLUMN not in enriched_df.columns:
        bucketed_df = sinks.gathered(bucketed_df, _BUCKET_COLUMN)
    return sinks.overwrite(bucketed_df, full_dir, _BUCKET_COLUMN).select(
        *ENRICHED_SCHEMA.names
    )


def reenrich(
    readings: DataFrame,
    geocodes: DataFrame,
    districts: DataFrame,
    full_dir: str,
    site_groups: int = NUM_SITE_BUCKETS,
) -> DataFrame:
    """Update a table enriched from `readings` to match the current geocodes, and return it.

    A site's rows may change district, fan out, or be deleted or inserted; the result equals a full
    rebuild. Changes are detected by diffing the geocodes against the table itself, so the call is
    idempotent: a rerun writes nothing, and a retry after an interruption does only the remaining work.
    """
    spark = readings.sparkSession
    recover_pending_replace(spark, full_dir, _replace_bucket_partitions)
    stored_buckets = list_partition_dirs(spark, full_dir, _BUCKET_COLUMN)
    stored_df = read_parquet(spark, full_dir, _STORED_SCHEMA)
    changed_geohashes = Lookup(
        _find_changed_geohashes(stored_df, address_districts(geocodes, districts)),
        ["geohash"],
        groups=F.collect_set(_BUCKET_COLUMN),
    )
    affected_readings = ScratchTable(
        changed_geohashes.join(readings.select(*SOURCE_FIELDS), "left_semi")
    )
    affected_sites = ScratchTable(
        site_dimension(site_positions(affected_readings.rows), geocodes, districts),
        groups=F.collect_set(_site_bucket(site_groups)),
    )
    if affected_buckets := {
        *changed_geohashes.stored.measures["groups"],
        *affected_sites.measures["groups"],
    }:
        unchanged_df = changed_geohashes.join(
            stored_df.filter(F.col(_BUCKET_COLUMN).isin(affected_buckets)), "left_anti"
        )
        reenriched_df = enrich_partitioned_by_site(
            affected_readings.rows, affected_sites.rows, site_groups
        )
        _rewrite_buckets(
            unchanged_df.unionByName(reenriched_df), affected_buckets, full_dir
        )
    log.info(
        "enriched %d readings anew, and wrote %d site groups to a table of %d",
        affected_readings.count,
        len(affected_buckets),
        len(stored_buckets),
    )
    for scratch_table in (changed_geohashes.stored, affected_readings, affected_sites):
        scratch_table.drop()
    return read_parquet(spark, full_dir, _STORED_SCHEMA).select(*ENRICHED_SCHEMA.names)


def _site_bucket(site_groups: int) -> Column:
    return F.pmod(F.xxhash64("geohash"), F.lit(site_groups)).cast("int")


def _find_changed_geohashes(stored_df: DataFrame, expected_df: DataFrame) -> DataFrame:
    """Return geohashes whose stored and expected assignments differ, with their stored bucket."""
    return (
        stored_df.select(*_ASSIGNMENT_COLUMNS, _BUCKET_COLUMN)
        .distinct()
        .join(
            expected_df.withColumn("is_wanted", F.lit(True)),
            list(_ASSIGNMENT_COLUMNS),
            "full",
        )
        .filter(f"{_BUCKET_COLUMN} IS NULL OR is_wanted IS NULL")
        .groupBy("geohash")
        .agg(F.max(_BUCKET_COLUMN).alias(_BUCKET_COLUMN))
    )


def _rewrite_buckets(rows: DataFrame, buckets: set[int], full_dir: str) -> None:
    """Overwrite `buckets` with `rows`, truncating any bucket that receives no rows."""
    observation = Observation()
    observed_df = rows.select(*_STORED_SCHEMA.names).observe(
        observation, F.collect_set(_BUCKET_COLUMN).alias("groups")
    )
    replace_via_staging(observed_df, full_dir, _replace_bucket_partitions)
    for bucket in buckets.difference(observation.get["groups"]):
        empty_df = rows.sparkSession.createDataFrame([], ENRICHED_SCHEMA)
        sinks.overwrite(empty_df, f"{full_dir}/{_BUCKET_COLUMN}={bucket}")


def _replace_bucket_partitions(rows: DataFrame, full_dir: str) -> None:
    sinks.replace_partitions(rows, full_dir, _BUCKET_COLUMN)


def _count_site_assignments(enriched_df: DataFrame, suffix: str) -> DataFrame:
    counts_df = enriched_df.groupBy(*_ASSIGNMENT_COLUMNS).agg(
        F.count("*").alias(f"rows_{suffix}")
    )
    return counts_df.withColumnRenamed("location", f"location_{suffix}")


def reenrich_changed_sites(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site_groups: int = NUM_SITE_BUCKETS,
) -> DataFrame:
    """Apply geocode updates to the full table and return per-site row counts before and after.

    Writes `full-by-site` from the initial geocodes, upserts the updates into `addresses`, and
    re-enriches only the sites whose address changed as a result.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    full_dir = f"{output_dir}/full-by-site"
    addresses_dir = f"{output_dir}/addresses"
    readings, geocodes, updates, districts = read_tables(
        spark, data_dir, "readings", "geocodes", "geocode_updates", "districts"
    )

    def write_full_table() -> DataFrame:
        sites = site_dimension(site_positions(readings), geocodes, districts)
        enriched_df = enrich_partitioned_by_site(readings, sites, site_groups)
        stored_df = write_by_site(enriched_df, full_dir, site_groups)
        return materialize(_count_site_assignments(stored_df, "before"))

    def write_addresses() -> DataFrame:
        sinks.overwrite(normalize_responses(geocodes), addresses_dir)
        return upsert_lookups(updates, addresses_dir)

    before_df, current_geocodes = concurrently(spark, write_full_table, write_addresses)
    after_df = _count_site_assignments(
        reenrich(readings, current_geocodes, districts, full_dir, site_groups), "after"
    )
    return before_df.join(after_df, ["geohash", "district"], "full").selectExpr(
        "geohash",
        "district",
        "coalesce(rows_before, 0) AS rows_before",
        "coalesce(rows_after, 0) AS rows_after",
        "location_before",
        "location_after",
    )
