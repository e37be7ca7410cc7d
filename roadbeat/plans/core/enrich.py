"""Enrich readings with the coordinates, address and district of their site."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts
from roadbeat.operators.lookup import Lookup
from roadbeat.plans.core.sites import IS_SITE, compute_mean_positions, site_dimension
from roadbeat.schema import (
    CALENDAR_COLUMNS,
    ENRICHED_SCHEMA,
    MEASURES,
    SOURCE_FIELDS,
    schema_of,
)
from roadbeat.sources import sinks
from roadbeat.sources.month_tables import MONTH_COLUMN, with_month
from roadbeat.sources.scratch import ScratchTable, resolve_output_dir
from roadbeat.sources.tables import read_with_schema, read_tables, table_path

log = logging.getLogger(__name__)

# Stored geocoding results, or a function that geocodes a DataFrame of sites.
Geocodes = DataFrame | Callable[[DataFrame], DataFrame]


def join_sites(df: DataFrame, sites: DataFrame, *columns: str) -> DataFrame:
    """Join batch or streaming rows to every matching site dimension row, adding `columns`.

    The dimension includes each site's `row_count`, so hot keys are detected without another scan.
    """
    lookup = Lookup(sites.select("geohash", "row_count", *columns), ["geohash"])
    return lookup.join(df, key_counts=lookup.table).drop("row_count")


def enriched_rows(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return one row per reading and district of its site, dropping unmatched readings."""
    rows = readings.select("geohash", "date_time", *MEASURES)
    joined = join_sites(rows, sites, "district", "coordinates", "location")
    return joined.select("*", *extract_time_parts(*CALENDAR_COLUMNS)).select(
        *ENRICHED_SCHEMA.names
    )


def enrich_partitioned_by_month(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Return enriched rows with `month_start`, distributed for a write partitioned by month."""
    return enrich_partitioned_by(
        with_month(readings), sites, MONTH_COLUMN, sinks.gathered_if_scattered
    )


def enrich_partitioned_by(
    readings: DataFrame,
    sites: DataFrame,
    partition_by: str,
    repartition: Callable[[DataFrame, str], DataFrame] = sinks.gathered,
) -> DataFrame:
    """Return enriched rows with the `partition_by` column, distributed for a partitioned write."""
    lookup = Lookup(sites, ["geohash"])
    rows = readings.select("geohash", "date_time", *MEASURES, partition_by)
    if lookup.is_small:
        # A broadcast join preserves partitioning, so shuffle before adding the string columns.
        joined = lookup.join(repartition(rows, partition_by))
    else:
        joined = sinks.gathered(
            lookup.join(rows, key_counts=lookup.table), partition_by
        )
    return joined.select("*", *extract_time_parts(*CALENDAR_COLUMNS)).select(
        *ENRICHED_SCHEMA.names, partition_by
    )


def enrich(
    spark: SparkSession,
    input_dir: str,
    geocodes: Geocodes,
    districts: DataFrame,
    full_dir: str,
) -> DataFrame:
    """Enrich the Parquet readings in `input_dir`, overwrite `full_dir`, and return the result.

    Logs the input's stored columns and row count. If a source field is missing, raises
    `MissingColumnsError` before writing anything.
    """
    readings = read_with_schema(spark, input_dir, schema_of(*SOURCE_FIELDS))
    positions = ScratchTable(
        compute_mean_positions(readings),
        rows=F.sum("row_count"),
        sites=F.count_if(F.expr(IS_SITE)),
    )
    row_count = positions.measures["rows"] or 0
    site_count = positions.measures["sites"]
    log.info("input: %d rows from %d sites", row_count, site_count)
    site_positions = positions.rows.filter(IS_SITE)
    geocode_results = (
        geocodes if isinstance(geocodes, DataFrame) else geocodes(site_positions)
    )
    dimension = site_dimension(site_positions, geocode_results, districts)
    return sinks.overwrite(enriched_rows(readings, dimension), full_dir)


def enrich_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich readings with their site's coordinates, address and district, and write the result."""
    geocodes, districts = read_tables(spark, data_dir, "geocodes", "districts")
    full_dir = f"{resolve_output_dir(spark, out_dir)}/full"
    return enrich(
        spark, table_path(data_dir, "readings"), geocodes, districts, full_dir
    )
