"""Publish the month-partitioned detail table and the four dashboard reports."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts
from roadbeat.functions.measures import report_means, sum_and_count_aggs
from roadbeat.operators.grouping import sum_by_key
from roadbeat.operators.lookup import Lookup
from roadbeat.plans.core.enrich import enrich_readings, enrich_partitioned_by_month
from roadbeat.plans.core.sites import compute_enriched_totals, load_readings_and_sites
from roadbeat.schema import ENRICHED_SCHEMA, MEASURES
from roadbeat.session import concurrently
from roadbeat.sources.month_tables import MONTH_COLUMN, with_month
from roadbeat.sources.scratch import materialize, resolve_output_dir
from roadbeat.sources.sinks import FolderWarehouse, Warehouse, gathered_if_scattered
from roadbeat.sources.tables import read_with_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """A published aggregate of the enriched rows, grouped by site and calendar columns."""

    name: str
    site_keys: tuple[str, ...]
    calendar_keys: tuple[str, ...]
    counts_only: bool = False

    @property
    def keys(self) -> tuple[str, ...]:
        """The grouping columns that uniquely identify a report row."""
        return self.site_keys + self.calendar_keys

    def from_totals(self, totals_df: DataFrame) -> DataFrame:
        """Build the report from measure totals that have one row per key."""
        value_cols = (
            [F.col("row_count").alias("count")] if self.counts_only else report_means()
        )
        return totals_df.select(*self.keys, *value_cols)


DETAIL_TABLE = "full"
SITE_HOUR = Report(
    "avg", ("coordinates", "district", "location"), ("hour", "month", "year")
)
DISTRICT = Report("district", ("district",), ("month", "year"))
OVERALL = Report("overall", (), ("year", "month"))
LOCATION = Report("location", ("location",), (), counts_only=True)
REPORTS = (SITE_HOUR, DISTRICT, LOCATION, OVERALL)

# Its string columns make an enriched row about four times the size of a reading in shuffle buffers.
_DETAIL_WIDTH = 4


def publish(
    spark: SparkSession, full_pattern: str, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite and return all five tables, using the enriched data that matches a path pattern.

    Rows are aggregated by place and by district, and each coarser report is rolled up from a finer
    one. If the input is missing a column, the job fails before overwriting anything.
    """
    enriched_df = read_with_schema(spark, full_pattern, ENRICHED_SCHEMA).select(
        *ENRICHED_SCHEMA.names
    )
    tables = {}

    def write_table(name: str, df: DataFrame, *partition_by: str) -> None:
        tables[name] = warehouse.replace(name, df, *partition_by)
        log.info("published %s: %d rows", name, tables[name].count())

    def write_report(report: Report, totals_df: DataFrame) -> None:
        write_table(report.name, report.from_totals(totals_df))

    def write_monthly_reports() -> None:
        # Rescanning yields a few rows per task, whereas a rollup would shuffle all per-place totals.
        district_totals_df = materialize(
            enriched_df.groupBy(*DISTRICT.keys).agg(*sum_and_count_aggs())
        )
        overall_totals_df = sum_by_key(
            district_totals_df.drop("district").coalesce(1), OVERALL.keys
        )
        concurrently(
            spark,
            partial(write_report, DISTRICT, district_totals_df),
            partial(write_report, OVERALL, overall_totals_df),
        )

    def write_place_reports() -> None:
        hourly_df, places_df = concurrently(
            spark,
            *(
                partial(materialize, df)
                for df in compute_totals_and_places(enriched_df)
            ),
        )
        place_counts_df = sum_by_key(
            hourly_df.select("place", "row_count"), ["place"]
        ).join(places_df, "place")
        address_counts_df = sum_by_key(
            place_counts_df.select(*LOCATION.keys, "row_count"), LOCATION.keys
        )
        concurrently(
            spark,
            partial(write_report, SITE_HOUR, hourly_df.join(places_df, "place")),
            partial(write_report, LOCATION, address_counts_df),
        )

    def write_detail_table() -> None:
        write_table(
            DETAIL_TABLE,
            gathered_if_scattered(with_month(enriched_df), MONTH_COLUMN, _DETAIL_WIDTH),
            MONTH_COLUMN,
        )

    concurrently(spark, write_detail_table, write_place_reports, write_monthly_reports)
    return {
        name: tables[name]
        for name in (DETAIL_TABLE, *(report.name for report in REPORTS))
    }


def compute_totals_and_places(enriched_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return measure totals by `place`, hour, month and year, and a lookup of place attributes.

    `place` is a 128-bit hash of coordinates, district and address, used to avoid shuffling them.
    """
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in SITE_HOUR.site_keys)
    hash_cols = [
        F.expr(f"xxhash64({seed}, {hash_inputs}) AS half_{seed}") for seed in (0, 1)
    ]
    hourly_df = enriched_df.groupBy(*hash_cols, *SITE_HOUR.calendar_keys).agg(
        *sum_and_count_aggs()
    )
    places_df = (
        enriched_df.select(*SITE_HOUR.site_keys).distinct().select("*", *hash_cols)
    )
    return tuple(
        df.withColumn("place", F.struct("half_0", "half_1")).drop("half_0", "half_1")
        for df in (hourly_df, places_df)
    )


def compute_control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Return a row count and control total for each published table, for reconciling runs."""
    checksum_cols = {DETAIL_TABLE: "average_speed", LOCATION.name: "count"}
    summary_dfs = [
        df.selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"DOUBLE(coalesce(sum({checksum_cols.get(name, 'avg_average_speed_km_h')}), 0)) AS check_sum",
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, summary_dfs)


def get_reports_warehouse(spark: SparkSession, out_dir: str | None) -> FolderWarehouse:
    """Return the warehouse that jobs publish to: `reports` under the output directory."""
    return FolderWarehouse(f"{resolve_output_dir(spark, out_dir)}/reports")


def publish_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the enriched rows, publish all five tables from them, and return control totals."""
    output_dir = resolve_output_dir(spark, out_dir)
    enrich_readings(spark, data_dir, output_dir)
    return compute_control_totals(
        publish(
            spark,
            f"{output_dir}/full/*.parquet",
            get_reports_warehouse(spark, output_dir),
        )
    )


def publish_detail_by_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the enriched rows partitioned by month, and return per-partition statistics."""
    enriched_df = enrich_partitioned_by_month(*load_readings_and_sites(spark, data_dir))
    return (
        get_reports_warehouse(spark, out_dir)
        .replace(DETAIL_TABLE, enriched_df, MONTH_COLUMN)
        .groupBy(MONTH_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("geohash").alias("sites"),
            F.min("date_time").alias("first_time"),
            F.max("date_time").alias("last_time"),
        )
    )


def compute_place_hour_totals(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute measure totals by the map report's keys without shuffling its long string columns.

    The few sites that share both coordinates and address map to one `place`, keyed by their minimum
    geohash. Readings are aggregated on that short key, then the string columns are joined back.
    """
    sites = materialize(sites)
    site_keys = list(SITE_HOUR.site_keys)
    places_df = sites.groupBy(*site_keys).agg(F.min("geohash").alias("place"))
    place_mapping_df = (
        sites.join(places_df, site_keys)
        .filter("geohash != place")
        .select("geohash", "place")
    )
    return (
        Lookup(place_mapping_df.distinct(), ["geohash"])
        .join(
            readings.select("geohash", "date_time", *MEASURES), "left", key_counts=sites
        )
        .groupBy(
            F.coalesce("place", "geohash").alias("place"),
            *extract_time_parts(*SITE_HOUR.calendar_keys),
        )
        .agg(*sum_and_count_aggs())
        .join(places_df, "place")
    )


def _compute_monthly_totals(
    report: Report, readings: DataFrame, sites: DataFrame
) -> DataFrame:
    keys = extract_time_parts(*report.calendar_keys)
    return compute_enriched_totals(
        readings, sites, keys, sum_and_count_aggs(), report.site_keys
    )


def _publish_report(
    report: Report, totals_df: DataFrame, out_dir: str | None
) -> DataFrame:
    warehouse = get_reports_warehouse(totals_df.sparkSession, out_dir)
    return warehouse.replace(report.name, report.from_totals(totals_df))


def report_site_hour_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the map report: mean vehicles and speeds per place, hour of day, month and year."""
    totals_df = compute_place_hour_totals(*load_readings_and_sites(spark, data_dir))
    return _publish_report(SITE_HOUR, totals_df, out_dir)


def report_district_month_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the district report: mean vehicles and speeds per district and month."""
    totals_df = _compute_monthly_totals(
        DISTRICT, *load_readings_and_sites(spark, data_dir)
    )
    return _publish_report(DISTRICT, totals_df, out_dir)


def report_overall_month_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the city report: monthly means over all enriched rows, not over district means."""
    totals_df = _compute_monthly_totals(
        OVERALL, *load_readings_and_sites(spark, data_dir)
    )
    return _publish_report(OVERALL, totals_df, out_dir)


def report_location_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the location report: the enriched row count per address."""
    _, sites = load_readings_and_sites(spark, data_dir)
    totals_df = sum_by_key(sites.select(*LOCATION.keys, "row_count"), LOCATION.keys)
    return _publish_report(LOCATION, totals_df, out_dir)
