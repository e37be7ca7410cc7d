"""Build the site dimension: each geohash's position, address and matching districts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.addresses import first_address
from roadbeat.functions.earth import format_coordinates
from roadbeat.operators.grouping import sum_by_key
from roadbeat.operators.lookup import Lookup
from roadbeat.operators.substring import substring_join
from roadbeat.sources.tables import read_tables

IS_SITE = "geohash IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"


def compute_mean_positions(readings: DataFrame) -> DataFrame:
    """Return `row_count` and mean `latitude` and `longitude` per geohash, including the null key."""
    return readings.groupBy("geohash").agg(
        F.expr("count(*) AS row_count"),
        F.expr("avg(latitude) AS latitude"),
        F.expr("avg(longitude) AS longitude"),
    )


def site_positions(readings: DataFrame) -> DataFrame:
    """Return the mean position of each site (a non-null geohash with a latitude and longitude)."""
    return compute_mean_positions(readings).filter(IS_SITE)


def extract_addresses(geocodes: DataFrame) -> DataFrame:
    """Return each `geohash` with its stored address as `location`, which is null if missing."""
    return geocodes.select("geohash", first_address().alias("location"))


def address_districts(geocodes: DataFrame, districts: DataFrame) -> DataFrame:
    """Return a (`geohash`, `location`, `district`) row for each district name in an address."""
    return substring_join(
        extract_addresses(geocodes), "location", districts, "district"
    )


def site_dimension(
    positions_df: DataFrame, geocodes: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return `district`, `geohash`, `coordinates`, `location` and `row_count` per site and district.

    `positions_df` comes from `site_positions`. Sites that match no district are dropped.
    """
    return positions_df.join(address_districts(geocodes, districts), "geohash").select(
        "district",
        "geohash",
        format_coordinates().alias("coordinates"),
        "location",
        "row_count",
    )


def load_readings_and_sites(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the `readings` table and the site dimension derived from it."""
    readings, *lookup_dfs = read_tables(
        spark, data_dir, "readings", "geocodes", "districts"
    )
    return readings, site_dimension(site_positions(readings), *lookup_dfs)


def compute_enriched_totals(
    readings: DataFrame,
    sites: DataFrame,
    keys: Sequence[Column | str],
    agg_exprs: Sequence[Column],
    site_keys: Sequence[str] = ("district",),
) -> DataFrame:
    """Compute additive `agg_exprs` over the enriched rows, grouped by `site_keys` and reading `keys`.

    Readings are pre-aggregated per site instead of being enriched row by row. The dimension join
    therefore shuffles few rows, and skew from a hot site is bounded by its number of distinct keys.
    """
    site_totals_df = readings.groupBy("geohash", *keys).agg(*agg_exprs)
    key_names = site_totals_df.columns[1 : 1 + len(keys)]
    joined_df = site_totals_df.join(sites.select("geohash", *site_keys), "geohash")
    return sum_by_key(joined_df.drop("geohash"), [*site_keys, *key_names])


def compute_fine_grained_totals(
    readings: DataFrame,
    sites: DataFrame,
    keys: Sequence[Column | str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Compute district totals for high-cardinality keys, where per-site totals stay large.

    Use a broadcast join if the dimension is small enough, otherwise `compute_enriched_totals`.
    """
    district_lookup = Lookup(sites.select("geohash", "district"), ["geohash"])
    if district_lookup.is_small:
        return district_lookup.join(readings).groupBy("district", *keys).agg(*agg_exprs)
    return compute_enriched_totals(readings, district_lookup.table, keys, agg_exprs)


def build_site_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites with their mean coordinates, address and district."""
    _, sites = load_readings_and_sites(spark, data_dir)
    return sites.drop("row_count")
