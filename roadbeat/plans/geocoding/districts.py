"""Fallback district matching for when the first geocoder result has no exact match."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadbeat.functions.addresses import normalize_text
from roadbeat.operators.substring import substring_join
from roadbeat.plans.core.sites import extract_addresses
from roadbeat.sources.tables import read_tables


def match_normalized_districts(geocodes: DataFrame, districts: DataFrame) -> DataFrame:
    """Match districts to addresses on normalized text, flagging those that also match exactly."""
    addresses = (
        extract_addresses(geocodes)
        .filter("location IS NOT NULL")
        .withColumn("text", normalize_text("location"))
    )
    patterns = districts.withColumn("pattern", normalize_text("district"))
    return substring_join(addresses, "text", patterns, "pattern").selectExpr(
        "geohash", "district", "contains(location, district) AS exact_match"
    )


def find_first_result_with_district(
    geocodes: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return the districts in each response's first matching result, or nulls if none matches."""
    exploded_addresses = F.posexplode("results.formatted_address").alias(
        "index", "text"
    )
    results = geocodes.select("geohash", exploded_addresses)
    first_matches = (
        substring_join(results, "text", districts, "district")
        .selectExpr("geohash", "district", "index + 1 AS result_no")
        .withColumn(
            "rank", F.rank().over(Window.partitionBy("geohash").orderBy("result_no"))
        )
        .filter("rank = 1")
        .drop("rank")
    )
    return geocodes.select("geohash").join(first_matches, "geohash", "left")


def address_parts(geocodes: DataFrame, districts: DataFrame) -> DataFrame:
    """Parse addresses that end in `[postcode ]Name/City, Country`.

    Other formats yield only a `country`. `listed` is true if the parts match a known district.
    """
    parts = (
        extract_addresses(geocodes)
        .filter("location IS NOT NULL")
        .selectExpr("geohash", "split(location, ',') AS pieces")
        .selectExpr(
            "geohash",
            "trim(element_at(pieces, -1)) AS country",
            "trim(try_element_at(pieces, -2)) AS place",
            "IF(contains(place, '/'), element_at(split(place, '/'), -1), NULL) AS city",
            "left(place, length(place) - length(city) - 1) AS area",
            r"regexp_substr(area, r'\A[0-9]{5}(?= )') AS postcode",
            "IF(postcode IS NULL, area, substr(area, 7)) AS district_name",
        )
    )
    join_condition = F.expr(
        "district = district_name || '/' || city || ', ' || country"
    )
    return parts.join(districts, join_condition, "left").selectExpr(
        "geohash",
        "postcode",
        "district_name",
        "city",
        "country",
        "district IS NOT NULL AS listed",
    )


def match_districts_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match districts in addresses, ignoring case, accents, Unicode form and spacing."""
    return match_normalized_districts(
        *read_tables(spark, data_dir, "geocodes", "districts")
    )


def districts_from_later_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's district, falling back to coarser geocoder results if the first has none."""
    return find_first_result_with_district(
        *read_tables(spark, data_dir, "geocodes", "districts")
    )


def parse_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each address into postcode, district, city and country, and flag unknown districts."""
    return address_parts(*read_tables(spark, data_dir, "geocodes", "districts"))
