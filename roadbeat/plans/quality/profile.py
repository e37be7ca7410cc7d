"""Exact profiles of the raw readings, by column and by site."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.measures import count_weighted_mean
from roadbeat.schema import SOURCE_FIELDS
from roadbeat.sources.tables import read_table

# SQL expressions that convert non-numeric columns to numbers for the min/max statistics.
_MAGNITUDES = {
    "date_time": "CAST(value - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(20, 6))",
    "geohash": "length(value)",
}


def profile_columns(readings: DataFrame) -> DataFrame:
    """Compute the row count, null count, distinct count and min/max of each source field.

    Min/max use epoch seconds for timestamps and length for geohashes. Each column is scanned and
    grouped by value separately, which reads no more data than one full table scan.
    """

    def profile_column(name: str) -> DataFrame:
        numeric_expr = f"nanvl(DOUBLE({_MAGNITUDES.get(name, 'value')}), NULL)"
        value_counts = readings.groupBy(F.expr(f"{name} AS value")).count()
        return value_counts.selectExpr(
            f"'{name}' AS column_name",
            "coalesce(sum(count), 0) AS row_count",
            "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_count",
            "count(value) AS distinct_count",
            f"min({numeric_expr}) AS min_value",
            f"max({numeric_expr}) AS max_value",
        )

    return reduce(DataFrame.unionByName, map(profile_column, SOURCE_FIELDS))


def profile_positions(readings: DataFrame) -> DataFrame:
    """Compute the mean position, distinct position count and coordinate spans per geohash."""
    axes = ("latitude", "longitude")
    return (
        readings.groupBy("geohash", *axes)
        .count()
        .toDF("geohash", "at_latitude", "at_longitude", "count")
        .groupBy("geohash")
        .agg(
            F.expr("sum(count) AS row_count"),
            *(count_weighted_mean(f"at_{axis}").alias(axis) for axis in axes),
            F.expr("count(at_latitude, at_longitude) AS positions"),
            *(
                F.expr(f"DOUBLE(max(at_{axis})) - min(at_{axis}) AS {axis}_span")
                for axis in axes
            ),
        )
    )


def profile_reading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and range of each source field for data exploration."""
    return profile_columns(read_table(spark, data_dir, "readings"))


def site_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the centroid and coordinate spread of each geohash's readings."""
    return profile_positions(read_table(spark, data_dir, "readings"))
