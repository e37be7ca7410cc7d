"""Repairs for data errors where the correct value can be derived from the reading itself."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts
from roadbeat.functions.geohash import is_valid_geohash, with_geohash
from roadbeat.functions.measures import MEAN_NAMES
from roadbeat.functions.text import ascii_lower
from roadbeat.sources import sinks
from roadbeat.sources.scratch import resolve_output_dir
from roadbeat.sources.tables import read_table


def with_ordered_speeds(readings: DataFrame) -> DataFrame:
    """Swap minimum and maximum speed where the minimum is greater; flag those rows as `swapped`."""
    needs_swap = "(minimum_speed > maximum_speed) IS TRUE"
    return readings.withColumns(
        {
            "minimum_speed": F.expr(f"IF({needs_swap}, maximum_speed, minimum_speed)"),
            "maximum_speed": F.expr(f"IF({needs_swap}, minimum_speed, maximum_speed)"),
            "swapped": F.expr(needs_swap),
        }
    )


def with_repaired_geohash(readings: DataFrame) -> DataFrame:
    """Add `repaired_geohash` and an `outside` flag for positions that fall in a different cell.

    Keep a geohash that is valid after trimming and lowercasing; otherwise encode the position.
    """
    # Nearly all geohashes match their position, so only normalize and validate the mismatches.
    is_mismatch = F.expr("geohash IS DISTINCT FROM position_cell")
    normalized_geohash = F.when(is_valid_geohash("tidied"), F.col("tidied"))
    return (
        with_geohash(readings, "position_cell")
        .withColumn("tidied", F.when(is_mismatch, ascii_lower(F.trim("geohash"))))
        .withColumn("repaired_geohash", F.coalesce(normalized_geohash, "position_cell"))
        .withColumn("outside", F.expr("(position_cell != repaired_geohash) IS TRUE"))
        .drop("position_cell", "tidied")
    )


def repair_swapped_speeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the readings with swapped min/max speeds corrected and recompute the monthly means."""
    repaired = with_ordered_speeds(read_table(spark, data_dir, "readings"))
    return (
        sinks.overwrite(
            repaired, f"{resolve_output_dir(spark, out_dir)}/speeds-repaired"
        )
        .groupBy(*extract_time_parts("year", "month"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("swapped").alias("swapped_rows"),
            *(
                F.avg(name).alias(MEAN_NAMES[name])
                for name in ("minimum_speed", "maximum_speed")
            ),
        )
    )


def repair_geohashes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the readings with repaired geohashes and count rows per original and repaired value."""
    repaired = with_repaired_geohash(read_table(spark, data_dir, "readings"))
    return (
        sinks.overwrite(
            repaired, f"{resolve_output_dir(spark, out_dir)}/geohashes-repaired"
        )
        .groupBy("geohash", "repaired_geohash")
        .agg(
            F.count("*").alias("row_count"), F.count_if("outside").alias("outside_rows")
        )
    )
