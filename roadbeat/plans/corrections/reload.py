"""Reload source files that the publisher has reissued, overwriting their stored rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions import csv_fields
from roadbeat.schema import SOURCE_FIELDS, TABLE_SCHEMAS
from roadbeat.sources import sinks
from roadbeat.sources.monthly_files import ALL_FILES, MonthlyFiles
from roadbeat.sources.scratch import resolve_output_dir
from roadbeat.sources.tables import read_in_bounded_tasks, read_parquet

_PARTITION_COLUMN = "file"


def write_by_file(
    readings: DataFrame, table_dir: str, files: MonthlyFiles = ALL_FILES
) -> None:
    """Write readings partitioned by source file.

    Files with nonstandard names can never be reissued, so they share the `other` partition.
    """
    partition_value = F.when(
        files.is_regular("source_file"), F.col("source_file")
    ).otherwise("other")
    partitioned_df = sinks.gathered_if_scattered(readings, "source_file").withColumn(
        _PARTITION_COLUMN, partition_value
    )
    sinks.overwrite(partitioned_df, table_dir, _PARTITION_COLUMN)


def reload_files(lines: DataFrame, table_dir: str, files: MonthlyFiles) -> list[str]:
    """Overwrite the selected files' partitions with their parsed rows, and return the file names.

    The existing table is never read, so the cost depends only on the new files. An interrupted
    reload can be recovered by rerunning it.
    """
    lines = files.lines_of(lines)
    parsed_df = csv_fields.with_field_texts(lines.filter(csv_fields.is_data())).select(
        *map(csv_fields.typed, SOURCE_FIELDS), F.col("file_name").alias("source_file")
    )
    partitioned_df = sinks.gathered(parsed_df, "source_file").withColumn(
        _PARTITION_COLUMN, F.col("source_file")
    )
    sinks.replace_partitions(partitioned_df, table_dir, _PARTITION_COLUMN)

    # Safe to collect: the naming scheme allows at most 100 files per month.
    reissued_files = sorted(
        lines.groupBy("file_name").agg(F.bool_or(csv_fields.is_data())).collect()
    )
    for file_name, has_rows in reissued_files:
        if not has_rows:
            sinks.overwrite(
                parsed_df.limit(0), f"{table_dir}/{_PARTITION_COLUMN}={file_name}"
            )
    return [file_name for file_name, _ in reissued_files]


def reload_reissued_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = (2022,),
    months: Sequence[int] = range(1, 13),
) -> DataFrame:
    """Reload only the given months' reissued files, and return statistics for every stored file."""
    table_dir = f"{resolve_output_dir(spark, out_dir)}/readings-by-file"
    readings = read_in_bounded_tasks(spark, data_dir, "readings")
    lines = read_in_bounded_tasks(spark, data_dir, "csv_lines")
    write_by_file(readings, table_dir)
    reloaded_files = reload_files(lines, table_dir, MonthlyFiles(years, months))
    return (
        read_parquet(spark, table_dir, TABLE_SCHEMAS["readings"])
        .groupBy("source_file")
        .agg(
            F.col("source_file").isin(reloaded_files).alias("reloaded"),
            F.count("*").alias("row_count"),
            F.count_distinct("geohash").alias("sites"),
            F.sum("number_of_vehicles").alias("vehicles"),
        )
    )
