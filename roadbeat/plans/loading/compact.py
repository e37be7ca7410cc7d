"""Compaction of the small files left by append loads into a few sorted files per month.

Each compacted partition is sorted by geohash and time, within and across files, so a scan for one
site can skip nearly all of it. Row contents are unchanged.
"""

import hashlib
import logging
import math
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from roadbeat.schema import TABLE_SCHEMAS, schema_of
from roadbeat.session import get_shuffle_partitions
from roadbeat.sources import sinks
from roadbeat.sources.filesystem import FileSystem
from roadbeat.sources.month_tables import MONTH_COLUMN, with_month
from roadbeat.sources.scratch import resolve_output_dir
from roadbeat.sources.swaps import recover_pending_replace, replace_via_staging
from roadbeat.sources.tables import (
    list_partition_dirs,
    read_parquet,
    read_table,
    with_row_id,
)

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000
MONTHS_PER_STEP = 24

_SORT_COLUMNS = (MONTH_COLUMN, "geohash", "date_time")

# A task fills its files sequentially, so only the last is undersized. Range boundaries are sampled;
# targeting just under two files keeps each range between one and two files despite sampling error.
_FILES_PER_RANGE = 1.8


def compact(
    spark: SparkSession,
    table_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
    months_per_step: int = MONTHS_PER_STEP,
) -> list[str]:
    """Compact the month partitions changed since the last run and return their directories.

    Afterwards no file exceeds `rows_per_file` rows, and no partition has more than twice the files
    it needs. All columns are preserved. A marker file in each compacted partition records a hash of
    its file listing, so changes are detected without opening any data files. Each step needs free
    space for two copies of `months_per_step` months.

    If interrupted, rerun this before anything else writes to the table.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    fs = FileSystem(spark, table_dir)
    write_sorted = partial(_write_sorted, rows_per_file=rows_per_file)
    recover_pending_replace(spark, table_dir, write_sorted)

    def get_marker_path(month_dir: str) -> str:
        layout = "/".join([str(rows_per_file), *fs.list_names(month_dir)])
        return f"{month_dir}/_compacted-{hashlib.sha256(layout.encode()).hexdigest()}"

    month_dirs = list_partition_dirs(spark, table_dir, MONTH_COLUMN)
    changed_dirs = [
        month_dir
        for month_dir in month_dirs
        if not fs.exists(get_marker_path(month_dir))
    ]
    for batch in batched(changed_dirs, months_per_step):
        df = spark.read.options(basePath=table_dir, mergeSchema=True).parquet(*batch)
        replace_via_staging(
            df.withColumn(MONTH_COLUMN, F.col(MONTH_COLUMN).cast("date")),
            table_dir,
            write_sorted,
        )
        for month_dir in batch:
            fs.touch(get_marker_path(month_dir))
    log.info(
        "compacted %d of the %d months in %s",
        len(changed_dirs),
        len(month_dirs),
        table_dir,
    )
    return changed_dirs


def _write_sorted(stored: DataFrame, table_dir: str, rows_per_file: int) -> None:
    """Write each month that fits in one file from a single task; range-partition larger months."""
    month = F.coalesce(F.col(MONTH_COLUMN).cast("string"), F.lit("undated"))
    large_month_counts = dict(
        stored.groupBy(month).count().filter(F.col("count") > rows_per_file).collect()
    )
    is_large = month.isin(list(large_month_counts))
    repartitioned = stored.filter(~is_large).repartition(
        get_shuffle_partitions(stored.sparkSession), MONTH_COLUMN
    )
    if large_month_counts:
        num_ranges = max(
            math.floor(
                sum(large_month_counts.values()) / rows_per_file / _FILES_PER_RANGE
            ),
            1,
        )
        # The row ID is a tiebreaker that lets a skewed (site, time) key be split across ranges.
        large_months = with_row_id(stored, "_place").filter(is_large)
        range_partitioned = large_months.repartitionByRange(
            num_ranges, *_SORT_COLUMNS, "_place"
        ).drop("_place")
        repartitioned = repartitioned.unionByName(range_partitioned)
    sorted_rows = repartitioned.sortWithinPartitions(*_SORT_COLUMNS)
    sinks.replace_partitions(
        sorted_rows, table_dir, MONTH_COLUMN, maxRecordsPerFile=rows_per_file
    )


def describe_months(table: DataFrame) -> DataFrame:
    """Count rows, sites, vehicles, files and the largest file's rows per stored month partition."""
    file_stats = table.groupBy(MONTH_COLUMN, F.col("_metadata.file_name")).agg(
        F.count("*").alias("rows"), F.sum("number_of_vehicles").alias("vehicles")
    )
    sites = table.select(MONTH_COLUMN, "geohash").distinct()
    return (
        file_stats.unionByName(sites, allowMissingColumns=True)
        .groupBy(MONTH_COLUMN)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("geohash").alias("sites"),
            F.sum("vehicles").alias("vehicles"),
            F.count("rows").alias("files"),
            F.max("rows").alias("largest_file_rows"),
        )
    )


def compact_stored_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact and sort the small files left by append loads, and return per-month statistics.

    The table is `appended-readings` in `out_dir`. If it does not exist, it is first created as
    append loads would leave it: partitioned by month, with separate files for each source file.
    """
    table_dir = f"{resolve_output_dir(spark, out_dir)}/appended-readings"
    if not FileSystem(spark, table_dir).exists(table_dir):
        readings = with_month(read_table(spark, data_dir, "readings"))
        sinks.create_with_separate_files(
            readings, table_dir, MONTH_COLUMN, "source_file"
        )
    compact(spark, table_dir, rows_per_file)
    schema = schema_of(*TABLE_SCHEMAS["readings"].names).add(MONTH_COLUMN, DateType())
    return describe_months(read_parquet(spark, table_dir, schema))
