"""Table writers. They read the table back, so that results reflect what was written.

Each task writes one file per table partition it has rows for, so pass data for a partitioned table
through `gathered` or `gathered_if_scattered` first. Folder writes stream rows to the output files
instead of buffering them all in the task; see `session.with_concurrent_writers`.
"""

import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from roadbeat.session import get_max_concurrent_writers, with_concurrent_writers
from roadbeat.sources.filesystem import ManagedFolder
from roadbeat.sources.tables import read_parquet

# File count limit: a few files per partition, plus one per million rows.
_FILES_PER_PARTITION = 4
_ROWS_PER_FILE = 1_000_000

_PARALLEL_CALLS = 16

# Parquet's default 1 MB dictionary page fits the addresses of ten thousand sites. A file with more
# would fall back to plain encoding and store the full address for every reading.
PARQUET_OPTIONS = {"parquet.dictionary.page.size": 16 << 20}


def gathered(frame: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance rows by the partition column to produce reasonably sized output files.

    Unlike a repartition, this splits a skewed partition across as many tasks as needed.
    """
    return frame.hint("rebalance", partition_by)


def gathered_if_scattered(
    stored: DataFrame, partition_by: str, width: int = 1
) -> DataFrame:
    """Rebalance rows read from a table only if writing them as is would create too many files.

    Readings are mostly stored in time order, so scanning one column can avoid a full shuffle.
    Each row counts as `width` readings, allowing smaller files for rows that are costly to shuffle.

    Also rebalances if any task would reach the concurrent writer limit, which would force a sort.
    """
    num_files, num_partitions, num_rows, max_open_files = (
        stored.select(F.spark_partition_id().alias("task"), partition_by)
        .groupBy("task", partition_by)
        .count()
        .withColumn("open", F.count("*").over(Window.partitionBy("task")))
        .agg(
            F.count("*"),
            F.count_distinct(F.struct(partition_by)),
            F.sum("count"),
            F.max("open"),
        )
        .first()
    )
    file_limit = (
        _FILES_PER_PARTITION * num_partitions + (num_rows or 0) * width / _ROWS_PER_FILE
    )
    within_limits = num_files <= file_limit and (
        max_open_files or 0
    ) < get_max_concurrent_writers(stored.sparkSession)
    return stored if within_limits else gathered(stored, partition_by)


def append(frame: DataFrame, path: str) -> DataFrame:
    """Append rows to a Parquet folder."""
    frame.write.mode("append").parquet(path)
    return read_parquet(frame.sparkSession, path, frame.schema)


def overwrite(frame: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite an entire Parquet folder, removing all existing partitions."""
    _build_parquet_overwriter(frame, "static", *partition_by).parquet(path)
    return read_parquet(frame.sparkSession, path, frame.schema)


def create_with_separate_files(
    frame: DataFrame, path: str, partition_by: str, split_by: str
) -> None:
    """Create a partitioned table in which each file holds a single value of the `split_by` column.

    This produces the same layout as one append per value, in a single pass. The table is built in
    a hidden staging folder and moved to `path` only once it is complete.
    """
    staging = ManagedFolder(
        frame.sparkSession, posixpath.dirname(path.rstrip("/")) or ".", "_staging"
    )
    nested_dir = f"{staging.path}/nested"
    flat_dir = f"{staging.path}/flat"
    rebalanced_df = frame.withColumn("batch", F.xxhash64(split_by)).hint(
        "rebalance", partition_by, "batch"
    )
    rebalanced_df.write.partitionBy(partition_by, "batch").parquet(nested_dir)

    def flatten_partition(partition: str) -> None:
        staging.make_folder(f"{flat_dir}/{partition}")
        for batch_index, batch in enumerate(
            staging.list_names(f"{nested_dir}/{partition}")
        ):
            batch_dir = f"{nested_dir}/{partition}/{batch}"
            for name in staging.list_names(batch_dir):
                staging.move(
                    f"{batch_dir}/{name}",
                    f"{flat_dir}/{partition}/{batch_index}-{name}",
                )

    staging.make_folder(flat_dir)
    with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
        list(pool.map(flatten_partition, staging.list_names(nested_dir)))
    staging.move(flat_dir, path)
    staging.remove()


def replace_partitions(
    frame: DataFrame, path: str, partition_by: str, **options: int
) -> None:
    """Overwrite only the partitions present in `frame` (dynamic partition overwrite).

    Spark commits the new files only after every task has succeeded, so `frame` may be derived
    from the target table. `options` are passed to Spark's Parquet writer.
    """
    _build_parquet_overwriter(frame, "dynamic", partition_by).options(
        **options
    ).parquet(path)


def _build_parquet_overwriter(
    frame: DataFrame, mode: str, *partition_by: str
) -> DataFrameWriter:
    output_df = with_concurrent_writers(frame) if partition_by else frame
    return _build_overwriter(output_df, mode, *partition_by).options(**PARQUET_OPTIONS)


def _build_overwriter(
    frame: DataFrame, mode: str, *partition_by: str
) -> DataFrameWriter:
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", mode)
    return writer.partitionBy(*partition_by) if partition_by else writer


@dataclass(frozen=True)
class FolderWarehouse:
    """Publishes each table as a Parquet folder under `root`."""

    root: str

    def replace(self, name: str, frame: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite the table `name` and return it."""
        return overwrite(frame, f"{self.root}/{name}", *partition_by)


@dataclass(frozen=True)
class CatalogWarehouse:
    """Publishes each table as `database.reports_NAME`, in any format that the session can write."""

    database: str
    table_format: str = "parquet"

    def replace(self, name: str, frame: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite the table `name` and return it."""
        table_name = f"{self.database}.reports_{name}"
        _build_overwriter(frame, "static", *partition_by).format(
            self.table_format
        ).saveAsTable(table_name)
        return frame.sparkSession.table(table_name)


Warehouse = FolderWarehouse | CatalogWarehouse
