"""Idempotent streaming sinks: replaying a batch produces the same table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roadbeat.sources.filesystem import FileSystem
from roadbeat.sources.month_tables import MONTH_COLUMN, filter_affected_months
from roadbeat.sources.sinks import gathered, overwrite, replace_partitions
from roadbeat.sources.tables import read_or_create_table, read_parquet
from roadbeat.streaming.runner import StreamTarget

_VERSION_COLUMN = "version"


def build_append_writer(rows: DataFrame, target: StreamTarget) -> DataStreamWriter:
    """Build a Parquet append writer. Spark's metadata log hides the files of a failed batch."""
    return rows.writeStream.format("parquet").options(
        path=target.table_dir, checkpointLocation=target.checkpoint_dir
    )


def build_overwrite_writer(
    aggregated_df: DataFrame,
    target: StreamTarget,
    transform_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Build a writer that overwrites a table with `transform_fn` of the full aggregate per batch.

    This suits tables in which every batch updates rows throughout: Parquet files are immutable, so
    a merge would rewrite just as much data and also have to read the existing table.

    All rows go to the single partition `version=live`. Spark clears an unpartitioned folder before
    writing but replaces a partition only on commit, so the old rows survive a slow or failed batch.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        snapshot_df = transform_fn(batch_df).withColumn(_VERSION_COLUMN, F.lit("live"))
        replace_partitions(snapshot_df, target.table_dir, _VERSION_COLUMN)

    return build_foreach_batch_writer(aggregated_df, process_batch, target).outputMode(
        "complete"
    )


def read_latest_snapshot(
    spark: SparkSession, target: StreamTarget, schema: str
) -> DataFrame:
    """Read the table maintained by `build_overwrite_writer`; it is empty before the first batch."""
    return read_or_create_table(spark, target.table_dir, schema).drop(_VERSION_COLUMN)


def build_foreach_batch_writer(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    target: StreamTarget,
) -> DataStreamWriter:
    """Build a writer that passes each batch and its ID to `process_batch`, which must be idempotent."""
    return rows.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", target.checkpoint_dir
    )


def append_batch(rows: DataFrame, batch_id: int, table_dir: str) -> DataFrame:
    """Append rows to a table as the partition `batch=N`, which a retry of the batch overwrites."""
    return overwrite(rows, f"{table_dir}/batch={batch_id}")


def merge_into_months(
    changes_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
    target: StreamTarget,
) -> None:
    """Overwrite the affected month partitions with `merge_fn` of their rows plus `changes_df`.

    The existing partitions are first backed up to the checkpoint folder, with a marker file for the
    batch ID. A retried batch finds the marker and starts from the same backup, so no change is
    applied twice and a crash while overwriting a partition loses no data.
    """
    spark = changes_df.sparkSession
    backup_dir = f"{target.checkpoint_dir}/months-before"
    marker_path = f"{backup_dir}/_batch-{batch_id}"
    fs = FileSystem(spark, backup_dir)
    if not fs.exists(marker_path):
        existing_df = read_or_create_table(spark, target.table_dir, changes_df.schema)
        overwrite(
            (
                existing_df
                if existing_df.isEmpty()
                else filter_affected_months(existing_df, changes_df)
            ),
            backup_dir,
        )
        fs.touch(marker_path)
    merged_df = merge_fn(
        read_parquet(spark, backup_dir, changes_df.schema).unionByName(changes_df)
    )
    replace_partitions(
        gathered(merged_df, MONTH_COLUMN), target.table_dir, MONTH_COLUMN
    )
