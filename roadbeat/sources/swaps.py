"""Crash-safe replacement of a table with rows derived from that same table.

The new rows are first staged in a sibling folder, `TABLE-pending`, and marked as ready. Only then
is the table replaced. If interrupted, `recover_pending_replace` retries from the staged copy.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadbeat.sources.filesystem import FileSystem, ManagedFolder
from roadbeat.sources.sinks import PARQUET_OPTIONS
from roadbeat.sources.tables import read_parquet

# Overwrites a table's folder, or only the partitions present in the DataFrame. Must be idempotent.
ReplaceFn = Callable[[DataFrame, str], object]


def replace_via_staging(df: DataFrame, table_dir: str, replace_fn: ReplaceFn) -> None:
    """Stage `df`, write it to the table with `replace_fn`, then delete the staged copy."""
    staging = ManagedFolder(
        df.sparkSession, _pending_dir(table_dir), "swap", is_durable=True
    )
    df.write.options(**PARQUET_OPTIONS).parquet(f"{staging.path}/rows")
    staging.touch(f"{staging.path}/ready")
    replace_fn(
        read_parquet(df.sparkSession, f"{staging.path}/rows", df.schema), table_dir
    )
    staging.touch(f"{staging.path}/done")
    staging.remove()


def recover_pending_replace(
    spark: SparkSession, table_dir: str, replace_fn: ReplaceFn
) -> None:
    """Complete any replacement left by an interrupted run. Call this before reading the table.

    That run's staged copy is marked as `done` and must be deleted manually.
    """
    fs = FileSystem(spark, table_dir)
    for name in fs.list_names(_pending_dir(table_dir)):
        staging_dir = f"{_pending_dir(table_dir)}/{name}"
        if fs.exists(f"{staging_dir}/ready") and not fs.exists(f"{staging_dir}/done"):
            replace_fn(spark.read.parquet(f"{staging_dir}/rows"), table_dir)
            fs.touch(f"{staging_dir}/done")


def _pending_dir(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}-pending"
