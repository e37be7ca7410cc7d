"""Readers for Parquet tables."""

import logging
import math
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadbeat.schema import TABLE_SCHEMAS
from roadbeat.session import concurrently, clone_session
from roadbeat.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

# Enough readings to fill a file, and few enough to sort or shuffle in a few hundred MB.
ROWS_PER_SCAN_TASK = 2_000_000


class MissingColumnsError(ValueError):
    """An input table lacks the required columns in `missing`; `found` lists its actual columns."""

    def __init__(self, path: str, missing: list[str], found: list[str]):
        super().__init__(f"{path} lacks the columns {missing}; it has {found}")
        self.missing = missing
        self.found = found


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a file, folder or glob pattern. The explicit schema makes an empty table readable."""
    return spark.read.schema(schema).parquet(path)


def read_validated(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read and log all columns of an external table, validating that those in `schema` exist.

    An explicit schema would fill a missing column with nulls, letting a job overwrite valid output
    with bad data. `schema` is therefore applied only when the folder has no files.
    """
    expected_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = _read_with_inferred_schema(spark, path)
    if df is None:
        return read_parquet(spark, path, expected_schema)
    log.info("%s holds the columns %s", path, df.dtypes)
    found = {name.lower() for name in df.columns}
    if missing := [name for name in expected_schema.names if name.lower() not in found]:
        raise MissingColumnsError(path, missing, df.columns)
    return df


def get_stored_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names in a table's files, or an empty list if it has no files."""
    df = _read_with_inferred_schema(spark, path)
    return [] if df is None else df.columns


def _read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Validate a table with `read_validated`, then read only the declared columns and types."""
    read_validated(spark, path, schema)
    return read_parquet(spark, path, schema)


def read_or_create_table(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read an incrementally built table, creating it empty if it does not exist yet."""
    FileSystem(spark, folder).make_folder(folder)
    return read_parquet(spark, folder, schema)


def list_partition_dirs(
    spark: SparkSession, table_dir: str, partition_by: str
) -> list[str]:
    """List a table's partition paths. Raise `ValueError` if not partitioned by `partition_by`."""
    names = FileSystem(spark, table_dir).list_names(table_dir)
    if not all(name.startswith(f"{partition_by}=") for name in names):
        raise ValueError(f"{table_dir} is not partitioned by {partition_by}")
    return [f"{table_dir}/{name}" for name in names]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table's columns as declared in `schema.TABLE_SCHEMAS`; all are required."""
    return read_with_schema(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables concurrently and return them in the order of `names`."""
    return concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_in_bounded_tasks(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with at most about `ROWS_PER_SCAN_TASK` rows, or one row group, per task.

    Spark splits a scan by compressed size, which can give one task tens of millions of readings.
    Split size is only configurable per session, so a large table is read in a cloned session.
    """
    df = read_table(spark, data_dir, name)
    min_partitions = math.ceil(df.count() / ROWS_PER_SCAN_TASK)
    if min_partitions <= df.rdd.getNumPartitions():
        return df
    session = clone_session(spark, {"spark.sql.files.minPartitionNum": min_partitions})
    return read_parquet(session, table_path(data_dir, name), df.schema)


def read_lines_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `csv_lines`, repartitioning across all cores if the scan would leave most of them idle.

    Lines compress so well that an input can be too small to split and still be slow to parse.
    """
    lines_df = read_table(spark, data_dir, "csv_lines")
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * lines_df.rdd.getNumPartitions() >= parallelism:
        return lines_df
    return lines_df.repartition(parallelism, "file_name", F.expr("line_no DIV 1000"))


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add the ID column `name`, a hash of each row's Parquet file name, file size and row index.

    Unlike a monotonically increasing ID, it does not depend on how files are split into tasks.
    """
    metadata_columns = (
        "_metadata.file_name",
        "_metadata.file_size",
        "_metadata.row_index",
    )
    return df.withColumn(name, F.xxhash64(*metadata_columns))
