"""Streaming ingestion of monthly CSV files from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from roadbeat.plans.core.ingest import pre_process
from roadbeat.schema import PRE_PROCESSED_SCHEMA, schema_of
from roadbeat.sources.landing import land_lines_in_batches
from roadbeat.sources.monthly_files import ALL_FILES, MonthlyFiles, read_monthly_files
from roadbeat.sources.scratch import resolve_output_dir
from roadbeat.sources.tables import read_or_create_table, read_table
from roadbeat.streaming.runner import (
    StreamTarget,
    run_available_now,
    build_file_stream_reader,
    resolve_stream_target,
)
from roadbeat.streaming.sinks import build_append_writer


def build_ingest_writer(
    spark: SparkSession,
    landing_dir: str,
    target: StreamTarget,
    file_filter: MonthlyFiles = ALL_FILES,
) -> DataStreamWriter:
    """Build a writer that appends each matching file to the pre-processed table exactly once."""
    raw_df = read_monthly_files(
        build_file_stream_reader(spark).option("pathGlobFilter", file_filter.glob),
        landing_dir,
    )
    return build_append_writer(pre_process(raw_df, "source_file"), target)


def stream_ingest_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Ingest the monthly files as they arrive and return the rows with their source file.

    `csv_lines` lands in `deliveries` batches; the stream is stopped after each and then resumed.
    """
    base_dir = f"{resolve_output_dir(spark, out_dir)}/streamed-files"
    landing_dir = f"{base_dir}/landing"
    target = resolve_stream_target(spark, base_dir, "pre-processed")
    for _ in land_lines_in_batches(
        read_table(spark, data_dir, "csv_lines"), landing_dir, deliveries
    ):
        run_available_now(build_ingest_writer(spark, landing_dir, target))
    return read_or_create_table(
        spark, target.table_dir, schema_of(*PRE_PROCESSED_SCHEMA.names, "source_file")
    )
