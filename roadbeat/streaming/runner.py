"""Helpers for running streaming queries over file sources."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from roadbeat.schema import TABLE_SCHEMAS
from roadbeat.sources.scratch import resolve_output_dir
from roadbeat.sources.tables import table_path

# Bounds the work that is repeated after a failure when a stream has a large backlog.
BYTES_PER_BATCH = 256 * 2**30


@dataclass(frozen=True)
class StreamTarget:
    """The output table and checkpoint location of a streaming query."""

    table_dir: str
    checkpoint_dir: str


def resolve_stream_target(
    spark: SparkSession, out_dir: str | None, name: str
) -> StreamTarget:
    """Return the paths of the table `name` and its checkpoint in a job's output folder."""
    base_dir = resolve_output_dir(spark, out_dir)
    return StreamTarget(f"{base_dir}/{name}", f"{base_dir}/{name}-checkpoint")


def build_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Build a reader that processes each file once, in micro-batches of bounded size."""
    # By default Spark skips files more than a week older than the newest one it has seen.
    return spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing files and any that are added later."""
    # The file source treats a plain path as a folder; a glob can also match a single file.
    return (
        build_file_stream_reader(spark)
        .schema(TABLE_SCHEMAS[name])
        .parquet(table_path(data_dir, f"{{{name}}}"))
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
