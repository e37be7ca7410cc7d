"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadbeat.sources.filesystem import ManagedFolder
from roadbeat.sources.tables import read_parquet


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave it unset; it then uses the machine's temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory in shared storage that is deleted on application exit."""
    return ManagedFolder(spark, get_shared_dir(spark), "roadbeat").path


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a new scratch directory."""
    return out_dir or create_scratch_dir(spark)


class ScratchTable:
    """A DataFrame materialized to scratch storage, with metrics collected during the write.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate sizes and
    column pruning. `rows` is the stored table and `count` its row count. Additional aggregates can
    be passed as keyword arguments; their values are available in `measures` without an extra pass.
    """

    def __init__(self, frame: DataFrame, **measures: Column):
        spark = frame.sparkSession
        self._folder = ManagedFolder(spark, get_shared_dir(spark), "roadbeat")
        path = f"{self._folder.path}/rows"
        observation = Observation()
        metrics = (measure.alias(name) for name, measure in measures.items())
        frame.observe(observation, F.count("*").alias("count"), *metrics).write.parquet(
            path
        )
        self.rows = read_parquet(spark, path, frame.schema)
        self.measures = observation.get
        self.count: int = self.measures.pop("count")

    def drop(self) -> None:
        """Delete the table's files. No pending computation may depend on them."""
        self._folder.remove()


def materialize(frame: DataFrame) -> DataFrame:
    """Write `frame` to a `ScratchTable` kept until application exit and return the stored rows."""
    return ScratchTable(frame).rows
