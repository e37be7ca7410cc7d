"""Recommended Spark settings and helpers for working with a caller's session.

Every job runs on the session it is given and never modifies that session's SQL settings.
"""

import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # Readings compress to a few bytes per row, so even small files are worth splitting over cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Recording the Python call site of every expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With one open writer per month partition, a task can write its rows without sorting them.
    _CONCURRENT_WRITERS_KEY: "100",
    # Listing three years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    # A load passes hundreds of paths and would otherwise launch one listing task per file.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Spark regenerates the plan description at every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # The jobs add no JVM classes, so tasks do not need an isolated class loader for codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # Many jobs share their first stages; caching the code avoids recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Higher than Spark's default, which must allow for size estimates based on compressed files.
DEFAULT_BROADCAST_THRESHOLD = "64m"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which `settings` can override."""
    builder = SparkSession.builder.appName("roadbeat")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes for tables of measured size; negative if disabled.

    Uses the session's `spark.sql.autoBroadcastJoinThreshold` if it is set.
    """
    setting = spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold", DEFAULT_BROADCAST_THRESHOLD
    )
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, assumed to be tuned for the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_concurrent_writers(spark: SparkSession) -> int:
    """Return the number of open writers at which a task falls back to a sort-based write."""
    return int(spark.conf.get(_CONCURRENT_WRITERS_KEY)) or int(
        RECOMMENDED_SETTINGS[_CONCURRENT_WRITERS_KEY]
    )


def clone_session(spark: SparkSession, overrides: Mapping[str, int]) -> SparkSession:
    """Create a session with the SQL settings of `spark` and the given `overrides`."""
    session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in {**inherited, **overrides}.items():
        session.conf.set(key, value)
    return session


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Return `df` with concurrent output writers enabled, so a partitioned write needs no sort.

    Spark only exposes this as a session setting. If it is disabled, `df` is rebound to a cloned
    session, in which case an `Observation` on `df` never completes.
    """
    spark = df.sparkSession
    if int(spark.conf.get(_CONCURRENT_WRITERS_KEY)):
        return df
    session = clone_session(
        spark, {_CONCURRENT_WRITERS_KEY: get_max_concurrent_writers(spark)}
    )
    view = f"roadbeat_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).select("*")
    finally:
        spark.catalog.dropGlobalTempView(view)


def concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle task slots.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
