"""Enrich and publish wrappers for unattended runs: report missing columns instead of raising."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadbeat.plans.core.enrich import Geocodes, enrich
from roadbeat.plans.core.publish import DETAIL_TABLE, publish
from roadbeat.schema import ENRICHED_SCHEMA
from roadbeat.sources.filesystem import FileSystem
from roadbeat.sources.sinks import FolderWarehouse
from roadbeat.sources.tables import (
    MissingColumnsError,
    read_parquet,
    get_stored_columns,
)


class JobResult(NamedTuple):
    """Outcome of a run: `done`, or `refused` with nothing written. Column names are sorted."""

    job: str
    status: str
    input_columns: list[str]
    missing_columns: list[str]
    full_rows: int


def try_enrich(
    spark: SparkSession,
    input_dir: str,
    geocodes: Geocodes,
    districts: DataFrame,
    full_dir: str,
) -> JobResult:
    """Run `enrich` and return its status with the resulting row count of `full_dir`."""
    run = partial(enrich, spark, input_dir, geocodes, districts, full_dir)
    return _try_run_job(spark, "enrich", run, input_dir, full_dir)


def try_publish(spark: SparkSession, full_pattern: str, reports_dir: str) -> JobResult:
    """Run `publish` and return its status with the resulting row count of the detail table."""
    run = partial(publish, spark, full_pattern, FolderWarehouse(reports_dir))
    return _try_run_job(
        spark, "publish", run, full_pattern, f"{reports_dir}/{DETAIL_TABLE}"
    )


def _try_run_job(
    spark: SparkSession,
    job_name: str,
    run: Callable[[], object],
    input_path: str,
    full_dir: str,
) -> JobResult:
    try:
        run()
    except MissingColumnsError as error:
        status, input_columns, missing_columns = "refused", error.found, error.missing
    else:
        status, input_columns, missing_columns = (
            "done",
            get_stored_columns(spark, input_path),
            [],
        )
    output_exists = FileSystem(spark, full_dir).exists(full_dir)
    row_count = (
        read_parquet(spark, full_dir, ENRICHED_SCHEMA).count() if output_exists else 0
    )
    return JobResult(
        job_name, status, sorted(input_columns), sorted(missing_columns), row_count
    )
