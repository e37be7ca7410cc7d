"""Per-month summaries of what each load wrote, so that empty loads do not go unnoticed."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.plans.core.ingest import IncrementalLoader
from roadbeat.schema import YEARS
from roadbeat.sources.landing import land_lines
from roadbeat.sources.monthly_files import MonthlyFiles
from roadbeat.sources.scratch import resolve_output_dir
from roadbeat.sources.tables import read_table


def load_with_summary(
    spark: SparkSession, landing_dir: str, table_dir: str, files: MonthlyFiles
) -> DataFrame:
    """Run an incremental load; return `status`, `files` and `saved_rows` per selected month.

    The status is `saved` if the month has files, even empty ones, and `no_file` otherwise.
    `saved_rows` is counted in the target table and excludes files ingested by earlier loads.
    """
    loader = IncrementalLoader(spark, landing_dir, table_dir, files)
    rows_per_file = loader.rows_of(loader.run()).groupBy("source_file").count()
    rows_per_period = rows_per_file.groupBy(
        files.period_of("source_file").alias("period")
    ).agg(F.sum("count").alias("saved_rows"))
    landed_by_period = files.by_period(loader.landed)
    file_counts = [len(landed_by_period.get(period, ())) for period in files.periods]
    selected_periods = spark.createDataFrame(
        pa.table({"period": files.periods, "files": file_counts})
    )
    return selected_periods.join(rows_per_period, "period", "left").selectExpr(
        "INT(left(period, 4)) AS year",
        "INT(right(period, 2)) AS month",
        "IF(files > 0, 'saved', 'no_file') AS status",
        "files",
        "coalesce(saved_rows, 0) AS saved_rows",
    )


def log_month_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = YEARS,
    months: Sequence[int] = range(1, 13),
    namings: Sequence[str] = ("readings_YYYYMM_NN.csv", "traffic_YYYYMM_NN.csv"),
) -> DataFrame:
    """Run one load per file naming pattern and return a per-month summary of each.

    All loads append to the same table and are numbered by `run_no`. A pattern the publisher does
    not use, such as the first default, produces a run in which every month is `no_file`.
    """
    base_dir = f"{resolve_output_dir(spark, out_dir)}/logged-loads"
    landing_dir = f"{base_dir}/landing"
    table_dir = f"{base_dir}/pre-processed"
    file_selections = [MonthlyFiles(years, months, pattern) for pattern in namings]
    land_lines(read_table(spark, data_dir, "csv_lines"), landing_dir)
    summaries = [
        load_with_summary(spark, landing_dir, table_dir, files).selectExpr(
            f"{run_no} AS run_no", "*"
        )
        for run_no, files in enumerate(file_selections, 1)
    ]
    return reduce(DataFrame.unionByName, summaries)
