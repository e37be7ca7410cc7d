"""End-to-end ingest, enrich and publish pipeline that can be restarted at any point."""

from pyspark.sql import DataFrame, SparkSession

from roadbeat.plans.core.enrich import Geocodes, enrich
from roadbeat.plans.core.ingest import IncrementalLoader
from roadbeat.plans.core.publish import DISTRICT, publish, get_reports_warehouse
from roadbeat.sources.landing import land_lines
from roadbeat.sources.monthly_files import ALL_FILES, MonthlyFiles
from roadbeat.sources.scratch import resolve_output_dir
from roadbeat.sources.sinks import Warehouse
from roadbeat.sources.tables import read_tables


def run_pipeline(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    geocodes: Geocodes,
    districts: DataFrame,
    files: MonthlyFiles = ALL_FILES,
    warehouse: Warehouse | None = None,
) -> dict[str, DataFrame]:
    """Refresh the five published tables from the files in `landing_dir` and return them.

    Steps share data only through `pre-processed` and `full` in `out_dir`, and any failure aborts
    the run. Rerun to recover: ingest loads only pending files and the other steps overwrite.
    """
    pre_processed_dir = f"{out_dir}/pre-processed"
    full_dir = f"{out_dir}/full"
    IncrementalLoader(spark, landing_dir, pre_processed_dir, files).run()
    enrich(spark, pre_processed_dir, geocodes, districts, full_dir)
    return publish(spark, full_dir, warehouse or get_reports_warehouse(spark, out_dir))


def run_files_to_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the five published tables from raw CSV lines and return the district report."""
    base_dir = resolve_output_dir(spark, out_dir)
    lines, geocodes, districts = read_tables(
        spark, data_dir, "csv_lines", "geocodes", "districts"
    )
    land_lines(ALL_FILES.lines_of(lines), f"{base_dir}/landing")
    return run_pipeline(spark, f"{base_dir}/landing", base_dir, geocodes, districts)[
        DISTRICT.name
    ]
