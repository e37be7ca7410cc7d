"""Refresh the district report incrementally from new files, without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts
from roadbeat.functions.measures import report_means, sum_and_count_aggs
from roadbeat.operators.grouping import sum_by_key
from roadbeat.plans.core.publish import DISTRICT
from roadbeat.plans.core.sites import compute_enriched_totals, load_readings_and_sites
from roadbeat.sources import sinks
from roadbeat.sources.scratch import materialize, resolve_output_dir
from roadbeat.sources.tables import read_or_create_table


def refresh_report_incrementally(
    readings: DataFrame,
    sites: DataFrame,
    batch_id: str,
    state_dir: str,
    report_dir: str,
) -> DataFrame:
    """Add readings from a batch of complete files to the stored report, and return the report.

    `state_dir` holds sums and counts per source file, district and month, so earlier readings are
    never reread. Totals already in the state are skipped, which makes reprocessing a file
    idempotent. `new_rows` counts the rows recorded under `batch_id`.
    """
    keys = ["source_file", *extract_time_parts(*DISTRICT.calendar_keys)]
    batch_df = compute_enriched_totals(readings, sites, keys, sum_and_count_aggs())
    batch_df = batch_df.withColumn("delivery", F.lit(batch_id))

    existing_df = read_or_create_table(
        readings.sparkSession, state_dir, batch_df.schema
    )
    join_conditions = [
        batch_df[key].eqNullSafe(existing_df[key])
        for key in ("source_file", *DISTRICT.keys)
    ]
    state_df = sinks.append(
        batch_df.join(existing_df, join_conditions, "left_anti"), state_dir
    )

    new_row_count = F.when(F.col("delivery") == batch_id, F.col("row_count")).otherwise(
        0
    )
    totals_df = sum_by_key(
        state_df.withColumn("new_rows", new_row_count).drop("source_file", "delivery"),
        DISTRICT.keys,
    )
    report_df = totals_df.select(
        *DISTRICT.keys, "row_count", "new_rows", *report_means()
    )
    return sinks.overwrite(report_df, report_dir)


def refresh_district_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    new_files: str = "traffic_202212",
) -> DataFrame:
    """Build the district report from historical files, then add the new files, including late rows.

    `new_files` is the file name prefix that identifies the new files.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    state_dir = f"{output_dir}/district-totals"
    report_dir = f"{output_dir}/district-report"
    readings, sites = load_readings_and_sites(spark, data_dir)
    sites = materialize(sites.select("geohash", "district"))
    is_new = F.col("source_file").startswith(new_files)
    refresh_report_incrementally(
        readings.filter(~is_new), sites, "history", state_dir, report_dir
    )
    return refresh_report_incrementally(
        readings.filter(is_new), sites, new_files, state_dir, report_dir
    )
