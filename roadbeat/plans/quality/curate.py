"""Curated readings: all repairs and validation rules applied in one pass for downstream analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.measures import FAULT_CODE
from roadbeat.operators.site_hours import reduce_by_site_day
from roadbeat.plans.quality.repair import with_ordered_speeds, with_repaired_geohash
from roadbeat.plans.quality.validate import is_valid, build_standard_rules
from roadbeat.schema import MEASURES, SOURCE_FIELDS
from roadbeat.session import concurrently
from roadbeat.sources import sinks
from roadbeat.sources.month_tables import MONTH_COLUMN, with_month
from roadbeat.sources.scratch import materialize, resolve_output_dir
from roadbeat.sources.tables import read_table


def clean_readings(readings: DataFrame) -> DataFrame:
    """Repair geohashes and speeds, then deduplicate the readings and drop invalid ones.

    Repairs run first so that fixable rows pass validation and more duplicates are detected.
    `copies` counts the input rows merged into a reading; `repaired` is true if all needed repair.
    Readings with the detector fault code in any measure are also rejected.
    """
    repaired = (
        with_ordered_speeds(with_repaired_geohash(readings))
        .withColumn(
            "repaired", F.expr("swapped OR geohash IS DISTINCT FROM repaired_geohash")
        )
        .withColumn("geohash", F.col("repaired_geohash"))
    )
    return reduce_by_site_day(
        repaired.select(*SOURCE_FIELDS, "repaired"), _deduplicate_and_validate
    )


def _deduplicate_and_validate(repaired: DataFrame) -> DataFrame:
    rules = build_standard_rules() | {
        "fault_code": F.lit(FAULT_CODE).isin(*map(F.col, MEASURES))
    }
    return (
        repaired.groupBy(*SOURCE_FIELDS, "day_no")
        .agg(
            F.count("*").alias("copies"),
            F.bool_and("repaired").alias("repaired"),
            # Aggregating prevents predicate pushdown, which would repeat the repairs for each rule.
            F.bool_and(is_valid(rules)).alias("valid"),
        )
        .filter("valid")
        .drop("valid")
    )


def curate(readings: DataFrame, table_dir: str) -> DataFrame:
    """Write the curated readings partitioned by month and return reconciled monthly row counts.

    `input_rows` = `kept_rows` + `repeated_rows` + `rejected_rows`.
    `repaired_rows` is included in `kept_rows`.
    """
    curated = sinks.gathered(with_month(clean_readings(readings)), MONTH_COLUMN)
    table, input_counts = concurrently(
        readings.sparkSession,
        lambda: sinks.overwrite(curated, table_dir, MONTH_COLUMN),
        lambda: materialize(with_month(readings).groupBy(MONTH_COLUMN).count()),
    )
    return (
        table.unionByName(input_counts, allowMissingColumns=True)
        .groupBy(MONTH_COLUMN)
        .agg(
            F.expr("sum(count) AS input_rows"),
            F.expr("count(copies) AS kept_rows"),
            F.expr("count_if(repaired) AS repaired_rows"),
            F.expr("coalesce(sum(copies - 1), 0) AS repeated_rows"),
        )
        .withColumn("rejected_rows", F.expr("input_rows - kept_rows - repeated_rows"))
    )


def curate_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the repaired, validated, deduplicated readings and reconcile row counts by month."""
    readings = read_table(spark, data_dir, "readings")
    return curate(readings, f"{resolve_output_dir(spark, out_dir)}/curated-readings")
