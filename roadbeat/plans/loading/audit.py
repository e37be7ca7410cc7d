"""Pre-load and post-load audits of the monthly files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.operators.grouping import sum_by_key
from roadbeat.operators.site_hours import reduce_by_site_day
from roadbeat.schema import SOURCE_FIELDS
from roadbeat.sources.monthly_files import ALL_FILES, MonthlyFiles
from roadbeat.sources.tables import read_table


def audit_deliveries(lines: DataFrame, files: MonthlyFiles = ALL_FILES) -> DataFrame:
    """Count files, invalid headers and lines for each expected month.

    `dated_lines` start with a year and month; `foreign_lines` are dated outside their file's month.
    """
    is_header_sql = (
        rf"line_no = 1 AND line_text RLIKE r'(?i)\A{','.join(SOURCE_FIELDS)}\z'"
    )
    line_period_sql = (
        r"""replace(regexp_extract(line_text, r'\A"?([0-9]{4}-[0-9]{2})'), '-')"""
    )
    period_counts = (
        lines.groupBy("file_name", F.expr(f"{line_period_sql} AS dated"))
        .agg(
            F.expr("count(*) AS lines"), F.expr(f"count_if({is_header_sql}) AS headers")
        )
        .transform(files.lines_of)
        .withColumn("period", files.period_of("file_name"))
        .groupBy("period")
        .agg(
            F.expr("count(DISTINCT file_name) AS files"),
            F.expr("count(DISTINCT file_name) - sum(headers) AS bad_headers"),
            F.expr("sum(lines) AS line_count"),
            F.expr("sum(IF(dated != '', lines, 0)) AS dated_lines"),
            F.expr("sum(IF(dated NOT IN ('', period), lines, 0)) AS foreign_lines"),
        )
    )
    zero_counts = [F.expr(f"0L AS {name}") for name in period_counts.columns[1:]]
    periods = F.explode(F.split(F.lit(",".join(files.periods)), ","))
    expected_periods = lines.sparkSession.range(1, numPartitions=1).select(
        periods.alias("period"), *zero_counts
    )
    return sum_by_key(
        period_counts.unionByName(expected_periods), ["period"]
    ).selectExpr(
        "INT(left(period, 4)) AS year",
        "INT(right(period, 2)) AS month",
        *period_counts.columns[1:],
    )


def audit_loads(readings: DataFrame, files: MonthlyFiles = ALL_FILES) -> DataFrame:
    """Count rows, loads and late-arriving rows (from earlier months) per `source_file`.

    `times_loaded` is the minimum occurrence count among the file's distinct rows. `late_rows` is
    null if no month can be parsed from the file name.
    """
    monthly_counts = (
        readings.select("source_file", *SOURCE_FIELDS)
        .transform(reduce_by_site_day, lambda df: df.groupBy(*df.columns).count())
        .groupBy(
            "source_file", F.expr("year(date_time) * 100 + month(date_time) AS dated")
        )
        .agg(
            F.expr("sum(count) AS rows"),
            F.expr("count(*) AS kinds"),
            F.expr("min(count) AS rarest"),
        )
    )
    return (
        monthly_counts.withColumn("period", files.period_of("source_file").cast("int"))
        .groupBy("source_file")
        .agg(
            F.expr("sum(rows) AS row_count"),
            F.expr("sum(kinds) AS distinct_rows"),
            F.expr("min(rarest) AS times_loaded"),
            F.expr("sum(nvl2(period, IF(dated < period, rows, 0), NULL)) AS late_rows"),
        )
    )


def audit_monthly_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a delivery for missing months, invalid headers and lines from other months."""
    return audit_deliveries(read_table(spark, data_dir, "csv_lines"))


def audit_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which files were loaded more than once and which contained late-arriving rows."""
    return audit_loads(read_table(spark, data_dir, "readings"))
