"""Strict loading that quarantines invalid lines instead of coercing their fields to null."""

import logging
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions import csv_fields
from roadbeat.plans.core.ingest import pre_process
from roadbeat.schema import MEASURES, SOURCE_FIELDS
from roadbeat.session import concurrently
from roadbeat.sources import sinks
from roadbeat.sources.monthly_files import ALL_FILES
from roadbeat.sources.scratch import materialize, resolve_output_dir
from roadbeat.sources.tables import read_lines_to_parse

log = logging.getLogger(__name__)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's typed fields and `verdict`: `accepted`, `skipped` or the first failed check.

    Headers and blank lines are skipped. `line_text` is retained only for invalid lines.
    """
    is_malformed = (
        F.size("fields") != len(SOURCE_FIELDS)
    ) | ~csv_fields.has_valid_quoting()
    verdict = (
        F.when(~csv_fields.is_data(), "skipped")
        .when(is_malformed, "bad_shape")
        .when(F.col("typed.date_time").isNull(), "bad_time")
        .when(F.col("geohash").isNull(), "no_geohash")
        .when(
            _is_invalid_decimal("longitude") | _is_invalid_decimal("latitude"),
            "bad_position",
        )
        .when(reduce(operator.or_, map(_is_invalid_integer, MEASURES)), "bad_measure")
        .otherwise("accepted")
    )
    is_invalid = ~F.col("verdict").isin("accepted", "skipped")
    return (
        csv_fields.with_field_texts(lines)
        .withColumn("typed", F.struct(*map(csv_fields.typed, SOURCE_FIELDS)))
        .withColumn("verdict", verdict)
        .withColumn("line_text", F.when(is_invalid, F.col("line_text")))
        .select(*lines.columns, "verdict", "typed.*")
    )


def _is_invalid_decimal(name: str) -> Column:
    return ~F.col(name).rlike(csv_fields.DECIMAL_PATTERN)


def _is_invalid_integer(name: str) -> Column:
    overflows = F.col(name).isNotNull() & F.col(f"typed.{name}").isNull()
    return overflows | ~F.col(name).rlike(csv_fields.INTEGER_PATTERN)


def load_with_quarantine(
    lines: DataFrame, table_dir: str, quarantine_dir: str
) -> DataFrame:
    """Overwrite the table with valid lines and the quarantine with invalid ones; return the latter.

    Raises if the accepted, rejected and skipped counts do not reconcile with the input line count.
    """
    # Parsing costs far more than materializing the result, so parse once for both tables.
    validated = materialize(validate_lines(lines))
    valid_rows = pre_process(validated.filter("verdict = 'accepted'"))
    invalid_rows = validated.filter("line_text IS NOT NULL").selectExpr(
        "file_name", "line_no", "verdict AS reason", "line_text"
    )
    num_accepted, quarantine, num_skipped, num_lines = concurrently(
        lines.sparkSession,
        lambda: sinks.overwrite(valid_rows, table_dir).count(),
        lambda: sinks.overwrite(invalid_rows, quarantine_dir),
        validated.filter("verdict = 'skipped'").count,
        lines.count,
    )
    num_rejected = quarantine.count()
    summary = f"{num_accepted} accepted, {num_rejected} rejected and {num_skipped} skipped of {num_lines} lines"
    if num_accepted + num_rejected + num_skipped != num_lines:
        raise RuntimeError(f"lines were lost or doubled: {summary}")
    log.info(summary)
    return quarantine


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the valid lines of the monthly files and return the rejected lines with a reason."""
    base_dir = f"{resolve_output_dir(spark, out_dir)}/strict"
    lines = ALL_FILES.lines_of(read_lines_to_parse(spark, data_dir))
    return load_with_quarantine(
        lines, f"{base_dir}/pre-processed", f"{base_dir}/quarantine"
    )
