"""Header-based column mapping for deliveries whose column order varies between files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions import csv_fields
from roadbeat.functions.text import ascii_lower
from roadbeat.operators.lookup import Lookup
from roadbeat.schema import SOURCE_FIELDS
from roadbeat.session import concurrently
from roadbeat.sources import sinks
from roadbeat.sources.monthly_files import ALL_FILES, MonthlyFiles
from roadbeat.sources.scratch import resolve_output_dir
from roadbeat.sources.tables import read_lines_to_parse

log = logging.getLogger(__name__)


def parse_header_layouts(lines: DataFrame) -> DataFrame:
    """Return the column layout of each file that starts with a header.

    `places` holds the zero-based index of each source field's first occurrence, or -1 if missing.
    `width` is the number of columns in the header.
    """
    positions = [
        F.array_position("names", name).cast("int") - 1 for name in SOURCE_FIELDS
    ]
    return (
        lines.filter("line_no = 1")
        .filter(csv_fields.is_header())
        .withColumn("names", F.transform(csv_fields.parse_csv_fields(), ascii_lower))
        .select(
            "file_name",
            F.array(*positions).alias("places"),
            F.size("names").alias("width"),
        )
    )


def load_by_header(
    lines: DataFrame, table_dir: str, report_dir: str, files: MonthlyFiles = ALL_FILES
) -> DataFrame:
    """Write and return the typed rows; log and write a report of files with nonstandard headers.

    Files that do not start with a header use the default column order. Later headers are skipped.
    """
    lines = files.lines_of(lines)
    layouts = Lookup(parse_header_layouts(lines), ["file_name"])
    positions = [
        F.coalesce(F.get("places", default_pos), F.lit(default_pos))
        for default_pos in csv_fields.DEFAULT_FIELD_POSITIONS
    ]
    typed_rows = (
        layouts.join(lines.filter(csv_fields.is_data()), "left")
        .transform(csv_fields.with_field_texts, positions)
        .select("file_name", "line_no", *map(csv_fields.typed, SOURCE_FIELDS))
    )
    table, _ = concurrently(
        lines.sparkSession,
        lambda: sinks.overwrite(typed_rows, table_dir),
        lambda: _report_nonstandard_headers(layouts.table, report_dir),
    )
    return table


def _report_nonstandard_headers(layouts: DataFrame, report_dir: str) -> None:
    default_positions = list(csv_fields.DEFAULT_FIELD_POSITIONS)
    nonstandard = layouts.filter(
        (F.col("places") != F.lit(default_positions))
        | (F.col("width") != len(default_positions))
    )
    # Safe to collect: the naming pattern allows at most 100 files per month.
    for file_name, positions, num_columns in sorted(
        sinks.overwrite(nonstandard, report_dir).collect()
    ):
        field_positions = {
            field: pos for field, pos in zip(SOURCE_FIELDS, positions) if pos >= 0
        }
        log.warning(
            "%s has an unusual header of %d columns: %s",
            file_name,
            num_columns,
            field_positions,
        )


def ingest_by_header_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the monthly files, mapping columns by header name to handle reordered columns."""
    base_dir = resolve_output_dir(spark, out_dir)
    lines = read_lines_to_parse(spark, data_dir)
    return load_by_header(
        lines, f"{base_dir}/typed-lines", f"{base_dir}/unusual-headers"
    )
