"""Parse CSV lines in the `line_text` column, with no limit on length or field count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.schema import COLUMN_TYPES, SOURCE_FIELDS

TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A-?[0-9]+\z"

DEFAULT_FIELD_POSITIONS = tuple(range(len(SOURCE_FIELDS)))

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)"'


def is_header() -> Column:
    """Check whether a line's first field is `date_time` (case-insensitive)."""
    return _starts_with_non_digit() & _line().rlike(r'(?i)\A("?)date_time\1(?:,|\z)')


def is_blank() -> Column:
    """Check whether a line is empty or contains only whitespace."""
    return _starts_with_non_digit() & _line().rlike(r"\A\s*+\z")


def is_data() -> Column:
    """Check whether a line is neither a header nor blank."""
    return ~(is_blank() | is_header())


def has_valid_quoting() -> Column:
    """Check whether quotes only enclose whole fields, with inner quotes escaped by doubling."""
    field_pattern = f'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
    return ~_line().contains('"') | _line().rlike(
        rf"\A{field_pattern}(?:,{field_pattern})*+\z"
    )


def parse_csv_fields() -> Column:
    """Split a line into an array of unquoted fields."""
    # Lines never contain a newline, so it can safely replace each unquoted comma as the delimiter.
    comma_and_field = rf",(?:{_QUOTED_FIELD_PATTERN}(?=,|\z)|([^,]*+))"
    delimited = F.regexp_replace(
        F.concat(F.lit(","), _line()), comma_and_field, "\n$1$2"
    )
    unquoted = F.split(F.regexp_replace(F.substr(delimited, F.lit(2)), '""', '"'), "\n")
    return F.when(_line().contains('"'), unquoted).otherwise(F.split(_line(), ","))


def with_field_texts(
    lines: DataFrame, places: Sequence[Column | int] = DEFAULT_FIELD_POSITIONS
) -> DataFrame:
    """Add the `fields` array and a string column per source field, using the indices in `places`.

    Empty or missing fields become null.
    """
    field_columns = {
        name: F.nullif(F.get("fields", position), F.lit(""))
        for name, position in zip(SOURCE_FIELDS, places, strict=True)
    }
    return lines.withColumn("fields", parse_csv_fields()).withColumns(field_columns)


def typed(name: str) -> Column:
    """Cast the string column `name` to its schema type; unparseable values become null."""
    value = F.col(name).try_cast(COLUMN_TYPES[name])
    if name == "date_time":
        value = F.when(F.col(name).rlike(TIMESTAMP_PATTERN), value)
    return value.alias(name)


def _line() -> Column:
    return F.col("line_text")


def _starts_with_non_digit() -> Column:
    """Cheap pre-check that is false for nearly every line, short-circuiting the regex match."""
    return ~F.substring(_line(), 1, 1).between("0", "9")
