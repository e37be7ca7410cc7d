"""Schemas of the monthly files, the input tables and the tables passed between jobs.

Timestamps are local times without a time zone, so no result depends on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_PLACE_STRUCT = (
    StructType().add("formatted_address", StringType()).add("place_type", StringType())
)

COLUMN_TYPES: dict[str, DataType] = {
    "date_time": TimestampNTZType(),
    "longitude": FloatType(),
    "latitude": FloatType(),
    "geohash": StringType(),
    "minimum_speed": IntegerType(),
    "maximum_speed": IntegerType(),
    "average_speed": IntegerType(),
    "number_of_vehicles": IntegerType(),
    "year": IntegerType(),
    "month": IntegerType(),
    "hour": IntegerType(),
    "district": StringType(),
    "coordinates": StringType(),
    "location": StringType(),
    "source_file": StringType(),
    "file_name": StringType(),
    "line_no": LongType(),
    "line_text": StringType(),
    "update_id": LongType(),
    "received_at": TimestampNTZType(),
    "lookup_id": LongType(),
    "fetched_at": TimestampNTZType(),
    "results": ArrayType(_PLACE_STRUCT),
}


def schema_of(*names: str) -> StructType:
    """Build a schema from the named columns, all nullable."""
    return StructType([StructField(name, COLUMN_TYPES[name]) for name in names])


MEASURES = ("minimum_speed", "maximum_speed", "average_speed", "number_of_vehicles")
CALENDAR_COLUMNS = ("year", "month", "hour")

# The eight fields of a monthly CSV file, in column order.
SOURCE_FIELDS = ("date_time", "longitude", "latitude", "geohash", *MEASURES)

# The publisher uses uppercase field names.
MONTHLY_FILE_SCHEMA = StructType(
    [StructField(name.upper(), COLUMN_TYPES[name]) for name in SOURCE_FIELDS]
)

PRE_PROCESSED_SCHEMA = schema_of(
    "date_time", *CALENDAR_COLUMNS, "latitude", "longitude", "geohash", *MEASURES
)
SITE_COLUMNS = ("district", "geohash", "coordinates", "location")
ENRICHED_SCHEMA = schema_of("date_time", *CALENDAR_COLUMNS, *MEASURES, *SITE_COLUMNS)

TABLE_SCHEMAS = {
    "readings": schema_of(*SOURCE_FIELDS, "source_file"),
    "csv_lines": schema_of("file_name", "line_no", "line_text"),
    "reading_updates": schema_of("update_id", "received_at", *SOURCE_FIELDS),
    "geocodes": schema_of("geohash", "fetched_at", "results"),
    "geocode_updates": schema_of("lookup_id", "geohash", "fetched_at", "results"),
    "address_points": StructType()
    .add("point_id", LongType())
    .add("latitude", DoubleType())
    .add("longitude", DoubleType())
    .add("formatted_address", StringType()),
    "districts": schema_of("district"),
}

# The years covered by the published data; jobs can override them with a parameter.
YEARS = (2020, 2021, 2022)
