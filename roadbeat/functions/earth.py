"""Coordinate and distance expressions for a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Check whether latitude and longitude are within their valid ranges; NaN is invalid."""
    return F.col(latitude).between(-90.0, 90.0) & F.col(longitude).between(
        -180.0, 180.0
    )


def has_known_position() -> Column:
    """Check whether a reading's coordinates are valid and not (0, 0), the "unknown" sentinel."""
    return is_valid_coordinate() & F.expr("latitude != 0 OR longitude != 0")


def haversine_distance_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine distance in metres between two points."""

    def haversine(a: str, b: str) -> Column:
        return F.sin(F.radians(F.col(b) - F.col(a)) / 2) ** 2

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_central_angle = haversine(lat_a, lat_b) + cos_lat_product * haversine(
        lon_a, lon_b
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(hav_central_angle, F.lit(1.0))))


def to_cartesian_m(
    latitude: str = "latitude", longitude: str = "longitude"
) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y`, `z` in metres, avoiding pole and date line edge cases."""
    parallel_radius = EARTH_RADIUS_M * F.cos(F.radians(latitude))
    return {
        "x": parallel_radius * F.cos(F.radians(longitude)),
        "y": parallel_radius * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_M * F.sin(F.radians(latitude)),
    }


def format_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Format coordinates as `latitude,longitude` for map dashboards; null if either is null."""
    return F.concat(
        _format_degrees(F.col(latitude)), F.lit(","), _format_degrees(F.col(longitude))
    )


def _format_degrees(degrees: Column) -> Column:
    # Near the equator and the prime meridian, casting to string gives scientific notation such as
    # `1.5E-4`, which map tools cannot parse.
    text = degrees.cast("string")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    digits = F.regexp_replace(text, r"0*E.*|[-.]", "")
    small_decimal = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    large_decimal = F.overlay(padded, F.lit("."), exponent + 2, 0)
    sign = F.when(degrees < 0, "-").otherwise("")
    fixed_point = F.concat(
        sign, F.when(exponent < 0, small_decimal).otherwise(large_decimal)
    )
    return F.when(text.contains("E"), fixed_point).otherwise(text)
