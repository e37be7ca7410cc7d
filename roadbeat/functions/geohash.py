"""Encode and decode standard six-character geohashes as cells of an integer grid.

Six characters encode 30 interleaved bits: 15 of longitude and 15 of latitude. De-interleaving gives
the cell's column `x` (from the west) and row `y` (from the south); adjacent cells differ by one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The geohash alphabet, and the digits that Spark's `conv` uses for the same values in base 32.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

LENGTH = 6
AXIS_BITS = 15
GRID_SIZE = 1 << AXIS_BITS
CELL_WIDTH = 360 / GRID_SIZE
CELL_HEIGHT = 180 / GRID_SIZE

# Offsets (dx, dy) to the eight adjacent cells, including diagonals.
NEIGHBOUR_OFFSETS = tuple(
    (dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy
)


def is_valid_geohash(geohash: str = "geohash") -> Column:
    """Check whether a string is exactly six lowercase geohash characters; null for null input."""
    return F.col(geohash).rlike(rf"\A[{ALPHABET}]{{{LENGTH}}}\z")


def with_grid(frame: DataFrame, geohash: str = "geohash") -> DataFrame:
    """Add grid `x` and `y` for a valid geohash; a shorter one maps to its south-west cell."""
    digits = f"translate(rpad({geohash}, {LENGTH}, '0'), '{ALPHABET}', '{_BASE_32}')"

    def deinterleave(offset: int) -> Column:
        bits = (
            f"(shiftright(_code, {bit + offset}) & {1 << bit})"
            for bit in range(AXIS_BITS)
        )
        return F.expr(" | ".join(bits))

    # Keep this non-nullable, or a join on `x` and `y` would add null checks that decode the string
    # again for every bit.
    code = F.expr(f"coalesce(CAST(conv({digits}, 32, 10) AS BIGINT), 0)")
    return (
        frame.withColumn("_code", code)
        .withColumns({"x": deinterleave(1), "y": deinterleave(0)})
        .drop("_code")
    )


def with_geohash(frame: DataFrame, output_col: str) -> DataFrame:
    """Add the geohash of `latitude` and `longitude` as `output_col`.

    Points on a boundary belong to the cell to the north or east. The result is null for
    out-of-range coordinates and for (0, 0), which detectors send when they have no position fix.
    """
    is_valid = (
        "latitude >= -90 AND latitude < 90 AND longitude >= -180 AND longitude < 180"
        " AND (latitude != 0 OR longitude != 0)"
    )

    def cell_index(degrees: str, cell_size: float) -> Column:
        return F.expr(
            f"IF({is_valid}, floor({degrees} / {cell_size}D) + {GRID_SIZE // 2}, NULL)"
        )

    code = " | ".join(
        f"shiftleft(_x & {1 << bit}, {bit + 1}) | shiftleft(_y & {1 << bit}, {bit})"
        for bit in range(AXIS_BITS)
    )
    alphabet = F.split(F.lit(ALPHABET), "")
    digits = [
        F.expr(f"INT(shiftright(_code, {5 * position}) & 31)")
        for position in range(LENGTH)
    ]
    return (
        frame.withColumn("_x", cell_index("longitude", CELL_WIDTH))
        .withColumn("_y", cell_index("latitude", CELL_HEIGHT))
        .withColumn("_code", F.expr(code))
        .withColumn(
            output_col,
            F.concat(*(F.get(alphabet, digit) for digit in reversed(digits))),
        )
        .drop("_x", "_y", "_code")
    )


def geohash_centre(precision: str) -> list[Column]:
    """Return the centre `latitude` and `longitude` of a geohash with south-west cell `x`, `y`."""
    latitude = f"y * {CELL_HEIGHT}D - 90 + 90 / pow(2, (5 * {precision}) DIV 2)"
    longitude = f"x * {CELL_WIDTH}D - 180 + 180 / pow(2, (5 * {precision} + 1) DIV 2)"
    return [F.expr(f"{latitude} AS latitude"), F.expr(f"{longitude} AS longitude")]


def cell_polygon_ring() -> Column:
    """Return the closed, anticlockwise ring of [longitude, latitude] around cell `x`, `y`."""
    corners = (
        F.array(
            (F.col("x") + dx) * CELL_WIDTH - 180, (F.col("y") + dy) * CELL_HEIGHT - 90
        )
        for dx, dy in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    )
    return F.array(*corners)


def explode_offsets(offsets: tuple[tuple[int, int], ...]) -> Column:
    """Explode each row into one row per offset, with the columns `dx` and `dy`."""
    structs = ", ".join(f"struct({dx} AS dx, {dy} AS dy)" for dx, dy in offsets)
    return F.expr(f"inline(array({structs}))")


def neighbour_pairs(cells: DataFrame) -> DataFrame:
    """Return adjacent (`geohash`, `neighbour`) pairs in both directions; cells must be distinct."""
    grid = with_grid(cells.select("geohash"))
    return (
        grid.select("*", explode_offsets(NEIGHBOUR_OFFSETS))
        .selectExpr("geohash", "x + dx AS x", "y + dy AS y")
        .join(grid.withColumnRenamed("geohash", "neighbour"), ["x", "y"])
        .select("geohash", "neighbour")
    )
