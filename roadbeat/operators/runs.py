"""Run and gap detection (gaps and islands) in per-key hourly time series.

Window functions process at most one row per key and clock hour, so the cost of a hot site is
bounded by the time range rather than by its number of readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.functions.clock import epoch_hour_to_timestamp

# Hours are packed into one bitmap per block, which greatly reduces the shuffle size.
_BLOCK_HOURS = 60


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: Column, *aggs: Column
) -> DataFrame:
    """Merge each key's intervals (`first`, `last`) that are at most `max_gap` apart.

    Returns the keys, `first`, `last` and `aggs` computed over the merged rows.
    """
    window = Window.partitionBy(*keys).orderBy("first", "last")
    prev_max_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn("_opens", F.col("first") > prev_max_end + max_gap)
        .withColumn("_run", F.count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *aggs)
        .drop("_run")
    )


def find_long_runs(df: DataFrame, keys: Sequence[str], min_length: int) -> DataFrame:
    """Find each key's maximal runs (`first`, `last`) of at least `min_length` `hour_no` values."""
    boundary_mask = 1 | 1 << (_BLOCK_HOURS - 1)
    candidate_blocks = _build_hour_bitmaps(df, keys).filter(
        f"bit_count(bits) >= {min_length} OR (bits & {boundary_mask}) != 0"
    )
    runs = merge_intervals(
        _find_runs_within_blocks(candidate_blocks, keys), keys, F.lit(1)
    )
    return runs.filter(f"last - first + 1 >= {min_length}")


def find_long_gaps(df: DataFrame, keys: Sequence[str], min_length: int) -> DataFrame:
    """Find each key's interior gaps (`first`, `last`) of at least `min_length` `hour_no` values."""
    next_start = F.lead("first").over(Window.partitionBy(*keys).orderBy("first"))
    return (
        _find_runs_within_blocks(_build_hour_bitmaps(df, keys), keys)
        .withColumn("resumed", next_start)
        .filter(f"resumed - last > {min_length}")
        .selectExpr(*keys, "last + 1 AS first", "resumed - 1 AS last")
    )


def as_hour_spans(runs: DataFrame, length_col: str) -> DataFrame:
    """Replace epoch hours `first` and `last` with `first_hour`, `last_hour` and `length_col`."""
    return runs.withColumns(
        {
            "first_hour": epoch_hour_to_timestamp("first"),
            "last_hour": epoch_hour_to_timestamp("last"),
            length_col: F.expr("last - first + 1"),
        }
    ).drop("first", "last")


def _build_hour_bitmaps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(
        *keys, F.expr(f"hour_no - pmod(hour_no, {_BLOCK_HOURS}) AS block")
    ).agg(F.expr(f"bit_or(shiftleft(1L, INT(pmod(hour_no, {_BLOCK_HOURS})))) AS bits"))


def _find_runs_within_blocks(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    # A run starts at a set bit whose next lower bit is clear. After shifting the run down to bit 0,
    # adding 1 flips exactly the run's bits and the bit after them.
    return (
        bitmaps.withColumn("bit", F.expr(f"explode(sequence(0, {_BLOCK_HOURS - 1}))"))
        .filter("getbit(bits & ~shiftleft(bits, 1), bit) = 1")
        .withColumn("rest", F.expr("shiftright(bits, bit)"))
        .selectExpr(
            *keys,
            "block + bit AS first",
            "block + bit + bit_count(rest ^ (rest + 1)) - 2 AS last",
        )
    )
