"""Exact percentiles of integers with a small range, such as speeds in km/h.

Each group is reduced to a small histogram before the shuffle, so hot keys do not cause skew.
Window functions run over a key's distinct values rather than its raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F


def group_cumulative_histogram(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> GroupedData:
    """Add cumulative counts to a histogram (`keys`, `value_col`, `count`) and group it by key.

    Aggregate with `continuous_percentile` or `discrete_percentile`. The result includes the keys
    and their `row_count`.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return histogram.withColumns(
        {
            "_so_far": F.sum("count").over(cumulative),
            "row_count": F.sum("count").over(unbounded),
        }
    ).groupBy(*keys, "row_count")


def continuous_percentile(value_col: str, quantile: float) -> Column:
    """Return a group's linearly interpolated percentile at `quantile` (0 to 1)."""
    position = quantile * (F.col("row_count") - 1)
    lower = F.min(F.when(F.col("_so_far") > F.floor(position), F.col(value_col)))
    upper = F.min(F.when(F.col("_so_far") > F.ceil(position), F.col(value_col)))
    return lower + (upper.cast("double") - lower) * (position - F.floor(position))


def discrete_percentile(value_col: str, quantile: float) -> Column:
    """Return a group's smallest value whose cumulative distribution is at least `quantile`."""
    return F.min(
        F.when(F.col("_so_far") / F.col("row_count") >= quantile, F.col(value_col))
    )
