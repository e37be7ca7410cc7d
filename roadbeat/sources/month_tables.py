"""Tables partitioned by calendar month, so jobs read and rewrite only the months they need."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTH_COLUMN = "month_start"


def with_month(df: DataFrame, time_column: str = "date_time") -> DataFrame:
    """Add the partition column: `time_column` truncated to the month, or null if it is null."""
    return df.withColumn(MONTH_COLUMN, F.trunc(time_column, "month"))


def filter_affected_months(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Filter `table` to the non-null months in `changes`, pruning all other partitions.

    The months are collected into a literal filter whose size is bounded by the date range, not by
    the data volume.
    """
    month = F.col(MONTH_COLUMN).cast("string")
    return table.filter(
        month.isin([row[0] for row in changes.select(month).distinct().collect()])
    )
