"""Temporal operators: version histories (SCD Type 2) and as-of joins.

A hot key may have any number of rows, so no window spans all rows of a key. Rows are sorted
within each key and day, and windows across days see only one summary row per day.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadbeat.functions.clock import day_of


def as_of_join(
    events: DataFrame, changes: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Add to each event the `value` of its key's latest change at or before its `time`, or null.

    `changes` must have non-null `key`, `time` and `value` columns, and one row per key and time.
    `events` is scanned twice, so it should be materialized.
    """
    events = events.withColumn("_day", day_of(time))
    changes = changes.select(key, time, value, day_of(time).alias("_day"))
    earlier_days = _preceding_rows_window(Window.partitionBy(key).orderBy("_day"))
    opening_values = (
        changes.unionByName(events.select(key, "_day"), allowMissingColumns=True)
        .groupBy(key, "_day")
        .agg(F.max_by(value, time).alias(value))
        .withColumn(value, F.last(value, ignorenulls=True).over(earlier_days))
        .filter(F.col(value).isNotNull())
    )
    # Nulls sort first, so the opening value starts the day and changes precede events on ties.
    fill_window = (
        Window.partitionBy(key, "_day")
        .orderBy(time, "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        events.withColumn("_is_event", F.lit(True))
        .unionByName(changes, allowMissingColumns=True)
        .unionByName(opening_values, allowMissingColumns=True)
        .withColumn(value, F.last(value, ignorenulls=True).over(fill_window))
        .filter("_is_event")
        .drop("_day", "_is_event")
    )


def build_version_history(
    changes: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Collapse each key's consecutive equal values into numbered versions.

    `changes` is as for `as_of_join`. Returns `key`, `version_no` (from 1), `value`, `valid_from`
    and `valid_to`, which is the next version's start, or null for the current version.
    """
    in_day = Window.partitionBy(key, "_day").orderBy(time)
    # Keep each day's first row for now; it is dropped below if it repeats the last closing value.
    version_starts = (
        changes.select(key, time, value, day_of(time).alias("_day"))
        .withColumn("_before", F.lag(value).over(in_day))
        .filter(f"{value} IS DISTINCT FROM _before")
        .withColumns(
            {"_no": F.row_number().over(in_day), "_next": F.lead(time).over(in_day)}
        )
    )
    by_day = Window.partitionBy(key).orderBy("_day")
    earlier_days = _preceding_rows_window(by_day)
    later_days = _preceding_rows_window(Window.partitionBy(key).orderBy(F.desc("_day")))
    daily_summary = (
        version_starts.groupBy(key, "_day")
        .agg(
            F.count("*").alias("starts"),
            F.min(F.struct(time, value, "_next")).alias("opening"),
            F.max_by(value, time).alias("closing"),
        )
        .withColumn("before", F.lag("closing").over(by_day))
        .withColumn("_continued", F.expr(f"INT(opening.{value} <=> before)"))
        .withColumn(
            "first_change", F.expr(f"IF(_continued = 1, opening._next, opening.{time})")
        )
        .select(
            key,
            "_day",
            "_continued",
            F.sum(F.expr("starts - _continued"))
            .over(earlier_days)
            .alias("_earlier_versions"),
            F.min("first_change").over(later_days).alias("_later_change"),
        )
    )
    return (
        version_starts.join(daily_summary, [key, "_day"])
        .filter("_no > _continued")
        .selectExpr(
            key,
            "INT(coalesce(_earlier_versions, 0) + _no - _continued) AS version_no",
            value,
            f"{time} AS valid_from",
            "coalesce(_next, _later_change) AS valid_to",
        )
    )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
