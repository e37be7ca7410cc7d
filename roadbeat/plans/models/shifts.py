"""Detect persistent level shifts in a site's traffic, such as after a new road or lane closure.

Levels are on a log scale, with one row per site-day, so the date range bounds every window's size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadbeat.functions.clock import epoch_day_to_month_index
from roadbeat.operators.site_hours import build_daily_vehicle_arrays
from roadbeat.plans.models.city_index import (
    compute_city_levels,
    filter_measured_counts,
    compute_site_levels,
)
from roadbeat.schema import YEARS
from roadbeat.sources.scratch import ScratchTable, materialize
from roadbeat.sources.tables import read_table

# Floor on the standard deviation of daily levels, since a short series can understate the noise.
_MIN_NOISE = 0.03

# A site whose estimate of the city level is this far from the median gets half the weight.
_AMBIGUOUS_GAP = 0.1


@dataclass(frozen=True)
class ShiftThresholds:
    """Thresholds that a change must meet to be reported as a shift.

    Each side must have `min_days` observed days and span `min_span_days`, including half of any
    reporting gap between the two. They must differ by a factor of `min_ratio` and by `min_score`
    standard errors.
    """

    min_ratio: float = 1.25
    min_score: float = 6.0
    min_days: int = 4
    min_span_days: int = 28


def traffic_shifts(
    readings: DataFrame,
    thresholds: ShiftThresholds = ShiftThresholds(),
    years: Sequence[int] = YEARS,
) -> DataFrame:
    """Return one row per persistent shift: `geohash`, `shift_date` and `level_ratio` (new / old).

    The change happened after `last_old_date` and by `shift_date`, the first day observed at the new
    level. `days_before` and `days_after` count the days observed at each level. Temporary changes
    and their reversals are excluded, which also rules out site-specific seasonality.
    """
    site_days = _subtract_city_baseline(
        compute_site_levels(
            build_daily_vehicle_arrays(filter_measured_counts(readings, years))
        )
    )
    segments = _drop_short_segments(
        _estimate_segment_levels(_assign_segments(site_days, thresholds)),
        thresholds.min_span_days,
    )
    return _find_persistent_shifts(segments, math.log(thresholds.min_ratio)).selectExpr(
        "geohash",
        "date_from_unix_date(first) AS shift_date",
        "date_from_unix_date(old.last) AS last_old_date",
        "exp(level - old.level) AS level_ratio",
        "old.days AS days_before",
        "days AS days_after",
    )


def _subtract_city_baseline(site_levels: DataFrame) -> DataFrame:
    """Subtract the leave-one-out city level from each site-day's `level`; add its `weight` in days.

    A site is excluded from its own baseline, or in a small city it would mask its own shift. The
    daily baseline is shrunk toward the other sites' monthly level with the weight of one site-day,
    and that monthly level is weakly shrunk toward an average month.
    """
    weighted = site_levels.filter("seen > 0").withColumn("weight", F.expr("seen / 24"))
    robust_weight = (
        f"coalesce(weight / (1 + pow((view - city_level) / {_AMBIGUOUS_GAP}, 2)), 0)"
    )
    # Both broadcast tables have one row per day of the selected years.
    contributions = weighted.join(
        F.broadcast(materialize(compute_city_levels(site_levels))), "day_no"
    ).selectExpr("*", f"{robust_weight} AS trust", "coalesce(trust * view, 0) AS vote")
    month_window = Window.partitionBy(epoch_day_to_month_index())
    site_month_window = Window.partitionBy("geohash", epoch_day_to_month_index())
    daily_totals = (
        contributions.groupBy("day_no")
        .agg(F.sum("trust").alias("day_trust"), F.sum("vote").alias("day_vote"))
        .withColumn("month_trust", F.sum("day_trust").over(month_window))
        .withColumn("month_vote", F.sum("day_vote").over(month_window))
    )
    monthly_baseline = (F.col("month_vote") - F.sum("vote").over(site_month_window)) / (
        F.col("month_trust") - F.sum("trust").over(site_month_window) + 0.1
    )
    adjusted_level = (
        "level - (day_vote - vote + of_month) / (day_trust - trust + 1) AS level"
    )
    return (
        contributions.join(F.broadcast(daily_totals), "day_no")
        .repartition("geohash")
        .withColumn("of_month", monthly_baseline)
        .selectExpr("geohash", "day_no", "weekend", "weight", adjusted_level)
    )


def _estimate_segment_levels(site_days: DataFrame) -> DataFrame:
    """Return each segment's `first` and `last` day, number of `days` and `level`.

    A site's baselines are means over all its days, so if its weekends fall mostly on one side of a
    shift, they absorb part of it. This appears as a weekend offset within each segment, which is
    estimated and removed.
    """

    def mean_level(condition: str) -> Column:
        return F.expr(
            f"sum(IF({condition}, weight * level, NULL)) / sum(IF({condition}, weight, NULL))"
        )

    site_window = Window.partitionBy("geohash")
    weight = F.expr("weekends * (weight - weekends) / weight")
    weekend_offset = F.try_divide(
        F.sum(weight * F.expr("at_weekends - on_weekdays")).over(site_window),
        F.sum(weight).over(site_window),
    )
    return (
        site_days.groupBy("geohash", "segment")
        .agg(
            F.expr("min(day_no) AS first"),
            F.expr("max(day_no) AS last"),
            F.expr("count(*) AS days"),
            F.expr("sum(weight) AS weight"),
            F.expr("sum(IF(weekend, weight, 0)) AS weekends"),
            mean_level("true").alias("level"),
            mean_level("weekend").alias("at_weekends"),
            mean_level("NOT weekend").alias("on_weekdays"),
        )
        .withColumn("offset", weekend_offset)
        .withColumn("level", F.expr("level - coalesce(offset, 0) * weekends / weight"))
    )


def _drop_short_segments(segments: DataFrame, min_span_days: int) -> DataFrame:
    """Drop segments shorter than `min_span_days`, counting half the reporting gap on each side."""
    site_window = Window.partitionBy("geohash").orderBy("first")
    first, last = F.col("first"), F.col("last")
    start = (first + F.coalesce(F.lag(last).over(site_window), first - 1)) / 2
    end = (last + F.coalesce(F.lead(first).over(site_window), last + 1)) / 2
    return segments.withColumn("span", end - start).filter(
        F.col("span") >= min_span_days
    )


def _find_persistent_shifts(segments: DataFrame, min_step: float) -> DataFrame:
    """Find segments that shift to an unseen level and never revert to the previous (`old`) one."""

    def has_similar_level(levels_col: str, level_col: str) -> Column:
        return F.exists(
            levels_col, lambda other: F.abs(other - F.col(level_col)) < min_step / 2
        )

    site_window = Window.partitionBy("geohash").orderBy("first")
    past_window = site_window.rowsBetween(Window.unboundedPreceding, -2)
    future_window = site_window.rowsBetween(1, Window.unboundedFollowing)
    return (
        segments.select(
            "*",
            F.lag(F.struct("last", "days", "level")).over(site_window).alias("old"),
            F.collect_list("level").over(past_window).alias("past"),
            F.collect_list("level").over(future_window).alias("future"),
        )
        .filter(f"abs(level - old.level) >= {min_step}")
        .filter(
            ~has_similar_level("future", "old.level")
            & ~has_similar_level("past", "level")
        )
    )


def _assign_segments(site_days: DataFrame, thresholds: ShiftThresholds) -> DataFrame:
    """Add `segment` by binary segmentation: repeatedly split at the best change point."""
    pending_days = site_days.withColumn("segment", F.lit(""))
    finalized = []
    while True:
        splits = ScratchTable(
            _with_best_change_point(pending_days, thresholds), open=F.count("cut")
        )
        finalized.append(splits.rows.filter("cut IS NULL").drop("cut"))
        pending_days = splits.rows.filter("cut IS NOT NULL").selectExpr(
            *site_days.columns, "segment || IF(day_no < cut, '<', '>') AS segment"
        )
        if not splits.measures["open"]:
            return reduce(DataFrame.unionByName, finalized)


def _with_best_change_point(
    site_days: DataFrame, thresholds: ShiftThresholds
) -> DataFrame:
    """Add `cut`, each segment's highest-scoring change point, or null if none meets `thresholds`.

    Each day is evaluated as the start of a step change, using a least-squares fit with separate
    weekday and weekend levels. Running sums compute all of these fits in one pass.
    """
    segment_window = Window.partitionBy("geohash", "segment")
    preceding_window = segment_window.orderBy("day_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    day_types = (F.col("weekend"), ~F.col("weekend"))

    def mean_level(is_day_type: Column) -> Column:
        weight = F.when(is_day_type, F.col("weight"))
        total = F.sum(weight * F.col("level")).over(segment_window)
        return F.when(is_day_type, total / F.sum(weight).over(segment_window))

    def effective_sample_size(is_day_type: Column) -> Column:
        weight = F.sum(F.when(is_day_type, F.col("weight")))
        weight_before = weight.over(preceding_window)
        total_weight = weight.over(segment_window)
        return F.coalesce(
            weight_before * (total_weight - weight_before) / total_weight, F.lit(0)
        )

    # Require only half the minimum step, since other change points on either side may dilute it.
    meets_thresholds = F.expr(
        f"least(n_old, n - n_old) >= {thresholds.min_days} AND score >= {thresholds.min_score}"
        f" AND abs(step) >= {math.log(thresholds.min_ratio) / 2}"
    )
    change_point = F.max_by("day_no", F.when(meets_thresholds, F.col("score"))).over(
        segment_window
    )
    return (
        site_days.withColumn(
            "deviation", F.col("level") - F.coalesce(*map(mean_level, day_types))
        )
        .withColumns(
            {
                "n": F.count("*").over(segment_window),
                "n_old": F.count("*").over(preceding_window),
                "sum_old": F.sum(F.expr("weight * deviation")).over(preceding_window),
                "evidence": effective_sample_size(day_types[0])
                + effective_sample_size(day_types[1]),
                "variance": F.avg(F.expr("weight * deviation * deviation")).over(
                    segment_window
                ),
            }
        )
        .selectExpr(
            "*",
            "try_divide(-sum_old, evidence) AS step",
            "step * step * evidence AS explained",
            f"sqrt(explained / greatest(variance - explained / n, {_MIN_NOISE**2}D)) AS score",
        )
        .select(*site_days.columns, change_point.alias("cut"))
    )


def detect_traffic_shifts(
    spark: SparkSession, data_dir: str, years: Sequence[int] = YEARS
) -> DataFrame:
    """Find the dates of persistent level shifts in each site's traffic.

    The site's daily and weekly patterns and citywide seasonality are removed first.
    """
    return traffic_shifts(read_table(spark, data_dir, "readings"), years=years)
