"""Means of the four measures, computed from partial sums and counts.

Unlike means, sums and counts are additive across sites, files and batches. Jobs pre-aggregate the
readings into these totals and divide only at the end.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output column name for each measure's mean, in report column order.
MEAN_NAMES = {
    "number_of_vehicles": "avg_number_of_vehicles",
    "minimum_speed": "avg_minimum_speed_km_h",
    "maximum_speed": "avg_maximum_speed_km_h",
    "average_speed": "avg_average_speed_km_h",
}

# Traffic below this speed in km/h is classified as slow.
SLOW_SPEED_KM_H = 30

# Sentinel value that a faulty detector sends instead of a measurement.
FAULT_CODE = 255


def sum_and_count_aggs(measures: Iterable[str] = MEAN_NAMES) -> list[Column]:
    """Build aggregates: `row_count`, and `sum_MEASURE` and `n_MEASURE` (non-nulls) per measure."""
    aggs = [F.expr("count(*) AS row_count")]
    for measure in measures:
        aggs.append(F.expr(f"sum({measure}) AS sum_{measure}"))
        aggs.append(F.expr(f"count({measure}) AS n_{measure}"))
    return aggs


def mean_from_totals(measure: str) -> Column:
    """Compute a measure's mean from its sum and count; null if it has no values."""
    return F.expr(f"try_divide(sum_{measure}, n_{measure})")


def count_weighted_mean(value: str) -> Column:
    """Build an aggregate for the mean of `value`, weighted by each row's `count` of readings."""
    return F.expr(
        f"sum(DOUBLE({value}) * count) / sum(count) FILTER (WHERE {value} IS NOT NULL)"
    )


def report_means() -> list[Column]:
    """Compute the four report means from their sums and counts."""
    return [
        mean_from_totals(measure).alias(name) for measure, name in MEAN_NAMES.items()
    ]


def has_moving_traffic() -> Column:
    """Check whether speed and vehicle count are positive, as vehicle-weighted means require."""
    return F.expr("average_speed > 0 AND number_of_vehicles > 0")


def vehicle_total_aggs() -> list[Column]:
    """Build aggregates: `row_count`, `vehicles` and the vehicle-weighted `speed_sum`."""
    return [
        F.expr("count(*) AS row_count"),
        F.expr("sum(number_of_vehicles) AS vehicles"),
        F.expr("sum(DOUBLE(average_speed) * number_of_vehicles) AS speed_sum"),
    ]
