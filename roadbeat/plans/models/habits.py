"""Per-site baselines by time slot (hour and day type), used as inputs to the models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.functions.clock import NUM_TIME_SLOTS


def compute_slot_means(
    df: DataFrame,
    value: Column,
    weight: Column | None = None,
    keys: Sequence[str] = ("geohash",),
) -> DataFrame:
    """Return the number of `rows` and optionally weighted `mean` of `value` per key and `slot`."""
    mean = F.avg(value) if weight is None else F.sum(value * weight) / F.sum(weight)
    return df.groupBy(*keys, "slot").agg(F.count("*").alias("rows"), mean.alias("mean"))


def compute_slot_baselines(
    slot_means: DataFrame,
    keys: Sequence[str] = ("geohash",),
    prior_weight: float = 0.25,
) -> DataFrame:
    """Return each key's number of `rows`, `overall` mean and `usual`, an array of slot baselines.

    Takes the output of `compute_slot_means`. Each slot is shrunk toward that hour's mean across
    both day types, which is in turn shrunk toward the overall mean. Each prior counts as
    `prior_weight` rows, so every slot has a value, even one with no observations.
    """

    def smoothed_mean(prior: Column, *slots: Column) -> Column:
        total = sum((slot["total"] for slot in slots), prior_weight * prior)
        return total / sum((slot["rows"] for slot in slots), F.lit(prior_weight))

    def slot_baseline(slot: Column, other_day_type_slot: Column) -> Column:
        return smoothed_mean(
            smoothed_mean(F.col("overall"), slot, other_day_type_slot), slot
        )

    def get_slot_totals(slot_index: Column) -> Column:
        return F.coalesce(
            F.try_element_at("seen", slot_index), F.expr("(0L AS rows, 0D AS total)")
        )

    other_day_type_slots = F.concat(F.slice("slots", 25, 24), F.slice("slots", 1, 24))
    return (
        slot_means.withColumn("total", F.col("mean") * F.col("rows"))
        .groupBy(*keys)
        .agg(
            F.expr(
                "map_from_entries(collect_list((slot, struct(rows, total)))) AS seen"
            ),
            F.expr("sum(total) / sum(rows) AS overall"),
            F.expr("sum(rows) AS rows"),
        )
        .withColumn(
            "slots",
            F.transform(
                F.sequence(F.lit(0), F.lit(NUM_TIME_SLOTS - 1)), get_slot_totals
            ),
        )
        .select(
            *keys,
            "rows",
            "overall",
            F.zip_with("slots", other_day_type_slots, slot_baseline).alias("usual")
        )
    )
