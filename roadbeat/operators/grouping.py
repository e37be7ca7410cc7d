"""Aggregations that use map-side partial aggregation to avoid skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns, preserving their names."""
    sums = [F.expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by`; nulls rank lowest."""
    value_cols = ", ".join(name for name in df.columns if name not in keys)
    return (
        df.groupBy(*keys)
        .agg(
            F.expr(
                f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS latest"
            )
        )
        .select(*(name if name in keys else f"latest.{name}" for name in df.columns))
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_col: str, *aggs: Column
) -> DataFrame:
    """Add group-level aggregates to each row with a non-null key. `df` is read twice.

    A window or plain join would send a whole group to one task. Instead, rows are salted into 64
    shards by the hash of `salt_col`, and the aggregates are replicated to each non-empty shard.
    """
    salted = df.withColumn("_shard", F.pmod(F.hash(salt_col), F.lit(64)))
    aggregated = salted.groupBy(key).agg(
        *aggs, F.expr("bit_or(shiftleft(1L, _shard)) AS _in_use")
    )
    shards = F.expr(
        "explode(filter(sequence(0, 63), shard -> getbit(_in_use, shard) = 1))"
    )
    replicated = aggregated.withColumn("_shard", shards).drop("_in_use")
    return salted.join(replicated, [key, "_shard"]).drop("_shard")
