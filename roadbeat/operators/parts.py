"""High-cardinality aggregations with bounded partition sizes.

By default, Spark runs a partial aggregation in each scan task. Scan tasks are sized by compressed
bytes, so one may hold tens of millions of readings while barely reducing the row count.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.session import get_shuffle_partitions

ROWS_PER_TASK = 500_000

_SAMPLES_PER_TASK = 500

# Caps the list of hot keys in the query plan. Keys past this limit are treated as regular keys.
_MAX_HOT_KEYS = 10_000

Reduce = Callable[[DataFrame], DataFrame]


def repartition_by_size(df: DataFrame, keys: Sequence[str], rows: float) -> DataFrame:
    """Repartition `df` by `keys` into enough partitions for `rows` reading-sized rows."""
    spark = df.sparkSession
    min_partitions = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return df.repartition(max(min_partitions, math.ceil(rows / ROWS_PER_TASK)), *keys)


def reduce_by_partition(
    df: DataFrame, keys: Sequence[str], reducer: Reduce
) -> DataFrame:
    """Compute `reducer(df)`, where `reducer` groups by `keys` and optionally other columns.

    A small sample determines the partition count and detects hot keys. Hot keys skip the
    repartition so that partial aggregation collapses their duplicates before the shuffle. The
    sample affects only partition balance, not the result.
    """
    if df.isStreaming:
        return reducer(df)
    weight = max(ROWS_PER_TASK / _SAMPLES_PER_TASK, 1.0)
    key_hash = F.xxhash64(*keys)
    hot_entry = F.when(
        F.col("count") * weight > ROWS_PER_TASK / 4, F.struct("count", "key")
    )
    top_entries = F.slice(
        F.sort_array(F.collect_list(hot_entry), asc=False), 1, _MAX_HOT_KEYS
    )
    sample_count, hot_keys = (
        df.sample(1 / weight, seed=0)
        .groupBy(key_hash.alias("key"))
        .count()
        .agg(F.sum("count"), top_entries["key"])
        .first()
    )
    num_rows = (sample_count or 0) * weight
    if not hot_keys:
        return reducer(repartition_by_size(df, keys, num_rows))
    is_hot = key_hash.isin(hot_keys)
    return reducer(repartition_by_size(df.filter(~is_hot), keys, num_rows)).union(
        reducer(df.filter(is_hot))
    )
