"""Joins between a large, skewed fact table and a lookup table that grows with the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from roadbeat.session import get_broadcast_threshold, get_shuffle_partitions
from roadbeat.sources.scratch import ScratchTable, materialize

ROWS_PER_SHARD = 30_000

# Caps the broadcast list of hot keys at a few megabytes. Any key past this limit accounts for less
# than one row in 100,000 and is joined without salting.
MAX_HOT_KEYS = 100_000

_SAMPLES_PER_SHARD = 30
_SHARDS_PER_PARTITION = 16


class Lookup:
    """A lookup table with few rows per key, materialised in scratch space with size statistics."""

    def __init__(self, df: DataFrame, keys: Sequence[str], **measures: Column):
        self.keys = list(keys)
        row_bytes = _estimate_size_bytes(F.struct(*df.columns), df.schema)
        self.stored = ScratchTable(df, size=F.sum(row_bytes), **measures)
        self.table, self.row_count = self.stored.rows, self.stored.count
        self.is_small = (self.stored.measures["size"] or 0) <= get_broadcast_threshold(
            df.sparkSession
        )

    def join(
        self,
        facts: DataFrame,
        how: str = "inner",
        key_counts: DataFrame | None = None,
        rows_per_shard: int = ROWS_PER_SHARD,
    ) -> DataFrame:
        """Join `facts` (the left side) with the lookup table: inner, left, left_semi or left_anti.

        A table within the session's broadcast threshold is broadcast, so `facts` is not shuffled.
        Otherwise, a salted shuffle join splits each hot key's facts across shards and replicates
        the key's lookup rows to every shard.

        `key_counts` holds the join keys and their `row_count` in `facts`. It affects only partition
        balance, not the result. It is estimated by default, but streaming inputs must provide it.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.table), self.keys, how)
        if key_counts is None:
            key_counts = self._estimate_key_counts(facts, rows_per_shard)
        return sharded_join(
            facts, self.table, self.keys, how, key_counts, rows_per_shard
        )

    def _estimate_key_counts(self, facts: DataFrame, rows_per_shard: int) -> DataFrame:
        """Estimate counts from a small sample, which finds hot keys without shuffling every key."""
        weight = max(rows_per_shard / _SAMPLES_PER_SHARD, 1.0)
        return facts.select(*self.keys, F.lit(weight).alias("row_count")).sample(
            1 / weight, seed=0
        )


def sharded_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    key_counts: DataFrame,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Run the salted shuffle join used by `Lookup.join`, without broadcasting `lookup_df`.

    A hot key's shard count depends on its `row_count`. `key_counts` may omit keys that are not hot.
    """
    hot_keys = F.broadcast(
        materialize(_find_hot_keys(key_counts, keys, rows_per_shard))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_key_hash", F.xxhash64(*keys))
            .join(hot_keys, "_key_hash", "left")
            .fillna({"_shards": 1})
            .select(*df.columns, salt.alias("_salt"))
        )

    # Hashing the partition id spreads duplicate rows across shards and, unlike a random salt, is
    # deterministic across task retries.
    left = add_salt(
        facts, F.pmod(F.xxhash64(F.spark_partition_id(), *facts.columns), "_shards")
    )
    right = add_salt(lookup_df, F.expr("explode(sequence(0L, _shards - 1))"))
    # The merge hint stops Spark from auto-broadcasting the table based on its compressed size.
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], rows_per_shard: int
) -> DataFrame:
    max_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(key_counts.sparkSession)
    return (
        key_counts.groupBy(F.xxhash64(*keys).alias("_key_hash"))
        .agg(F.ceil(F.sum("row_count") / rows_per_shard).alias("needed"))
        .filter("needed > 1")
        .orderBy(F.desc("needed"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .select("_key_hash", F.least("needed", F.lit(max_shards)).alias("_shards"))
    )


def _estimate_size_bytes(col: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a broadcast table as one word per field plus its contents."""
    match data_type:
        case StringType() | BinaryType():
            return F.coalesce(F.octet_length(col), F.lit(0)) + 16
        case StructType():
            sizes = (
                _estimate_size_bytes(col[field.name], field.dataType)
                for field in data_type
            )
            return sum(sizes, F.lit(32))
        case ArrayType():
            return F.aggregate(
                F.coalesce(col, F.array()),
                F.lit(32),
                lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
            )
        case MapType():
            entry = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _estimate_size_bytes(F.map_entries(col), ArrayType(entry))
        case _:
            return F.lit(8)
