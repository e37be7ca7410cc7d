"""Helpers for joining operator results back to documents while shuffling little text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.operators.bloom import split_by_bloom_filter
from roadbeat.operators.lookup import sharded_join
from roadbeat.sources.scratch import ScratchTable

_COPIES_PER_SHARD = 256


def document_key(*extra_cols: Column) -> Column:
    """Build `key` from the id and a digest of id and text, to distinguish rows that share an id."""
    # Adding 0 makes the field nullable, matching the schema of a stored key. Otherwise a join with
    # stored keys would cast this one and reshuffle rows that are already partitioned by key.
    digest = F.try_add(F.xxhash64("doc_id", "text", *extra_cols), F.lit(0))
    return F.struct(F.col("doc_id").alias("doc_id"), digest.alias("digest")).alias(
        "key"
    )


def split_documents(
    docs: DataFrame, decisions: ScratchTable
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split `docs` into rows whose `key` may be in `decisions` and the rest.

    Both outputs have `key` and `row`. `row` is a struct of all input columns, which avoids name
    collisions with an operator's own columns.
    """
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    return split_by_bloom_filter(
        keyed_docs, decisions.rows.select("key"), decisions.count
    )


def join_decisions(docs: DataFrame, decisions: ScratchTable) -> DataFrame:
    """Left-join every document, as `key` and `row`, to `decisions`, which must have unique keys."""
    candidates, unaffected = split_documents(docs, decisions)
    joined = candidates.join(decisions.rows, "key", "left")
    return joined.unionByName(unaffected, allowMissingColumns=True)


def join_results_to_duplicates(
    df: DataFrame, results: DataFrame, group_sizes: DataFrame, *join_keys: str
) -> DataFrame:
    """Left-join rows to their duplicate group's result. `results` must be unique on `join_keys`.

    `group_sizes` holds each group's row count in `copies`. Large groups are sharded to avoid skew.
    """
    large_groups = group_sizes.filter(F.col("copies") > _COPIES_PER_SHARD)
    hot_key_counts = large_groups.selectExpr(*join_keys, "copies AS row_count")
    return sharded_join(
        df, results, join_keys, "left", hot_key_counts, _COPIES_PER_SHARD
    )


def columns_to_ddl(df: DataFrame, *columns: str) -> str:
    """Return the DDL schema string of `columns`, for a Python UDF that passes them through."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}"
        for field in df.select(*columns).schema
    )
