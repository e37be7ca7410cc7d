"""Distributed prefix sums (running totals) over groups of any size.

A plain window would process each group in a single task. Instead, rows are range-partitioned into
evenly sized blocks, and only the block totals are combined per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.sources.scratch import materialize


def assign_ordered_blocks(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column]
) -> DataFrame:
    """Add a `block` id that is non-decreasing in each group's sort order. Reads `df` twice.

    The result is materialized so that block ids stay stable if a downstream task is retried.
    """
    partitioned = df.repartitionByRange(group_col, *order_by)
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))


def with_exclusive_prefix_sum(
    blocks: DataFrame,
    group_col: str,
    order_by: Sequence[str | Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the sum of `value` over the preceding rows in the same group.

    `blocks` must come from `assign_ordered_blocks` with the same `group_col` and `order_by`.
    The group column must not contain nulls.
    """

    def sum_preceding(
        column: Column, partition_cols: list[str], sort_cols: Sequence[str | Column]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    block_offsets = (
        blocks.groupBy(group_col, "block")
        .agg(F.sum(value).alias("total"))
        .select(
            group_col,
            "block",
            sum_preceding(F.col("total"), [group_col], ["block"]).alias("carry"),
        )
    )
    prefix_sum = F.col("carry") + sum_preceding(value, [group_col, "block"], order_by)
    return blocks.join(block_offsets, [group_col, "block"]).select(
        *blocks.columns, prefix_sum.alias(output_col)
    )
