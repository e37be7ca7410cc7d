"""Mix sources to target weights using systematic sampling.

Each document has an expected copy count of `target / source size`. A prefix sum of these counts,
shifted by one random offset per source, assigns each document an interval, and the document is
sampled once per integer in that interval. Its copy count is thus the expected count rounded down or
up. Because documents are sorted by size, a source misses its target by less than its longest
document. Prefix sums run over evenly sized blocks; only the targets, one row per source, are
computed in a single task.

Edge cases: null or blank text has size 0 and is never sampled. Null is treated as a regular source,
and sources without a positive weight contribute nothing. Every row counts as a document, including
duplicates and rows with a null id. The result depends only on the rows and seed, not on row order.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.llm.prefix_sums import assign_ordered_blocks, with_exclusive_prefix_sum
from roadbeat.llm.rows import document_key
from roadbeat.llm.words import WORD_PATTERN
from roadbeat.operators.lookup import Lookup
from roadbeat.sources.scratch import ScratchTable

# Fixed-point scale for expected copy counts, so that their sums are exact.
_UNITS_PER_COPY = 1 << 40


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `share` times the input word count, up to `max_epochs` per source."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "share must not be negative, and max_epochs must be at least 1"
            )


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight`, cycling through `weights` in code point order, null last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit([float(weight) for weight in weights])[source_idx % len(weights)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return `doc_id`, `source`, `size` in words, `source_size`, `target` and `copies` per row.

    `weights` has the columns `source` and `weight`; multiple weights for a source are summed.
    """
    plan = _compute_copy_counts(
        docs.select("doc_id", "text", "source"), weights, config
    )
    return plan.select(
        "key.doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix by replicating each row of `docs` according to its `plan_mix` copy count.

    Adds a 1-based `copy` index for each row's copies, replacing any existing column of that name.
    """
    copy_counts = (
        _compute_copy_counts(docs, weights, config)
        .filter("copies > 0")
        .groupBy("key")
        .agg(F.sum("copies").alias("copies"))
    )
    unique_rows = docs.select(
        _row_key(docs), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return (
        unique_rows.join(copy_counts, "key")
        .select("row", F.expr("explode(sequence(1L, copies)) AS copy"))
        .select(F.col("row").withField("copy", F.col("copy")).alias("row"))
        .select("row.*")
    )


def _row_key(docs: DataFrame) -> Column:
    """Build a join key that matches only rows that are equal in all columns."""
    non_text_cols = (
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    )
    return document_key(F.to_json(F.struct(*non_text_cols)))


def _compute_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").alias("source")).alias("origin")
    doc_sizes = ScratchTable(
        docs.select(
            _row_key(docs),
            source_key,
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
            F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("draw"),
        )
    )
    order_cols = ["size", "draw", "key"]
    blocks = assign_ordered_blocks(doc_sizes.rows, "origin", order_cols)
    doc_sizes.drop()

    source_weights = (
        weights.filter("weight > 0")
        .groupBy(source_key)
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = blocks.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = Lookup(
        _allocate_source_targets(
            source_sizes.join(source_weights, "origin", "left"), config
        ),
        ["origin"],
    )
    units_sql = f"IF(size > 0, round(target / source_size * {_UNITS_PER_COPY}), 0)"
    expected_counts = targets.join(blocks).withColumn(
        "expected", F.expr(units_sql).cast("decimal(20, 0)")
    )
    start_sql = f"before + pmod(xxhash64({config.seed}, origin), {_UNITS_PER_COPY})"
    copies_sql = f"({start_sql} + expected) DIV {_UNITS_PER_COPY} - ({start_sql}) DIV {_UNITS_PER_COPY}"
    prefix_sums = with_exclusive_prefix_sum(
        expected_counts, "origin", order_cols, F.col("expected"), "before"
    )
    return prefix_sums.withColumn("copies", F.expr(copies_sql))


def _allocate_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap.

    This is closed-form water-filling. Sources reach their caps in order of cap per unit of weight.
    For each source, assuming that only the preceding ones are capped gives a candidate number of
    words per unit of weight; the true level is the largest candidate.
    """
    global_window = Window.partitionBy()
    saturation_order = Window.orderBy(F.expr("most / weight"), "origin")
    preceding_window = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.sum("source_size").over(
        global_window
    ) * config.share - F.coalesce(F.sum("most").over(preceding_window), F.lit(0))
    remaining_weight = F.sum("weight").over(global_window) - F.coalesce(
        F.sum("weight").over(preceding_window), F.lit(0)
    )
    return (
        sources.withColumn(
            "most", F.expr(f"IF(weight > 0, source_size * {config.max_epochs}, 0)")
        )
        .withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target",
            F.least("most", F.max("level").over(global_window) * F.col("weight")),
        )
        .select("origin", "source_size", F.col("target").cast("double"))
    )
