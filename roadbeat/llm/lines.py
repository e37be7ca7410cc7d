"""Removing lines that an earlier document already has, with built-in functions only.

A line's key is the line without white space at its ends and with A-Z in lower case. A key of at
least `min_length` code points belongs to the smallest `doc_id` that has it, and all other documents
lose their lines with that key. Keys travel as 128-bit hashes and decisions as bitmaps.

Odd input: a null or empty text is one empty line, and stays as it is. Rows with the same `doc_id`
count as one document, so they take no lines from each other. Rows without an id count as one
document after all others. A document that loses every line stays, with an empty text.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.llm.rows import document_key, join_decisions
from roadbeat.llm.words import WHITESPACE
from roadbeat.session import get_shuffle_partitions
from roadbeat.sources.scratch import ScratchTable, materialize

MIN_LENGTH = 10

# A key is hot if it would fill a quarter of a partition, which shows as this many sampled lines.
_HOT_KEYS_PER_PARTITION = 4
_SAMPLES_PER_HOT_KEY = 16


def build_keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH) -> ScratchTable:
    """`key`, `n_dropped` and the compressed bitmap `keep` of each document that loses lines.

    Line `i` stays if bit `i % 64` of `keep[i DIV 64]` is set. Words of all ones are left out.
    """
    occurrences = ScratchTable(_hash_lines(docs, min_length))
    bitmaps = ScratchTable(
        _with_owner(occurrences)
        .filter("NOT key.doc_id <=> owner")
        .groupBy("key", F.expr("INT(position DIV 64) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, position % 64)) AS dropped"))
        .groupBy("key")
        .agg(
            F.expr("sum(bit_count(dropped)) AS n_dropped"),
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(word, ~dropped)))) AS keep"
            ),
        )
    )
    occurrences.drop()
    return bitmaps


def dedup_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """For each row: `doc_id`, `n_lines` before dropping, `n_dropped` and the remaining `text`."""
    return join_decisions(
        docs.select("doc_id", "text"), build_keep_bitmaps(docs, min_length)
    ).select(
        "row.doc_id",
        F.size(_split_lines("row.text")).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
        _apply_keep_bitmap().alias("text"),
    )


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """`docs` with all its rows and columns, and with only the remaining lines in `text`."""
    decided = join_decisions(docs, build_keep_bitmaps(docs, min_length))
    return decided.select(
        F.inline(F.array(F.col("row").withField("text", _apply_keep_bitmap())))
    )


def _split_lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _apply_keep_bitmap() -> Column:
    """The text of `row` without the lines that its bitmap `keep` clears."""
    words = "transform(sequence(0, array_max(map_keys(keep))), word -> coalesce(keep[word], -1L))"
    flags = f"flatten(transform({words}, bits -> transform(sequence(0, 63), i -> getbit(bits, i))))"
    kept = F.zip_with(
        _split_lines("row.text"),
        F.expr(flags),
        lambda line, flag: F.when(~flag.eqNullSafe(0), line),
    )
    return F.when(F.isnull("keep"), F.col("row.text")).otherwise(
        F.array_join(kept, "\n")
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    # `lower` is much faster than `translate`, but would also change letters beyond A-Z.
    lowered = F.when(
        F.octet_length("line") == F.length("line"), F.lower("line")
    ).otherwise(F.translate("line", string.ascii_uppercase, string.ascii_lowercase))
    return (
        docs.select(document_key(), _split_lines("text").alias("lines"))
        .select("key", F.posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", lowered)
        .selectExpr(
            "key", "position", "xxhash64(line) AS high", "xxhash64(1, line) AS low"
        )
    )


def _with_owner(occurrences: ScratchTable) -> DataFrame:
    """Add `owner`, the first document in each run of equal hashes.

    The window streams over the sorted ranges without another shuffle. The run of a hot key is cut
    up, so that it can span many ranges, and its rows bring their owner along.
    """
    run = ["high", "low", "cut"]
    order = [F.asc_nulls_last("doc_id"), "position"]
    so_far = (
        Window.partitionBy(*run)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        occurrences.rows.join(
            F.broadcast(_find_hot_keys(occurrences)), ["high", "low"], "left"
        )
        .selectExpr("*", "key.doc_id", "IF(is_hot, xxhash64(key, position), 0) AS cut")
        .repartitionByRange(*run)
        .sortWithinPartitions(*run, *order)
        .withColumn("owner", F.coalesce("hot_owner", F.first("doc_id").over(so_far)))
    )


def _find_hot_keys(occurrences: ScratchTable) -> DataFrame:
    """The keys that stand out in a sample, a few per partition at most, with their exact owners.

    The sample only steers the balance of the ranges, never the result.
    """
    lines = occurrences.rows
    most = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(lines.sparkSession)
    sample = lines.sample(
        min(most * _SAMPLES_PER_HOT_KEY / max(occurrences.count, 1), 1.0), seed=0
    )
    hot = (
        sample.groupBy("high", "low")
        .count()
        .filter(F.col("count") >= _SAMPLES_PER_HOT_KEY)
    )
    return materialize(
        lines.join(F.broadcast(hot), ["high", "low"], "left_semi")
        .groupBy("high", "low")
        .agg(F.min("key.doc_id").alias("hot_owner"), F.lit(True).alias("is_hot"))
    )
