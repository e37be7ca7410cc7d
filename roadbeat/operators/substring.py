"""Substring joins between texts and patterns that avoid a nested-loop join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.operators.lookup import Lookup

MAX_INLINE_PATTERNS = 256
ANCHOR_BYTES = 8


def substring_join(
    texts: DataFrame,
    text_col: str,
    patterns: DataFrame,
    pattern_col: str,
    max_inline: int = MAX_INLINE_PATTERNS,
) -> DataFrame:
    """Inner join `texts` to `patterns` where `text_col` contains `pattern_col`.

    Strings are compared by code point. The result has the columns of both sides; all columns of
    `patterns` must be strings. Up to `max_inline` patterns are inlined as a literal, which avoids
    shuffling the texts. Larger pattern sets use an equi-join.
    """
    patterns = patterns.filter(F.col(pattern_col).isNotNull())
    json_rows = (
        patterns.limit(max_inline + 1).select(F.to_json(F.struct("*"))).collect()
    )
    if len(json_rows) > max_inline:
        return _join_on_anchors(texts, text_col, patterns, pattern_col)
    literal = F.from_json(
        F.lit(f"[{','.join(row[0] for row in json_rows)}]"),
        f"array<{patterns.schema.simpleString()}>",
    )
    matches = F.filter(literal, lambda row: F.contains(text_col, row[pattern_col]))
    return texts.select("*", F.inline(matches))


def _join_on_anchors(
    texts: DataFrame, text_col: str, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Join each text's hashed byte n-grams to hashed pattern prefixes, then verify the matches."""
    width = F.least(F.octet_length(pattern_col), F.lit(ANCHOR_BYTES))
    widths = [row[0] for row in patterns.select(width).distinct().collect()]
    ngram_hashes = ", ".join(
        f"hash(substr(_bytes, start, {width}))" for width in widths
    )
    anchors = f"flatten(transform(sequence(1, length(_bytes) + 1), start -> array({ngram_hashes})))"
    anchored_texts = (
        texts.withColumn("_bytes", F.expr(f"explode(array(BINARY({text_col})))"))
        .withColumn("_anchor", F.explode(F.array_distinct(F.expr(anchors))))
        .drop("_bytes")
    )
    anchor = F.expr(f"hash(substr(BINARY({pattern_col}), 1, {ANCHOR_BYTES}))")
    candidates = Lookup(patterns.withColumn("_anchor", anchor), ["_anchor"]).join(
        anchored_texts
    )
    return candidates.filter(F.contains(text_col, pattern_col)).drop("_anchor")
