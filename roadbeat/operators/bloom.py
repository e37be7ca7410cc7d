"""Bloom filtering to exclude non-matching rows from a join before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the broadcast filter at two million 64-bit words. Above about eight million keys the false
# positive rate rises, which affects performance but not correctness.
MAX_WORDS = 1 << 21

_KEYS_PER_WORD = 4


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, expected_keys: int, max_words: int = MAX_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be in `keys_df` and rows whose keys definitely are not.

    Uses a blocked Bloom filter sized for `expected_keys`, where each key sets three bits of one
    word. `df` is not shuffled, and must contain the columns of `keys_df` with the same types.
    """
    num_words = min(expected_keys // _KEYS_PER_WORD + 1, max_words)
    key_hash = F.xxhash64(*keys_df.columns).alias("_bloom_hash")
    word_idx = F.expr(f"pmod(shiftright(_bloom_hash, 18), {num_words})").alias(
        "_bloom_word"
    )
    mask = " | ".join(
        f"shiftleft(1L, INT(shiftright(_bloom_hash, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom = (
        keys_df.select(key_hash)
        .groupBy(word_idx)
        .agg(F.expr(f"bit_or({mask}) AS _bloom_bits"))
    )
    hashed = df.select("*", key_hash).select("*", word_idx)
    joined = hashed.join(F.broadcast(bloom), "_bloom_word", "left")
    may_match = F.expr(f"(({mask}) & ~coalesce(_bloom_bits, 0L)) = 0")
    return (
        joined.filter(may_match).select(*df.columns),
        joined.filter(~may_match).select(*df.columns),
    )
