"""Synthetic documents and helpers for tests."""

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row size copies keep leaks leads secrets found vertex _bloom_word a.b".split()
)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of `doc_id`, `text` and string `extra_columns`, plus `CONFLICTING_COLUMNS`."""
    schema = ", ".join(
        ["doc_id bigint", *(f"{name} string" for name in ("text", *extra_columns))]
    )
    conflicting_columns = [
        F.create_map(F.lit("name"), F.lit(name)).alias(name)
        for name in CONFLICTING_COLUMNS
    ]
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .select("*", *conflicting_columns)
    )


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))


def words_of(text: str | None) -> list[str]:
    """Tokenize `text` on ASCII whitespace, lowercasing only A-Z."""
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^ \t-\r]+", lowercased)


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 100_000
) -> list[str]:
    """Sample words with replacement; a smaller `vocabulary` size produces more repeats."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def find_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
