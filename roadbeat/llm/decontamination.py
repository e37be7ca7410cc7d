"""Detect benchmark items in documents, even when their sentences were reordered or edited.

Words are case-insensitive runs of letters and digits. A seed is an n-gram of `min_match` words.
Documents and items are joined on their seeds, which gives an upper bound on an item's coverage.
Candidate pairs are then verified by greedy string tiling, and an item has leaked into a document if
the tiles cover enough of its words. Only the texts of candidate pairs are shuffled.

Edge cases: a null or blank document is clean. An item shorter than a seed matches nothing, since a
match could be coincidental. Every document row is returned and evaluated on its own text, even if
its id is null or duplicated. Duplicate items count once, and item ids may be shared or null.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.llm.arrays import iter_chunks, hash_rows, run_bounds, mix_hash64
from roadbeat.llm.rows import (
    columns_to_ddl,
    document_key,
    split_documents,
    join_decisions,
)
from roadbeat.llm.tiling import greedy_string_tiling
from roadbeat.llm.words import tokenize_and_hash, window_hashes
from roadbeat.operators.lookup import Lookup
from roadbeat.sources.scratch import ScratchTable

# The seed Bloom filter has one 64-bit word per seed, up to 32 MB. Beyond that, more false positives
# reach the exact join, which costs time but never changes the result.
MAX_FILTER_WORDS = 1 << 22

# Byte translation table that maps every non-alphanumeric ASCII character to a space.
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
_NORMALIZED_WORD_PATTERN = re.compile("[0-9a-z\x80-\U0010ffff]+")

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for reporting a benchmark item as leaked.

    Matches of at least `min_match` consecutive words must cover `min_coverage` of the item. A single
    match of `long_match` words is unlikely to be coincidental and counts regardless of item length.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    long_match: int = 13

    def __post_init__(self) -> None:
        if self.min_match < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "min_match must be at least 1, and min_coverage above 0 and at most 1"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return `doc_id`, `contaminated` and `leaks` for each row.

    Each leak has an `item_id`, the `coverage` of that item, and the `spans` of its tiles in the
    document (`start`, `end`; code points, end exclusive). Leaks are sorted by descending coverage,
    then by item id.
    """
    docs_with_leaks = join_decisions(
        docs.select("doc_id", "text"), _compute_leaks(docs, benchmark, overlap)
    )
    return docs_with_leaks.selectExpr(
        "key.doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return the rows of `docs` that contain no leaked benchmark items."""
    docs_with_leaks = join_decisions(docs, _compute_leaks(docs, benchmark, overlap))
    return docs_with_leaks.filter("leaks IS NULL").select("row.*")


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapThresholds
) -> ScratchTable:
    keyed_items = benchmark.selectExpr(
        "xxhash64(item_id, text) AS item", "item_id", "text AS item_text"
    )
    items = Lookup(keyed_items.distinct(), ["item"])
    candidates = _find_candidate_pairs(docs, items.table, overlap)
    candidate_docs, _ = split_documents(docs.select("doc_id", "text"), candidates)
    texts = candidate_docs.select("key", "row.text").dropDuplicates(["key"])
    pairs = items.join(texts.join(candidates.rows, "key"))
    match_schema = "coverage double, spans array<struct<start: int, end: int>>"
    leak_expr = "struct(-coverage, struct(item_id, coverage, spans) AS leak)"
    leaks = ScratchTable(
        pairs.mapInArrow(
            partial(_match_candidate_pairs, overlap),
            f"{columns_to_ddl(pairs, 'key', 'item_id')}, {match_schema}",
        )
        .groupBy("key")
        .agg(F.expr(f"sort_array(collect_list({leak_expr})).leak AS leaks"))
    )
    candidates.drop()
    return leaks


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, overlap: OverlapThresholds
) -> ScratchTable:
    """Return the (`key`, `item`) pairs whose shared seeds cover enough of the item."""
    width = overlap.min_match
    seed_schema = "item bigint, n_words bigint, position bigint, seed bigint"
    seeds = Lookup(
        items.mapInArrow(partial(_extract_item_seeds, width), seed_schema)
        .groupBy("seed", "item", "n_words")
        .agg(
            F.expr(
                f"flatten(collect_list(sequence(position, position + {width - 1}))) AS words"
            )
        ),
        ["seed"],
    )
    texts = docs.select(document_key(), "text")
    extract_seeds = partial(
        _extract_document_seeds, width, _build_seed_bloom_filter(seeds)
    )
    hits = ScratchTable(
        texts.mapInArrow(extract_seeds, f"{columns_to_ddl(texts, 'key')}, seed bigint")
    )
    candidates = ScratchTable(
        seeds.join(hits.rows)
        .groupBy("key", "item", "n_words")
        .agg(F.expr("size(array_distinct(flatten(collect_set(words)))) AS covered"))
        .filter(
            f"covered / n_words >= {overlap.min_coverage}D OR covered >= {overlap.long_match}"
        )
        .select("key", "item")
    )
    hits.drop()
    return candidates


def _build_seed_bloom_filter(seeds: Lookup) -> Broadcast:
    """Broadcast a blocked Bloom filter of the seeds to avoid shuffling most non-matching windows."""
    num_words = min(1 << seeds.row_count.bit_length(), MAX_FILTER_WORDS)
    mask_expr = " | ".join(
        f"shiftleft(1L, INT(shiftright(seed, {shift}) & 63))" for shift in (0, 6, 12)
    )
    nonzero_words = (
        seeds.table.groupBy(F.expr(f"shiftright(seed, 18) & {num_words - 1} AS word"))
        .agg(F.expr(f"bit_or({mask_expr}) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_words, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return seeds.table.sparkSession.sparkContext.broadcast(bloom_filter)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase and replace non-ASCII non-word characters with spaces, keeping code point offsets."""
    lowercased = pc.utf8_lower(texts.fill_null(""))
    return pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", " ")


def _extract_item_seeds(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "item_text"):
        hashes, bounds = tokenize_and_hash(
            _normalize_texts(chunk["item_text"]), _PUNCTUATION_TO_SPACE
        )
        seeds = mix_hash64(window_hashes(hashes, width)).view(np.int64)
        positions, rows = _drop_cross_text_windows(np.arange(len(seeds)), bounds, width)
        yield pa.record_batch(
            {
                "item": chunk["item"].take(rows),
                "n_words": np.diff(bounds)[rows],
                "position": positions - bounds[rows],
                "seed": seeds[positions],
            }
        )


def _extract_document_seeds(
    width: int, seed_filter: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bloom_filter = seed_filter.value
    for chunk in iter_chunks(batches, "text"):
        hashes, bounds = tokenize_and_hash(
            _normalize_texts(chunk["text"]), _PUNCTUATION_TO_SPACE
        )
        seeds = mix_hash64(window_hashes(hashes, width)).view(np.int64)
        masks = 1 << (seeds & 63) | 1 << (seeds >> 6 & 63) | 1 << (seeds >> 12 & 63)
        hit_positions = np.flatnonzero(
            bloom_filter[seeds >> 18 & len(bloom_filter) - 1] & masks == masks
        )
        positions, rows = _drop_cross_text_windows(hit_positions, bounds, width)
        hit_hashes = hash_rows([rows, seeds[positions]])
        order = np.argsort(hit_hashes)
        unique_indices = order[run_bounds(hit_hashes[order])[:-1]]
        yield pa.record_batch(
            {
                "key": chunk["key"].take(rows[unique_indices]),
                "seed": seeds[positions[unique_indices]],
            }
        )


def _drop_cross_text_windows(
    positions: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and row indices of the windows that do not cross a text boundary."""
    rows = np.searchsorted(bounds, positions, side="right") - 1
    in_bounds = positions + width <= bounds[rows + 1]
    return positions[in_bounds], rows[in_bounds]


def _match_candidate_pairs(
    overlap: OverlapThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_word_hashes(normalized_texts: pa.Array) -> Iterator[np.ndarray]:
        hashes, bounds = tokenize_and_hash(normalized_texts, _PUNCTUATION_TO_SPACE)
        return (hashes[start:end] for start, end in pairwise(bounds))

    for chunk in iter_chunks(batches, "text", "item_text"):
        texts = _normalize_texts(chunk["text"])
        coverages = []
        spans = []
        is_leak = []
        items = iter_word_hashes(_normalize_texts(chunk["item_text"]))
        for item_words, doc_words, text in zip(
            items, iter_word_hashes(texts), texts.to_pylist()
        ):
            tiles = greedy_string_tiling(item_words, doc_words, overlap.min_match)
            word_spans = [
                word.span() for word in _NORMALIZED_WORD_PATTERN.finditer(text)
            ]
            coverages.append(sum(tile.length for tile in tiles) / len(item_words))
            spans.append(
                sorted(
                    (word_spans[start][0], word_spans[start + length - 1][1])
                    for _, start, length in tiles
                )
            )
            has_long_match = any(tile.length >= overlap.long_match for tile in tiles)
            is_leak.append(has_long_match or coverages[-1] >= overlap.min_coverage)
        match_columns = {"coverage": coverages, "spans": pa.array(spans, _SPANS_TYPE)}
        pairs = pa.record_batch(
            {"key": chunk["key"], "item_id": chunk["item_id"], **match_columns}
        )
        yield pairs.filter(is_leak)
