"""Near-duplicate document detection based on the similarity of word shingle sets.

Text is split on whitespace and A-Z is lowercased. Two documents share an edge if the Jaccard
similarity of their shingle sets meets the threshold, and each connected component is a group.
Identical sets are deduplicated first. A chosen-path join generates candidate pairs from MinHash
sketches, and each pair is verified against the full sets of 64-bit shingle hashes. The join runs
twice: once for the few edges that span each dense group, and once for all edges between the groups
found so far.

Edge cases: a text shorter than the shingle width forms a single shingle. A null or blank text has
no shingles and matches nothing. Every row is returned and evaluated on its own text, even if its id
is duplicated. Null ids sort last, so a group's id is null only if it has no non-null id.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.llm.arrays import iter_chunks, isin_sorted, mix_hash64
from roadbeat.llm.chosen_paths import (
    SKETCH_SIZE,
    ForestConfig,
    find_cross_label_pairs,
    build_first_level_nodes,
    find_spanning_pairs,
)
from roadbeat.llm.rows import (
    columns_to_ddl,
    document_key,
    join_results_to_duplicates,
    split_documents,
)
from roadbeat.llm.shingles import (
    compute_minhash_tokens,
    parity_sketch,
    generate_hash_multipliers,
    shingle_sets,
)
from roadbeat.operators.bloom import split_by_bloom_filter
from roadbeat.operators.components import connected_components
from roadbeat.operators.grouping import with_group_aggregates
from roadbeat.operators.lookup import Lookup
from roadbeat.sources.scratch import ScratchTable, materialize

SHINGLE_WORDS = 5

_PAIRS_PER_SHARD = 32
_SHINGLE_SET_KEYS = ("n_shingles", "set_hash")
_RANK_EXPR = "struct(key.doc_id IS NULL AS lacks_id, key)"


def find_near_duplicate_groups(
    docs: DataFrame, forest: ForestConfig = ForestConfig(), width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the group's minimum id) and `kept` per row."""
    return _with_representative(docs, forest, width).selectExpr(
        "key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "key.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, forest: ForestConfig = ForestConfig(), width: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one row with the smallest id from each group.

    Rows without words are only deduplicated when both id and text are identical.
    """
    duplicate_keys = ScratchTable(
        _with_representative(docs, forest, width)
        .groupBy("key", F.expr("key = leader AS leads"))
        .count()
        .filter("NOT leads OR count > 1")
    )
    candidates, unaffected = split_documents(docs, duplicate_keys)
    deduplicated = candidates.dropDuplicates(["key"]).join(
        duplicate_keys.rows.filter("NOT leads"), "key", "anti"
    )
    return deduplicated.unionByName(unaffected).select("row.*")


def _with_representative(
    docs: DataFrame, forest: ForestConfig, width: int
) -> DataFrame:
    """Return `key`, `n_shingles` and `leader` (the group representative's key) for every row."""
    texts = docs.select(document_key(), "text")
    sketch_ddl = "n_shingles long, set_hash long, tokens array<long>, sketch binary, parity binary"
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, forest, width),
            f"{columns_to_ddl(texts, 'key')}, {sketch_ddl}",
        )
    )
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy(*_SHINGLE_SET_KEYS)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr(
                f"min(struct({_RANK_EXPR} AS rank, tokens, sketch, parity)) AS first"
            ),
        )
        .selectExpr(
            *_SHINGLE_SET_KEYS, "copies", "first.*", "first.rank.key.digest AS vertex"
        )
    )
    labeled_sets = distinct_sets.join(
        _find_components(texts, distinct_sets, forest, width), "vertex", "left"
    ).selectExpr(*_SHINGLE_SET_KEYS, "rank", "coalesce(label, vertex) AS label")
    representatives = with_group_aggregates(
        labeled_sets, "label", "set_hash", F.min("rank")["key"].alias("leader")
    )
    # Rows without words match nothing, so use their own digest as the join key to avoid skew.
    set_hash_expr = "IF(n_shingles > 0, set_hash, key.digest) AS set_hash"
    members = sketches.selectExpr("key", "n_shingles", set_hash_expr)
    return join_results_to_duplicates(
        members, representatives, distinct_sets, *_SHINGLE_SET_KEYS
    ).selectExpr("key", "n_shingles", "coalesce(leader, key) AS leader")


def _find_components(
    texts: DataFrame, distinct_sets: DataFrame, forest: ForestConfig, width: int
) -> DataFrame:
    """Return the `vertex` and component `label` of each distinct set with at least one edge."""
    nodes = ScratchTable(build_first_level_nodes(distinct_sets))
    spanning_edges = _confirm(
        find_spanning_pairs(nodes.rows, distinct_sets, forest), texts, forest, width
    )
    labels = connected_components(spanning_edges.rows).toDF("vertex", "label")
    cross_edges = _confirm(
        find_cross_label_pairs(nodes.rows, distinct_sets, labels, forest),
        texts,
        forest,
        width,
    )
    labels = connected_components(spanning_edges.rows.union(cross_edges.rows)).toDF(
        "vertex", "label"
    )
    for table in (nodes, spanning_edges, cross_edges):
        table.drop()
    return labels


def _confirm(
    pairs: ScratchTable, texts: DataFrame, forest: ForestConfig, width: int
) -> ScratchTable:
    """Replace the candidate pairs with verified edges, shuffling only the candidates' texts."""
    if not pairs.count:
        return pairs
    pair_texts = join_pair_texts(
        pairs, texts.selectExpr("key.digest AS vertex", "text")
    )
    verify_pairs = partial(
        _verify_candidate_pairs, Fraction(str(forest.similarity)), width
    )
    edges = ScratchTable(pair_texts.mapInArrow(verify_pairs, "a bigint, b bigint"))
    pairs.drop()
    return edges


def join_pair_texts(pairs: ScratchTable, texts: DataFrame) -> DataFrame:
    """Add `text_a` and `text_b` to each pair (`a`, `b`) from a table of `vertex` and `text`.

    A template can be similar to many documents that are not similar to each other, which skews the
    join. Pairs with such a hot vertex are salted into shards, and its text is replicated to each.
    """
    endpoints = pairs.rows.selectExpr("explode(array(a, b)) AS vertex")
    degrees = endpoints.groupBy("vertex").agg(F.count("*").alias("row_count"))
    hot_vertices = Lookup(
        degrees.filter(F.col("row_count") > _PAIRS_PER_SHARD), ["vertex"]
    )
    num_shards_expr = f"ceil(coalesce(row_count, 1) / {_PAIRS_PER_SHARD})"

    def with_shard(df: DataFrame, vertex_col: str, shard_expr: str) -> DataFrame:
        with_degree = hot_vertices.join(
            df.withColumn("vertex", F.col(vertex_col)),
            "left",
            key_counts=hot_vertices.table,
        )
        return with_degree.selectExpr(*df.columns, shard_expr)

    candidate_texts, _ = split_by_bloom_filter(
        texts.select("vertex", "text"), endpoints, 2 * pairs.count
    )
    replicated_texts = with_shard(
        candidate_texts,
        "vertex",
        f"explode(sequence(0L, {num_shards_expr} - 1)) AS shard",
    )
    # Both joins reuse the same shuffle of these texts.
    sharded_texts = replicated_texts.dropDuplicates(["vertex", "shard"])
    sharded_pairs = with_shard(
        pairs.rows, "a", f"pmod(b, {num_shards_expr}) AS shard_a"
    )
    return (
        with_shard(sharded_pairs, "b", f"pmod(a, {num_shards_expr}) AS shard_b")
        .join(sharded_texts.toDF("a", "text_a", "shard_a"), ["a", "shard_a"])
        .join(sharded_texts.toDF("b", "text_b", "shard_b"), ["b", "shard_b"])
        .select("a", "b", "text_a", "text_b")
    )


def _compute_sketches(
    forest: ForestConfig, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    multipliers = generate_hash_multipliers(SKETCH_SIZE, forest.seed)
    for chunk in iter_chunks(batches, "text"):
        set_sizes, set_hashes = np.zeros((2, len(chunk)), np.uint64)
        tokens = np.zeros((len(chunk), SKETCH_SIZE), np.uint64)
        sets = list(shingle_sets(chunk["text"], width))
        for row_idx, shingles in enumerate(sets):
            if len(shingles):
                set_sizes[row_idx], set_hashes[row_idx] = (
                    len(shingles),
                    mix_hash64(shingles).sum(),
                )
                tokens[row_idx] = compute_minhash_tokens(shingles, multipliers)
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "n_shingles": set_sizes.view(np.int64),
                "set_hash": set_hashes.view(np.int64),
                "tokens": list(tokens.view(np.int64)[:, : forest.root_choices]),
                "sketch": [
                    sketch.tobytes() for sketch in mix_hash64(tokens).astype(np.uint8)
                ],
                "parity": [parity_sketch(shingles) for shingles in sets],
            }
        )


def _verify_candidate_pairs(
    threshold: Fraction, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def meets_threshold(a: np.ndarray, b: np.ndarray) -> bool:
        overlap = int(np.count_nonzero(isin_sorted(a, b)))
        return (
            overlap * threshold.denominator
            >= (len(a) + len(b) - overlap) * threshold.numerator
        )

    for chunk in iter_chunks(batches, "text_a", "text_b"):
        texts = pa.concat_arrays([chunk["text_a"], chunk["text_b"]]).dictionary_encode()
        sets = list(shingle_sets(texts.dictionary, width))
        pairs = texts.indices.to_numpy().reshape(2, -1).T.tolist()
        yield chunk.select(["a", "b"]).filter(
            [meets_threshold(sets[a], sets[b]) for a, b in pairs]
        )
