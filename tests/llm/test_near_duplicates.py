"""Test the chosen-path similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadbeat.llm import near_duplicates
from roadbeat.llm.chosen_paths import ForestConfig
from roadbeat.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    join_pair_texts,
)
from roadbeat.llm.shingles import (
    compute_minhash_tokens,
    generate_hash_multipliers,
    shingle_sets,
)
from roadbeat.sources.scratch import ScratchTable
from tests.llm.made_up import (
    to_multiset,
    max_partition_share,
    make_documents,
    random_words,
    find_component_ids,
    words_of,
)


def brute_force_reference(texts: list[str | None]) -> list[tuple]:
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if not shingles[a].isdisjoint(shingles[b])
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    component_ids = find_component_ids(range(len(shingles)), edges)
    return [
        (n, len(shingles[n]), component_ids[n], n == component_ids[n])
        for n in range(len(shingles))
    ]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), n_edits)
    return [
        random_words(rng, 1)[0] if i in positions else word
        for i, word in enumerate(words)
    ]


def generate_edge_cases() -> list[str | None]:
    """Generate pairs at and just below the threshold, a transitive chain, and many near misses."""
    rng = random.Random(1)
    texts = []
    for n_shingles in [4, 8, 40, 100, 400] * 20 + [6000]:
        for n_missing in (0, 1):
            words = random_words(rng, n_shingles + 4)
            texts += [words, words[: n_shingles * 3 // 4 + 4 - n_missing]]
    base_words = random_words(rng, 500)
    texts += [base_words[start : start + 104] for start in range(0, 390, 13)]
    texts += [replace_random_words(rng, base_words[::-4], 4) for _ in range(150)]
    rng.shuffle(texts)
    degenerate_texts = [
        "a b",
        "A\tB ",
        "b a",
        "a b c d e",
        "a b c d e",
        "É",
        "é",
        "x " * 5,
        "x " * 900,
    ]
    return [*map(" ".join, texts), *degenerate_texts, None, None, "", " \n"]


@pytest.mark.parametrize(
    "forest", [ForestConfig(), ForestConfig(leaf_size=2, block_size=4)]
)
def test_groups_match_brute_force(large_cluster, forest):
    texts = generate_edge_cases()
    result = find_near_duplicate_groups(
        make_documents(large_cluster, enumerate(texts)), forest
    )
    assert to_multiset(result) == to_multiset(brute_force_reference(texts))


def test_large_near_duplicate_group_generates_few_candidate_pairs(spark, monkeypatch):
    candidate_counts = []

    def confirm_spy(pairs, *args, confirm=near_duplicates._confirm):
        candidate_counts.append(pairs.count)
        return confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    rng = random.Random(2)
    words = random_words(rng, 200)
    docs = make_documents(
        spark, [(n, " ".join(replace_random_words(rng, words, 1))) for n in range(3000)]
    )
    assert to_multiset(find_near_duplicate_groups(docs), "component_id") == {(0,): 3000}
    assert sum(candidate_counts) < 4 * 3000


@pytest.mark.parametrize("ends", [("0L AS a", "id AS b"), ("id AS a", "0L AS b")])
def test_join_pair_texts_spreads_hot_key_across_partitions(large_cluster, ends):
    texts = large_cluster.range(4000).selectExpr(
        "id AS vertex", "'text ' || id AS text"
    )
    pairs = ScratchTable(large_cluster.range(1, 3001).selectExpr(*ends))
    joined = join_pair_texts(pairs, texts.union(texts))
    rows = joined.withColumn("task", F.spark_partition_id()).collect()
    expected = [(a, b, f"text {a}", f"text {b}") for a, b in pairs.rows.collect()]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert max(to_multiset((row.task,) for row in rows).values()) < len(rows) / 2


def test_documents_similar_only_to_template_form_one_component(spark):
    rng = random.Random(4)
    template = random_words(rng, 104)
    texts = [template + random_words(rng, 25) for _ in range(300)] + [template]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    assert to_multiset(find_near_duplicate_groups(docs), "component_id") == {(0,): 301}


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    expected = [
        (3, "one"),
        (3, "same id"),
        (None, "no id"),
        (5, None),
        (6, None),
        (6, ""),
    ]
    duplicates = [
        (3, "one"),
        (4, "ONE"),
        (None, "one"),
        (None, "no id"),
        (7, "same  id"),
        (5, None),
    ]
    docs = make_documents(spark, duplicates + expected)
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns and to_multiset(
        deduped_docs, "doc_id", "text"
    ) == to_multiset(expected)


@pytest.mark.parametrize("length", [40, 4000])
def test_minhash_collision_rate_approximates_jaccard_similarity(length):
    words = random_words(random.Random(3), length)
    doc_shingles = shingle_sets(
        pa.array([" ".join(words), " ".join(words[: length * 3 // 4])]), 1
    )
    a, b = (
        compute_minhash_tokens(shingles, generate_hash_multipliers(1000, seed=0))
        for shingles in doc_shingles
    )
    assert np.mean(a == b) == pytest.approx(0.75, abs=0.045)


@pytest.mark.parametrize(
    "text, kept", [("one and the same text, over and over", 2), (None, 9001)]
)
def test_duplicate_texts_do_not_skew_partitions(large_cluster, text, kept):
    result = find_near_duplicate_groups(
        make_documents(large_cluster, enumerate([text] * 9000 + ["another"]))
    )
    assert result.filter("kept").count() == kept
    assert max_partition_share(result) < 0.6
