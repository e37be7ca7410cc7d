"""Test greedy string tiling against brute force, and leak detection on synthetic documents."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadbeat.llm.arrays import mix_hash64
from roadbeat.llm.decontamination import decontaminate, find_leaks
from roadbeat.llm.tiling import greedy_string_tiling
from tests.llm.made_up import to_multiset, make_documents, random_words

ITEMS_SCHEMA = "item_id bigint, text string"


def tiles_by_brute_force(item: list, text: list, min_length: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    for length in range(len(item), min_length - 1, -1):
        for i in range(len(item) - length + 1):
            for j in range(len(text) - length + 1):
                if item[i : i + length] == text[j : j + length]:
                    item[i : i + length], text[j : j + length] = ["-"] * length, [
                        "+"
                    ] * length
                    tiles.append((i, j, length))
    return tiles


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 2), max_size=30)] * 2, st.integers(1, 4))
def test_tiling_matches_brute_force(item, text, min_length):
    hashed = (mix_hash64(np.array(words, np.int64)) for words in (item, text))
    assert greedy_string_tiling(*hashed, min_length) == tiles_by_brute_force(
        item, text, min_length
    )


def test_seed_join_finds_all_leaks(large_cluster):
    rng = random.Random(1)
    items = [random_words(rng, rng.randint(4, 16), vocabulary=4) for _ in range(12)]
    texts = [random_words(rng, rng.randint(0, 60), vocabulary=4) for _ in range(80)]
    coverages = {
        (doc_id, item_id): sum(tile[2] for tile in tiles_by_brute_force(item, text, 4))
        / len(item)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    result = find_leaks(
        make_documents(large_cluster, enumerate(map(" ".join, texts))),
        large_cluster.createDataFrame(
            list(enumerate(map(" ".join, items))), ITEMS_SCHEMA
        ),
    )
    leaks = {
        (r.doc_id, leak.item_id): leak.coverage
        for r in result.collect()
        for leak in r.leaks
    }
    assert leaks and leaks == {
        pair: coverage for pair, coverage in coverages.items() if coverage >= 0.5
    }


def test_detects_and_locates_reordered_and_reformatted_passages(spark):
    item = "Which école stands by the river? The one with green doors. Name its oldest teacher now."
    items = [(7, item), (7, item), (8, None), (None, "too short"), (9, "")]
    reordered = (
        "😀 NAME its “oldest” teacher now; so, which ÉCOLE stands\nby the river!"
    )
    contaminated = [(1, reordered), (1, reordered), (None, "filler " * 100_000 + item)]
    clean = [(1, "The one with green doors."), (2, None), (3, ""), (4, "too short")]
    clean.append((5, " ".join(item.split()[::-1])))
    docs = make_documents(spark, contaminated + clean)
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)

    result = find_leaks(docs, benchmark).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (row[0], row in contaminated) for row in contaminated + clean
    )
    (leak,) = next(row.leaks for row in result if row.doc_id == 1 and row.contaminated)
    assert (leak.item_id, leak.coverage) == (7, pytest.approx(11 / 16))
    assert [reordered[start:end] for start, end in leak.spans] == [
        "NAME its “oldest” teacher now",
        "which ÉCOLE stands\nby the river",
    ]
    clean_docs = decontaminate(docs, benchmark)
    assert clean_docs.columns == docs.columns and to_multiset(
        clean_docs, "doc_id", "text"
    ) == to_multiset(clean)
    assert decontaminate(docs, benchmark.limit(0)).count() == len(contaminated + clean)


def test_long_exact_match_is_flagged_regardless_of_item_length(spark):
    item = random_words(random.Random(2), 100)
    docs = make_documents(
        spark, [(length, " ".join(item[40 : 40 + length])) for length in (12, 13)]
    )
    result = find_leaks(
        docs, spark.createDataFrame([(1, " ".join(item))], ITEMS_SCHEMA)
    )
    assert to_multiset(result, "doc_id", "contaminated") == to_multiset(
        [(12, False), (13, True)]
    )
