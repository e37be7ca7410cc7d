"""Test source mixing against iteratively computed reference quotas."""

import random
from collections import Counter

import pytest

from roadbeat.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from tests.llm.made_up import to_multiset, make_documents, words_of

WEIGHTS = {"B": 5, "a": 2, "hot": 1, "ä": 5, "😀": 2, None: 1}


def generate_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 600 + ["B"] * 20 + ["a"] * 60 + ["ä"] * 200 + [None] * 90
    rows = [
        (doc_id, "x " * rng.randint(1, 90), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (-1, None, "😀"),
        (-2, " \n", "hot"),
        (None, "no id", "B"),
        (-3, "y " * 3000, "hot"),
    ]
    return rows + edge_cases + [rows[600]] * 2 + [(600, "shared id", "B")]


def redistribute_quotas(sizes: Counter, weights: dict) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sizes.total() - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_each_source_is_within_one_document_of_target(spark, large_cluster):
    rows = generate_rows()
    docs = make_documents(large_cluster, rows, "source")
    reversed_docs = make_documents(spark, rows[::-1], "source")
    assert dict(cyclic_weights(docs, (5, 2, 1)).collect()) == WEIGHTS
    plan, reversed_plan = (
        plan_mix(df, cyclic_weights(df, (5, 2, 1))).collect()
        for df in (docs, reversed_docs)
    )
    assert to_multiset(plan) == to_multiset(reversed_plan)
    assert to_multiset(row[:3] for row in plan) == to_multiset(
        (n, source, len(words_of(t))) for n, t, source in rows
    )

    sizes = Counter(source for _, text, source in rows for _ in words_of(text))
    for source, target in redistribute_quotas(sizes, WEIGHTS).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert all(
            abs(r.copies - (r.size and target / sizes[source])) < 1 for r in source_rows
        )
        assert abs(sum(r.size * r.copies for r in source_rows) - target) <= max(
            r.size for r in source_rows
        )


def test_mix_matches_planned_copy_counts(large_cluster):
    docs = make_documents(large_cluster, generate_rows(), "source")
    weights = cyclic_weights(docs, (5, 2, 1))
    mixed = mix_sources(docs, weights)
    assert mixed.columns == [*docs.columns, "copy"]
    plan = plan_mix(docs, weights).collect()
    expected = [(row.doc_id, row.size) for row in plan for _ in range(row.copies)]
    rows = mixed.collect()
    assert to_multiset(
        (row.doc_id, len(words_of(row.text))) for row in rows
    ) == to_multiset(expected)
    assert len({(row.doc_id, row.text, row["copy"]) for row in rows}) == len(rows)


def test_excludes_unweighted_sources_and_caps_others_at_max_epochs(spark):
    docs = make_documents(
        spark, [(1, "a b", "x"), (2, "c " * 50, "y"), (3, "d", "z")], "source"
    )
    weights = spark.createDataFrame(
        [("x", 1.0), ("y", 0.0), ("absent", 9.0)], ["source", "weight"]
    )
    plan = plan_mix(docs, weights, MixConfig(max_epochs=2))
    assert to_multiset(plan, "doc_id", "target", "copies") == to_multiset(
        [(1, 4, 2), (2, 0, 0), (3, 0, 0)]
    )
