"""Test line deduplication against a dictionary-based reference implementation."""

import math
import random
import re

import pytest

from roadbeat.llm import lines
from roadbeat.llm.lines import dedup_lines, drop_repeated_lines, build_keep_bitmaps
from roadbeat.sources.scratch import ScratchTable
from tests.llm.made_up import to_multiset, make_documents


def brute_force_reference(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip(b" \t\n\v\f\r").lower().decode()

    owners, results = {}, []
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        doc_lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in doc_lines
            if len(normalize(line)) < 10
            or owners.setdefault(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                len(doc_lines),
                len(doc_lines) - len(kept_lines),
                text and "\n".join(kept_lines),
            )
        )
    return results


def generate_rows() -> list[tuple]:
    rng = random.Random(1)
    common_lines = ["The hot line of all"] * 30 + [
        " the HOT line of all\t\r",
        "\xa0the hot line of all",
    ]
    common_lines += [
        "",
        "nine long",
        "ten  long.",
        "😀" * 9,
        "😀" * 10,
        "École de l'Est",
        "école de l'est",
    ]

    def generate_text(n_lines: int) -> str:
        rare_lines = [f"line number {rng.randrange(900)}" for _ in range(40)]
        return "\n".join(rng.choices(common_lines + rare_lines, k=n_lines))

    rows = [
        (n, generate_text(rng.choice([1, 5, 63, 64, 65, 130])))
        for n in range(60, 0, -1)
    ]
    edge_cases = [
        (70, None),
        (71, ""),
        (None, generate_text(20)),
        (None, generate_text(20)),
        (5, generate_text(20)),
    ]
    return (
        rows
        + edge_cases
        + rows[-2:]
        + [(80, "short\n" * 20_000 + generate_text(200) + "\n")]
    )


@pytest.mark.parametrize("session", ["spark", "large_cluster"])
def test_duplicate_lines_are_kept_only_in_first_document(request, session):
    rows = generate_rows()
    result = dedup_lines(make_documents(request.getfixturevalue(session), rows))
    assert to_multiset(result) == to_multiset(brute_force_reference(rows))


def test_columns_are_preserved_and_bitmaps_omit_all_ones_words(spark):
    docs = make_documents(
        spark, [(1, "a repeated line"), (2, "x\n" * 130 + "a repeated line")]
    )
    assert [row.keep for row in build_keep_bitmaps(docs).rows.collect()] == [
        {2: ~(1 << 2)}
    ]
    deduped_docs = drop_repeated_lines(docs)
    assert deduped_docs.columns == docs.columns
    assert to_multiset(deduped_docs, "doc_id", "text") == to_multiset(
        [(1, "a repeated line"), (2, "x\n" * 129 + "x")]
    )


def test_hashes_use_single_range_shuffle_without_hot_key_skew(large_cluster, capsys):
    docs = make_documents(
        large_cluster, [(doc_id, "the one hot line") for doc_id in range(900)]
    )
    lines_with_owner = lines._with_owner(ScratchTable(lines._hash_lines(docs, 10)))
    lines_with_owner.explain()
    plan = capsys.readouterr().out
    assert re.findall(r" Exchange (\w+)", plan) == ["rangepartitioning"]
    assert not re.search("Python|Arrow|text#", plan)
    assert (
        max(
            to_multiset(
                lines_with_owner.selectExpr("spark_partition_id()", "owner")
            ).values()
        )
        < 450
    )
