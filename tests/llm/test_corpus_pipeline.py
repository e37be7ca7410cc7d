"""End-to-end pipeline tests on the provided documents plus injected synthetic cases."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from roadbeat.sources.scratch import materialize
from tests.llm.made_up import make_documents


def test_each_stage_handles_its_target_cases_and_preserves_other_documents(
    spark, tiny_dir
):
    corpus_rows = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    benchmark_text = (
        pq.read_table(f"{tiny_dir}/benchmark.parquet")["text"][0]
        .as_py()
        .replace("\n", " ")
    )
    english_words = re.findall(
        "[a-z]+", " ".join(row["text"] for row in corpus_rows if row["lang"] == "en")
    )
    rng = random.Random(1)
    a, b, c, d = (" ".join(rng.choices(english_words, k=600)) for _ in range(4))
    injected = {
        -9: a,
        -8: f"{a}\n{b}",
        -7: c,
        -6: f"{c} the",
        -5: f"{d} {benchmark_text}",
    }
    injected |= {-4: "это не один из тех языков " * 9, -3: None, -2: "1234"}
    rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"]) for row in corpus_rows
    ]
    rows += [(doc_id, text, None, None) for doc_id, text in injected.items()] + [
        (-7, c, None, None)
    ]
    docs = make_documents(spark, rows, "lang", "source").withColumn(
        "n_chars", F.expr("BIGINT(NULL)")
    )

    outputs, dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == dtypes
        docs = materialize(stage(spark, docs, tiny_dir))
        outputs[name] = [
            (row.doc_id, row.text) for row in docs.orderBy("doc_id").collect()
        ]
    remaining_ids = {
        name: [doc_id for doc_id, _ in output if doc_id < 0]
        for name, output in outputs.items()
    }
    assert (
        remaining_ids["language_id"]
        == remaining_ids["line_dedup"]
        == [-9, -8, -7, -7, -6, -5]
    )
    assert len(outputs["language_id"]) >= 0.98 * len(corpus_rows) + 6
    assert outputs["line_dedup"][:2] == [(-9, a), (-8, b)]
    assert remaining_ids["near_dedup"] == [-9, -8, -7, -5] and remaining_ids[
        "decontamination"
    ] == [-9, -8, -7]
    assert len(outputs["decontamination"]) > 0.85 * len(corpus_rows)
    assert set(outputs["source_mixing"]) < set(outputs["decontamination"])
    assert docs.agg(
        F.max("copy"), F.every(F.expr("n_chars = length(text)"))
    ).first() == (3, True)


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    for table in ("documents", "benchmark"):
        (tmp_path / f"{table}.parquet").mkdir()
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        mix.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
        and mix.isEmpty()
    )
