"""Tests for the corpus jobs on the provided datasets and on empty tables."""

import html
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadbeat.llm import jobs
from roadbeat.llm.__main__ import main
from roadbeat.llm.tables import CORPUS_TABLES
from roadbeat.sql_specs import has_spec, load_spec
from tests.comparison import assert_matches_spec, assert_same_table, run_sql


@pytest.mark.parametrize("name", list(filter(has_spec, jobs.CORPUS_JOBS)))
def test_job_matches_sql_spec(spark, small_dir, tmp_path, name):
    main([name, small_dir, output_path := str(tmp_path / "out")], spark)
    assert_matches_spec(spark.read.parquet(output_path), small_dir, name)


@pytest.mark.parametrize("name", jobs.CORPUS_JOBS)
def test_job_handles_empty_input(spark, tmp_path, name):
    for table in CORPUS_TABLES:
        (tmp_path / f"{table}.parquet").mkdir()
    assert jobs.CORPUS_JOBS[name](spark, str(tmp_path)).collect() == []


def test_trigram_model_outperforms_unigram_on_held_out_texts(spark, small_dir):
    result = jobs.perplexity_scores(spark, small_dir).toArrow()
    held_out_ids = [
        n for n in result["doc_id"].to_pylist() if zlib.crc32(str(n).encode()) % 10 == 0
    ]
    expected = run_sql(
        small_dir,
        load_spec("unigram_scores"),
        held_out_ids=pa.table({"id": held_out_ids}),
    )
    assert_same_table(result.select(expected.schema.names), expected)
    held_out = result.filter(result["held_out"]).to_pandas()
    assert held_out.score.sum() > held_out.base_score.sum()


def test_page_texts_extracts_article_text(spark, small_dir):
    def extract_article_text(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = pq.read_table(f"{small_dir}/pages.parquet").to_pylist()
    result = {
        row.page_id: row.text for row in jobs.page_texts(spark, small_dir).collect()
    }
    assert result == {
        page["page_id"]: extract_article_text(page["html"]) for page in pages
    }
