"""Schemas and reader for the text operators' input tables."""

from pyspark.sql import DataFrame, SparkSession

from roadbeat.sources.tables import read_validated, table_path

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `CORPUS_TABLES` as stored, validating that it has the declared columns."""
    return read_validated(spark, table_path(data_dir, name), CORPUS_TABLES[name])
