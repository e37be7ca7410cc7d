"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages but the last preserve the input columns. Handling of nulls, duplicates and ties is
documented on the operator that each stage calls; empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.llm.decontamination import decontaminate
from roadbeat.llm.jobs import SOURCE_WEIGHTS
from roadbeat.llm.languages import drop_unidentified, train_language_models
from roadbeat.llm.lines import drop_repeated_lines
from roadbeat.llm.mixing import cyclic_weights, mix_sources
from roadbeat.llm.near_duplicates import drop_near_duplicates
from roadbeat.llm.tables import read_corpus_table
from roadbeat.sources.scratch import ScratchTable


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus."""
    return drop_unidentified(docs, train_language_models(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute `n_chars`."""
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain half of a benchmark item or a long excerpt from one."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight; `copy` indexes a document's copies."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is materialized as Parquet and dropped once the next one has been written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    current_table = None
    for _, stage in STAGES:
        previous_table = current_table
        current_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.drop()
        docs = current_table.rows
    return docs
