"""Jobs that run each operator on a directory of tables, returning one result row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.llm.chats import format_chats
from roadbeat.llm.decontamination import find_leaks
from roadbeat.llm.embeddings import cluster_embeddings
from roadbeat.llm.extraction import extract_main_text
from roadbeat.llm.languages import identify_languages, train_language_models
from roadbeat.llm.lines import dedup_lines
from roadbeat.llm.mixing import cyclic_weights, plan_mix
from roadbeat.llm.near_duplicates import find_near_duplicate_groups
from roadbeat.llm.perplexity import score_texts, train_model
from roadbeat.llm.secret_scan import RULES, find_secrets
from roadbeat.llm.tables import read_corpus_table

SOURCE_WEIGHTS = (5, 2, 1)


def is_held_out(n_folds: int) -> Column:
    """Flag one in `n_folds` documents as `held_out` by id hash; null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(0)
        .alias("held_out")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document with source weights 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def perplexity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Kneser-Ney trigram model trained on 90% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_model(docs.filter(~is_held_out(10)))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out(10),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "BIGINT(length(text)) AS n_chars", "path"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 75% of their five-word shingles."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, excluding any that is a prefix of a longer one."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in earlier documents, and hash the remaining text."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, and report the highest-coverage item for each."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "contaminated",
        "BIGINT(size(leaks)) AS n_items",
        "get(leaks, 0).item_id AS item_id",
        "coalesce(get(leaks, 0).coverage, 0) AS coverage",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document with models trained on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return identify_languages(
        docs, train_language_models(docs.filter(~is_held_out(5)))
    ).select(
        "doc_id", is_held_out(5), "lang_pred", "score", "cross_entropy", "rejected"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secret spans, and count and fingerprint the plaintext ones."""

    def format_spans(secrets: str) -> str:
        return f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    findings = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    kinds = (rule.kind for rule in RULES)
    return findings.selectExpr(
        "*", "filter(secrets, s -> size(s.encodings) = 0) AS plain"
    ).selectExpr(
        "doc_id",
        *(
            f"BIGINT(size(filter(plain, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans('plain')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by a cosine similarity of at least 0.95."""
    return cluster_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


CORPUS_JOBS = {
    job.__name__: job
    for job in (
        source_mix,
        perplexity_scores,
        page_texts,
        near_duplicate_documents,
        chat_texts,
        repeated_lines,
        benchmark_leaks,
        document_languages,
        document_secrets,
        near_duplicate_embeddings,
    )
}
