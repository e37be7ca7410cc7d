"""Tests for language identification accuracy and rejection rates on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadbeat.llm.character_models import (
    ALPHABET_SIZE,
    Ngrams,
    compute_code_lengths,
    estimate_model,
    extract_char_ngrams,
)
from roadbeat.llm.jobs import document_languages, is_held_out
from roadbeat.llm.languages import (
    TrainingConfig,
    drop_unidentified,
    identify_languages,
    train_language_models,
)
from roadbeat.llm.tables import read_corpus_table
from tests.llm.made_up import to_multiset, make_documents


def test_held_out_accuracy(spark, small_dir):
    labels = read_corpus_table(spark, small_dir, "documents")
    predictions = (
        document_languages(spark, small_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert len(predictions) > 150 and predictions.score.between(0, 1).all()
    assert (
        predictions.lang_pred == predictions.lang
    ).mean() > 0.98 and predictions.rejected.mean() < 0.02


def test_rejects_language_missing_from_training_data(spark, small_dir):
    docs = read_corpus_table(spark, small_dir, "documents")
    config = TrainingConfig(chars_per_language=200_000)
    models = train_language_models(
        docs.where(~is_held_out(5) & (F.col("lang") != "fr")), config
    )
    held_out = docs.where(is_held_out(5))
    counts_before = to_multiset(held_out, "lang")
    counts_after = to_multiset(drop_unidentified(held_out, models), "lang")
    assert counts_after.pop(("fr",), 0) < 0.1 * counts_before.pop(("fr",))
    assert counts_after.total() > 0.97 * counts_before.total()


@pytest.mark.parametrize("context", ["ab", "zb", "zz", "  "])
def test_conditional_probabilities_sum_to_one(context):
    train_ngrams = extract_char_ngrams(
        pa.array(["Abra cadabra, a drab cab.", "abba"]), 3
    )
    model = estimate_model(train_ngrams.distinct, np.bincount(train_ngrams.rows))
    alphabet = np.arange(ALPHABET_SIZE)
    ngrams = np.column_stack(
        [*(np.full(len(alphabet), ord(char)) for char in context), alphabet]
    )
    bits = compute_code_lengths(
        Ngrams(ngrams, alphabet, np.ones_like(alphabet)), [model]
    )
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_training_and_prediction_handle_edge_cases(spark):
    labelled_rows = [
        ("aaa aab", "x"),
        ("aaa aab", "y"),
        ("ддд дж", "ru"),
        ("नमस्ते", "hi"),
    ]
    invalid_rows = [("zzz", None), (None, "none"), ("12 !", "digits")]
    models = train_language_models(
        make_documents(
            spark, [(1, *row) for row in labelled_rows + invalid_rows], "lang"
        )
    )
    assert models.languages == ["hi", "ru", "x", "y"]

    expected = dict.fromkeys([None, "", "4 \N{COMBINING ACUTE ACCENT} 😀"], "und")
    expected |= {"AA": "x", "ДЖ " * 400_000: "ru", "नमस्ते!": "hi"}
    docs = make_documents(spark, [*enumerate(expected), *enumerate(expected)])
    predictions = identify_languages(docs, models).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        [*enumerate(expected.values())] * 2
    )
    assert {
        (row.score, row.rejected) for row in predictions if row.lang_pred == "und"
    } == {(0, True)}
    assert all(0.4 < row.score <= 0.5 for row in predictions if row.lang_pred == "x")

    empty_models = train_language_models(
        make_documents(spark, [(1, *row) for row in invalid_rows], "lang")
    )
    filtered_docs = drop_unidentified(docs, empty_models)
    assert filtered_docs.columns == docs.columns and to_multiset(
        filtered_docs, "doc_id"
    ) == to_multiset([(3,), (4,), (5,)] * 2)
