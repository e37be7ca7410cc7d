"""Identify languages using one interpolated Kneser-Ney character model per language.

Text is normalised to lowercase letters, with one space after each word. The predicted language is
the one with the lowest cross-entropy in bits per character. A text is rejected if even that value
exceeds the cross-entropy of nearly all of the language's held-out calibration texts.

Edge cases: text that is null or has no letters is labelled `und`, scored 0 and rejected. Training
ignores rows with no label or no letters. Ties go to the first language in code point order. A
language with too few texts for a calibration set never rejects. A model with no trained languages
labels every text `und` and rejects only those without letters. Every row is returned.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadbeat.llm.arrays import iter_chunks
from roadbeat.llm.character_models import (
    compute_code_lengths,
    estimate_model,
    extract_char_ngrams,
)
from roadbeat.llm.hash_arrays import HashArrays
from roadbeat.operators.lookup import Lookup
from roadbeat.sources.filesystem import FileSystem
from roadbeat.sources.scratch import ScratchTable, resolve_output_dir

UNDETERMINED = "und"

# Hold out one text in five for calibration, provided the language keeps enough training texts.
_CALIBRATION_FOLDS = 5
_MIN_FITTED_TEXTS = 10

# Sampling noise can inflate the mean over n characters by this many bits divided by sqrt(n).
_CHANCE_BITS = 12.0

# Always accept a text within this many bits of the language's median, regardless of calibration.
_MIN_MARGIN_BITS = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the language models.

    Each model is trained on a sample of whole texts totalling about `chars_per_language`
    characters, which bounds its size. `false_rejection` is the target false rejection rate for
    calibration: the fraction of in-language texts that are rejected.
    """

    order: int = 4
    chars_per_language: int = 10_000_000
    false_rejection: float = 0.001


@dataclass(frozen=True)
class LanguageModels:
    """Trained `languages`, their model `paths` and cross-entropy `limits` in bits per character."""

    order: int
    languages: list[str]
    paths: list[str]
    limits: list[float]


def train_language_models(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    output_dir: str | None = None,
) -> LanguageModels:
    """Train on `text` and `lang`, saving the models to the shared `output_dir` or scratch space."""
    spark = docs.sparkSession
    output_dir = resolve_output_dir(spark, output_dir)
    filesystem = FileSystem(spark, output_dir)
    filesystem.make_folder(output_dir)
    sample = ScratchTable(_sample_training_texts(docs, config))
    model_rows = sorted(
        sample.rows.filter("NOT calibrates")
        .mapInArrow(
            partial(_count_char_ngrams, config.order),
            "lang string, ngram string, count bigint",
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .groupBy("lang")
        .applyInArrow(
            _make_estimator(filesystem.uri(output_dir)), "lang string, path string"
        )
        .collect()
    )
    languages = [row.lang for row in model_rows]
    paths = [row.path for row in model_rows]
    models = LanguageModels(config.order, languages, paths, [np.inf] * len(model_rows))
    thresholds = _calibrate_entropy_thresholds(
        sample.rows.filter("calibrates"), models, config
    )
    sample.drop()
    return replace(
        models, limits=[thresholds.get(language, np.inf) for language in languages]
    )


def predict_language(text: Column | str, models: LanguageModels) -> Column:
    """Return a struct column of `lang_pred`, `score`, `cross_entropy`, `n_scored` and `rejected`.

    `score` is the predicted language's probability, given that the text is in a trained language.
    `cross_entropy` is in bits per character, averaged over the `n_scored` characters.
    """

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model_tables = [HashArrays.open(path) for path in models.paths]
        for texts in batches:
            chunks = iter_chunks([pa.record_batch({"text": texts})], "text")
            yield pa.concat_arrays(
                [
                    _identify_batch(chunk["text"], models, model_tables)
                    for chunk in chunks
                ]
            )

    schema = "lang_pred string, score double, cross_entropy double, n_scored long, rejected boolean"
    # Mark the UDF nondeterministic so that filtering on its result does not evaluate it twice.
    return F.arrow_udf(identify, schema).asNondeterministic()(text)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return `doc_id` and the `predict_language` fields for each row."""
    return docs.select(
        "doc_id", predict_language("text", models).alias("found")
    ).select("doc_id", "found.*")


def drop_unidentified(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Filter out the rows of `docs` that language identification rejects."""
    return docs.filter(~predict_language("text", models)["rejected"])


def _sample_training_texts(docs: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample and split by text hash, so duplicates never leak between training and calibration."""
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).selectExpr(
        "lang",
        "text",
        f"pmod(xxhash64(text), {_CALIBRATION_FOLDS}) = 0 AS is_aside",
        "shiftrightunsigned(xxhash64(text), 11) / pow(2, 53) AS draw",
    )
    language_stats = labelled.groupBy("lang").agg(
        F.expr(f"{config.chars_per_language} / sum(length(text)) AS rate"),
        F.expr("min(IF(is_aside, draw + 1, draw)) % 1 AS first_draw"),
        F.expr(f"count_if(NOT is_aside) >= {_MIN_FITTED_TEXTS} AS can_spare"),
    )
    return (
        Lookup(language_stats, ["lang"])
        .join(labelled)
        .filter("draw <= greatest(rate, first_draw + 1e-15)")
        .selectExpr("lang", "text", "is_aside AND can_spare AS calibrates")
        .distinct()
    )


def _count_char_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        labels = chunk["lang"].dictionary_encode()
        for code, language in enumerate(labels.dictionary.to_pylist()):
            ngrams = extract_char_ngrams(
                chunk["text"].filter(labels.indices.to_numpy() == code), order
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams.distinct)),
                    "ngram": ngrams.distinct.astype("<u4").view(f"<U{order}").ravel(),
                    "count": np.bincount(ngrams.rows),
                }
            )


def _make_estimator(output_dir: str) -> Callable[[pa.Table], pa.Table]:
    def estimate(counts: pa.Table) -> pa.Table:
        language = counts["lang"][0].as_py()
        ngrams = (
            np.array(counts["ngram"].to_pylist())
            .view(np.uint32)
            .reshape(len(counts), -1)
        )
        path = f"{output_dir}/language-{language.encode().hex()}"
        estimate_model(ngrams, counts["count"].to_numpy()).save(path)
        return pa.table({"lang": [language], "path": [path]})

    return estimate


def _identify_batch(
    texts: pa.Array, models: LanguageModels, model_tables: list[HashArrays]
) -> pa.StructArray:
    ngrams = extract_char_ngrams(texts, models.order)
    bits = compute_code_lengths(ngrams, model_tables)
    lengths = ngrams.lengths.clip(min=1)
    best_idx = bits.argmin(axis=1)
    min_bits = bits.min(axis=1)
    is_known = (ngrams.lengths > 0) & bool(model_tables)
    thresholds = np.array([*models.limits, np.inf])[best_idx] + _CHANCE_BITS / np.sqrt(
        lengths
    )
    fields = {
        "lang_pred": pa.array([UNDETERMINED, *models.languages]).take(
            (best_idx + 1) * is_known
        ),
        "score": is_known / np.exp2(min_bits[:, None] - bits).sum(axis=1),
        "cross_entropy": pa.array(min_bits / lengths, mask=~is_known),
        "n_scored": ngrams.lengths,
        "rejected": (ngrams.lengths == 0) | (min_bits / lengths > thresholds),
    }
    return pa.record_batch(fields).to_struct_array()


def _calibrate_entropy_thresholds(
    held_out: DataFrame, models: LanguageModels, config: TrainingConfig
) -> dict[str, float]:
    percentile_sql = f"percentile(bits, {1 - config.false_rejection})"
    thresholds = (
        held_out.select("lang", predict_language("text", models).alias("found"))
        .select("lang", "found.*")
        .filter("lang = lang_pred AND n_scored > 0")
        .withColumn("bits", F.expr(f"cross_entropy - {_CHANCE_BITS} / sqrt(n_scored)"))
        .groupBy("lang")
        .agg(
            F.expr(
                f"greatest({percentile_sql}, median(cross_entropy) + {_MIN_MARGIN_BITS})"
            )
        )
    )
    return dict(thresholds.collect())
