"""Perplexity scoring with an interpolated, modified Kneser-Ney model (Chen and Goodman, 1998).

Text is split on whitespace, A-Z is lowercased, and an end token is appended. Spark counts every
n-gram in the training texts without pruning. Each order is stored as shards of sorted hash arrays
in a shared directory. Scoring tasks memory-map the shards, so no text is shuffled.

The model is about 1.5 times the size of the compressed training texts. Scoring is fast as long as
the model fits in a machine's page cache, regardless of how many texts are scored.

Edge cases: a null text is treated as empty and has only an end token. Every row is counted and
scored, including duplicates and rows with a null id. All out-of-vocabulary words map to one unknown
token. A model trained on empty input contains only that token and assigns it probability 1.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.llm.arrays import iter_chunks, hash_rows, run_bounds
from roadbeat.llm.hash_arrays import HashArrays
from roadbeat.llm.rows import columns_to_ddl
from roadbeat.llm.tallies import BLOCKS_DDL, NgramCounts, reduce_shards, hash_to_shard
from roadbeat.llm.words import Words, tokenize_and_hash
from roadbeat.session import get_shuffle_partitions
from roadbeat.sources.filesystem import FileSystem
from roadbeat.sources.scratch import resolve_output_dir

ORDER = 3

# A task needs about 200 bytes per token in its shard. Increase this for larger executors.
TOKENS_PER_SHARD = 1_000_000

# Additive smoothing constant for the unigram baseline.
BASELINE_PSEUDO_COUNT = 0.1

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little text to estimate them.
_FALLBACK_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]

_CHUNK_BYTES = 6 << 20
_END_HASH = 0
_START_ID = 1
_FIRST_WORD_ID = 2

# Level 0 maps a word to its count and id, so unknown words get id 0. Level n maps an n-gram to its
# count and, below the highest order, to statistics on the words that follow it: the sum of their
# counts, and how many of them have a count of 1, 2 and 3+.
_VOCABULARY_LEVEL = 0
_FOLLOWER_COLUMNS = 4


@dataclass(frozen=True)
class NgramModel:
    """Model metadata: the storage location, plus each level's shard count and count summary.

    A summary holds the sum of all counts, then the number of entries with count 1, 2, 3, 4 and 5+.
    """

    folder: str
    shards: list[int]
    summaries: list[list[int]]

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.shards) - 1

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return self.summaries[_VOCABULARY_LEVEL][0]

    @property
    def vocabulary(self) -> int:
        """The number of distinct training tokens."""
        return sum(self.summaries[_VOCABULARY_LEVEL][1:])

    def discounts(self, level: int) -> np.ndarray:
        """Return discounts for counts of 0, 1, 2 and 3+; this mass goes to the next lower order."""
        n = self.summaries[level]
        if not all(n[1:5]):
            return np.array(_FALLBACK_DISCOUNTS)
        y = n[1] / (n[1] + 2 * n[2])
        estimates = [
            count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
        ]
        return np.array(
            [0.0, *estimates] if min(estimates) > 0 else _FALLBACK_DISCOUNTS
        )

    def path(self, level: int, shard: int) -> str:
        """Return the file path of a shard."""
        return f"{self.folder}/level-{level}-shard-{shard}"


def train_model(
    docs: DataFrame,
    order: int = ORDER,
    folder: str | None = None,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> NgramModel:
    """Train an n-gram model on `text`. Pass a new shared `folder` to reload it via `load_model`."""
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select("text")
    folder = resolve_output_dir(spark, folder)
    fs = FileSystem(spark, folder)
    if fs.exists(f"{folder}/description"):
        raise FileExistsError(f"{folder} already holds a model")
    fs.make_folder(folder)

    model = NgramModel(fs.uri(folder), [get_shuffle_partitions(spark)], [])
    word_blocks = texts.mapInArrow(partial(_count_words, model), BLOCKS_DDL)
    pending_writes = reduce_shards(
        word_blocks, model.shards[0], (1, 1), partial(_write_vocabulary_shard, model)
    )
    model = _write_and_summarise_levels(pending_writes, model)

    num_shards = max(
        math.ceil(model.tokens / tokens_per_shard),
        spark.sparkContext.defaultParallelism,
    )
    model = replace(model, shards=model.shards + [num_shards] * order)
    blocks = texts.mapInArrow(partial(_count_ngrams, model), BLOCKS_DDL)
    for level in range(order, 0, -1):
        column_counts = (level, 1 if level == order else 1 + _FOLLOWER_COLUMNS)
        blocks = reduce_shards(
            blocks, num_shards, column_counts, partial(_write_ngram_shard, model, level)
        )
    model = _write_and_summarise_levels(blocks, model)

    metadata_df = spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(asdict(model)))
    )
    metadata_df.write.text(f"{folder}/description")
    return model


def load_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model that `train_model` saved to `folder`."""
    saved_model = NgramModel(
        **json.loads(spark.read.text(f"{folder}/description").first().value)
    )
    return replace(saved_model, folder=FileSystem(spark, folder).uri(folder))


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per row.

    `score` is the log10 probability of the whole text. `base_score` is the same measure under a
    unigram model with additive smoothing, which shows how much word order contributes to the score.
    """
    scores_ddl = "n_tokens bigint, n_known bigint, base_score double, score double"
    return (
        docs.select("doc_id", "text")
        .mapInArrow(
            partial(_score_batches, model),
            f"{columns_to_ddl(docs, 'doc_id')}, {scores_ddl}",
        )
        .withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
    )


class _ModelReader:
    """Per-task model reader that lazily memory-maps each shard."""

    def __init__(self, model: NgramModel):
        self._model = model
        self._mapped: dict[str, HashArrays] = {}

    def lookup(self, level: int, words: list[np.ndarray]) -> np.ndarray:
        """Return the stored row for each n-gram, or zeros if it is not found."""
        hashes = hash_rows(words)
        shard_ids = hash_to_shard(hashes, self._model.shards[level])
        sort_order = np.argsort(shard_ids, kind="stable")
        results = []
        for start, end in pairwise(run_bounds(shard_ids[sort_order])):
            path = self._model.path(level, shard_ids[sort_order[start]])
            if path not in self._mapped:
                self._mapped[path] = HashArrays.open(path)
            results.append(self._mapped[path].lookup(hashes[sort_order[start:end]]))
        inverse_order = np.empty_like(sort_order)
        inverse_order[sort_order] = np.arange(len(sort_order))
        return np.concatenate(results).take(inverse_order, axis=0)


def _tokenize(texts: pa.Array) -> Words:
    hashes, offsets = tokenize_and_hash(texts)
    return Words(
        np.insert(hashes, offsets[1:], _END_HASH), offsets + np.arange(len(offsets))
    )


def _pad_with_start_tokens(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with start tokens; return the padded ids and the non-padding positions."""
    padded = np.insert(ids, np.repeat(offsets[:-1], order - 1), _START_ID)
    return padded, np.flatnonzero(padded != _START_ID)


def _count_words(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text", size=_CHUNK_BYTES):
        words, counts = np.unique(_tokenize(chunk["text"]).hashes, return_counts=True)
        yield NgramCounts.of([words], [counts]).blocks(model.shards[_VOCABULARY_LEVEL])


def _write_vocabulary_shard(
    model: NgramModel, shard: int, words: NgramCounts
) -> Iterator[pa.RecordBatch]:
    """Write a vocabulary shard, giving frequent words small ids to keep n-gram blocks compact."""
    (counts,) = words.sums
    rank = np.argsort(np.argsort(~counts, kind="stable"))
    ids = (_FIRST_WORD_ID + shard + rank * model.shards[_VOCABULARY_LEVEL]).astype(
        np.uint64
    )
    arrays = HashArrays.build(words.hashes, [counts, ids], whole_keys=True)
    arrays.save(model.path(_VOCABULARY_LEVEL, shard))
    return iter(())


def _count_ngrams(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    reader = _ModelReader(model)
    for chunk in iter_chunks(batches, "text", size=_CHUNK_BYTES):
        hashes, offsets = _tokenize(chunk["text"])
        ids, positions = _pad_with_start_tokens(
            reader.lookup(_VOCABULARY_LEVEL, [hashes])[:, 1], offsets, model.order
        )
        ngrams = [ids[positions - lag] for lag in reversed(range(model.order))]
        yield NgramCounts.of(ngrams, [np.ones(len(positions), bool)]).blocks(
            model.shards[model.order]
        )


def _write_ngram_shard(
    model: NgramModel, level: int, shard: int, ngrams: NgramCounts
) -> Iterator[pa.RecordBatch]:
    """Write an n-gram shard and yield its suffix and context counts for the next lower order.

    Lower orders therefore use continuation counts (distinct preceding words), not raw counts.
    """
    HashArrays.build(ngrams.hashes, ngrams.sums, whole_keys=False).save(
        model.path(level, shard)
    )
    if level > 1:
        counts = ngrams.sums[0]
        zeros = np.zeros(len(counts), bool)
        suffix_values = [counts > 0, *[zeros] * _FOLLOWER_COLUMNS]
        context_values = [zeros, counts, counts == 1, counts == 2, counts > 2]
        yield NgramCounts.of(ngrams.words[1:], suffix_values).blocks(
            model.shards[level - 1]
        )
        yield NgramCounts.of(ngrams.words[:-1], context_values).blocks(
            model.shards[level - 1]
        )


def _write_and_summarise_levels(
    pending_writes: DataFrame, model: NgramModel
) -> NgramModel:
    """Trigger the shard writes for the new levels, then add their count summaries to the model."""
    pending_writes.write.format("noop").mode("append").save()
    levels = range(len(model.summaries), len(model.shards))
    summary_cols = ["total", "once", "twice", "thrice", "four_times", "more_often"]

    def summarise_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for level in levels:
                arrays = HashArrays.open(model.path(level, shard))
                counts = arrays.rows[:, 0].astype(np.int64)[arrays.ranks]
                summary = [
                    level,
                    counts.sum(),
                    *np.bincount(counts.clip(max=5), minlength=6)[1:],
                ]
                yield pa.record_batch(
                    [[int(value)] for value in summary], ["level", *summary_cols]
                )

    summaries = (
        pending_writes.sparkSession.range(model.shards[-1])
        .mapInArrow(
            summarise_shards,
            ", ".join(f"{name} bigint" for name in ["level", *summary_cols]),
        )
        .groupBy("level")
        .sum(*summary_cols)
        .collect()
    )
    return replace(
        model, summaries=model.summaries + [list(row[1:]) for row in sorted(summaries)]
    )


def _score_batches(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    reader = _ModelReader(model)
    smoothed_total = model.tokens + BASELINE_PSEUDO_COUNT * (model.vocabulary + 1)
    for chunk in iter_chunks(batches, "text", size=_CHUNK_BYTES // 2):
        hashes, offsets = _tokenize(chunk["text"])
        counts, ids = reader.lookup(_VOCABULARY_LEVEL, [hashes]).T
        token_metrics = {
            "n_known": (counts > 0).astype(np.int64),
            "base_score": np.log10((counts + BASELINE_PSEUDO_COUNT) / smoothed_total),
            "score": np.log10(
                _compute_token_probabilities(
                    model, reader, *_pad_with_start_tokens(ids, offsets, model.order)
                )
            ),
        }
        doc_metrics = {
            name: np.add.reduceat(values, offsets[:-1])
            for name, values in token_metrics.items()
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_tokens": np.diff(offsets), **doc_metrics}
        )


def _compute_token_probabilities(
    model: NgramModel, reader: _ModelReader, ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Compute the token probability at each position, interpolating up from a uniform model."""
    probabilities = np.full(len(positions), 1 / (model.vocabulary + 1))
    total, n1, n2, *n3_plus = model.summaries[1]
    context_stats = np.array([[total, n1, n2, sum(n3_plus)]])
    for level in range(1, model.order + 1):
        rows = reader.lookup(
            level, [np.roll(ids, lag) for lag in reversed(range(level))]
        )
        counts = rows[positions, 0]
        totals = context_stats[:, 0]
        discounts = model.discounts(level)
        backoff_mass = context_stats[:, 1:] @ discounts[1:]
        smoothed_counts = (
            counts - discounts[counts.clip(max=3)] + backoff_mass * probabilities
        )
        np.divide(smoothed_counts, totals, out=probabilities, where=totals > 0)
        context_stats = rows.take(positions - 1, axis=0)[:, 1:]
    return probabilities
