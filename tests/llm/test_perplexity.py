"""Test the n-gram model against a recursive, dictionary-based modified Kneser-Ney reference."""

import math
import random
from collections import Counter, defaultdict

import pytest

from roadbeat.llm.perplexity import load_model, score_texts, train_model
from tests.llm.made_up import make_documents, words_of

START, END = " start", " end"


class ReferenceNgramModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for size in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[size] = [0, 0.5, 1, 1.5]
            if all(n[count] for count in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                fitted_discounts = [
                    c - (c + 1) * y * n[c + 1] / n[c] for c in (1, 2, 3)
                ]
                if min(fitted_discounts) > 0:
                    self.discounts[size] = [0, *fitted_discounts]
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + words_of(text) + [END]
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(ngram[1:])
        follower_counts = self.followers[ngram[:-1]]
        if not follower_counts:
            return backoff_prob
        discount = self.discounts[len(ngram)]
        count = follower_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(c, 3)] for c in follower_counts.values())
        return (count - discount[min(count, 3)] + backoff_mass * backoff_prob) / sum(
            follower_counts.values()
        )

    def score(self, text: str | None) -> float:
        counts = Counter(self.ngrams(text))
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in counts.items()
        )


def generate_zipf_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    lengths = [rng.randrange(40) for _ in range(count)]
    return [
        " ".join(f"W{int(600 ** rng.random())}" for _ in range(size))
        for size in lengths
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, order):
    train_texts = (
        generate_zipf_texts(1, 150)
        + [None, "", "É é\tE\ve", "again " * 70_000]
        + ["same row"] * 2
    )
    reference = ReferenceNgramModel(train_texts, order)
    context = ("w1",) * (order - 1)
    vocabulary = [*reference.followers[()], "unknown"]
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) == pytest.approx(1)

    model = train_model(
        make_documents(spark, [(None, text) for text in train_texts]), order
    )
    eval_texts = (
        train_texts[-30:] + generate_zipf_texts(2, 30) + ["never seen w1 w2 before"]
    )
    result = (
        score_texts(make_documents(spark, enumerate(eval_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in result] == pytest.approx(
        [reference.score(text) for text in eval_texts]
    )
    assert [row.n_tokens for row in result] == [
        len(words_of(text)) + 1 for text in eval_texts
    ]
    assert result[-1].n_known == 3


def test_saved_model_loads_and_is_not_overwritten(spark, tmp_path):
    empty_docs = make_documents(spark, [])
    assert train_model(empty_docs, folder=str(tmp_path)) == (
        model := load_model(spark, str(tmp_path))
    )
    scored = score_texts(make_documents(spark, [(None, "any words")] * 2), model)
    assert scored.collect() == [(None, 3, 0, 0, 0, 1)] * 2
    with pytest.raises(FileExistsError):
        train_model(empty_docs, folder=str(tmp_path))
