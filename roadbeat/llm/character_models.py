"""Per-language interpolated Kneser-Ney character n-gram models, stored as sorted hash arrays."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from roadbeat.llm.arrays import lengths_to_offsets, hash_rows, mix_hash64
from roadbeat.llm.hash_arrays import HashArrays
from roadbeat.llm.words import window_hashes

# Unseen characters back off from unigrams to a uniform distribution over an alphabet of this size.
ALPHABET_SIZE = 1 << 16

_SPACE = ord(" ")


class Ngrams(NamedTuple):
    """Dictionary-encoded character n-grams for a batch of texts.

    `distinct` has one row of code points per unique n-gram, `rows` indexes into it for the n-gram
    ending at each character, and `lengths` is the number of n-grams per text.
    """

    distinct: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray


def extract_char_ngrams(texts: pa.Array, order: int) -> Ngrams:
    """Extract character n-grams from each text's lowercased words.

    Each word is followed by a single space, and each text is left-padded with spaces.
    """
    lowered = [f"{text or ''} ".lower() for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32)
    starts = lengths_to_offsets(np.array([len(text) for text in lowered]))[:-1]

    # Combining marks (accents, vowel signs in many scripts) are not letters but are part of words.
    letter, mark = 2, 1
    categories = np.bincount(code_points).clip(max=1).astype(np.uint8)
    for cp in np.flatnonzero(categories):
        categories[cp] = {"L": letter, "M": mark}.get(
            unicodedata.category(chr(cp))[0], 0
        )
    categories = categories[code_points]
    in_word = categories > 0
    has_letter = np.maximum.reduceat(categories, starts) == letter
    keep_mask = (in_word | np.roll(in_word, 1)) & has_letter.repeat(
        np.diff(starts, append=len(code_points))
    )
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)

    pad_positions = np.repeat(lengths_to_offsets(lengths)[:-1], order - 1)
    padded = np.insert(
        np.where(in_word, code_points, _SPACE)[keep_mask], pad_positions, _SPACE
    )
    ngram_starts = np.arange(lengths.sum()) + (order - 1) * np.arange(
        len(lengths)
    ).repeat(lengths)
    ngram_ids, hashes = pd.factorize(
        window_hashes(mix_hash64(padded), order)[ngram_starts], size_hint=1 << 14
    )
    distinct_starts = np.empty(len(hashes), np.int64)
    distinct_starts[ngram_ids] = ngram_starts
    return Ngrams(
        padded[distinct_starts[:, None] + np.arange(order)], ngram_ids, lengths
    )


def _hash_ngrams(ngrams: np.ndarray, as_context: bool) -> np.ndarray:
    return hash_rows([np.full(len(ngrams), as_context), *ngrams.T])


def estimate_model(ngrams: np.ndarray, counts: np.ndarray) -> HashArrays:
    """Estimate each n-gram's discounted conditional probability and the total per context.

    Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    """
    keys, values = [], []
    while ngrams.shape[1]:
        n1 = np.count_nonzero(counts == 1)
        n2 = np.count_nonzero(counts == 2)
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        contexts, context_ids = np.unique(
            _hash_ngrams(ngrams[:, :-1], True), return_inverse=True
        )
        keys += [_hash_ngrams(ngrams, False), contexts]
        discounted_probs = (counts - discount) / np.bincount(context_ids, counts)[
            context_ids
        ]
        values += [discounted_probs, np.bincount(context_ids, discounted_probs)]
        _, first_indices, counts = np.unique(
            _hash_ngrams(ngrams[:, 1:], False), return_index=True, return_counts=True
        )
        ngrams = ngrams[first_indices, 1:]
    return HashArrays.build(
        np.concatenate(keys), [np.concatenate(values)], whole_keys=True
    )


def compute_code_lengths(ngrams: Ngrams, models: list[HashArrays]) -> np.ndarray:
    """Compute the code length (negative log-likelihood in bits) of each text under each model."""
    suffixes = [
        ngrams.distinct[:, -size:] for size in range(1, ngrams.distinct.shape[1] + 1)
    ]
    keys = [
        (_hash_ngrams(suffix, False), _hash_ngrams(suffix[:, :-1], True))
        for suffix in suffixes
    ]
    has_letter = ngrams.lengths > 0
    starts = lengths_to_offsets(ngrams.lengths)[:-1][has_letter]
    bits = np.zeros((len(has_letter), max(len(models), 1)))
    for column, model in enumerate(models):
        probability = 1 / ALPHABET_SIZE
        for ngram, context in keys:
            probability = (
                model.lookup(ngram) + (1 - model.lookup(context)) * probability
            )
        bits[has_letter, column] = np.add.reduceat(
            -np.log2(probability).take(ngrams.rows), starts
        )
    return bits
