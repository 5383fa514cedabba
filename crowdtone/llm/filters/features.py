"""Texts as sparse vectors of hashed words, and linear models over them."""

import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crowdtone.llm.batches import (
    WORD_BYTES,
    ByteRuns,
    make_byte_mask,
    find_runs,
    flatten,
    sizes_to_offsets,
    splitmix64_finalize,
    uint64_view,
)
from crowdtone.llm.frames import text_udf, whole_text

FEATURE_BITS = 21

# Every character beyond ASCII counts as a letter.
_LETTERS = make_byte_mask(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)

# A byte as a word's shape shows it: its class if it is a letter or digit, otherwise itself.
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[_LETTERS] = ord("a")
_SHAPE[make_byte_mask(string.ascii_uppercase.encode())] = ord("A")
_SHAPE[make_byte_mask(string.digits.encode())] = ord("0")

# A text dwells on a word that it uses twice or more, and at least once in so many words.
_SATURATION_WORDS = 200

_STEM_BYTES = (4, 5, 6, 7)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class SparseRows(NamedTuple):
    """Sparse vectors end to end: row `i` has the entries between `offsets[i]` and the next."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def rows(self) -> np.ndarray:
        """Give the row of each entry."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply each row with a dense vector."""
        return np.bincount(
            self.rows(), weights[self.features] * self.values, len(self.offsets) - 1
        )

    @classmethod
    def stack(cls, parts: list[Self]) -> Self:
        """Put the rows of one or more parts below each other."""
        offsets, features, values = zip(*parts)
        sizes = np.concatenate([np.diff(part) for part in offsets])
        return cls(
            sizes_to_offsets(sizes), np.concatenate(features), np.concatenate(values)
        )


Featurizer = Callable[[pa.Array], SparseRows]


@dataclass(frozen=True)
class LinearModel:
    """A logistic model. Its size is fixed by `FEATURE_BITS`, whatever it was trained on."""

    featurize: Featurizer
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, into: str = "score") -> DataFrame:
        """Add the column `into`, or replace it: how likely the whole `text` has label 1.

        Nothing but the text is read, and nothing is shuffled, so repeated rows stay repeated.
        A null text is empty, and gets a score like any other. No text is too long, and an empty
        table stays empty.
        """
        # Marked as it is, the function is evaluated once even if a filter uses its result too.
        probability = text_udf(self._probabilities, "double").asNondeterministic()
        return docs.withColumn(into, probability(whole_text()))

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(self.featurize(texts).dot(self.weights) + self.bias))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Turn log-odds into probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def word_ngrams(texts: pa.Array) -> SparseRows:
    """Describe texts by the unigrams and bigrams of their words and of their words' shapes.

    A shape is the class of a word's first and last character, and whether the word repeats the one
    before; it carries over to words never seen in training. A value is the root of the n-gram's
    frequency, which gives short and long texts vectors of one length.
    """
    data, offsets = flatten(texts)
    words = find_runs(WORD_BYTES[data], offsets)
    hashes = hash_words(data, words)
    follows = words.rows[1:] == words.rows[:-1]
    shapes = _SHAPE[data[words.starts]] << 9 | _SHAPE[data[words.ends - 1]] << 1
    shapes[1:] |= follows & (hashes[1:] == hashes[:-1])

    rows, grams = [], []
    for unigrams in (hashes, splitmix64_finalize(shapes)):
        rows += [words.rows, words.rows[1:][follows]]
        grams += [
            unigrams,
            splitmix64_finalize(3 * unigrams[:-1] + unigrams[1:])[follows],
        ]
    counted = _count(np.concatenate(rows), np.concatenate(grams), len(texts))
    lengths = np.bincount(words.rows, minlength=len(texts)).astype(np.float32)
    return counted._replace(values=np.sqrt(counted.values / lengths[counted.rows()]))


def words_and_stems(texts: pa.Array) -> SparseRows:
    """Describe texts by their words and the words' beginnings, ignoring case and ASCII punctuation.

    The beginnings tie together the forms of one word. Each has two features of value 1. That the
    text has it does not fade with the text's length. That the text dwells on it tells a habit from
    the stray use that any long text may hold.
    """
    data, offsets = flatten(pc.utf8_lower(texts))
    words = find_runs(_LETTERS[data], offsets)
    rows = [words.rows]
    hashes = [hash_words(data, words)]
    beginnings = uint64_view(np.pad(data, (0, 8)), "<")[words.starts]
    for size in _STEM_BYTES:
        longer = np.flatnonzero(words.ends - words.starts > size)
        rows.append(words.rows[longer])
        hashes.append(splitmix64_finalize(beginnings[longer] & _LOW_BYTE_MASKS[size]))
    counted = _count(np.concatenate(rows), np.concatenate(hashes), len(texts))

    rows = counted.rows()
    lengths = np.bincount(words.rows, minlength=len(texts))
    dwelt_on = counted.values >= np.maximum(2, lengths / _SATURATION_WORDS)[rows]
    present = counted.features.astype(np.uint64) << (64 - FEATURE_BITS)
    hashes = np.concatenate([present, splitmix64_finalize(present[dwelt_on] + 1)])
    both = _count(np.concatenate([rows, rows[dwelt_on]]), hashes, len(texts))
    return both._replace(values=np.ones_like(both.values))


def hash_words(data: np.ndarray, words: ByteRuns) -> np.ndarray:
    """Hash whole words to 64 bits, eight bytes at a time."""
    lengths = words.ends - words.starts
    chunks = sizes_to_offsets((lengths + 7) >> 3)
    word = np.repeat(np.arange(len(lengths)), np.diff(chunks))
    depth = 8 * (np.arange(len(word)) - chunks[word])
    read = uint64_view(np.pad(data, (0, 8)), "<")[words.starts[word] + depth]
    read &= _LOW_BYTE_MASKS[np.minimum(lengths[word] - depth, 8)]
    sums = np.add.reduceat(
        splitmix64_finalize(read) * (depth + 1).view(np.uint64), chunks[:-1]
    )
    return splitmix64_finalize(sums + lengths.view(np.uint64))


def _count(rows: np.ndarray, hashes: np.ndarray, row_count: int) -> SparseRows:
    entries = np.sort(
        rows << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
    )
    firsts = np.flatnonzero(np.diff(entries, prepend=-1))
    counts = np.diff(firsts, append=len(entries))
    entries = entries[firsts]
    return SparseRows(
        np.searchsorted(entries, np.arange(row_count + 1) << FEATURE_BITS),
        (entries & (2**FEATURE_BITS - 1)).astype(np.int32),
        counts.astype(np.float32),
    )
