"""Order MinHash: fingerprints whose similarity reflects edit distance.

Based on Marçais et al. (Locality-Sensitive Hashing for the Edit Distance, 2019). Standard MinHash
treats a text as a set, so it ignores repetition and reordering. Order MinHash tags every k-mer with
its occurrence number, selects the smallest few under each hash function, and hashes them in the
order they appear in the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    lit,
    regexp_extract_all,
    size,
    zip_with,
)

from crowdtone.llm.batches import flatten, row_slices, splitmix64_finalize
from crowdtone.llm.frames import whole_text, with_fields

_HASH_BASE = 0x9E3779B97F4A7C15
_KMERS_PER_BATCH = 2**11
_BYTES_PER_BATCH = 2**21


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash signature scheme.

    A signature has `entries` values, each derived from the `picks` k-mers with the smallest hashes.
    A k-mer is `k` code points long.
    """

    k: int = 8
    picks: int = 2
    entries: int = 64

    def __post_init__(self) -> None:
        if min(self.k, self.picks, self.entries) < 1:
            raise ValueError("k, picks and entries must be positive")

    def signature(self, text: str) -> np.ndarray:
        """Return the signature of `text` as an array of 32-bit integers."""
        kmers = self.numbered_kmers(text)
        entries = np.zeros(self.entries, np.uint64)
        for selected_kmers in kmers[np.sort(self._least_places(kmers), axis=1)].T:
            entries = (entries + selected_kmers + 1) * _HASH_BASE
        return (entries >> 32).astype(">u4")

    def numbered_kmers(self, text: str) -> np.ndarray:
        """Hash the k-mer ending at each code point together with its occurrence number.

        The leading k-mers are shorter than `k`, so every non-empty text has at least one.
        """
        characters = (
            np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + 1
        )
        kmers = characters * _HASH_BASE
        positions = np.arange(len(characters))
        for lag in range(1, min(self.k, len(characters))):
            kmers[lag:] += characters[:-lag]
            kmers[lag:] *= _HASH_BASE
        sorted_keys = np.sort(kmers.view(np.int64) >> 32 << 32 | positions)
        order = sorted_keys & 0xFFFFFFFF
        sorted_keys -= order
        starts = positions.copy()
        starts[1:] *= sorted_keys[1:] != sorted_keys[:-1]
        hashes = np.empty(len(characters), np.uint32)
        hashes[order] = splitmix64_finalize(
            sorted_keys + positions - np.maximum.accumulate(starts)
        )
        return hashes

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per signature entry, each defining a permutation of k-mer hashes."""
        return (
            splitmix64_finalize(np.arange(1, self.entries + 1)).astype(np.uint32)[
                :, None
            ]
            | 1
        )

    def _least_places(self, kmers: np.ndarray) -> np.ndarray:
        candidates = np.hstack(
            [
                start
                + self._least(
                    self.multipliers * kmers[start : start + _KMERS_PER_BATCH]
                )
                for start in range(0, len(kmers) or 1, _KMERS_PER_BATCH)
            ]
        )
        if candidates.shape[1] <= self.picks:
            return candidates
        return np.take_along_axis(
            candidates, self._least(self.multipliers * kmers[candidates]), 1
        )

    def _least(self, values: np.ndarray) -> np.ndarray:
        """Return the column indices of each row's smallest values. Modifies `values` in place."""
        indices = np.empty((self.entries, min(self.picks, values.shape[1])), np.int64)
        for min_indices in indices.T:
            min_indices[:] = values.argmin(axis=1)
            values[np.arange(self.entries), min_indices] = 0xFFFFFFFF
        return indices


def fingerprint_texts(
    docs: DataFrame,
    compare_cols: Sequence[str] = (),
    scheme: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add `fingerprint`: the signature of the full `text`, with eight hex digits per entry.

    For each text column in `compare_cols`, also add `<name>_fingerprint` and `near_<name>`: the
    fraction of its signature entries, from 0 to 1, that match those of `text`.

    Identical texts have identical fingerprints, and null text is treated as empty. Rows are
    processed independently, without a shuffle. Other columns pass through unless an output column
    has the same name. Hash ties resolve to the earlier position. There is no limit on text length,
    and empty input produces empty output.
    """
    hex_cols = ["fingerprint", *(f"{name}_fingerprint" for name in compare_cols)]
    score_cols = [f"near_{name}" for name in compare_cols]
    fields = [
        *(f"`{col}` string" for col in hex_cols),
        *(f"`{col}` double" for col in score_cols),
    ]

    def compare(columns: list[pa.Array]) -> pa.Array:
        get_signature = cache(scheme.signature)
        signatures = [
            [get_signature(text) for text in column.to_pylist()] for column in columns
        ]
        digests = [
            pa.array((s.tobytes().hex() for s in sigs), pa.string())
            for sigs in signatures
        ]
        reference, *others = np.array(signatures).reshape(
            len(columns), -1, scheme.entries
        )
        similarities = [(reference == other).mean(axis=1) for other in others]
        return pa.StructArray.from_arrays(digests + similarities, hex_cols + score_cols)

    @arrow_udf(f"struct<{', '.join(fields)}>")
    def fingerprint_udf(*columns: pa.Array) -> pa.Array:
        offsets = sum(flatten(column)[1] for column in columns)
        slices = list(row_slices(offsets, _BYTES_PER_BATCH)) or [slice(0)]
        return pa.concat_arrays(
            [compare([column[rows] for column in columns]) for rows in slices]
        )

    return with_fields(docs, fingerprint_udf(*map(whole_text, ["text", *compare_cols])))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching entries in two hex fingerprints from the same scheme."""
    entries = (regexp_extract_all(column, lit(".{8}"), 0) for column in (left, right))
    matches = zip_with(*entries, lambda x, y: x == y)
    return size(array_remove(matches, False)) / size(matches)
