"""SentencePiece-compatible BPE merging, with precomputed token reachability and boundary checks."""

import heapq
import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd

from crowdtone.llm.tokens.vocabulary import Vocabulary

Merge = tuple[float, int, int]

_BOUNDARY_CACHE_SIZE = 2**19


def merge_steps(vocabulary: Vocabulary, word: str) -> list[Merge]:
    """Return a word's BPE merges in order, as the (cost, start, end) of each merged piece.

    The adjacent pair that forms the highest-scoring piece merges first. Ties go to the leftmost.
    """
    ids = vocabulary.ids
    scores = vocabulary.scores
    length = len(word)
    ends = list(range(1, length + 2))
    prev_starts = list(range(-1, length))
    heap = [
        (-scores[piece_id], start, start + 2)
        for start in range(length - 1)
        if (piece_id := ids.get(word[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    steps = []
    while heap:
        _, start, end = step = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        steps.append(step)
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (piece_id := ids.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (-scores[piece_id], prev_starts[start], end))
        if end < length and (piece_id := ids.get(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (-scores[piece_id], start, ends[end]))
    return steps


def find_reachable_tokens(vocabulary: Vocabulary) -> Iterator[tuple[str, list[Merge]]]:
    """Yield each piece that encodes to a single token in isolation, along with its merge steps.

    Not every piece is reachable: a higher-priority merge inside it can prevent it from forming.
    """
    for piece in vocabulary.ids:
        steps = merge_steps(vocabulary, piece)
        if len(steps) == len(piece) - 1:
            yield piece, steps


class PairTable:
    """Maps pairs of piece ids to their merged piece. The sentinel id `inert` never merges."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids
        self.inert = len(vocabulary.scores)
        pair_to_id = {
            ids[piece[:split]] * (self.inert + 1) + ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._keys = pd.Index(list(pair_to_id), dtype=np.int64)
        self._merged = np.array([*pair_to_id.values(), self.inert], np.int32)
        self.costs = -np.array([*vocabulary.scores, -math.inf], np.float32)

    def key(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Pack each pair of ids into a unique integer key."""
        return left.astype(np.int64) * (self.inert + 1) + right

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or `inert` if the pair cannot merge."""
        indices = self._keys.get_indexer(self.key(left, right).ravel())
        return self._merged[indices].reshape(left.shape)

    def count_merges(self, words: np.ndarray) -> np.ndarray:
        """Count the merges in each row of character ids with a vectorized form of `merge_steps`."""
        merge_counts = np.zeros(len(words), np.int64)
        rows = np.arange(len(words))
        words = np.pad(words, ((0, 0), (1, 1)), constant_values=self.inert)
        candidates = self.merged(words[:, :-1], words[:, 1:])
        while len(rows):
            best_pos = self.costs[candidates].argmin(axis=1)
            merged_ids = candidates[np.arange(len(rows)), best_pos]
            is_active = merged_ids != self.inert
            keep_mask = is_active[:, None] & (
                np.arange(words.shape[1]) != best_pos[:, None]
            )
            words = words[keep_mask].reshape(-1, words.shape[1] - 1)
            candidates = candidates[keep_mask[:, :-1]].reshape(-1, words.shape[1] - 1)
            rows = rows[is_active]
            best_pos = best_pos[is_active]
            merged_ids = merged_ids[is_active]
            merge_counts[rows] += 1
            row_idx = np.arange(len(rows))
            words[row_idx, best_pos] = merged_ids
            candidates[row_idx, best_pos - 1] = self.merged(
                words[row_idx, best_pos - 1], merged_ids
            )
            candidates[row_idx, best_pos] = self.merged(
                merged_ids, words[row_idx, best_pos + 1]
            )
        return merge_counts


class TokenBoundaryChecker:
    """Checks which reachable tokens can be adjacent in a BPE encoding.

    A sequence of reachable tokens is the encoding of its text if and only if no merge would cross
    a boundary between adjacent tokens. As a token is built, each of its ends is covered by a chain
    of increasingly long pieces. A merge crosses a boundary if the two pieces next to it form a
    piece that costs less than the merges either side needs to extend its own boundary piece.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        ids = vocabulary.ids
        self._pairs = PairTable(vocabulary)
        self.tokens: dict[str, int] = {}
        self._head, self._tail = np.zeros((2, self._pairs.inert + 1), np.int32)
        chain_entries = [(self._pairs.inert, math.inf)]
        for piece, steps in find_reachable_tokens(vocabulary):
            self.tokens[piece] = ids[piece]
            for chain_starts, pos in ((self._head, 0), (self._tail, len(piece) - 1)):
                chain_starts[ids[piece]] = len(chain_entries)
                chain_entries += [
                    (ids[subpiece], cost)
                    for subpiece, cost in _merge_chain(piece, steps, pos)
                ]
        self._piece = np.array([piece for piece, _ in chain_entries], np.int32)
        self._outgrown = np.array([cost for _, cost in chain_entries], np.float32)

    def hold(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask that is true for each token pair whose boundary no merge crosses."""
        keys = self._pairs.key(left, right)
        slots = (keys * 0x9E3779B1 >> 16) & (_BOUNDARY_CACHE_SIZE - 1)
        entries = self._remembered[slots]
        misses = np.flatnonzero(entries >> 1 != keys)
        entries[misses] = keys[misses] << 1 | self._work_out(
            left[misses], right[misses]
        )
        self._remembered[slots[misses]] = entries[misses]
        return (entries & 1).astype(bool)

    @cached_property
    def _remembered(self) -> np.ndarray:
        return np.full(_BOUNDARY_CACHE_SIZE, -1)

    def _work_out(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_valid = np.ones(len(left), bool)
        boundaries = np.arange(len(left))
        left, right = self._tail[left], self._head[right]
        while len(boundaries):
            cross_cost = self._pairs.costs[
                self._pairs.merged(self._piece[left], self._piece[right])
            ]
            left_cost = self._outgrown[left]
            right_cost = self._outgrown[right]
            is_crossed = (cross_cost < left_cost) & (cross_cost <= right_cost)
            is_valid[boundaries[is_crossed]] = False
            left_first = left_cost <= right_cost
            pending = np.flatnonzero(
                ~is_crossed & (np.minimum(left_cost, right_cost) < math.inf)
            )
            left = (left + left_first)[pending]
            right = (right + ~left_first)[pending]
            boundaries = boundaries[pending]
        return is_valid


def _merge_chain(
    piece: str, steps: list[Merge], pos: int
) -> Iterator[tuple[str, float]]:
    """Yield each successive subpiece covering `pos`, with the maximum merge cost in its lifetime."""
    subpiece, max_cost = piece[pos], -math.inf
    for cost, start, end in steps:
        max_cost = max(max_cost, cost)
        if start <= pos < end:
            yield subpiece, max_cost
            subpiece, max_cost = piece[start:end], -math.inf
    yield subpiece, math.inf
