"""Vectorized Viterbi segmentation of words into vocabulary pieces."""

import numpy as np
import pyarrow as pa

from crowdtone.llm.batches import (
    code_points,
    count_by_row,
    batch_by_length,
    flatten,
    sizes_to_offsets,
    is_code_point_start,
)
from crowdtone.llm.tokens.merges import TokenBoundaryChecker
from crowdtone.llm.tokens.vocabulary import Vocabulary

_NO_PIECE = -1
_HASH_BASE = 0x9E3779B97F4A7C15
_DIRECTORY_BITS = 18

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10

# Maximum characters per lattice, and maximum word length for batched segmentation.
_LATTICE_CHARACTERS = 2**16
_BATCHED_LENGTH = 48


class Segmenter:
    """Segments words into the same pieces as SentencePiece.

    For a unigram model, this is the lattice path with the highest total score. BPE scores only
    define merge order, so an edge is valid only if no merge crosses its boundary with the previous
    piece. That leaves exactly one path to each position, which matches the result of BPE merging.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._seams = TokenBoundaryChecker(vocabulary) if vocabulary.is_bpe else None
        pieces = self._seams.tokens if self._seams else vocabulary.ids
        self._byte_ids = np.array(vocabulary.byte_ids, np.int32)
        self._unknown = len(vocabulary.scores)
        min_score = min(vocabulary.scores[piece] for piece in pieces.values())
        self._scores = np.array(
            [*vocabulary.scores, min_score - _UNKNOWN_PENALTY, -np.inf]
        )

        piece_chars = np.array(list(pieces)).view(np.uint32).reshape(len(pieces), -1)
        sizes = np.array([len(piece) for piece in pieces])
        self._longest = piece_chars.shape[1]
        keys = np.zeros(len(pieces), np.uint64)
        for pos in range(self._longest):
            keys = np.where(
                pos < sizes, _extend_hashes(keys, piece_chars[:, pos]), keys
            )
        self._keys, order = np.unique(keys, return_index=True)
        if len(order) < len(pieces):
            raise ValueError("two pieces have the same hash")
        self._pieces = np.array(list(pieces.values()), np.int32)[order]
        self._spelled = np.ascontiguousarray(piece_chars[order].T)
        self._sizes = sizes[order]
        # Index the first key for each hash prefix so that most lookups avoid a binary search.
        self._first_key = np.full(2**_DIRECTORY_BITS, -1, np.int32)
        prefixes, first_idx = np.unique(_top_bits(self._keys), return_index=True)
        self._first_key[prefixes] = first_idx

    def __call__(self, words: pa.Array) -> pa.LargeListArray:
        """Return the piece ids of each word. Words must be non-empty."""
        characters, char_offsets = code_points(words)
        ids_by_end = np.empty(len(characters), np.int32)
        for _, positions in batch_by_length(char_offsets, _LATTICE_CHARACTERS):
            if positions.shape[1] <= _BATCHED_LENGTH:
                ids_by_end[positions.T] = self._best_paths(
                    np.ascontiguousarray(characters[positions.T])
                )
            else:
                ids_by_end[positions] = [
                    self._best_long_path(word) for word in characters[positions]
                ]

        data, offsets = flatten(words)
        is_lead_byte = is_code_point_start(data)
        ids_by_byte = ids_by_end[np.cumsum(is_lead_byte) - 1]
        is_fallback = ids_by_byte == self._unknown
        emit_mask = is_fallback | is_lead_byte & (ids_by_byte != _NO_PIECE)
        ids = np.where(is_fallback, self._byte_ids[data], ids_by_byte)[emit_mask]
        return pa.LargeListArray.from_arrays(
            sizes_to_offsets(count_by_row(emit_mask, offsets)), ids
        )

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build a lattice of piece ids by end position and size. Each input column is one word."""
        length, n_words = words.shape
        lattice = np.full(
            (min(length, self._longest), length * n_words), _NO_PIECE, np.int32
        )
        lattice[0] = self._unknown
        characters = words.ravel()
        hashes = np.zeros((length + 1) * n_words, np.uint64)
        for size in range(1, len(lattice) + 1):
            hashes = _extend_hashes(
                hashes[:-n_words], characters[(size - 1) * n_words :]
            )
            starts, key_idx = self._probe(hashes)
            is_match = self._sizes[key_idx] == size
            for pos in range(size):
                is_match &= (
                    self._spelled[pos][key_idx] == characters[pos * n_words :][starts]
                )
            lattice[size - 1, (size - 1) * n_words :][starts[is_match]] = self._pieces[
                key_idx[is_match]
            ]
        return lattice.reshape(-1, length, n_words).swapaxes(0, 1)

    def _probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up hashes in the sorted keys, and return the hash and key indices of the matches."""
        key_idx = self._first_key[_top_bits(hashes)]
        hash_idx = np.flatnonzero(key_idx >= 0)
        key_idx = key_idx[hash_idx].astype(np.int64)
        hashes = hashes[hash_idx]
        search_idx = np.flatnonzero(self._keys[key_idx] < hashes)
        key_idx[search_idx] = np.searchsorted(self._keys[:-1], hashes[search_idx])
        match_idx = np.flatnonzero(self._keys[key_idx] == hashes)
        return hash_idx[match_idx], key_idx[match_idx]

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        """Return each word's best path: the piece id ending at each character, or `_NO_PIECE`."""
        length, n_words = words.shape
        columns = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        last_ids = np.full((length + 1, n_words), self._unknown, np.int32)
        backpointers = np.zeros((length + 1, n_words), np.int32)
        for end, edges in enumerate(self._lattice(words), 1):
            # Order edges longest first so that the longest piece wins ties.
            edges = np.ascontiguousarray(edges[:end][::-1], np.int64)
            start = end - len(edges)
            path_scores = best_scores[start:end] + self._scores[edges]
            if self._seams:
                edge_idx = np.flatnonzero(edges != _NO_PIECE)
                is_crossed = ~self._seams.hold(
                    last_ids[start:end].take(edge_idx), edges.take(edge_idx)
                )
                path_scores.put(edge_idx[is_crossed], -np.inf)
            best_idx = path_scores.argmax(axis=0)
            best_scores[end], last_ids[end] = (
                path_scores[best_idx, columns],
                edges[best_idx, columns],
            )
            backpointers[end] = start + best_idx

        path = np.full_like(last_ids, _NO_PIECE)
        ends = np.full(n_words, length)
        while ends.any():
            path[ends, columns] = last_ids[ends, columns]
            ends = backpointers[ends, columns]
        return path[1:]

    def _best_long_path(self, word: np.ndarray) -> np.ndarray:
        """Like `_best_paths`, for one long word with too few equal-length words to batch with.

        Edge lookups and boundary checks are still vectorized per chunk; only the max is scalar.
        """
        length, max_piece_len = len(word), self._longest
        best_scores = [0.0]
        last_ids = [self._unknown]
        backpointers = [-1]
        for start in range(0, length, _LATTICE_CHARACTERS // max_piece_len):
            overlap = min(start, 2 * max_piece_len)
            chunk = word[start - overlap : start + _LATTICE_CHARACTERS // max_piece_len]
            lattice = self._lattice(chunk[:, None])[:, :, 0]
            columns = (lattice, self._scores[lattice], self._allowed_before(lattice))
            for end, edges in enumerate(
                zip(*(c[overlap:].tolist() for c in columns)), start + 1
            ):
                path_score, size, piece_id = max(
                    (best_scores[end - size] + score, size, piece_id)
                    for size, (piece_id, score, allowed) in enumerate(zip(*edges), 1)
                    if allowed
                    and allowed >> (end - size - backpointers[end - size] - 1) & 1
                )
                best_scores.append(path_score)
                last_ids.append(piece_id)
                backpointers.append(end - size)

        path, end = np.full(length, _NO_PIECE, np.int32), length
        while end:
            path[end - 1], end = last_ids[end], backpointers[end]
        return path

    def _allowed_before(self, lattice: np.ndarray) -> np.ndarray:
        """Return a bitmask of allowed predecessor sizes for each edge in one word's lattice."""
        allowed = np.where(lattice == _NO_PIECE, 0, -1).astype(object)
        if self._seams:
            end, size = np.nonzero(np.tril(lattice != _NO_PIECE, -1))
            prev_ids = lattice[end - size - 1]
            edge_idx, prev_idx = np.nonzero(prev_ids != _NO_PIECE)
            is_crossed = ~self._seams.hold(
                prev_ids[edge_idx, prev_idx], lattice[end, size][edge_idx]
            )
            edge_idx = edge_idx[is_crossed]
            bits = 1 << prev_idx[is_crossed].astype(object)
            np.bitwise_xor.at(allowed, (end[edge_idx], size[edge_idx]), bits)
        return allowed


def _extend_hashes(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    return (hashes + characters + 1) * _HASH_BASE


def _top_bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _DIRECTORY_BITS)).view(np.int64)
