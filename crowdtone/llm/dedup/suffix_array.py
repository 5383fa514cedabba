"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen (Fast BWT in Small Space by Blockwise Suffix Sorting, 2007). A sample of the
suffixes is ranked first. Any two positions reach sampled positions after a common shift of less
than `PERIOD` bytes, which bounds each comparison regardless of the common prefix length. The
suffix array is then produced one bucket at a time and is never fully materialized.
"""

from collections.abc import Iterator

import numpy as np

from crowdtone.llm.batches import uint64_view

# A difference cover: every remainder modulo the period is the difference of two of its members.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

BUCKET_SUFFIXES = 2**15

_WORD_SIZE = 8
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))
_COVER_SHIFT = np.array(
    [
        [
            min(
                s
                for s in range(PERIOD)
                if {(a + s) % PERIOD, (b + s) % PERIOD} <= set(DIFFERENCE_COVER)
            )
            for b in range(PERIOD)
        ]
        for a in range(PERIOD)
    ]
)


class SuffixSorter:
    """Sorts suffixes of one block of bytes."""

    def __init__(self, text: np.ndarray) -> None:
        padded = np.concatenate([text, np.zeros(PERIOD + _WORD_SIZE, np.uint8)])
        self._words = uint64_view(padded, ">").astype(np.uint64)
        self._ranks = self._rank_sample(len(text))

    def buckets(
        self, starts: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffixes at `starts` in sorted order, in buckets of about `size`.

        Suffixes with the same first eight bytes are always in the same bucket.
        """
        prefixes = self._words[starts]
        stride = max(1, size // 64)
        splitters = np.unique(
            np.sort(prefixes[::stride])[size // stride :: size // stride]
        )
        unassigned = np.ones(len(starts), bool)
        for splitter in (*splitters, np.iinfo(np.uint64).max):
            members = np.flatnonzero(unassigned & (prefixes <= splitter))
            unassigned[members] = False
            if len(members):
                yield self._sort(starts[members])

    def share_prefix(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of suffixes whose first `length` bytes match the previous suffix.

        `length` must be at least 8.
        """
        candidates = np.arange(1, len(suffixes))
        for depth in (length - _WORD_SIZE, *range(0, length - _WORD_SIZE, _WORD_SIZE)):
            words = self._words[depth:]
            candidates = candidates[
                words[suffixes[candidates]] == words[suffixes[candidates - 1]]
            ]
        shares_prefix = np.zeros(len(suffixes), bool)
        shares_prefix[candidates] = True
        return shares_prefix

    def _by_period(self, positions: np.ndarray) -> "_Ties":
        """Sort the suffixes at `positions` by their first `PERIOD` bytes."""
        ties = _Ties(positions, self._words[positions])
        for depth in range(_WORD_SIZE, PERIOD, _WORD_SIZE):
            ties.refine(self._words[ties.members() + depth])
        return ties

    def _rank_sample(self, size: int) -> np.ndarray:
        """Rank the difference cover sample, breaking ties by prefix doubling."""
        sample = (
            np.arange(0, size + PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        ties = self._by_period(sample[sample < size])
        ties.order = _sample_index(ties.order)
        # Ranks past the end of the text are negative and decreasing so shorter suffixes sort first.
        ranks = -1 - np.arange(2 * len(sample), dtype=np.int32)
        ranks[ties.order] = ties.group_starts(np.arange(len(ties.order)))
        step = len(DIFFERENCE_COVER)
        while len(tied_indices := ties.places):
            ties.refine(ranks[ties.members() + step])
            ranks[ties.order[tied_indices]] = ties.group_starts(tied_indices)
            step *= 2
        return ranks

    def _sort(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort a bucket by prefix, then break ties with a vectorized quicksort on sample ranks."""
        ties = self._by_period(suffixes)
        rng = np.random.default_rng(0)
        while len(ties.places):
            members = ties.members()
            group_starts = np.flatnonzero(ties.heads[ties.places])
            sizes = np.diff(group_starts, append=len(members))
            pivots = np.repeat(
                members[group_starts + (sizes * rng.random()).astype(int)], sizes
            )
            shift = _COVER_SHIFT[members & (PERIOD - 1), pivots & (PERIOD - 1)]
            member_ranks, pivot_ranks = (
                self._ranks[_sample_index(pos + shift)] for pos in (members, pivots)
            )
            ties.refine(np.sign(member_ranks - pivot_ranks))
        return ties.order


class _Ties:
    """Tracks groups of tied items during a multi-key sort.

    Attributes:
        order: Items in their current sort order.
        places: Indices into `order` of the items that are still tied.
        heads: Mask over `order` marking the first item of each group.
    """

    def __init__(self, items: np.ndarray, keys: np.ndarray) -> None:
        key_order = np.argsort(keys)
        self.order = items[key_order]
        self.places = np.arange(len(items))
        self.heads = self.places == 0
        self._split(keys[key_order])

    def members(self) -> np.ndarray:
        return self.order[self.places]

    def group_starts(self, indices: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(indices * self.heads[indices])

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tied group by an additional key and split it where the keys differ."""
        is_group_start = self.heads[self.places]
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(keys) + 1, bool)
        needs_sort[group_ids[1:][(keys[1:] < keys[:-1]) & ~is_group_start[1:]]] = True
        indices = np.flatnonzero(needs_sort[group_ids])
        key_order = indices[np.argsort(keys[indices])]
        sorted_indices = key_order[
            np.sort(group_ids[key_order] << 32 | np.arange(len(indices))) & 0xFFFFFFFF
        ]
        self.order[self.places[indices]] = self.order[self.places[sorted_indices]]
        keys[indices] = keys[sorted_indices]
        self._split(keys)

    def _split(self, keys: np.ndarray) -> None:
        is_group_start = np.append(self.heads[self.places], True)
        is_group_start[1:-1] |= keys[1:] != keys[:-1]
        self.heads[self.places] = is_group_start[:-1]
        self.places = self.places[~(is_group_start[:-1] & is_group_start[1:])]


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & (PERIOD - 1)]
    )
