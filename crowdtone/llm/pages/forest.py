"""Array representation of a batch of DOM trees, with tree-constrained decoding of node scores."""

from collections.abc import Iterable

import numpy as np

from crowdtone.llm.batches import sizes_to_offsets
from crowdtone.llm.pages.dom import TEXT, parse


class Forest:
    """A batch of parsed pages. Page `i`'s nodes start at `offsets[i]`, parents before children.

    A page's `root` is its own `parent`.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        trees = [parse(html) for html in pages]
        self.nodes = [node for tree in trees for node in tree]
        self.offsets = sizes_to_offsets(
            np.array([len(tree) for tree in trees], np.int64)
        )
        self.root = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        self.parent = self.root + np.maximum(self.column("parent"), 0)
        self.depth = self.column("depth")
        by_depth = np.argsort(self.depth, kind="stable")
        self._levels = np.split(
            by_depth, np.flatnonzero(np.diff(self.depth[by_depth])) + 1
        )[1:]
        self.is_text = np.array([node.tag == TEXT for node in self.nodes], bool)

    def upward(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate each node's value with those of its descendants."""
        values = values.astype(np.float64)
        for level in reversed(self._levels):
            combine.at(values, self.parent[level], values[level])
        return values

    def downward(
        self, values: np.ndarray, combine: np.ufunc = np.maximum
    ) -> np.ndarray:
        """Aggregate each node's value with those of its ancestors."""
        values = values.copy()
        for level in self._levels:
            values[level] = combine(values[level], values[self.parent[level]])
        return values

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the mask of main text nodes that maximizes total log-odds under tree constraints.

        Selecting a node requires its parent, and selecting an element requires at least one child.
        Paragraphs inside a rejected sidebar are therefore dropped too, unless their combined score
        outweighs the sidebar's negative score.
        """
        scores = log_odds.astype(np.float64)
        gains = np.zeros(len(scores))
        best_child_score = np.where(self.is_text, 0, -np.inf)
        for level in reversed(self._levels):
            scores[level] += gains[level] + np.minimum(best_child_score[level], 0)
            np.add.at(gains, self.parent[level], np.maximum(scores[level], 0))
            np.maximum.at(best_child_score, self.parent[level], scores[level])
        roots = self.offsets[:-1]
        scores[roots] += gains[roots] + np.minimum(best_child_score[roots], 0)
        is_best_child = (scores == best_child_score[self.parent]) & (self.depth > 0)
        return self.downward((scores > 0) | is_best_child, np.logical_and)

    def column(self, field: str) -> np.ndarray:
        """Return an integer field of all nodes as an array."""
        return np.array([getattr(node, field) for node in self.nodes], np.int64)
