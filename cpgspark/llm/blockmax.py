"""An inverted index in blocks that are skipped by their greatest possible score."""

from __future__ import annotations

import numpy as np


class BlockMaxIndex:
    """Exact search over sparse items by the sum of query weight times item weight.

    Items stand in blocks.  For each term and block the index knows the greatest
    weight; the query's sum over these bounds every score in the block, so blocks
    that cannot reach the threshold, or the worst of the nearest so far, are
    skipped and all others are scored in full.
    """

    def __init__(self, items: list[dict[int, float]], n_terms: int, block: int = 64):
        """``items``: weights above 0 by term number; none may be empty."""
        lengths = [len(item) for item in items]
        self.first = np.r_[0, np.cumsum(lengths)].astype(np.int64)
        self.terms = np.fromiter((t for item in items for t in item), dtype=np.int32, count=self.first[-1])
        self.weights = np.fromiter((w for item in items for w in item.values()), dtype=np.float32, count=self.first[-1])
        self.block, self.n_items = block, len(items)
        self.most = np.zeros((n_terms, -(-len(items) // block)), dtype=np.float32)
        np.maximum.at(self.most, (self.terms, np.repeat(np.arange(len(items)) // block, lengths)), self.weights)
        self.query = np.zeros(n_terms, dtype=np.float32)

    def _scores(self, block: int) -> tuple[int, np.ndarray]:
        start = block * self.block
        bounds = self.first[start:start + self.block + 1]
        own = slice(bounds[0], bounds[-1])
        return start, np.add.reduceat(self.query[self.terms[own]] * self.weights[own], (bounds - bounds[0])[:-1])

    def above(self, terms: np.ndarray, weights: np.ndarray, least: float) -> list[tuple[int, float]]:
        """All items that score ``least`` or more.  ``terms``: each once."""
        self.query[terms] = weights
        found = []
        for block in np.flatnonzero(weights @ self.most[terms] >= least - 1e-5):
            start, scores = self._scores(block)
            found += [(start + int(i), float(scores[i])) for i in np.flatnonzero(scores >= least)]
        self.query[terms] = 0
        return found

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best items and their scores above 0, best first; ties go to the first items."""
        self.query[terms] = weights
        bounds = weights @ self.most[terms]
        items, scores = np.empty(0, np.int64), np.empty(0, np.float32)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(scores) == k and bounds[block] < scores[-1] - 1e-5:
                break
            start, new = self._scores(block)
            items, scores = np.r_[items, start + np.arange(len(new))], np.r_[scores, new]
            best = np.lexsort((items, -scores))[:k]
            items, scores = items[best], scores[best]
        self.query[terms] = 0
        return items[scores > 0], scores[scores > 0]
