"""Token ids of text pieces, computed once per distinct piece."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

KNOWN_PIECES = 2_000_000


def in_order(ids: np.ndarray, size: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``ids`` (of ``size`` ids each) that ``order`` lists, one after another."""
    begin, size = (np.cumsum(size) - size)[order], size[order]
    before = np.cumsum(size) - size
    return ids[np.arange(int(size.sum())) + np.repeat(begin - before, size)], size


class PieceTable:
    """Ids by piece hash.  Above ``limit`` pieces all are forgotten and learned anew."""

    def __init__(self, limit: int = KNOWN_PIECES):
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        self.hash = np.zeros(0, np.uint64)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def lookup(self, hashes: np.ndarray,
               encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and the number of ids of each.

        ``encode`` gets the positions of pieces that are not known yet, and
        returns their ids in the same form.
        """
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        new = np.ones(len(distinct), bool)
        if len(self.hash):
            new = self.hash[np.minimum(np.searchsorted(self.hash, distinct), len(self.hash) - 1)] != distinct
        if len(self.hash) and len(self.hash) + int(new.sum()) > self.limit:
            self._forget()
            new[:] = True
        if new.any():
            ids, size = encode(first[new])
            at = np.searchsorted(self.hash, distinct[new])
            self.hash = np.insert(self.hash, at, distinct[new])
            self.begin = np.insert(self.begin, at, len(self.ids) + np.cumsum(size) - size)
            self.size = np.insert(self.size, at, size)
            self.ids = np.concatenate((self.ids, ids))
        at = np.searchsorted(self.hash, distinct)[which]
        size = self.size[at]
        before = np.cumsum(size) - size
        return self.ids[np.arange(int(size.sum())) + np.repeat(self.begin[at] - before, size)], size
