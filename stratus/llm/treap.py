"""A K2-treap: a sparse grid of terms and documents that is searched best first.

The grid is halved in both directions again and again.  Only quarters with a
cell are stored, each with the greatest impact below it.  A query follows one
path of rows for each of its terms.  All paths descend together over ranges of
documents, and the sum of their maxima bounds the score of every document in a
range, so ranges that can't reach the best scores found are never opened.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np

# Maxima looked up in one step of a search.
STEP = 8192


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit before every bit of 32-bit numbers."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


class Best:
    """The ``k`` highest scores above 0 so far; equal scores by rising id."""

    def __init__(self, k: int) -> None:
        self.k = k
        self.scores = self.ids = np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        first = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[first], ids[first]


class Treap:
    """Cells given by row, column and impact (above 0); each place at most once."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> None:
        self.depth = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        places = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(places)
        places, maxima = places[order], impacts[order]
        # Node 0 stands for quarters without a cell.
        children, values, first = [np.zeros((len(places) + 1, 4), np.int32)], [[0], maxima], 1
        for _ in range(self.depth):
            quarter, places = (places & np.uint64(3)).astype(np.int64), places >> np.uint64(2)
            starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))[:len(places)]
            parent = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(places))))
            nodes = np.zeros((len(starts), 4), np.int32)
            nodes[parent, quarter] = first + np.arange(len(places))
            first += len(places)
            places, maxima = places[starts], np.maximum.reduceat(maxima, starts) if len(starts) else maxima
            children.append(nodes)
            values.append(maxima)
        self.children, self.values = np.concatenate(children), np.concatenate(values).astype(np.int64)

    def search(self, rows: np.ndarray, times: np.ndarray, ids: np.ndarray, best: Best) -> None:
        """Add the columns with the highest sum of impacts in ``rows`` to ``best``.

        Each row counts as often as ``times`` says; ``ids`` names the columns.
        """
        inside = rows < 1 << self.depth  # rows beyond the grid have no cell
        rows, times = rows[inside], times[inside]
        width = max(1, STEP // max(1, len(rows)))
        root = np.full((1, len(rows)), len(self.values) - 1)
        # (bound, order of entry, levels below, nodes by range and row, ranges, their bounds)
        opened = [(-int(self.values[-1] * times.sum()), 0, self.depth, root, np.zeros(1, np.int64))]
        entered = 0
        while opened:
            bound, _, level, nodes, ranges = heappop(opened)
            if -bound < best.least:
                return
            level -= 1
            quarter = (rows >> level & 1) * 2
            nodes = np.concatenate([self.children[nodes, quarter], self.children[nodes, quarter + 1]])
            ranges = np.concatenate([ranges * 2, ranges * 2 + 1])
            bounds = self.values[nodes] @ times
            order = np.flatnonzero(bounds >= best.least)
            if not level:
                best.add(bounds[order], ids[ranges[order]])
                continue
            order = order[np.argsort(-bounds[order])]
            for at in range(0, len(order), width):
                part = order[at:at + width]
                entered += 1
                heappush(opened, (-int(bounds[part[0]]), entered, level, nodes[part], ranges[part]))
