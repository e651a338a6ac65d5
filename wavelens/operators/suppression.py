"""Hiding small counts of a cube so that they can't be worked out from the counts shown.

A hidden count stays open if the table could also have been another one, in which every shown count is the same. Such
another table is made by a *swap*: a respondent more in some base cells and one less in others, arranged so that sums over the
swapped columns stay equal. With countries A and B and bands 1 and 2, for instance, A1 and B2 gain one and A2 and B1 lose
one, which changes no total of a country or band. Every count that a swap does change has to be hidden, so for each small
count the swap is taken that hides the fewest further ones. Base cells that don't occur are known to be empty
and take no part.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, combinations, product

import numpy as np

Columns = tuple[int, ...]


class Cube:
    """Counts by every combination of columns (axes of ``base``), and which of them are hidden.

    Counts from 1 to below ``minimum`` are hidden. Those of single values of the column ``shown`` that reach it never are.
    """

    def __init__(self, base: np.ndarray, minimum: int, shown: int) -> None:
        self.axes: Columns = tuple(range(base.ndim))
        self.groupings = [tuple(g) for g in chain.from_iterable(combinations(self.axes, n) for n in range(base.ndim + 1))]
        # Summed axes stay, with length 1.
        self.counts = {g: base.sum(axis=tuple(a for a in self.axes if a not in g), keepdims=True) for g in self.groupings}
        self.hidden = {g: (n > 0) & (n < minimum) for g, n in self.counts.items()}
        self.open = {g: np.zeros(n.shape, bool) for g, n in self.counts.items()}
        # What hiding a count costs: nothing where it is hidden already.
        self.cost = {g: np.where(hidden, 0.0, 1.0) for g, hidden in self.hidden.items()}
        self.cost[(shown,)][self.counts[(shown,)] >= minimum] = np.inf
        self.cost[self.axes][base == 0] = np.inf

    def protect(self) -> None:
        """Hides further counts until every hidden one stays open."""
        for grouping in self.groupings:
            for cell in map(tuple, np.argwhere(self.hidden[grouping])):
                if not self.open[grouping][cell]:
                    for g, changed in self._best_swap(grouping, cell):
                        self.hidden[g][changed] = self.open[g][changed] = True
                        self.cost[g][changed] = 0.0

    def _best_swap(self, grouping: Columns, cell: Sequence[int]) -> list[tuple[Columns, tuple[int, ...]]]:
        """The counts changed by the swap that opens ``cell`` and hides the fewest others."""
        best = np.inf, []
        subsets = [w for w in self.groupings if set(w) <= set(grouping)]
        for swapped in reversed(subsets):
            costs = self._swap_costs(grouping, cell, swapped)
            at = np.unravel_index(np.argmin(costs), costs.shape)
            if costs[at] < best[0]:
                other = tuple(cell[a] if a in grouping and a not in swapped else int(at[a]) for a in self.axes)
                own = tuple(cell[a] if a in grouping else other[a] for a in self.axes)
                corners = [tuple(pair[side] for pair, side in zip(zip(own, other), sides)) for sides in product((0, 1), repeat=len(own))]
                best = costs[at], [(g, self._cell(g, c)) for g in self.groupings if set(swapped) <= set(g) for c in set(corners)]
            if best[0] == 0:
                return best[1]
        for own in map(tuple, np.argwhere(self._inside(grouping, cell))):
            costs = self._move_costs(grouping, own)
            other = tuple(map(int, np.unravel_index(np.argmin(costs), costs.shape)))
            if costs[other] < best[0]:
                best = costs[other], [(g, self._cell(g, c)) for g in self.groupings if any(own[a] != other[a] for a in g) for c in (own, other)]
        return best[1]

    def _cell(self, grouping: Columns, base_cell: Sequence[int]) -> tuple[int, ...]:
        return tuple(base_cell[a] if a in grouping else 0 for a in self.axes)

    def _inside(self, grouping: Columns, cell: Sequence[int]) -> np.ndarray:
        """The base cells that a count covers."""
        inside = np.zeros(self.counts[self.axes].shape, bool)
        inside[tuple(slice(cell[a], cell[a] + 1) if a in grouping else slice(None) for a in self.axes)] = True
        return inside & (self.counts[self.axes] > 0)

    def _swap_costs(self, grouping: Columns, cell: Sequence[int], swapped: Columns) -> np.ndarray:
        """How many counts each swap of ``cell`` in the columns ``swapped`` would hide.

        Along a swapped column the result holds the other values to swap with, along a column that ``grouping`` sums over the
        values that the swap may take place in.
        """
        own = [slice(cell[a], cell[a] + 1) for a in self.axes]
        any_value = [slice(None) if a in swapped or a not in grouping else own[a] for a in self.axes]
        total = np.zeros(())
        for sides in self._sides(swapped):
            corner = [own[a] if a in swapped and a not in sides else any_value[a] for a in self.axes]
            for g in self.groupings:
                if set(swapped) <= set(g):
                    total = total + self.cost[g][tuple(corner[a] if a in g else slice(None) for a in self.axes)]
        for a in swapped:
            total[tuple(own[b] if b == a else slice(None) for b in self.axes)] = np.inf
        return total

    @staticmethod
    def _sides(swapped: Columns) -> Iterator[Columns]:
        return chain.from_iterable(combinations(swapped, n) for n in range(len(swapped) + 1))

    def _move_costs(self, grouping: Columns, own: Sequence[int]) -> np.ndarray:
        """How many counts a single respondent's move from the base cell ``own`` to each other one would hide, if it changes ``grouping``."""
        places = np.ix_(*map(np.arange, self.counts[self.axes].shape))
        total = np.zeros(())
        for g in self.groupings:
            differs = np.zeros((), bool)
            for a in g:
                differs = differs | (places[a] != own[a])
            total = total + np.where(differs, self.cost[g] + self.cost[g][self._cell(g, own)], 0.0)
            if g == grouping:
                total = np.where(differs, total, np.inf)
        return np.broadcast_to(total, self.counts[self.axes].shape)
