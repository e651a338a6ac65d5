"""Hidden counts stay open: every table that fits the shown counts is listed, and each hidden count takes two values in them."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from wavelens.operators.suppression import Cube
from wavelens.plans.publishing import publishable_cohort_cube

FACT = "year int, country string, years_professional_experience string, education_level string"


def _open_counts(base: np.ndarray, hidden: dict) -> set:
    """The hidden counts for which the shown ones leave at least two values, found by trying all tables of small counts."""
    cells = [tuple(c) for c in np.argwhere(base > 0)]
    sums = {(g, tuple(c[a] if a in g else 0 for a in range(base.ndim))): [] for g in hidden for c in cells}
    for i, c in enumerate(cells):
        for g in hidden:
            sums[g, tuple(c[a] if a in g else 0 for a in range(base.ndim))].append(i)
    own = [int(base[c]) for c in cells]
    shown = [(members, sum(own[i] for i in members)) for (g, c), members in sums.items() if not hidden[g][c]]
    seen: dict = {key: set() for key in sums if hidden[key[0]][key[1]]}
    ending = {i: [(m, n) for m, n in shown if max(m) == i] for i in range(len(cells))}

    def fill(table: list[int]) -> None:
        if len(table) == len(cells):
            for key in seen:
                seen[key].add(sum(table[i] for i in sums[key]))
            return
        for n in range(max(0, own[len(table)] - 1), own[len(table)] + 2):
            table.append(n)
            if all(sum(table[i] for i in m) == total for m, total in ending[len(table) - 1]):
                fill(table)
            table.pop()

    fill([])
    return {key for key, values in seen.items() if len(values) > 1}, set(seen)


@pytest.mark.parametrize("seed", range(40))
def test_no_hidden_count_can_be_worked_out(seed):
    draw = random.Random(seed)
    shape = draw.choice([(2, 2, 2), (2, 3, 2), (3, 2), (2, 4), (1, 3, 2), (2, 2, 1, 2)])
    base = np.array([draw.choice([0, 0, 1, 2, 4, 9]) for _ in range(int(np.prod(shape)))]).reshape(shape)
    base.flat[0] += 1
    cube = Cube(base, 4, shown=0)
    small = {g: (n > 0) & (n < 4) for g, n in cube.counts.items()}
    cube.protect()
    still_open, hidden = _open_counts(base, cube.hidden)
    assert still_open == hidden
    assert all(cube.hidden[g][small[g]].all() for g in small)
    years = cube.counts[(0,)]
    assert not cube.hidden[(0,)][years >= 4].any()


def test_nothing_further_is_hidden_where_small_counts_protect_each_other():
    base = np.full((2, 3, 3), 50)
    base[:, :2, :2] = 1
    cube = Cube(base, 10, shown=0)
    cube.protect()
    assert {g for g, hidden in cube.hidden.items() if hidden.any()} == {(0, 1, 2), (1, 2)}
    assert cube.hidden[0, 1, 2].sum() == 8 and cube.hidden[1, 2].sum() == 4


def test_cube_lists_every_combination_and_subtotal(spark):
    answers = [(2018 + i % 2, ["A", "B", None][i % 3], ["x", "y"][i % 5 // 3], [None, "M"][i % 7 // 5]) for i in range(400)] + [(2018, "C", "x", None)]
    rows = publishable_cohort_cube(spark.createDataFrame(answers, FACT)).collect()
    columns = FACT.replace(" int", "").replace(" string", "").split(", ")
    expected: dict = {}
    for n in range(5):
        for g in combinations(range(4), n):
            for a in answers:
                key = ",".join(columns[i] for i in g), *(a[i] if i in g else None for i in range(4))
                expected[key] = expected.get(key, 0) + 1
    found = {tuple(r)[:5]: r.respondents for r in rows}
    assert len(rows) == len(found) and found.keys() == expected.keys()
    assert all(n is None or n == expected[key] for key, n in found.items())
    assert all(found[key] is None for key, n in expected.items() if n < 10) and found["", None, None, None, None] == 401
