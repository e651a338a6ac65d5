"""Maintained counts equal a full count of the changed rows, in any order of changes."""

from __future__ import annotations

from itertools import permutations

import pytest

from wavelens.plans.maintained import apply_change, current_counts, start_counts

FACT = "year int, country string, employment_status string, has_analytics_title boolean, student boolean, annual_salary_usd double"


def _rows(year, n, country="A"):
    return [(year, country if i % 3 else None, ["full", None][i % 2], i % 4 == 0, i % 5 == 0, 1.0 if i % 6 else None) for i in range(n)]


def _counts(rows):
    counts: dict = {}
    for *group, analytics, student, salary in rows:
        old = counts.get(tuple(group), (0, 0, 0, 0))
        counts[tuple(group)] = tuple(a + b for a, b in zip(old, (1, analytics, student, salary is not None)))
    return counts


def test_changes_in_any_order_equal_a_full_count(spark, tmp_path):
    table = lambda rows: spark.createDataFrame(rows, FACT)
    old_2018, new_2018, moved = _rows(2018, 30), _rows(2018, 20, "B"), _rows(2017, 9)
    changes = {
        "replaced": (old_2018, new_2018),
        "corrected": (moved, [(y, "C", *rest) for y, _, *rest in moved]),
        "corrected again": (new_2018[:4], [(y, "D", *rest) for y, _, *rest in new_2018[:4]]),
    }
    expected = _counts(_rows(2017, 40)[9:] + [(y, "C", *rest) for y, _, *rest in moved] + new_2018[4:] + changes["corrected again"][1])
    for i, order in enumerate(permutations(changes)):
        path = str(tmp_path / f"counts{i}")
        start_counts(spark, path, table(_rows(2017, 40) + old_2018))
        for name in (*order, order[0]):
            apply_change(spark, path, name, *map(table, changes[name]))
        assert {tuple(r)[:3]: tuple(r)[3:] for r in current_counts(spark, path).collect()} == expected


def test_stopped_change_leaves_the_old_counts(spark, tmp_path):
    path, rows = str(tmp_path / "counts"), spark.createDataFrame(_rows(2017, 12), FACT)
    start_counts(spark, path, rows)
    before = sorted(map(tuple, current_counts(spark, path).collect()), key=str)
    with pytest.raises(Exception, match="stopped"):
        apply_change(spark, path, "broken", rows, rows.selectExpr("year", "raise_error('stopped') AS country", *rows.columns[2:]))
    assert sorted(map(tuple, current_counts(spark, path).collect()), key=str) == before
