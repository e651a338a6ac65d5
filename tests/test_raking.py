"""Raking weights reproduce the target margins and keep each group's total."""

from __future__ import annotations

from collections import defaultdict

import pytest

from wavelens.operators.raking import raking_weights


def test_margins_match(spark):
    rows = []
    rid = 0
    # Made-up respondents: two waves, skewed countries and statuses, one missing country.
    for year, spec in ((1, [("A", "x", 30), ("A", "y", 10), ("B", "x", 5), ("B", "y", 15), (None, "x", 4)]), (2, [("A", "x", 8), ("A", "y", 2), ("B", "y", 8), ("B", "x", 1), ("C", "x", 4)])):
        for c, e, n in spec:
            for _ in range(n):
                rid += 1
                rows.append((year, rid, c, e))
    df = spark.createDataFrame(rows, "year int, respondent long, country string, employment_status string")
    targets = spark.createDataFrame(
        [
            (y, "country", c, s) for y in (1, 2) for c, s in (("A", 0.5), ("B", 0.3), ("C", 0.1), (None, 0.1))
        ]
        + [(y, "employment_status", e, s) for y in (1, 2) for e, s in (("x", 0.5), ("y", 0.5))],
        "year int, dimension string, category string, share double",
    )
    w = raking_weights(df, targets, ["year"], ["country", "employment_status"]).collect()
    assert len(w) == len(rows)
    tot, by_c, by_e = defaultdict(float), defaultdict(float), defaultdict(float)
    for r in w:
        tot[r.year] += r.weight
        by_c[(r.year, r.country)] += r.weight
        by_e[(r.year, r.employment_status)] += r.weight
    assert tot[1] == pytest.approx(64) and tot[2] == pytest.approx(23)
    # Year 1 has A, B and a missing country: shares renormalized over those present (0.5, 0.3, 0.1).
    assert by_c[(1, "A")] / tot[1] == pytest.approx(0.5 / 0.9, rel=1e-6)
    assert by_c[(1, None)] / tot[1] == pytest.approx(0.1 / 0.9, rel=1e-6)
    assert by_e[(1, "x")] / tot[1] == pytest.approx(0.5, rel=1e-6)
    assert by_c[(2, "C")] / tot[2] == pytest.approx(0.1 / 0.9, rel=1e-6)
    assert by_e[(2, "y")] / tot[2] == pytest.approx(0.5, rel=1e-6)


def test_reports_a_fit_that_cannot_converge(spark):
    # Everybody in A answers x and everybody in B answers y, so the two margins contradict each other in year 1 only.
    df = spark.createDataFrame([(y, c, e) for y in (1, 2) for c, e in (("A", "x"), ("B", "y"))], "year int, country string, employment_status string")
    shares = [(y, "country", c, 0.5) for y in (1, 2) for c in ("A", "B")]
    shares += [(1, "employment_status", "x", 0.3), (1, "employment_status", "y", 0.7), (2, "employment_status", "x", 0.5), (2, "employment_status", "y", 0.5)]
    targets = spark.createDataFrame(shares, "year int, dimension string, category string, share double")
    rows = raking_weights(df, targets, ["year"], ["country", "employment_status"]).collect()
    assert {(r.year, r.converged) for r in rows} == {(1, False), (2, True)}
