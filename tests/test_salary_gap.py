"""The matched salary gap against a plain Python statement of it."""

from __future__ import annotations

from collections import defaultdict

import pytest

from wavelens.plans.analyses import matched_salary_gap
from wavelens.plans.fact import fact_from_raw


def median(values):
    return sorted(values)[(len(values) + 1) // 2 - 1]


def test_matches_plain_python(spark, sf001):
    fact = fact_from_raw(spark, sf001)
    cells, years = defaultdict(lambda: ([], [])), defaultdict(lambda: ([], []))
    for r in fact.where("annual_salary_usd IS NOT NULL").collect():
        cell = (r.year, r.country, r.years_professional_experience, r.education_level)
        for groups, key in ((cells, cell), (years, r.year)):
            groups[key][r.has_analytics_title].append(r.annual_salary_usd)
    got = {r.year: r for r in matched_salary_gap(fact).collect()}
    assert set(got) == set(years)
    for year, (others, analysts) in years.items():
        own = [c for key, c in cells.items() if key[0] == year]
        both = [(o, a) for o, a in own if o and a]
        n = sum(len(a) for _, a in both)
        assert got[year].raw_gap == median(analysts) - median(others)
        assert got[year].matched_gap == pytest.approx(sum(len(a) * (median(a) - median(o)) for o, a in both) / n)
        assert (got[year].cells, got[year].matched, got[year].unmatched) == (len(both), n, len(analysts) - n)
