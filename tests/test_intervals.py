"""Confidence intervals against resampling respondents one by one."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from wavelens.operators.cohorts import ADVANCED_LEVELS
from wavelens.plans.intervals import MEDIANS, SHARES, cohort_confidence_intervals

FACT = "year int, respondent long, country string, annual_salary_usd double, education_level string, has_analytics_title boolean, has_analytics_title_only boolean"
DRAWS = 4000


def _measures(rows) -> dict[str, float | None]:
    """The measures of one year's rows (country, salary, education, any, only)."""
    total, some = len(rows), [r for r in rows if r[3]]
    only, other = sum(r[4] for r in rows), [r for r in rows if not r[3]]

    def median(own):
        paid = sorted(r[1] for r in own if r[0] == "United States" and r[1] is not None)
        return paid[math.ceil(len(paid) / 2) - 1] if paid else None

    def advanced(own):
        return sum(r[2] in ADVANCED_LEVELS for r in own) / len(own) if own else None

    shares = [100 * len(some) / total, 100 * (len(some) - only) / total, 100 * only / total] if total else [None] * 3
    return dict(zip([*SHARES, *MEDIANS], [*shares, advanced(some), advanced(other), median(some), median(other)]))


def _made_up_rows(respondents: int, seed: int) -> list[tuple]:
    draw, rows = np.random.default_rng(seed), []
    for i in range(respondents):
        for _ in range(1 + (i % 9 == 0) + 3 * (i % 40 == 0)):
            has = bool(draw.random() < 0.3)
            salary = round(float(draw.lognormal(11, 0.6)), -2) if draw.random() < 0.8 else None
            country = "United States" if draw.random() < 0.5 else None
            rows.append((2019, i, country, salary, str(draw.choice(["Masters", "College", "Advanced"])), has, has and bool(draw.random() < 0.4)))
    return rows


@pytest.mark.parametrize("respondents", [12, 60, 700])
def test_intervals_hold_the_stated_share_of_resamples(spark, respondents):
    rows = _made_up_rows(respondents, respondents)
    found = {r.measure: r for r in cohort_confidence_intervals(spark.createDataFrame(rows, FACT)).collect()}
    by_id = defaultdict(list)
    for _, i, *answers in rows:
        by_id[i].append(answers)
    ids, draw, resampled = list(by_id.values()), np.random.default_rng(1), defaultdict(list)
    for _ in range(DRAWS):
        for name, value in _measures([r for i in draw.integers(0, len(ids), len(ids)) for r in ids[i]]).items():
            if value is not None:
                resampled[name].append(value)
    assert len(found) == 7
    for name, value in _measures([r[2:] for r in rows]).items():
        row = found[name]
        assert row.estimate == (value if value is None else pytest.approx(value, abs=0.00501))
        if value is None:
            assert row.low is None and row.high is None
            continue
        values = np.array(resampled[name])
        assert (values < row.low - 1e-9).mean() <= 0.045 and (values <= row.low + 1e-9).mean() >= 0.005, name
        assert (values > row.high + 1e-9).mean() <= 0.045 and (values >= row.high - 1e-9).mean() >= 0.005, name


def test_order_does_not_matter_and_missing_measures_have_no_interval(spark):
    rows = [(2018, 1, None, None, None, False, False), (2018, 2, "United States", None, None, False, False), *_made_up_rows(50, 3)]
    first, second = (sorted(map(tuple, cohort_confidence_intervals(spark.createDataFrame(r, FACT).repartition(n)).collect())) for r, n in ((rows, 1), (rows[::-1], 5)))
    assert first == second and len(first) == 14
    assert [r[1:] for r in first if r[0] == 2018 and r[2] is None] == [
        ("percent_analytics_with_advanced_degrees", None, None, None), ("with_analytics_roles", None, None, None), ("without_analytics_roles", None, None, None)
    ]
