"""Hand-worked results on ten made-up responses: the fact rows and the six cohort analyses."""

from __future__ import annotations

import pytest

from tests.fixtures import write_golden
from wavelens import jobs
from wavelens.plans.fact import fact_from_raw


@pytest.fixture(scope="module")
def golden(spark):
    return write_golden(spark)


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_fact_values(spark, golden):
    fact = by_key(fact_from_raw(spark, golden).collect(), "year", "respondent")
    expected = {
        (2017, 1): ("3-5 years", "Masters", False, True, False),
        (2017, 2): ("6-10 years", "Advanced", False, True, True),
        (2017, 3): (None, None, True, False, False),
        (2017, 4): ("10+ years", "Associate degree", False, False, False),
        (2018, 1): ("6-10 years", "Some college", True, True, True),
        (2018, 2): ("0-2 years", "Advanced", False, False, False),
        (2018, 3): ("10+ years", "College", True, False, False),
        (2019, 1): ("10+ years", "Advanced", False, True, True),
        (2019, 2): ("0-2 years", "Some college", True, True, False),
        (2019, 3): ("6-10 years", "High School", False, False, False),
    }
    assert set(fact) == set(expected)
    for key, (band, edu, student, any_, only) in expected.items():
        r = fact[key]
        assert (r.years_professional_experience, r.education_level, r.student) == (band, edu, student), key
        assert (r.has_analytics_title, r.has_analytics_title_only) == (any_, only), key
    assert fact[(2017, 1)].titles == ["Datascientist", "Webdeveloper"]
    assert fact[(2017, 3)].titles == ["Unset"]
    assert fact[(2017, 3)].development_environments == ["Unset"]
    assert fact[(2019, 2)].annual_salary_usd is None


def test_titles_per_year(spark, golden):
    rows = by_key(jobs.analytics_titles_per_year(spark, golden).collect(), "year")
    assert tuple(rows[(2017,)])[1:] == (4, 2, 1, 1, 50.0, 25.0, 25.0)
    assert tuple(rows[(2018,)])[1:] == (3, 1, 0, 1, 33.33, 0.0, 33.33)
    assert tuple(rows[(2019,)])[1:] == (3, 2, 1, 1, 66.67, 33.33, 33.33)


def test_salary_medians(spark, golden):
    rows = by_key(jobs.analytics_salary_per_year(spark, golden).collect(), "year")
    assert tuple(rows[(2017,)])[1:] == (100000.0, 80000.0)
    assert tuple(rows[(2018,)])[1:] == (70000.0, 90000.0)
    assert tuple(rows[(2019,)])[1:] == (130000.0, None)


def test_education_shares(spark, golden):
    rows = by_key(jobs.analytics_titles_by_education_level(spark, golden).collect(), "year")
    assert tuple(rows[(2017,)])[1:] == (1.0, 0.0)
    assert tuple(rows[(2018,)])[1:] == (0.0, 0.5)
    assert tuple(rows[(2019,)])[1:] == (0.5, 0.0)


def test_employment(spark, golden):
    got = {tuple(r) for r in jobs.employment_status_per_year(spark, golden).collect()}
    assert got == {
        (2017, "Full-time", 2), (2017, "Part-time", 1), (2017, None, 0),
        (2018, "Full-time", 3),
        (2019, "Full-time", 2), (2019, "Part-time", 1),
    }


def test_students_in_order(spark, golden):
    got = [tuple(r) for r in jobs.students_with_analytics_titles_per_year(spark, golden).collect()]
    assert got == [(2018, 0.5, 0.5), (2019, 1.0, 0.0)]


def test_experience_in_order(spark, golden):
    got = [tuple(r) for r in jobs.years_experience_per_type_of_role(spark, golden).collect()]
    assert got == [
        (2019, "0-2 years", 1, 0), (2019, "10+ years", 1, 0), (2019, "6-10 years", 0, 1),
        (2018, "0-2 years", 0, 1), (2018, "10+ years", 0, 1), (2018, "6-10 years", 1, 0),
        (2017, "10+ years", 0, 1), (2017, "3-5 years", 1, 0), (2017, "6-10 years", 1, 0),
    ]


def test_named_analysis_reads_stored_fact(spark, golden):
    from wavelens.plans.registry import FACT_ANALYSES, run_analysis

    direct = {tuple(r) for r in jobs.analytics_titles_per_year(spark, golden).collect()}
    stored = {tuple(r) for r in run_analysis(spark, golden, "analytics_titles_per_year").collect()}
    assert stored == direct
    for name in FACT_ANALYSES:
        run_analysis(spark, golden, name).collect()
    with pytest.raises(KeyError):
        run_analysis(spark, golden, "no_such_analysis")
