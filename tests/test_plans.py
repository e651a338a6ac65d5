"""Plan shape: the fact build shuffles nothing, scans are pruned, filters reach the scan."""

from __future__ import annotations

from wavelens import jobs
from wavelens.plans.fact import fact_from_raw


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_build_has_no_exchange(spark, sf0001):
    p = plan(fact_from_raw(spark, sf0001))
    assert "Exchange" not in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p


def test_analysis_reads_only_needed_columns(spark, sf0001):
    p = plan(jobs.analytics_titles_per_year(spark, sf0001))
    assert "ReadSchema: struct<DeveloperType:string>" in p
    assert "ReadSchema: struct<DevType:string>" in p
    assert "Remarks" not in p


def test_country_filter_pushed_to_scan(spark, sf0001):
    p = plan(jobs.analytics_salary_per_year(spark, sf0001))
    assert "PushedFilters: [IsNotNull(Country), EqualTo(Country,United States)]" in p
