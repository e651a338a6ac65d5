"""Inputs that ordinary exports and web pages hold: line breaks after numbers, quoted markup, stray percent signs, negative zeros."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wavelens import jobs
from wavelens.functions import parse_decimal
from wavelens.operators.profiling import column_stats

LINK = "Download Full Data Set (CSV)"


def test_number_followed_by_line_break_is_no_number(spark):
    texts = ["85000", "85000\n", "85000\r", "85000\r\n", " 85000", "8_5", "-1.5", ".5", "5."]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_decimal("t")).collect()]
    assert found == [85000.0, None, None, None, None, None, -1.5, 0.5, 5.0]


def test_distinct_values_of_zeros_and_long_texts(spark):
    rows = [(0.0, "x" * 500), (-0.0, "x" * 500), (1.0, "x" * 499 + "y"), (None, "x"), (float("nan"), None)]
    stats = column_stats(spark.createDataFrame(rows, "d double, t string")).orderBy("ordinal").collect()
    assert [(r.uniques, round(r.nulls, 3)) for r in stats] == [(3, 0.2), (3, 0.2)]


def test_profile_of_an_unknown_year_fails(spark, sf0001):
    with pytest.raises(ValueError, match="1999"):
        jobs.refresh_wave_profile(spark, sf0001, year=1999)


def test_quartiles_read_each_wave_once(spark, sf0001):
    result = jobs.salary_quartiles_by_cohort(spark, sf0001)
    result.collect()
    final = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 3


def test_lines_are_numbered_over_several_tasks(spark):
    from wavelens.plans.registry import delimited_lines

    lines = delimited_lines(spark.range(0, 5000, numPartitions=7), [F.col("id").desc()]).collect()
    assert sorted((r.line_number, r.line) for r in lines) == [(0, "|id"), *((i + 1, f"{i}|{4999 - i}") for i in range(5000))]
