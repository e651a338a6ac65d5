"""A made-up 2020 wave is loaded, built into the fact table and profiled from a specification alone."""

from __future__ import annotations

import os
from dataclasses import replace
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tests.fixtures import write_golden
from wavelens import jobs
from wavelens.plans.onboarding import onboard_wave
from wavelens.plans.profile import DictionaryMismatch
from wavelens.plans.waves import WAVE_2019

SPEC = replace(WAVE_2019, year=2020, double_columns=("pay",), sources={**WAVE_2019.sources, "titles": "job_roles", "annual_salary_usd": "pay"}, analytics_titles=("Statistician",))


def _questions(spark, columns, year):
    return spark.createDataFrame([(year, i, c, f"About {c}") for i, c in enumerate(columns)], "year int, ordinal int, column string, question_text string")


def test_onboarded_wave_joins_the_stored_tables(spark):
    folder = write_golden(spark)
    raws = {y: spark.read.parquet(f"{folder}/wave_{y}_responses.parquet") for y in (2017, 2018, 2019)}
    reduce(DataFrame.unionByName, [_questions(spark, r.columns, y) for y, r in raws.items()]).write.parquet(os.path.join(folder, "wave_questions.parquet"))
    export = raws[2019].withColumnsRenamed({"DevType": "JobRoles", "ConvertedComp": "Pay"})
    export = export.replace({"Engineer, data;Mobile developer": "Statistician"}, subset=["JobRoles"])
    questions = _questions(spark, export.columns, 2020)
    for _ in range(2):
        fact = onboard_wave(spark, folder, export, questions, SPEC)
        assert {r["year"]: r["count"] for r in fact.groupBy("year").count().collect()} == {2017: 4, 2018: 3, 2019: 3, 2020: 3}
    added = {r.respondent: (r.titles, r.annual_salary_usd, r.has_analytics_title) for r in fact.where("year = 2020").collect()}
    assert added == {1: (["Engineer, data", "Data or business analyst"], 130000.0, False), 2: (["Statistician"], None, True), 3: (["Back-end developer"], 20000.0, False)}
    assert jobs.metadata(spark, folder).where("year = 2020").count() == len(export.columns)
    # Analyses over the stored tables include the new wave and do not build it away.
    assert jobs.run_named_analysis(spark, folder).where("year = 2020").count() == 1
    with pytest.raises(DictionaryMismatch, match="2020"):
        onboard_wave(spark, folder, export, questions.where("ordinal > 0"), SPEC)
