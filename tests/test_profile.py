"""Column profile: hand-worked rows, positional pairing with the dictionary, and its failure mode."""

from __future__ import annotations

import os

import pytest

from tests.fixtures import COLUMNS_2017, write_golden
from wavelens.plans.profile import DictionaryMismatch, wave_profiles
from wavelens.plans.waves import WAVE_2017


def _dictionary(spark, folder, columns, year=2017):
    rows = [(year, i, c, f"Question about {c}") for i, c in enumerate(columns)]
    spark.createDataFrame(rows, "year int, ordinal int, column string, question_text string").write.mode(
        "overwrite"
    ).parquet(os.path.join(folder, "wave_questions.parquet"))


def test_profile_rows(spark):
    folder = write_golden(spark)
    _dictionary(spark, folder, COLUMNS_2017)
    rows = {r["column_name"]: r for r in wave_profiles(spark, folder, waves=(WAVE_2017,)).collect()}
    emp = rows["employment_status"]
    assert (emp.nulls, emp.uniques, emp.response_1, emp.response_2, emp.response_3) == (0.25, 2, "Full-time", "Full-time", None)
    size = rows["company_size"]
    assert (size.nulls, size.uniques, size.response_1) == (1.0, 0, None)
    sal = rows["salary"]
    assert (sal.uniques, sal.response_1, sal.response_3) == (3, "100000.0", None)
    assert rows["respondent"].question_text == "Question about Respondent"
    assert len(rows) == len(COLUMNS_2017)


def test_dictionary_of_wrong_length_fails(spark):
    folder = write_golden(spark)
    _dictionary(spark, folder, COLUMNS_2017[:-1])
    with pytest.raises(DictionaryMismatch, match="2017"):
        wave_profiles(spark, folder, waves=(WAVE_2017,))
