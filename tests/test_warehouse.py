"""Tables published together, and old versions of them."""

from __future__ import annotations

import os

import pytest

from tests.fixtures import write_golden
from wavelens import jobs
from wavelens.plans import warehouse as building
from wavelens.plans.profile import DictionaryMismatch
from wavelens.session import warehouse_path
from wavelens.sources.questions import QUESTIONS_SOURCE
from wavelens.sources.tables import publish, read_together


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def _write_questions(spark, folder, missing=0):
    rows = []
    for year in (2017, 2018, 2019):
        columns = spark.read.parquet(f"{folder}/wave_{year}_responses.parquet").columns
        rows += [(year, i, c, f"About {c}?") for i, c in enumerate(columns[missing:])]
    spark.createDataFrame(rows, "year int, ordinal int, column string, question_text string").write.mode("overwrite").parquet(f"{folder}/{QUESTIONS_SOURCE}.parquet")


def test_rebuild_publishes_all_tables_or_none(spark, monkeypatch):
    folder = write_golden(spark)
    _write_questions(spark, folder)
    listed = {r["table_name"]: (r["year"], r["rows"], r["distinct_rows"]) for r in jobs.rebuild_warehouse(spark, folder).collect()}
    assert listed["fct_all_responses"] == (None, 10, 10) and listed["survey_2018_responses"] == (2018, 3, 3) and len(listed) == 8
    names = sorted(listed)
    before = {n: (t.inputFiles(), t.count()) for n, t in read_together(spark, warehouse_path(spark, folder), names).items()}

    publish_tables = building.publish
    for stopped in names:

        def stop_at(spark, warehouse, tables, stamps, stopped=stopped):
            broken = {part: df.selectExpr("raise_error('stopped') AS gone") for part, df in tables[stopped].items()}
            publish_tables(spark, warehouse, {**tables, stopped: broken}, stamps)

        monkeypatch.setattr(building, "publish", stop_at)
        with pytest.raises(Exception, match="stopped"):
            jobs.rebuild_warehouse(spark, folder)
        assert before == {n: (t.inputFiles(), t.count()) for n, t in read_together(spark, warehouse_path(spark, folder), names).items()}

    _write_questions(spark, folder, missing=1)
    with pytest.raises(DictionaryMismatch, match="2017"):
        jobs.rebuild_warehouse(spark, folder)


def test_row_counts_compare_whole_rows(spark):
    rows = spark.createDataFrame([(1, None, ["a"]), (1, None, ["a"]), (1, "", ["a"]), (None, None, None), (None, None, None)], "n int, t string, a array<string>")
    assert building.row_counts(rows).first() == (5, 3)
    assert building.row_counts(rows.limit(0)).first() == (0, 0)
