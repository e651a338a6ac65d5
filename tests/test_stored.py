"""Stored tables: partition replacement is idempotent and leaves other years alone; delimited text quoting."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.fixtures import write_golden
from wavelens import jobs
from wavelens.plans.fact import FACT_TABLE, fact_stamps
from wavelens.plans.registry import delimited_lines
from wavelens.session import table_path
from wavelens.sources.tables import current_parts, is_current, store


def rows(df):
    return sorted((tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def test_replace_wave_twice_equals_build(spark, sf0001):
    built = rows(jobs.build_fact_responses(spark, sf0001))
    path = table_path(spark, sf0001, FACT_TABLE)
    before = current_parts(spark, path)
    assert rows(jobs.replace_fact_wave(spark, sf0001, 2019)) == built
    assert rows(jobs.replace_fact_wave(spark, sf0001, 2019)) == built
    after = current_parts(spark, path)
    assert after[2017] == before[2017] and after[2019] != before[2019]
    jobs.run_named_analysis(spark, sf0001)
    assert current_parts(spark, path) == after


def test_overlapping_jobs_return_whole_tables(spark, sf0001):
    with ThreadPoolExecutor(4) as pool:
        tasks = [pool.submit(lambda f=f: f(spark, sf0001).count()) for f in (jobs.metadata, jobs.profile_waves, jobs.build_fact_responses, jobs.replace_fact_wave)]
        columns, again, built, replaced = (t.result() for t in tasks)
    raw = sum(spark.read.parquet(f"{sf0001}/wave_{y}_responses.parquet").count() for y in (2017, 2018, 2019))
    assert columns == again == 66 and built == replaced == raw


def test_part_replaced_by_nothing_and_stopped_write(spark, tmp_path):
    path = str(tmp_path)
    old = store(spark, path, {1: spark.range(3), 2: spark.range(5)})
    with pytest.raises(Exception):
        store(spark, path, {1: spark.range(4).selectExpr("raise_error('stopped') AS id")})
    assert store(spark, path, {2: spark.range(0)}, whole=False).count() == 3
    assert old.count() == 8


def test_reconciliation_sees_doubled_rows(spark):
    folder = write_golden(spark)
    fact = jobs.build_fact_responses(spark, folder)
    year = fact.where("year = 2018")
    store(spark, table_path(spark, folder, FACT_TABLE), {2018: year.unionByName(year)}, {2018: fact_stamps(spark, folder)[2018]}, whole=False)
    got = {r.year: (r.raw_rows, r.fact_rows) for r in jobs.fact_reconciliation(spark, folder).collect()}
    assert got[2018][1] == 2 * got[2018][0] and got[2017][0] == got[2017][1]


def test_refresh_profile_equals_profile(spark, sf0001):
    full = rows(jobs.profile_waves(spark, sf0001))
    assert rows(jobs.refresh_wave_profile(spark, sf0001, 2018)) == full


def test_delimited_quoting(spark):
    # Made-up result rows with separators, quotes, a line break, a null and a boolean.
    df = spark.createDataFrame(
        [(1, "a|b", 'say "hi"', 2.0, True), (2, "line\nbreak", None, 0.25, False)],
        "n int, t string, u string, d double, b boolean",
    )
    lines = [r.line for r in delimited_lines(df).orderBy("line_number").collect()]
    assert lines == [
        "|n|t|u|d|b",
        '0|1|"a|b"|"say ""hi"""|2.0|True',
        '1|2|"line\nbreak"||0.25|False',
    ]


def test_stored_tables_rebuilt_when_inputs_change(spark):
    import shutil
    import tempfile

    from wavelens.plans.registry import run_analysis

    folder = write_golden(spark)
    first = {tuple(r) for r in run_analysis(spark, folder, "analytics_titles_per_year").collect()}
    assert is_current(spark, table_path(spark, folder, FACT_TABLE), fact_stamps(spark, folder))
    # Replace the 2019 wave with an empty one of the same columns: the stored fact is now stale.
    path = f"{folder}/wave_2019_responses.parquet"
    empty = spark.read.parquet(path).limit(0)
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/w"
    empty.write.parquet(staged)
    shutil.move(path, f"{staged}-old")
    shutil.move(staged, path)
    second = {tuple(r) for r in run_analysis(spark, folder, "analytics_titles_per_year").collect()}
    assert {r[0] for r in first} == {2017, 2018, 2019}
    assert {r[0] for r in second} == {2017, 2018}
