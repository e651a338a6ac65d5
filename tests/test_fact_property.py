"""Random raw waves with awkward answers: the Spark fact rows equal the independent DuckDB statement."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same, duck
from tests.fixtures import COLUMNS_2017, COLUMNS_2018, COLUMNS_2019
from wavelens.plans.duckdb_sql import duckdb_sql
from wavelens.plans.fact import fact_from_raw

# Made-up answers chosen to sit on every rule boundary.
TEXT = st.sampled_from([
    None, "", "NA", "N/A", "None", "null", " 8", "8", "10", "Less than 1 year", "1 to 2 years", "9-11 years",
    "Master's degree", "bachelor's", "Bachelor's degree", "Associate degree", "Other doctoral degree",
    "I prefer not to answer", "Prefer not to answer", "Student", "Yes, full-time", "No", "United States",
    "United States ", "Data scientist; Web developer", "Data scientist;Machine learning specialist",
    "Engineer, data", " Engineer, data", "Data or business analyst;;", "Python;SQL;Python", "x; y;",
    "85000", "85000.0", "62,277", "-1.5", "Employed full-time",
])


def _table(cols, rows):
    data = {c: [r[i] for r in rows] for i, c in enumerate(cols)}
    fields = [pa.field(c, pa.int64() if c == "Respondent" else pa.string()) for c in cols]
    return pa.table(data, schema=pa.schema(fields))


def _rows(cols, n, draw):
    return [tuple(i if c == "Respondent" else draw(TEXT) for c in cols) for i in range(n)]


@st.composite
def waves(draw):
    return {
        2017: _rows(COLUMNS_2017, draw(st.integers(1, 12)), draw),
        2018: _rows(COLUMNS_2018, draw(st.integers(1, 12)), draw),
        2019: _rows(COLUMNS_2019, draw(st.integers(1, 12)), draw),
    }


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(waves())
def test_fact_matches_statement(spark, data):
    folder = tempfile.mkdtemp(prefix="run-prop-", dir="/tmp")
    for year, cols in ((2017, COLUMNS_2017), (2018, COLUMNS_2018), (2019, COLUMNS_2019)):
        pq.write_table(_table(cols, data[year]), os.path.join(folder, f"wave_{year}_responses.parquet"))
    assert_same(fact_from_raw(spark, folder), duck(folder), duckdb_sql("build_fact_responses"))
