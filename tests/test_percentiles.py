"""The chunked exact percentile operator against a brute-force computation."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from wavelens.operators.percentiles import discrete_percentiles


def brute(values, q):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[math.ceil(q * len(vals)) - 1]


def test_examples(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("a", 30.0), ("a", 40.0), ("b", None), (None, 5.0)], "k string, v double")
    got = {r["k"]: (r["n"], r["p50"]) for r in discrete_percentiles(df, ["k"], "v", {"p50": 0.5}, "n").collect()}
    assert got == {"a": (4, 20.0), None: (1, 5.0)}


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["x", "y", None]),
            st.one_of(st.none(), st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), st.sampled_from([0.0, 1.0, 2e6, -3.0])),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v double")
    qs = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p100": 1.0}
    got = {r["k"]: r for r in discrete_percentiles(df, ["k"], "v", qs, "n").collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    expected_keys = {k for k, vs in groups.items() if any(v is not None for v in vs)}
    assert set(got) == expected_keys
    for k in expected_keys:
        assert got[k]["n"] == sum(v is not None for v in groups[k])
        for name, q in qs.items():
            assert got[k][name] == brute(groups[k], q), (k, name)


def test_hot_group_spreads_over_chunks(spark):
    # One key holds most rows with many distinct values; the result must still be exact.
    rows = [("hot", float(i % 997) * 13.5) for i in range(5000)] + [("cold", float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r["k"]: r["m"] for r in discrete_percentiles(df, ["k"], "v", {"m": 0.5}).collect()}
    assert got["hot"] == brute([v for k, v in rows if k == "hot"], 0.5)
    assert got["cold"] == 3.0


def test_hot_group_is_split_into_many_chunks(spark):
    # One key with a third of the rows and a wide spread of values lands in many value chunks,
    # so its running sums are computed by many tasks rather than one.
    from pyspark.sql import functions as F

    from wavelens.operators.percentiles import value_chunk

    rows = [("hot", float(1000 + 37 * i)) for i in range(3000)] + [(f"k{i % 50}", float(i)) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string, v double")
    chunks = df.where(F.col("k") == "hot").select(value_chunk("v").alias("b")).distinct().count()
    assert chunks > 100


def test_keep_empty_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("b", None), (None, None)], "k string, v double")
    got = {r["k"]: (r["n"], r["m"]) for r in discrete_percentiles(df, ["k"], "v", {"m": 0.5}, "n", keep_empty_groups=True).collect()}
    assert got == {"a": (1, 1.0), "b": (0, None), None: (0, None)}
