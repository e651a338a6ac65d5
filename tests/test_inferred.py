"""Exports without a specification get the first type that fits all values."""

from __future__ import annotations

from wavelens.sources.inferred import column_types, load_inferred


def test_types_and_counts(spark):
    # Made-up answers: one column per type and per reason to be text.
    rows = [
        ("true", " 1", "1e3", "85,000", "NA", "9223372036854775808", "1", "NA"),
        ("False", "+2 ", "inf", "1", "", "1", "NA", "true"),
        ("TRUE", "1", "1000", "85,000", None, "1", "1.0", "x"),
    ]
    raw = spark.createDataFrame(rows, "Flag string, N string, X string, Pay string, None1 string, Big string, Opt string, Free string")
    got = [(r.column_name, r.type, r.filled, r.distinct_values) for r in column_types(load_inferred(raw), 2021).orderBy("position").collect()]
    assert got == [
        ("flag", "boolean", 3, 2),
        ("n", "bigint", 3, 2),
        ("x", "double", 3, 2),
        ("pay", "string", 3, 2),
        ("none1", "double", 0, 0),
        ("big", "double", 3, 2),
        ("opt", "double", 2, 1),
        ("free", "string", 2, 2),
    ]
