"""Edge cases of the column functions."""

from __future__ import annotations

import pytest

from wavelens.functions import (
    double_text,
    null_missing,
    parse_decimal,
    percent,
    snake_case,
    snake_case_name,
    split_multiselect,
    stored_column_name,
    token_set,
    usd_label,
)
from wavelens.functions.recode import flag_any_of, flag_by_year, flag_only_of


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


@pytest.mark.parametrize("name,expected", [("DevType", "dev_type"), ("IDE", "i_d_e"), ("A_B", "a__b"), ("Respondent", "respondent"), ("ÉtatCivil", "état_civil")])
def test_snake_case(spark, name, expected):
    assert one(spark, snake_case("v"), name) == expected
    assert snake_case_name(name) == expected


def test_unnamed_headers():
    assert stored_column_name("Unnamed: 2", 2) == "col_2_unnamed"
    assert stored_column_name("", 2) == "col_2_unnamed"
    assert stored_column_name("_c2", 2, from_csv=True) == "col_2_unnamed"
    assert stored_column_name("_c2", 2) == "_c2"


@pytest.mark.parametrize("value,expected", [("", None), ("NA", None), ("#N/A N/A", None), ("-nan", None), ("None", "None"), (" NA", " NA"), ("x", "x"), (None, None)])
def test_missing_tokens(spark, value, expected):
    assert one(spark, null_missing("v"), value) == expected


@pytest.mark.parametrize("value,expected", [("85000", 85000.0), ("85000.0", 85000.0), ("62,277", None), ("abc", None), ("-1.5", -1.5), ("", None), (None, None)])
def test_parse_decimal(spark, value, expected):
    assert one(spark, parse_decimal("v"), value) == expected


@pytest.mark.parametrize("value,expected", [(None, ["Unset"]), ("a; b;", ["a", " b", ""]), ("", [""]), ("x", ["x"])])
def test_split(spark, value, expected):
    assert one(spark, split_multiselect("v"), value) == expected


def test_token_set(spark):
    assert one(spark, token_set("v"), [" Python", "Python", "", "Unset", "SQL "], "v array<string>") == ["Python", "SQL"]


@pytest.mark.parametrize("n,d,expected", [(1, 800, 0.13), (201, 20000, 1.01), (0, 5, 0.0), (5, 5, 100.0), (1, 3, 33.33), (2, 3, 66.67), (1, 0, None)])
def test_percent(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(percent("n", "d")).first()[0] == expected


@pytest.mark.parametrize(
    "value,expected",
    [(1.075, "$1.07"), (1.125, "$1.12"), (62.25, "$62.2"), (0.5, "$0.5"), (999.5, "$1K"), (0.0, "$0"), (100.0, "$100"), (1125.0, "$1.12K"), (123456.0, "$123K"), (999500.0, "$1M"), (-1500.0, "$-1.5K"), (2000000.0, "$2M"), (1e15, None), (None, None)],
)
def test_usd_label(spark, value, expected):
    assert one(spark, usd_label("v"), value, "v double") == expected


@pytest.mark.parametrize("value,expected", [(85000.0, "85000.0"), (1.5e7, "15000000.0"), (1e-4, "0.0001"), (0.5, "0.5"), (-2.5e8, "-250000000.0"), (None, None)])
def test_double_text(spark, value, expected):
    assert one(spark, double_text("v"), value, "v double") == expected


def test_flags(spark):
    df = spark.createDataFrame([(["a", "b"],), (["a"],), (["c"],), ([" a"],), ([],)], "t array<string>")
    got = [tuple(r) for r in df.select(flag_any_of("t", ["a"]), flag_only_of("t", ["a"])).collect()]
    assert got == [(True, False), (True, True), (False, False), (False, False), (False, True)]


def test_flag_unlisted_year(spark):
    df = spark.createDataFrame([(2020, ["Engineer, data"]), (2019, ["Engineer, data"])], "year int, t array<string>")
    got = [r[0] for r in df.select(flag_by_year("year", "t", {2019: ["Engineer, data"]}, only=False)).collect()]
    assert got == [False, True]
