"""Exports that no specification describes: each column's type is inferred from all its values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.sqltext import ident
from wavelens.functions.text import null_missing
from wavelens.session import table_path
from wavelens.sources.tables import read_source, store
from wavelens.sources.waves import stored_names

SPACE = r"[ \t\n\x0B\f\r]*"
BOOLEAN_TEXT = r"^(true|True|TRUE|false|False|FALSE)\z"
INTEGER_TEXT = rf"^{SPACE}[+-]?[0-9]+{SPACE}\z"
NUMBER_TEXT = rf"^{SPACE}[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity)){SPACE}\z"


def _answers(raw: DataFrame) -> DataFrame:
    """Every column as text by position (c0, c1, ...), missing answers as NULL."""
    return raw.select(*[null_missing(F.col(ident(h)).cast("string")).alias(f"c{i}") for i, h in enumerate(raw.columns)])


def _fits(c: str) -> list[tuple[str, Column]]:
    """Types in order of preference, each with its test of one answer."""
    text = F.col(c)
    return [
        ("boolean", F.coalesce(text.rlike(BOOLEAN_TEXT), F.lit(False))),
        ("bigint", F.coalesce(text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull(), F.lit(False))),
        ("double", F.coalesce(text.rlike(NUMBER_TEXT), F.lit(True))),
    ]


def inferred_types(raw: DataFrame) -> list[str]:
    """The type of each column: the first of boolean, bigint and double that fits every row, else string.

    Missing answers fit only double and string. All columns are judged in one aggregation.
    """
    answers = _answers(raw)
    checks = [F.coalesce(F.every(ok), F.lit(True)).alias(f"{c}_{name}") for c in answers.columns for name, ok in _fits(c)]
    fits = answers.agg(*checks).first()
    return [next((name for name, _ in _fits(c) if fits[f"{c}_{name}"]), "string") for c in answers.columns]


def load_inferred(raw: DataFrame) -> DataFrame:
    """The export with stored column names and inferred types; text is kept exactly."""
    typed = [F.col(f"c{i}").cast(t).alias(name) for i, (t, name) in enumerate(zip(inferred_types(raw), stored_names(raw.columns)))]
    return _answers(raw).select(*typed)


def column_types(loaded: DataFrame, year: int) -> DataFrame:
    """Per column position: name, type, non-missing values and how many of them are distinct."""
    fields = loaded.schema.fields
    cells = [
        # Adding zero turns -0.0 into 0.0, so that equal doubles have one text.
        F.struct(F.lit(i).alias("position"), (F.col(ident(f.name)) + F.lit(0.0) if f.dataType.typeName() == "double" else F.col(ident(f.name))).cast("string").alias("value"))
        for i, f in enumerate(fields)
    ]
    counts = loaded.select(F.inline(F.array(*cells))).groupBy("position").agg(
        F.count("value").alias("filled"), F.count_distinct("value").alias("distinct_values")
    )
    names = loaded.sparkSession.createDataFrame(
        [(year, i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)],
        "year int, position int, column_name string, type string",
    )
    return names.join(counts, "position", "left").select(
        "year", "position", "column_name", "type",
        F.coalesce("filled", F.lit(0)).alias("filled"), F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
    )


def load_unspecified_waves(spark: SparkSession, raw_dir: str, years: tuple[int, ...] = (2017, 2018, 2019)) -> DataFrame:
    """Loads the exports of ``years`` without their specifications and lists the columns with their inferred types.

    The typed tables are stored under ``unspecified/``, apart from those loaded with a specification.
    """
    listed = []
    for year in years:
        loaded = load_inferred(read_source(spark, raw_dir, f"wave_{year}_responses"))
        path = table_path(spark, raw_dir, f"unspecified/survey_{year}_responses")
        listed.append(column_types(store(spark, path, {None: loaded}), year))
    return reduce(DataFrame.unionByName, listed)
