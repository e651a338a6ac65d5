"""The fact table: every wave projected onto one 17-column schema of responses.

Each wave is one narrow projection of its loaded table (renames, recodes and
title flags with that wave's literal rules), and the waves are appended. The
build has no shuffle; writing partitions by year, so analyses filtering a year
read only its folder.
"""

from __future__ import annotations

from functools import reduce

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.multiselect import split_multiselect_sql
from wavelens.functions.recode import (
    bucket_experience_sql,
    flag_any_of_sql,
    flag_contains_sql,
    flag_only_of_sql,
    normalize_education_sql,
)
from wavelens.functions.sqltext import ident
from wavelens.plans.waves import ARRAY_COLUMNS, DEFAULT_WAVES, FACT_COLUMNS, WaveSpec
from wavelens.session import table_path
from wavelens.sources.tables import current_parts, is_current, read_stored, source_stamps, store
from wavelens.sources.waves import loaded_wave, loaded_waves

FACT_TABLE = "fct_all_responses"


def title_array_sql(spec: WaveSpec) -> str:
    raw = ident(spec.sources["titles"])
    if spec.strip_title_spaces:
        raw = f"replace({raw}, ' ', '')"
    return split_multiselect_sql(raw)


def project_wave_sql(spec: WaveSpec) -> list[str]:
    """The SQL select list that maps one loaded wave onto the fact table."""
    src = {k: ident(v) for k, v in spec.sources.items()}
    titles = title_array_sql(spec)
    return [
        f"CAST({int(spec.year)} AS INT) AS year",
        "CAST(respondent AS BIGINT) AS respondent",
        f"CAST({src['country']} AS STRING) AS country",
        f"CAST({src['company_size']} AS STRING) AS company_size",
        f"{titles} AS titles",
        bucket_experience_sql(src["years_professional_experience"], spec.experience_bands, spec.experience_default)
        + " AS years_professional_experience",
        f"CAST({src['annual_salary_usd']} AS DOUBLE) AS annual_salary_usd",
        normalize_education_sql(
            src["education_level"], spec.education_rules, spec.education_null_equals, spec.education_null_contains
        )
        + " AS education_level",
        f"CAST({src['employment_status']} AS STRING) AS employment_status",
        *[f"{split_multiselect_sql(src[c])} AS {c}" for c in ARRAY_COLUMNS],
        flag_contains_sql(ident(spec.student_column), spec.student_marker) + " AS student",
        flag_any_of_sql(titles, spec.analytics_titles) + " AS has_analytics_title",
        flag_only_of_sql(titles, spec.analytics_titles) + " AS has_analytics_title_only",
    ]


def project_wave(loaded: DataFrame, spec: WaveSpec) -> DataFrame:
    """One wave's rows in fact-table shape. Drops no rows."""
    return loaded.selectExpr(*project_wave_sql(spec))


def fact_responses(loaded: dict[int, DataFrame], waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Appends the projected waves (repeats kept) in fact-table column order."""
    parts = [project_wave(loaded[w.year], w) for w in waves if w.year in loaded]
    return reduce(lambda a, b: a.unionByName(b), parts)


# Fact columns copied from one raw text column, on which an equality can be pushed to the raw scan.
PASS_THROUGH = ("country", "company_size", "employment_status")


def fact_from_raw(
    spark: SparkSession,
    raw_dir: str,
    waves: tuple[WaveSpec, ...] = DEFAULT_WAVES,
    equals: Mapping[str, str] | None = None,
) -> DataFrame:
    """The fact rows planned straight from the raw waves, scanning only the columns used downstream.

    ``equals`` keeps rows whose pass-through text column (country, company
    size, employment status) equals a value; the test runs on the raw column so
    Parquet skips what it can.
    """
    equals = dict(equals or {})
    bad = [c for c in equals if c not in PASS_THROUGH]
    if bad:
        raise ValueError(f"equality pushdown only on {PASS_THROUGH}, not {bad}")
    fact = fact_responses(loaded_waves(spark, raw_dir, waves, equals), waves)
    for c, v in equals.items():
        fact = fact.where(F.col(c) == v)
    return fact


def fact_stamps(spark: SparkSession, raw_dir: str, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> dict[int, str]:
    return source_stamps(spark, raw_dir, {w.year: [w.raw_table] for w in waves})


def build_fact_responses(spark: SparkSession, raw_dir: str, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Builds the fact table from the raw waves, replaces the stored table (one part per year) and returns it."""
    parts = {w.year: project_wave(loaded_wave(spark, raw_dir, w), w) for w in waves}
    stamps = fact_stamps(spark, raw_dir, waves)
    return store(spark, table_path(spark, raw_dir, FACT_TABLE), parts, stamps).select(*FACT_COLUMNS)


def stored_fact(spark: SparkSession, raw_dir: str, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """The stored fact table, (re)built first when it is missing or was built from other inputs."""
    path = table_path(spark, raw_dir, FACT_TABLE)
    if is_current(spark, path, fact_stamps(spark, raw_dir, waves)):
        return read_stored(spark, path).select(*FACT_COLUMNS)
    return build_fact_responses(spark, raw_dir, waves)


def replace_fact_wave(spark: SparkSession, raw_dir: str, year: int = 2019, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Rebuilds one year's rows of the stored fact table from its current raw wave.

    Only that year is rewritten, also when the wave is now empty; the stored table is built first when
    it does not exist yet. Returns the whole stored table afterwards.
    """
    path = table_path(spark, raw_dir, FACT_TABLE)
    if not current_parts(spark, path):
        return build_fact_responses(spark, raw_dir, waves)
    spec = next(w for w in waves if w.year == year)
    rows = project_wave(loaded_wave(spark, raw_dir, spec), spec)
    return store(spark, path, {year: rows}, fact_stamps(spark, raw_dir, (spec,)), whole=False).select(*FACT_COLUMNS)
