"""Build checks over raw waves and fact rules: what the loads and recodes did to each answer."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelens.functions.recode import bucket_experience_sql, normalize_education_sql
from wavelens.functions.sqltext import ident
from wavelens.functions.text import DECIMAL_TEXT, MISSING_TOKENS, stored_column_name
from wavelens.operators.percentiles import discrete_percentiles
from wavelens.operators.quality import spelling_variants, versions_of_repeated_ids
from wavelens.plans.fact import fact_from_raw
from wavelens.plans.waves import DEFAULT_WAVES, WaveSpec
from wavelens.sources.tables import read_source
from wavelens.sources.waves import loaded_wave

RAW_ID = "Respondent"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _raw_header(raw: DataFrame, spec: WaveSpec, fact_column: str) -> str:
    """The exported header behind a fact column's source."""
    stored = spec.sources[fact_column]
    for i, h in enumerate(raw.columns):
        if stored_column_name(h, i) == stored:
            return h
    raise KeyError(f"{spec.raw_table} has no column for {fact_column}")


def header_name_mapping(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per wave and header position: the stored column name and whether it collides with another."""
    rows = []
    for w in DEFAULT_WAVES:
        headers = read_source(spark, raw_dir, w.raw_table).columns
        rows += [(w.year, i, h, stored_column_name(h, i)) for i, h in enumerate(headers)]
    df = spark.createDataFrame(rows, "year int, position int, header string, column_name string")
    same = Window.partitionBy("year", "column_name")
    return df.select("year", "position", "header", "column_name", (F.count(F.lit(1)).over(same) > 1).alias("collides"))


def fact_experience_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw experience answer per wave, the band it gets and how many rows gave it."""
    parts = []
    for w in DEFAULT_WAVES:
        src = ident(w.sources["years_professional_experience"])
        parts.append(
            loaded_wave(spark, raw_dir, w).selectExpr(
                f"CAST({w.year} AS INT) AS year",
                f"{src} AS raw_answer",
                bucket_experience_sql(src, w.experience_bands, w.experience_default) + " AS years_professional_experience",
            )
        )
    return _union(parts).groupBy("year", "raw_answer", "years_professional_experience").agg(
        F.count(F.lit(1)).alias("respondents")
    )


def fact_education_levels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw education answer per wave, the level it gets and how many rows gave it."""
    parts = []
    for w in DEFAULT_WAVES:
        src = ident(w.sources["education_level"])
        level = normalize_education_sql(src, w.education_rules, w.education_null_equals, w.education_null_contains)
        parts.append(
            loaded_wave(spark, raw_dir, w).selectExpr(
                f"CAST({w.year} AS INT) AS year", f"{src} AS raw_answer", f"{level} AS education_level"
            )
        )
    return _union(parts).groupBy("year", "raw_answer", "education_level").agg(F.count(F.lit(1)).alias("respondents"))


def fact_title_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every distinct title list per wave with its two analytics flags and row count."""
    fact = fact_from_raw(spark, raw_dir)
    return fact.groupBy("year", "titles", "has_analytics_title", "has_analytics_title_only").agg(
        F.count(F.lit(1)).alias("respondents")
    )


def _missing(c: F.Column) -> F.Column:
    return c.isNull() | c.isin(*MISSING_TOKENS)


def validate_raw_waves(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per raw wave: rows, ids, repeated ids, exact copies, unparsable USD salaries, missing titles."""
    parts = []
    for w in DEFAULT_WAVES:
        raw = read_source(spark, raw_dir, w.raw_table)
        salary = F.col(ident(_raw_header(raw, w, "annual_salary_usd")))
        titles = F.col(ident(_raw_header(raw, w, "titles")))
        year = F.lit(w.year).cast("int").alias("year")
        # One shuffle of ids carries the per-id row count and the per-id counts of the row checks.
        per_id = raw.groupBy(F.col(RAW_ID).alias("_id")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~_missing(salary) & ~salary.rlike(DECIMAL_TEXT)).alias("_u"),
            F.count_if(_missing(titles)).alias("_m"),
        )
        summary = per_id.groupBy(year).agg(
            F.sum("rows").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_respondents"),
            F.count_if(F.col("rows") > 1).alias("repeated_ids"),
            F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows"))), F.lit(0)).cast("long").alias("_repeated_rows"),
            F.sum("_u").cast("long").alias("unparsed_salary"),
            F.sum("_m").cast("long").alias("missing_titles"),
        )
        # Exact copies = rows of repeated ids minus their distinct whole rows; whole rows are only
        # compared among rows of repeated ids.
        rep = per_id.where(F.col("rows") > 1).select(F.col("_id").alias(RAW_ID))
        distinct_rows = raw.join(rep, RAW_ID, "left_semi").distinct().groupBy(year).agg(
            F.count(F.lit(1)).alias("_distinct_rows")
        )
        parts.append(
            summary.join(distinct_rows, "year", "left").select(
                "year",
                "rows",
                "distinct_respondents",
                "repeated_ids",
                (F.col("_repeated_rows") - F.coalesce("_distinct_rows", F.lit(0))).cast("long").alias("exact_copies"),
                "unparsed_salary",
                "missing_titles",
            )
        )
    return _union(parts)


def duplicate_responses(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ids on more than one row of a wave: how many rows and how many distinct versions."""
    parts = []
    for w in DEFAULT_WAVES:
        raw = read_source(spark, raw_dir, w.raw_table)
        parts.append(
            versions_of_repeated_ids(raw, RAW_ID).select(
                F.lit(w.year).cast("int").alias("year"),
                F.col(RAW_ID).cast("long").alias("respondent"),
                F.col("rows").cast("long").alias("rows"),
                F.col("versions").cast("long").alias("versions"),
            )
        )
    return _union(parts)


def country_spelling_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Country answers that differ only in case, surrounding white space or Unicode composition."""
    parts = [
        loaded_wave(spark, raw_dir, w).selectExpr(f"CAST({w.year} AS INT) AS year", f"{ident(w.sources['country'])} AS country")
        for w in DEFAULT_WAVES
    ]
    return spelling_variants(_union(parts), ["year"], "country").select(
        "year", "canonical", "spelling", F.col("respondents").cast("long").alias("respondents")
    )


# Pay-period columns of the waves that report local pay (stored names).
PAY_PERIOD_COLUMNS = {2018: "salary_type", 2019: "pay_period"}


def salary_by_pay_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per wave and reported pay period: respondents with a USD salary and their discrete median.

    Annual USD amounts converted from weekly or monthly pay should not differ
    wildly from yearly ones; a large gap points at a conversion problem.
    """
    parts = []
    for w in DEFAULT_WAVES:
        col = PAY_PERIOD_COLUMNS.get(w.year)
        if col is None:
            continue
        parts.append(
            loaded_wave(spark, raw_dir, w).selectExpr(
                f"CAST({w.year} AS INT) AS year",
                f"{ident(col)} AS pay_period",
                f"CAST({ident(w.sources['annual_salary_usd'])} AS DOUBLE) AS salary",
            )
        )
    return discrete_percentiles(_union(parts), ["year", "pay_period"], "salary", {"median_salary_usd": 0.5}, "salaried").select(
        "year", "pay_period", "salaried", "median_salary_usd"
    )
