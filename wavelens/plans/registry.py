"""Named analyses over the stored tables, and exporting a result as delimited text."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, StringType

from wavelens.functions.text import double_text_sql
from wavelens.functions.sqltext import ident
from wavelens.plans import analyses
from wavelens.plans.fact import FACT_TABLE, stored_fact
from wavelens.plans.profile import metadata
from wavelens.session import checkpoint_root, table_path

# Analyses over the fact table, by name.
FACT_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "analytics_titles_per_year": analyses.analytics_titles_per_year,
    "analytics_salary_per_year": analyses.analytics_salary_per_year,
    "analytics_titles_by_education_level": analyses.analytics_titles_by_education_level,
    "employment_status_per_year": analyses.employment_status_per_year,
    "students_with_analytics_titles_per_year": analyses.students_with_analytics_titles_per_year,
    "years_experience_per_type_of_role": analyses.years_experience_per_type_of_role,
    "student_share_per_year": analyses.student_share_per_year,
    "analytics_share_by_country": analyses.analytics_share_by_country,
    "analytics_share_by_company_size": analyses.analytics_share_by_company_size,
    "experience_distribution_by_cohort": analyses.experience_distribution_by_cohort,
    "cohort_comparison_report": analyses.cohort_comparison_report,
    "salary_median_by_country": analyses.salary_median_by_country,
    "salary_median_by_experience_band": analyses.salary_median_by_experience_band,
    "salary_median_by_education_level": analyses.salary_median_by_education_level,
    "matched_salary_gap": analyses.matched_salary_gap,
    "salary_quartiles_by_cohort": analyses.salary_quartiles_by_cohort,
    "approx_salary_quantiles": analyses.approx_salary_quantiles,
    "language_usage_per_year": analyses.language_usage_per_year,
    "language_usage_by_cohort": analyses.language_usage_by_cohort,
    "database_usage_per_year": analyses.database_usage_per_year,
    "title_popularity_per_year": analyses.title_popularity_per_year,
    "editor_usage_by_cohort": analyses.editor_usage_by_cohort,
    "language_wanted_vs_used": analyses.language_wanted_vs_used,
    "title_cooccurrence": analyses.title_cooccurrence,
    "top_languages_per_country": analyses.top_languages_per_country,
    "language_share_change": analyses.language_share_change,
    "multiselect_token_hygiene": analyses.multiselect_token_hygiene,
}

# Every analysis that can be run by name.
ANALYSES = (*FACT_ANALYSES, "metadata")

# Sort keys of the analyses that define a row order: (column, descending).
ORDERED = {
    "students_with_analytics_titles_per_year": [("year", False)],
    "years_experience_per_type_of_role": [("year", True), ("years_professional_experience", False)],
}


def sort_columns(keys: list[tuple[str, bool]] | None) -> list | None:
    if not keys:
        return None
    return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in keys]


def run_analysis(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Runs analysis ``name`` against the stored tables."""
    if name == "metadata":
        return metadata(spark, raw_dir)
    if name not in FACT_ANALYSES:
        raise KeyError(f"unknown analysis {name!r}; known: {sorted(ANALYSES)}")
    return FACT_ANALYSES[name](stored_fact(spark, raw_dir))


def run_named_analysis(spark: SparkSession, raw_dir: str, analysis: str = "analytics_titles_per_year") -> DataFrame:
    """Entry point: any stored analysis by name (default: analytics titles per year)."""
    return run_analysis(spark, raw_dir, analysis)


def field_text_sql(df: DataFrame) -> list[str]:
    """SQL text of each column as a delimited field: doubles in plain decimal, booleans True/False, NULL empty."""
    out = []
    for f in df.schema.fields:
        c = ident(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            t = double_text_sql(c)
        elif isinstance(f.dataType, BooleanType):
            t = f"CASE WHEN {c} THEN 'True' WHEN NOT {c} THEN 'False' END"
        elif isinstance(f.dataType, StringType):
            t = c
        else:
            t = f"CAST({c} AS STRING)"
        quoted = (
            f"CASE WHEN {t} RLIKE '[|\"\\\\r\\\\n]' THEN concat('\"', replace({t}, '\"', '\"\"'), '\"') ELSE {t} END"
        )
        out.append(f"coalesce({quoted}, '')")
    return out


def delimited_lines(df: DataFrame, order: list | None = None, sep: str = "|") -> DataFrame:
    """(line_number, line): a header with an empty first field, then each row prefixed by its 0-based index.

    The index follows ``order``. Rows are sorted over all tasks and stored; each then adds its place to the number of
    rows in the tasks before its own, so a whole wave can be listed.
    """
    fields = field_text_sql(df)
    header = sep + sep.join(df.columns)
    order = order or [F.col(c) for c in df.columns]
    spark, folder = df.sparkSession, f"{checkpoint_root(df.sparkSession)}/sorted/{uuid.uuid4().hex}"
    # The id holds the task in its upper 31 bits and the place there in the lower 33.
    df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).write.parquet(folder)
    placed = spark.read.parquet(folder).withColumn("_task", F.shiftright("_id", 33))
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy("_task").agg(F.count(F.lit(1)).alias("_n")).select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    numbered = placed.join(tasks, "_task").withColumn("_i", F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1))
    body = numbered.selectExpr(
        "CAST(_i + 1 AS BIGINT) AS line_number", f"concat_ws('{sep}', CAST(_i AS STRING), {', '.join(fields)}) AS line"
    )
    head = df.sparkSession.createDataFrame([(0, header)], "line_number bigint, line string")
    return head.unionByName(body)


def export_analysis_delimited(
    spark: SparkSession, raw_dir: str, analysis: str = "years_experience_per_type_of_role", target: str | None = None
) -> DataFrame:
    """Writes an analysis as pipe-separated text (header, 0-based row index) and returns its lines.

    Without ``target`` the file replaces the job's own export in the warehouse; a
    given ``target`` folder must not exist yet (it is never overwritten).
    """
    result = run_analysis(spark, raw_dir, analysis)
    lines = delimited_lines(result, sort_columns(ORDERED.get(analysis)))
    mode = "errorifexists" if target else "overwrite"
    target = target or table_path(spark, raw_dir, f"exports/{analysis}")
    lines.orderBy("line_number").coalesce(1).select("line").write.mode(mode).text(target)
    return lines


__all__ = ["ANALYSES", "FACT_TABLE", "run_named_analysis", "export_analysis_delimited", "run_analysis"]
