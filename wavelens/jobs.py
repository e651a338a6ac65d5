"""Runnable jobs: each takes a session and the folder holding the raw tables.

The raw folder holds one Parquet table per input (``wave_2017_responses``,
``wave_2018_responses``, ``wave_2019_responses``, ``wave_questions``,
``index_pages``, ``stored_files``, ``archive_members``). Jobs that store tables
write them under the session's warehouse folder (see :mod:`wavelens.session`).

Analyses plan the fact rows straight from the raw waves inside the same job, so
a single scan reads only the raw columns the analysis needs; the stored fact
table built by :func:`build_fact_responses` gives identical rows and is what
:func:`run_named_analysis` reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from wavelens.plans.charts import (
    chart_axis_limits,
    chart_education_lines,
    chart_salary_lines,
    chart_titles_stacked,
    usd_salary_labels,
)
from wavelens.plans.matching import match_wave_answers, match_wave_columns
from wavelens.plans.models import analytics_title_classifier, salary_estimate_model
from wavelens.plans.profile import approx_profile_distinct, metadata, profile_waves, refresh_wave_profile
from wavelens.plans.quality import (
    country_spelling_variants,
    duplicate_responses,
    fact_education_levels,
    fact_experience_bands,
    fact_title_flags,
    header_name_mapping,
    salary_by_pay_period,
    validate_raw_waves,
)
from wavelens.plans.registry import export_analysis_delimited, run_named_analysis
from wavelens.plans.respondent_types import respondent_types
from wavelens.plans.resubmissions import clean_fact_responses, nearly_identical_respondents
from wavelens.plans.submissions import submission_lag_by_wave
from wavelens.sources.inferred import load_unspecified_waves
from wavelens.sources.questions import load_question_dictionaries
from wavelens.streaming.alerts import submission_stall_alerts
from wavelens.streaming.tallies import hourly_submission_windows, streaming_wave_tally
from wavelens.plans import analyses, intervals, publishing, technologies
from wavelens.plans.fact import build_fact_responses, fact_from_raw, replace_fact_wave, stored_fact
from wavelens.plans.technology_index import technology_filter_counts
from wavelens.plans.warehouse import rebuild_warehouse
from wavelens.plans.waves import DEFAULT_WAVES
from wavelens.sources.tables import read_source
from wavelens.sources.waves import load_responses_2017, load_responses_2018, load_responses_2019

# Jobs defined next to their plans are re-exported here, so every job has one import path.
__all__ = [
    "analytics_title_classifier", "hourly_submission_windows", "salary_estimate_model", "streaming_wave_tally",
    "approx_profile_distinct", "build_fact_responses", "clean_fact_responses", "chart_axis_limits", "chart_education_lines",
    "chart_salary_lines", "chart_titles_stacked", "country_spelling_variants",
    "duplicate_responses", "export_analysis_delimited", "fact_education_levels", "fact_experience_bands",
    "fact_title_flags", "header_name_mapping", "load_question_dictionaries",
    "load_responses_2017", "load_responses_2018", "load_responses_2019", "load_unspecified_waves", "match_wave_answers", "match_wave_columns", "metadata", "nearly_identical_respondents",
    "profile_waves", "rebuild_warehouse", "refresh_wave_profile", "replace_fact_wave", "respondent_types", "run_named_analysis",
    "salary_by_pay_period", "submission_lag_by_wave", "submission_stall_alerts", "technology_filter_counts", "usd_salary_labels", "validate_raw_waves",
]


def _over_fact(analysis):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return analysis(fact_from_raw(spark, raw_dir))

    job.__name__ = analysis.__name__
    job.__qualname__ = analysis.__name__
    job.__doc__ = (analysis.__doc__ or "").strip() + "\n\nRuns over the fact rows of the raw waves in ``raw_dir``."
    return job


cohort_confidence_intervals = _over_fact(intervals.cohort_confidence_intervals)
publishable_cohort_cube = _over_fact(publishing.publishable_cohort_cube)
matched_salary_gap = _over_fact(analyses.matched_salary_gap)
analytics_titles_per_year = _over_fact(analyses.analytics_titles_per_year)
analytics_titles_by_education_level = _over_fact(analyses.analytics_titles_by_education_level)
employment_status_per_year = _over_fact(analyses.employment_status_per_year)
students_with_analytics_titles_per_year = _over_fact(analyses.students_with_analytics_titles_per_year)
years_experience_per_type_of_role = _over_fact(analyses.years_experience_per_type_of_role)
student_share_per_year = _over_fact(analyses.student_share_per_year)
analytics_share_by_country = _over_fact(analyses.analytics_share_by_country)
analytics_share_by_company_size = _over_fact(analyses.analytics_share_by_company_size)
experience_distribution_by_cohort = _over_fact(analyses.experience_distribution_by_cohort)
cohort_comparison_report = _over_fact(analyses.cohort_comparison_report)
salary_median_by_country = _over_fact(analyses.salary_median_by_country)
salary_median_by_experience_band = _over_fact(analyses.salary_median_by_experience_band)
salary_median_by_education_level = _over_fact(analyses.salary_median_by_education_level)
salary_quartiles_by_cohort = _over_fact(analyses.salary_quartiles_by_cohort)
approx_salary_quantiles = _over_fact(analyses.approx_salary_quantiles)
language_usage_per_year = _over_fact(analyses.language_usage_per_year)
database_usage_per_year = _over_fact(analyses.database_usage_per_year)
title_popularity_per_year = _over_fact(analyses.title_popularity_per_year)
editor_usage_by_cohort = _over_fact(analyses.editor_usage_by_cohort)
language_wanted_vs_used = _over_fact(analyses.language_wanted_vs_used)
title_cooccurrence = _over_fact(analyses.title_cooccurrence)
top_languages_per_country = _over_fact(analyses.top_languages_per_country)
language_share_change = _over_fact(analyses.language_share_change)
multiselect_token_hygiene = _over_fact(analyses.multiselect_token_hygiene)
technologies_used_together = _over_fact(technologies.technologies_used_together)
language_usage_by_cohort = _over_fact(analyses.language_usage_by_cohort)


def analytics_salary_per_year(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per year: discrete median salary of United States respondents with and without analytics titles.

    The country test is applied at the raw scan, so only United States rows are read past Parquet.
    """
    return analyses.analytics_salary_per_year(fact_from_raw(spark, raw_dir, equals={"country": analyses.US}))


def fact_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconciles the stored fact table with the raw waves per year and counts flag-law breaks."""
    raw_counts = None
    for w in DEFAULT_WAVES:
        c = read_source(spark, raw_dir, w.raw_table).select(F.lit(w.year).alias("year")).groupBy("year").agg(
            F.count(F.lit(1)).alias("raw_rows")
        )
        raw_counts = c if raw_counts is None else raw_counts.unionByName(c)
    return analyses.fact_reconciliation(stored_fact(spark, raw_dir), raw_counts)

