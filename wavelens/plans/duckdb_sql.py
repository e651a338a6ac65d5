"""DuckDB statements of the results of the jobs whose result SQL can state.

Each ``<job>.sql`` beside this module is the job's result written directly in
DuckDB SQL over the raw tables (registered as views under their names). Queries
over the fact table refer to a ``fact`` CTE, supplied by ``fact_responses.sql``,
an independent SQL statement of the harmonization rules. Tests run both sides
and compare.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Statements that read the fact table through the ``fact`` CTE.
OVER_FACT = (
    "build_fact_responses",
    "analytics_titles_per_year",
    "analytics_salary_per_year",
    "analytics_titles_by_education_level",
    "employment_status_per_year",
    "students_with_analytics_titles_per_year",
    "years_experience_per_type_of_role",
    "fact_title_flags",
    "fact_reconciliation",
    "student_share_per_year",
    "analytics_share_by_country",
    "analytics_share_by_company_size",
    "experience_distribution_by_cohort",
    "cohort_comparison_report",
    "salary_median_by_country",
    "salary_median_by_experience_band",
    "salary_median_by_education_level",
    "salary_quartiles_by_cohort",
    "language_usage_per_year",
    "database_usage_per_year",
    "title_popularity_per_year",
    "editor_usage_by_cohort",
    "language_wanted_vs_used",
    "title_cooccurrence",
    "top_languages_per_country",
    "language_share_change",
    "multiselect_token_hygiene",
    "streaming_wave_tally",
    "replace_fact_wave",
    "run_named_analysis",
    "chart_titles_stacked",
    "chart_education_lines",
    "chart_axis_limits",
    "export_analysis_delimited",
    "language_usage_by_cohort",
)

# Statements over the raw tables only.
OVER_RAW = (
    "load_responses_2017",
    "load_responses_2018",
    "load_responses_2019",
    "load_question_dictionaries",
    "fact_experience_bands",
    "fact_education_levels",
    "validate_raw_waves",
    "duplicate_responses",
    "list_stored_archives",
    "select_archive_members",
    "hourly_submission_windows",
    "header_name_mapping",
    "page_query_parameters",
    "discover_survey_waves",
    "plan_wave_downloads",
    "wave_load_status",
    "profile_waves",
    "metadata",
    "refresh_wave_profile",
    "salary_by_pay_period",
)


# Jobs whose result is that of another one.
SAME_AS = {"metadata": "profile_waves", "refresh_wave_profile": "profile_waves", "run_named_analysis": "analytics_titles_per_year"}


def _read(name: str) -> str:
    name = SAME_AS.get(name, name)
    return (HERE / f"{name}.sql").read_text()


def _uses(body: str) -> list[str]:
    """Analyses a statement builds on, from its leading ``-- uses: a, b`` line."""
    first = body.lstrip().split("\n", 1)[0]
    if first.startswith("-- uses:"):
        return [n.strip() for n in first[len("-- uses:"):].split(",") if n.strip()]
    return []


def with_fact(body: str) -> str:
    """Prefixes a query with the ``fact`` CTE and the CTEs of the analyses it uses."""
    ctes = [("fact", _read("fact_responses"))] + [(n, _read(n)) for n in _uses(body)]
    body = "\n".join(line for line in body.strip().split("\n") if not line.startswith("-- uses:")).strip()
    head = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in ctes)
    if body[:5].upper() in ("WITH ", "WITH\n"):
        return f"WITH {head},\n{body[5:]}"
    return f"WITH {head}\n{body}"


def with_uses(body: str) -> str:
    """Prefixes a raw-table query with the CTEs of the queries it uses."""
    ctes = [(n, _read(n)) for n in _uses(body)]
    body = "\n".join(line for line in body.strip().split("\n") if not line.startswith("-- uses:")).strip()
    head = ",\n".join(f"{name} AS (\n{sql.strip()}\n)" for name, sql in ctes)
    if body[:5].upper() in ("WITH ", "WITH\n"):
        return f"WITH {head},\n{body[5:]}"
    return f"WITH {head}\n{body}"


def duckdb_sql(name: str) -> str:
    """The DuckDB statement of the result of job ``name``."""
    if name in OVER_FACT:
        return with_fact(_read(name))
    if name in OVER_RAW:
        body = _read(name)
        return with_uses(body) if _uses(body) else body
    raise KeyError(name)


def duckdb_queries() -> dict[str, str]:
    return {name: duckdb_sql(name) for name in OVER_FACT + OVER_RAW}
