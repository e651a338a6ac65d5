"""Analyses over the fact table. Each takes the fact rows and returns a small result.

All are aggregations planned by Catalyst: partial aggregates on every task, one
shuffle of the (small) partial results, final aggregate. Medians and quartiles
use the chunked exact percentile operator, so no year is gathered into a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelens.functions.multiselect import pairs_of, token_set
from wavelens.functions.numeric import percent, ratio
from wavelens.operators.cohorts import advanced_degree, analytics, cohort_counts
from wavelens.operators.percentiles import discrete_percentiles
from wavelens.operators.tokens import REPORTING_MARKER, ROW_MARKER, TOKEN, token_counts, token_rows
from wavelens.operators.raking import raking_weights
from wavelens.plans.waves import ARRAY_COLUMNS, TEN_PLUS

MEDIAN = {"median": 0.5}
FULL_TIME = "Employed full-time"
US = "United States"


def analytics_titles_per_year(fact: DataFrame) -> DataFrame:
    """Per year: respondents holding any, mixed or only analytics titles, as counts and percentages."""
    return cohort_counts(fact, ["year"], title_cohorts(), total="total_respondents").select("year", *title_shares())


def title_cohorts() -> dict[str, Column]:
    return {"analytics_titles": analytics(), "analytics_titles_only": F.col("has_analytics_title_only")}


def title_shares() -> list[Column]:
    """Counts and percentages from the counts of :func:`title_cohorts`."""
    mixed = F.col("analytics_titles") - F.col("analytics_titles_only")
    return [
        F.col("total_respondents"),
        F.col("analytics_titles"),
        mixed.alias("analytics_and_other_titles"),
        F.col("analytics_titles_only"),
        percent("analytics_titles", "total_respondents").alias("percent_analytics_titles"),
        percent(mixed, "total_respondents").alias("percent_analytics_and_other_titles"),
        percent("analytics_titles_only", "total_respondents").alias("percent_analytics_titles_only"),
    ]


def analytics_salary_per_year(fact: DataFrame, country: str = US) -> DataFrame:
    """Per year: discrete median salary of respondents in ``country`` with and without analytics titles."""
    rows = fact.where(F.col("country") == country).select("year", "has_analytics_title", "annual_salary_usd")
    med = discrete_percentiles(rows, ["year", "has_analytics_title"], "annual_salary_usd", MEDIAN, keep_empty_groups=True)
    return med.groupBy("year").agg(
        F.max(F.when(F.col("has_analytics_title"), F.col("median"))).alias("with_analytics_roles"),
        F.max(F.when(~F.col("has_analytics_title"), F.col("median"))).alias("without_analytics_roles"),
    )


def analytics_titles_by_education_level(fact: DataFrame) -> DataFrame:
    """Per year: share of each cohort holding a master's or advanced degree (fractions)."""
    return cohort_counts(fact, ["year"], education_cohorts()).select("year", *education_shares())


def education_cohorts() -> dict[str, Column]:
    return {
        "a_adv": analytics() & advanced_degree(),
        "a_all": analytics(),
        "o_adv": ~analytics() & advanced_degree(),
        "o_all": ~analytics(),
    }


def education_shares() -> list[Column]:
    """Shares from the counts of :func:`education_cohorts`."""
    return [
        ratio("a_adv", "a_all").alias("percent_analytics_with_advanced_degrees"),
        ratio("o_adv", "o_all").alias("percent_without_analytics_with_advanced_degrees"),
    ]


def matched_salary_gap(fact: DataFrame) -> DataFrame:
    """Per year: how much more respondents with analytics titles earn, raw and among comparable respondents.

    The matched gap compares medians within cells of equal country, experience and education that hold both
    cohorts, and averages them weighted by the respondents with analytics titles.
    """
    cell = ["year", "country", "years_professional_experience", "education_level"]
    paid = fact.where(F.col("annual_salary_usd").isNotNull()).select(*cell, "has_analytics_title", "annual_salary_usd")

    def gaps(keys: list[str]) -> DataFrame:
        medians = discrete_percentiles(paid, [*keys, "has_analytics_title"], "annual_salary_usd", MEDIAN, count_name="n")
        return medians.groupBy(*keys).agg(
            (F.max(F.when(analytics(), F.col("median"))) - F.max(F.when(~analytics(), F.col("median")))).alias("gap"),
            F.sum(F.when(analytics(), F.col("n")).otherwise(0)).alias("n"),
        )

    counts = F.col("gap").isNotNull()
    matched = gaps(cell).groupBy("year").agg(
        (F.sum(F.col("gap") * F.col("n")) / F.sum(F.when(counts, F.col("n")))).alias("matched_gap"),
        F.count_if(counts).alias("cells"),
        F.sum(F.when(counts, F.col("n")).otherwise(0)).alias("matched"),
        F.sum(F.when(~counts, F.col("n")).otherwise(0)).alias("unmatched"),
    )
    return gaps(["year"]).select("year", F.col("gap").alias("raw_gap")).join(matched, "year")


def employment_status_per_year(fact: DataFrame) -> DataFrame:
    """Per year and status: non-null status count (so the unanswered group shows 0)."""
    return fact.groupBy("year", "employment_status").agg(F.count("employment_status").alias("respondants"))


def students_with_analytics_titles_per_year(fact: DataFrame, after_year: int = 2017) -> DataFrame:
    """Among students of waves after ``after_year``: share with and without analytics titles, by year."""
    c = cohort_counts(
        fact.where(F.col("student") & (F.col("year") > after_year)),
        ["year"],
        {"with": analytics(), "without": ~analytics()},
        total="n",
    )
    return c.select(
        "year",
        ratio("with", "n").alias("students_with_analytics_titles"),
        ratio("without", "n").alias("students_without_analytics_titles"),
    ).orderBy("year")


def years_experience_per_type_of_role(fact: DataFrame) -> DataFrame:
    """Per year and experience band: cohort counts; newest year first, bands as text."""
    c = cohort_counts(
        fact.where(F.col("years_professional_experience").isNotNull()),
        ["year", "years_professional_experience"],
        {"with_analytics_title": analytics(), "without_analytics_title": ~analytics()},
    )
    return c.orderBy(F.col("year").desc(), F.col("years_professional_experience").asc())


# Further comparisons of the analytics cohort.


def student_share_per_year(fact: DataFrame) -> DataFrame:
    c = cohort_counts(fact, ["year"], {"students": F.col("student")}, total="respondents")
    return c.select("year", "respondents", "students", ratio("students", "respondents").alias("share"))


def _share_by(fact: DataFrame, key: str) -> DataFrame:
    c = cohort_counts(fact, ["year", key], {"analytics": analytics()}, total="respondents")
    return c.select("year", key, "respondents", "analytics", ratio("analytics", "respondents").alias("share"))


def analytics_share_by_country(fact: DataFrame) -> DataFrame:
    return _share_by(fact, "country")


def analytics_share_by_company_size(fact: DataFrame) -> DataFrame:
    return _share_by(fact, "company_size")


def experience_distribution_by_cohort(fact: DataFrame) -> DataFrame:
    keys = ["year", "has_analytics_title", "years_professional_experience"]
    c = fact.where(F.col("years_professional_experience").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("respondents")
    )
    cohort = Window.partitionBy("year", "has_analytics_title")
    return c.select(*keys, "respondents", ratio(F.col("respondents"), F.sum("respondents").over(cohort)).alias("share"))


def cohort_comparison_report(fact: DataFrame) -> DataFrame:
    keys = ["year", "has_analytics_title"]
    band = F.col("years_professional_experience")
    c = cohort_counts(
        fact,
        keys,
        {
            "adv": advanced_degree(),
            "full_time": F.col("employment_status") == FULL_TIME,
            "students": F.col("student"),
            "ten_plus": band == TEN_PLUS,
            "banded": band.isNotNull(),
        },
        total="respondents",
    )
    med = discrete_percentiles(fact, keys, "annual_salary_usd", MEDIAN)
    wave = Window.partitionBy("year")
    return c.join(med, keys, "left").select(
        *keys,
        "respondents",
        ratio(F.col("respondents"), F.sum("respondents").over(wave)).alias("share_of_wave"),
        F.col("median").alias("median_salary_usd"),
        ratio("adv", "respondents").alias("advanced_degree_share"),
        ratio("full_time", "respondents").alias("full_time_share"),
        ratio("students", "respondents").alias("student_share"),
        ratio("ten_plus", "banded").alias("ten_plus_years_share"),
    )


# Salary distributions.


def salary_median_by_country(fact: DataFrame) -> DataFrame:
    return discrete_percentiles(fact, ["year", "country"], "annual_salary_usd", {"median_salary": 0.5}, "salaried")


def salary_median_by_experience_band(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("years_professional_experience").isNotNull())
    return discrete_percentiles(
        rows,
        ["year", "years_professional_experience", "has_analytics_title"],
        "annual_salary_usd",
        {"median_salary": 0.5},
        "salaried",
    )


def salary_median_by_education_level(fact: DataFrame) -> DataFrame:
    return discrete_percentiles(
        fact, ["year", "education_level"], "annual_salary_usd", {"median_salary": 0.5}, "salaried"
    )


def salary_quartiles_by_cohort(fact: DataFrame) -> DataFrame:
    return discrete_percentiles(
        fact, ["year", "has_analytics_title"], "annual_salary_usd", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, "n"
    )


def approx_salary_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles in one pass from mergeable sketches; rank error about 1/accuracy of n."""
    rows = fact.where(F.col("annual_salary_usd").isNotNull())
    q = F.percentile_approx("annual_salary_usd", [0.25, 0.5, 0.75], accuracy)
    return (
        rows.groupBy("year", "has_analytics_title")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "year",
            "has_analytics_title",
            "n",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


# Multi-select answers.


def _usage(fact: DataFrame, column: str, name: str) -> DataFrame:
    c = token_counts(fact, ["year"], token_set(column), name)
    return c.select("year", name, "respondents", ratio(F.col("respondents"), F.col("_total")).alias("share"))


def language_usage_per_year(fact: DataFrame) -> DataFrame:
    return _usage(fact, "development_languages_used", "language")


def database_usage_per_year(fact: DataFrame) -> DataFrame:
    return _usage(fact, "databases_used", "database")


def title_popularity_per_year(fact: DataFrame) -> DataFrame:
    """Titles exactly as stored (empty strings and the no-title placeholder included)."""
    c = token_counts(fact, ["year"], F.array_distinct("titles"), "title")
    return c.select("year", "title", "respondents", ratio(F.col("respondents"), F.col("_total")).alias("share"))


def editor_usage_by_cohort(fact: DataFrame) -> DataFrame:
    rows = fact.select("year", "has_analytics_title", F.explode(token_set("development_environments")).alias("editor"))
    return cohort_counts(
        rows, ["year", "editor"], {"with_analytics_title": analytics(), "without_analytics_title": ~analytics()}
    )


def language_wanted_vs_used(fact: DataFrame) -> DataFrame:
    used = token_set("development_languages_used")
    wanted = token_set("development_languages_wanted")
    rows = fact.select("year", used.alias("_u"), wanted.alias("_w")).select(
        "year", "_u", "_w", F.explode(F.array_union("_u", "_w")).alias("language")
    )
    in_u = F.array_contains("_u", F.col("language"))
    in_w = F.array_contains("_w", F.col("language"))
    c = cohort_counts(rows, ["year", "language"], {"used": in_u, "wanted": in_w, "used_and_wanted": in_u & in_w})
    return c.select(
        "year", "language", "used", "wanted", "used_and_wanted", (F.col("wanted") - F.col("used_and_wanted")).alias("wanted_not_used")
    )


def title_cooccurrence(fact: DataFrame) -> DataFrame:
    """Pairs of titles held together; identical title sets are counted once before pairing."""
    sets = fact.select("year", F.array_sort(token_set("titles")).alias("_s")).where(F.size("_s") >= 2)
    per_set = sets.groupBy("year", "_s").agg(F.count(F.lit(1)).alias("_n"))
    pairs = per_set.select("year", "_n", F.explode(pairs_of("_s")).alias("_p"))
    return pairs.groupBy("year", F.col("_p.a").alias("title_a"), F.col("_p.b").alias("title_b")).agg(
        F.sum("_n").cast("long").alias("respondents")
    )


def top_languages_per_country(fact: DataFrame, top: int = 3) -> DataFrame:
    rows = fact.where(F.col("country").isNotNull()).select(
        "year", "country", F.explode(token_set("development_languages_used")).alias("language")
    )
    c = rows.groupBy("year", "country", "language").agg(F.count(F.lit(1)).alias("respondents"))
    order = Window.partitionBy("year", "country").orderBy(F.col("respondents").desc(), F.col("language").asc())
    return (
        c.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("year", "country", "rank", "language", "respondents")
    )


def language_share_change(fact: DataFrame) -> DataFrame:
    """Share of language-reporting respondents per year, and its change since the previous present year."""
    items = fact.select("year", F.explode(token_rows(token_set("development_languages_used"), with_reporting=True)).alias("_i"))
    c = items.groupBy("year", F.col("_i.kind").alias("kind"), F.col("_i.token").alias("language")).agg(
        F.count(F.lit(1)).alias("n")
    )
    by_year = Window.partitionBy("year")
    reporting = F.max(F.when(F.col("kind") == REPORTING_MARKER, F.col("n"))).over(by_year)
    shares = c.withColumn("share", ratio(F.col("n"), F.coalesce(reporting, F.lit(0))))
    # The years alone are read without any answer column.
    years = fact.select("year").distinct()
    prev = years.select("year", F.lag("year").over(Window.orderBy("year")).alias("prev_year"))
    cur = shares.where(F.col("kind") == TOKEN).select("year", "language", "share")
    before = cur.select(F.col("year").alias("prev_year"), "language", F.col("share").alias("previous_share"))
    return (
        cur.join(prev, "year")
        .join(before, ["prev_year", "language"], "left")
        .select("year", "language", "share", "previous_share", (F.col("share") - F.col("previous_share")).alias("change"))
    )


def multiselect_token_hygiene(fact: DataFrame) -> DataFrame:
    """Per year and array column: rows with empty, space-padded or repeated tokens."""
    cols = ("titles",) + ARRAY_COLUMNS
    per_col = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.exists(c, lambda x: x == "").alias("empty"),
                    F.exists(c, lambda x: x.startswith(" ") | x.endswith(" ")).alias("padded"),
                    (F.size(F.array_distinct(c)) < F.size(c)).alias("repeated"),
                )
                for c in cols
            ]
        )
    )
    rows = fact.select("year", per_col.alias("_m"))
    c = rows.groupBy("year", F.col("_m.column").alias("column")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_m.empty")).alias("empty_token_rows"),
        F.count_if(F.col("_m.padded")).alias("padded_token_rows"),
        F.count_if(F.col("_m.repeated")).alias("repeated_token_rows"),
    )
    return c


def fact_reconciliation(fact: DataFrame, raw_counts: DataFrame) -> DataFrame:
    """Fact rows against raw rows per year, and rows breaking the flag laws."""
    any_ = F.col("has_analytics_title")
    only = F.col("has_analytics_title_only")
    c = fact.groupBy("year").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_if(any_).alias("analytics_any"),
        F.count_if(only).alias("analytics_only"),
        F.count_if(only & ~any_).alias("only_without_any"),
        F.count_if((F.size("titles") == 1) & (F.col("titles")[0] == "Unset")).alias("unset_titles"),
        F.count_if(any_.isNull() | only.isNull()).alias("null_flags"),
    )
    return raw_counts.join(c, "year", "full").select(
        "year",
        F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("fact_rows", "analytics_any", "analytics_only", "only_without_any", "unset_titles", "null_flags")],
    )


def respondent_raking_weights(fact: DataFrame, targets: DataFrame, max_passes: int = 100) -> DataFrame:
    """Per fact row: a weight making each wave's weighted country and employment shares match ``targets``.

    ``targets``: year, dimension ('country' or 'employment_status'), category, share.
    """
    rows = fact.select("year", "respondent", "country", "employment_status")
    return raking_weights(rows, targets, ["year"], ["country", "employment_status"], max_passes)


def language_usage_by_cohort(fact: DataFrame) -> DataFrame:
    """Per year and language: users with and without analytics titles, and each count's share of its cohort.

    Each row contributes its distinct languages plus a row marker, so the cohort
    sizes come out of the same aggregation as the language counts.
    """
    items = fact.select(
        "year", "has_analytics_title", F.explode(token_rows(token_set("development_languages_used"))).alias("_i")
    )
    c = items.groupBy("year", F.col("_i.kind").alias("kind"), F.col("_i.token").alias("language")).agg(
        F.count_if(analytics()).alias("with_analytics_title"),
        F.count_if(~analytics()).alias("without_analytics_title"),
    )
    by_year = Window.partitionBy("year")
    marker = F.col("kind") == ROW_MARKER
    sized = c.select(
        "*",
        F.max(F.when(marker, F.col("with_analytics_title"))).over(by_year).alias("_a"),
        F.max(F.when(marker, F.col("without_analytics_title"))).over(by_year).alias("_o"),
    )
    return sized.where(F.col("kind") == TOKEN).select(
        "year",
        "language",
        "with_analytics_title",
        "without_analytics_title",
        ratio("with_analytics_title", "_a").alias("share_with"),
        ratio("without_analytics_title", "_o").alias("share_without"),
    )
