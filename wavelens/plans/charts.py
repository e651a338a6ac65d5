"""Data behind the three charts of the survey report: series, baselines, labels and axis ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.numeric import usd_label
from wavelens.operators.cohorts import cohort_counts
from wavelens.operators.series import HEADROOM, chart_series, series_bounds, stack_offsets
from wavelens.plans import analyses
from wavelens.plans.fact import fact_from_raw

# Series of each chart in drawing order: (result column, legend label).
TITLES_SERIES = (
    ("percent_analytics_and_other_titles", "Analytics and other roles"),
    ("percent_analytics_titles_only", "Analytics roles only"),
)
SALARY_SERIES = (
    ("with_analytics_roles", "Analytics roles"),
    ("without_analytics_roles", "Other developers"),
)
EDUCATION_SERIES = (
    ("percent_without_analytics_with_advanced_degrees", "Without analytics roles"),
    ("percent_analytics_with_advanced_degrees", "With analytics roles"),
)


def titles_stacked(fact: DataFrame) -> DataFrame:
    s = chart_series(analyses.analytics_titles_per_year(fact), "year", TITLES_SERIES)
    return stack_offsets(s).select(F.col("x").cast("int").alias("x"), "series_index", "series", "value", "bottom")


def salary_lines(fact: DataFrame) -> DataFrame:
    s = chart_series(analyses.analytics_salary_per_year(fact), "year", SALARY_SERIES)
    return s.select(F.col("x").cast("int").alias("x"), "series_index", "series", "value", usd_label("value").alias("label"))


def education_lines(fact: DataFrame) -> DataFrame:
    s = chart_series(analyses.analytics_titles_by_education_level(fact), "year", EDUCATION_SERIES)
    return s.select(F.col("x").cast("int").alias("x"), "series_index", "series", "value")


def chart_titles_stacked(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stacked-bar data of analytics-title percentages per wave, with each segment's baseline."""
    return titles_stacked(fact_from_raw(spark, raw_dir))


def chart_salary_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Line-chart data of median US salaries per wave and cohort, with compact dollar labels."""
    return salary_lines(fact_from_raw(spark, raw_dir, equals={"country": analyses.US}))


def chart_education_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Line-chart data of advanced-degree shares per wave, without and with analytics titles."""
    return education_lines(fact_from_raw(spark, raw_dir))


def chart_axis_limits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Vertical axis range of each chart: 0 to 1.5 times its largest bar or point."""
    # Titles and education are counted in one pass over the waves, salaries in another.
    cohorts = {**analyses.title_cohorts(), **analyses.education_cohorts()}
    counts = cohort_counts(fact_from_raw(spark, raw_dir), ["year"], cohorts, total="total_respondents")
    shares = counts.select(*analyses.title_shares(), *analyses.education_shares())
    titles, education = ([F.col(c) for c, _ in series] for series in (TITLES_SERIES, EDUCATION_SERIES))
    height = F.when(F.coalesce(*titles).isNotNull(), sum((F.coalesce(c, F.lit(0.0)) for c in titles), F.lit(0.0)))
    tops = shares.agg(F.max(height).alias("titles"), F.max(F.greatest(*education)).alias("education"))
    bars = [F.struct(F.lit(name).alias("chart"), F.lit(0.0).alias("y_min"), (F.col(c) * HEADROOM).alias("y_max")) for name, c in (("titles_stacked", "titles"), ("education_lines", "education"))]
    salaries = series_bounds(salary_lines(fact_from_raw(spark, raw_dir, equals={"country": analyses.US})), stacked=False)
    return tops.select(F.inline(F.array(*bars))).unionByName(salaries.withColumn("chart", F.lit("salary_lines")))


def usd_salary_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compact dollar label of every distinct reported USD salary."""
    fact = fact_from_raw(spark, raw_dir)
    salaries = fact.select(F.col("annual_salary_usd").alias("salary")).where(F.col("salary").isNotNull()).distinct()
    return salaries.select("salary", usd_label("salary").alias("label"))
