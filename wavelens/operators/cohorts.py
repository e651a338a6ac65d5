"""Cohort aggregates: filtered counts in one pass and shares of a group total."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADVANCED_LEVELS = ("Masters", "Advanced")


def analytics() -> Column:
    """The analytics cohort: respondents holding any analytics title."""
    return F.col("has_analytics_title")


def advanced_degree() -> Column:
    """Respondents whose harmonized education is a master's or advanced degree."""
    return F.col("education_level").isin(*ADVANCED_LEVELS)


def cohort_counts(df: DataFrame, keys: Sequence[str], predicates: Mapping[str, Column], total: str | None = None) -> DataFrame:
    """Counts of rows matching each predicate per group, in one scan; no match gives 0.

    A NULL predicate result does not count. ``total`` names an extra all-rows count.
    """
    aggs = []
    if total:
        aggs.append(F.count(F.lit(1)).alias(total))
    aggs += [F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()]
    return df.groupBy(*keys).agg(*aggs)
