"""Confidence intervals of the charted shares and medians, as resampling respondents would give them.

A resample draws as many respondents of a year as there are, with replacement, each with all its rows. Nothing needs to
be drawn row by row for that:

* A share depends only on how many rows of each kind a respondent has. Respondents are counted by these numbers, which
  leaves few different ones, and resamples are drawn from the counts.
* A resampled median lies at or below a value when at least as many drawn rows do as lie above it. That difference is close
  to normally distributed, so the ends of the interval are the values at two ranks, which are looked up exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelens.operators.cohorts import advanced_degree, analytics
from wavelens.operators.percentiles import ranked_values, value_at
from wavelens.plans.analyses import US, education_shares, title_shares

RESAMPLES, SEED = 10_000, 20
INTERVAL = "year int, measure string, low double, high double"
# The kinds of rows that shares are made of, as named by :func:`_kinds`.
KINDS = ("total_respondents", "analytics_titles", "analytics_titles_only", "a_adv", "o_adv")
# Each share as a factor, what is counted and what it is divided by.
SHARES: dict[str, tuple[float, Callable, Callable]] = {
    "percent_analytics_titles": (100, lambda n: n["analytics_titles"], lambda n: n["total_respondents"]),
    "percent_analytics_and_other_titles": (100, lambda n: n["analytics_titles"] - n["analytics_titles_only"], lambda n: n["total_respondents"]),
    "percent_analytics_titles_only": (100, lambda n: n["analytics_titles_only"], lambda n: n["total_respondents"]),
    "percent_analytics_with_advanced_degrees": (1, lambda n: n["a_adv"], lambda n: n["analytics_titles"]),
    "percent_without_analytics_with_advanced_degrees": (1, lambda n: n["o_adv"], lambda n: n["total_respondents"] - n["analytics_titles"]),
}
MEDIANS = {"with_analytics_roles": True, "without_analytics_roles": False}
# Draws held at a time.
BLOCK_CELLS = 4_000_000


def _kinds() -> dict[str, Column]:
    tests = (F.lit(True), analytics(), F.col("has_analytics_title_only"), analytics() & advanced_degree(), ~analytics() & advanced_degree())
    return dict(zip(KINDS, tests))


def _resampled_shares(level: float, resamples: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values(list(KINDS))
        year, held = int(groups["year"].iloc[0]), groups["respondents"].to_numpy()
        random = np.random.default_rng([seed, year])
        block = max(1, BLOCK_CELLS // len(groups))
        drawn = [
            random.multinomial(held.sum(), held / held.sum(), min(block, resamples - at)) @ groups[list(KINDS)].to_numpy()
            for at in range(0, resamples, block)
        ]
        sums = dict(zip(KINDS, np.concatenate(drawn).T))
        rows = []
        for measure, (factor, part, whole) in SHARES.items():
            some = whole(sums) > 0
            shares = factor * part(sums)[some] / whole(sums)[some]
            if len(shares):
                low, high = np.quantile(shares, [(1 - level) / 2, (1 + level) / 2], method="inverted_cdf")
                rows.append((year, measure, float(low), float(high)))
        return pd.DataFrame(rows, columns=["year", "measure", "low", "high"])

    return run


def _median_intervals(fact: DataFrame, level: float) -> DataFrame:
    """year, has_analytics_title, estimate, low and high of the median salary."""
    z = NormalDist().inv_cdf((1 + level) / 2)
    cohort = ["year", "has_analytics_title"]
    # An id's rows are drawn together, so they count with the square of their number.
    squares = fact.groupBy(*cohort, "respondent").agg(F.count("annual_salary_usd").alias("n")).groupBy(F.struct(*cohort).alias("_g")).agg(
        F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("spread")
    )

    def end(side: int) -> Column:
        rank = F.ceil((F.col("_n") + side * z * F.col("spread") - 0.5) / 2)
        return value_at(F.greatest(F.lit(1), F.least(rank, F.col("_n"))))

    ranked = ranked_values(fact, cohort, "annual_salary_usd").where("_n > 0").join(squares, "_g")
    middle = value_at(F.ceil(F.col("_n") / 2))
    return ranked.groupBy("_g").agg(middle.alias("estimate"), end(-1).alias("low"), end(1).alias("high")).select("_g.*", "estimate", "low", "high")


def cohort_confidence_intervals(fact: DataFrame, level: float = 0.95, resamples: int = RESAMPLES, seed: int = SEED, country: str = US) -> DataFrame:
    """Per year and charted measure: its value and the interval that holds ``level`` of its resampled values.

    The measures are the percentages of analytics titles, the shares of advanced degrees, and the median salaries in
    ``country``. A measure without a value has no interval. The same rows and seed give the same intervals in any order.
    """
    each = fact.groupBy("year", "respondent").agg(*[F.count_if(kind).alias(name) for name, kind in _kinds().items()])
    groups = each.groupBy("year", *KINDS).agg(F.count(F.lit(1)).alias("respondents"))
    intervals = groups.groupBy("year").applyInPandas(_resampled_shares(level, resamples, seed), INTERVAL)
    sums = groups.groupBy("year").agg(*[F.sum(F.col(name) * F.col("respondents")).alias(name) for name in KINDS]).withColumns(
        {"a_all": F.col("analytics_titles"), "o_all": F.col("total_respondents") - F.col("analytics_titles")}
    )
    values = sums.select("year", *title_shares(), *education_shares())
    shares = values.unpivot("year", list(SHARES), "measure", "estimate").join(intervals, ["year", "measure"], "left")

    medians = _median_intervals(fact.where(F.col("country") == country), level)
    named = [medians.where(F.col("has_analytics_title") == has).drop("has_analytics_title").withColumn("measure", F.lit(name)) for name, has in MEDIANS.items()]
    every = values.select("year", F.explode(F.array(*map(F.lit, MEDIANS))).alias("measure"))
    salaries = every.join(reduce(DataFrame.unionByName, named), ["year", "measure"], "left")
    return shares.unionByName(salaries).select("year", "measure", "estimate", *[F.when(F.col("estimate").isNotNull(), F.col(c)).alias(c) for c in ("low", "high")])
