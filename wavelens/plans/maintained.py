"""Stored cohort counts that follow changes of the waves without counting unchanged ones again.

The counts are kept as a first full count and one small table of differences for each change since. All differences are added up when
the counts are read, so the order of changes doesn't matter, and a change passed again replaces its own differences. Each of these
tables appears at once and whole, so a stopped update changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.operators.cohorts import analytics, cohort_counts
from wavelens.sources.tables import read_stored, store

GROUPS = ("year", "country", "employment_status")
COUNTS = ("respondents", "analytics", "students", "salaried")
FULL_COUNT = 0


def _counted(fact: DataFrame) -> DataFrame:
    cohorts = {"analytics": analytics(), "students": F.col("student"), "salaried": F.col("annual_salary_usd").isNotNull()}
    return cohort_counts(fact, GROUPS, cohorts, total="respondents")


def _added(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*GROUPS).agg(*[F.sum(c).alias(c) for c in COUNTS])


def start_counts(spark: SparkSession, path: str, fact: DataFrame) -> None:
    """Counts all rows and stores the result at ``path``; changes applied before are forgotten."""
    store(spark, path, {FULL_COUNT: _counted(fact)})


def apply_change(spark: SparkSession, path: str, name: str, before: DataFrame, after: DataFrame) -> None:
    """Replaces the fact rows ``before`` by ``after`` in the stored counts; only these rows are read.

    A change is known by its name: applying it again has no further effect.
    """
    number = int.from_bytes(hashlib.sha256(name.encode()).digest()[:7]) + 1
    taken = _counted(before).select(*GROUPS, *[(-F.col(c)).alias(c) for c in COUNTS])
    differences = _added(taken.unionByName(_counted(after))).where(" OR ".join(f"{c} <> 0" for c in COUNTS))
    store(spark, path, {number: differences}, whole=False)


def current_counts(spark: SparkSession, path: str) -> DataFrame:
    """Respondents, and those with analytics titles, studying and with a salary, per year, country and employment status."""
    return _added(read_stored(spark, path)).where("respondents > 0")
