"""Jobs and their parameters given as text: ``run_named_analysis analysis=employment_status_per_year``."""

from __future__ import annotations

import inspect
import shlex
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens import jobs
from wavelens.plans.registry import ANALYSES, ORDERED, delimited_lines, sort_columns

READERS = {"int": int, "float": float, "str": str}
REQUESTS = ("run_named_analysis analysis=years_experience_per_type_of_role", "refresh_wave_profile year=2018")


def job_names() -> list[str]:
    """The functions of :mod:`wavelens.jobs` that take a session and the raw folder."""
    found = inspect.getmembers(jobs, inspect.isfunction)
    return [n for n, f in found if not n.startswith("_") and list(inspect.signature(f).parameters)[:2] == ["spark", "raw_dir"]]


def read_parameters(job: str, pairs: Sequence[str]) -> dict[str, Any]:
    """The job's parameters, those in ``pairs`` (``name=value``) read as the type each has, the others at their defaults.

    Raises a ValueError that names an unknown job, analysis or parameter, or a value of the wrong type.
    """
    if job not in job_names():
        raise ValueError(f"unknown job {job!r}")
    known = dict(list(inspect.signature(getattr(jobs, job)).parameters.items())[2:])
    values = {name: p.default for name, p in known.items()}
    for pair in pairs:
        name, equals, text = pair.partition("=")
        reader = READERS.get(str(known[name].annotation).split(" | ")[0]) if name in known else None
        if not equals or reader is None:
            raise ValueError(f"{job} has no parameter {name!r} that text can give")
        try:
            values[name] = reader(text)
        except ValueError:
            raise ValueError(f"{job}: {name} must be of type {known[name].annotation}, not {text!r}") from None
        if name == "analysis" and text not in ANALYSES:
            raise ValueError(f"unknown analysis {text!r}")
    return values


def run_jobs_from_arguments(spark: SparkSession, raw_dir: str, requests: Sequence[str] = REQUESTS) -> DataFrame:
    """Runs each request (a job, then name=value pairs) and returns its result as delimited lines.

    All requests are checked before any job runs. Rows keep the job's own order, else they are sorted by
    their columns from left to right, nulls last.
    """
    checked = [(job, read_parameters(job, pairs)) for job, *pairs in map(shlex.split, requests)]
    printed = []
    for i, (job, values) in enumerate(checked):
        result = getattr(jobs, job)(spark, raw_dir, **values)
        order = sort_columns(ORDERED.get(values.get("analysis", job))) or [F.col(c).asc_nulls_last() for c in result.columns]
        printed.append(delimited_lines(result, order).select(F.lit(i).alias("request"), "line_number", "line"))
    return reduce(DataFrame.unionByName, printed)
