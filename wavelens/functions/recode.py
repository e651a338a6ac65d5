"""Recoding rules: experience bands, education levels, boolean flags from text and arrays.

Each rule has a ``*_sql`` form that writes Spark SQL text over an expression
(used to build a wave's whole projection in one call) and a Column form.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavelens.functions.sqltext import ident, lit, lits


def _sql(c: Column | str) -> str:
    if isinstance(c, str):
        return ident(c)
    raise TypeError("pass a column name; Column objects are not accepted here")


def bucket_experience_sql(expr: str, bands: Mapping[str, Sequence[str]], default: str) -> str:
    whens = " ".join(f"WHEN {expr} IN ({lits(answers)}) THEN {lit(band)}" for band, answers in bands.items())
    return f"CASE WHEN {expr} IS NULL THEN CAST(NULL AS STRING) {whens} ELSE {lit(default)} END"


def bucket_experience(c: Column | str, bands: Mapping[str, Sequence[str]], default: str) -> Column:
    """Band of an answer by exact, whole-text membership; NULL stays NULL, anything else is ``default``."""
    return F.expr(bucket_experience_sql(_sql(c), bands, default))


def normalize_education_sql(
    expr: str,
    rules: Sequence[tuple[Sequence[str], str]],
    null_equals: Sequence[str] = (),
    null_contains: Sequence[str] = (),
) -> str:
    refused = [f"{expr} IS NULL"]
    if null_equals:
        refused.append(f"{expr} IN ({lits(null_equals)})")
    refused += [f"contains({expr}, {lit(s)})" for s in null_contains]
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains({expr}, {lit(s)})" for s in needles) + f" THEN {lit(level)}"
        for needles, level in rules
    )
    return f"CASE WHEN {' OR '.join(refused)} THEN CAST(NULL AS STRING) {whens} ELSE {expr} END"


def normalize_education(
    c: Column | str,
    rules: Sequence[tuple[Sequence[str], str]],
    null_equals: Sequence[str] = (),
    null_contains: Sequence[str] = (),
) -> Column:
    """Level of an education answer: the first rule with a matching substring wins.

    NULL, an answer equal to one of ``null_equals`` or containing one of
    ``null_contains`` gives NULL; text no rule matches passes through unchanged.
    Matching is case-sensitive.
    """
    return F.expr(normalize_education_sql(_sql(c), rules, null_equals, null_contains))


def flag_contains_sql(expr: str, needle: str) -> str:
    return f"coalesce(contains({expr}, {lit(needle)}), false)"


def flag_contains(c: Column | str, needle: str) -> Column:
    """Case-sensitive substring test that is false, never NULL, for a NULL answer."""
    return F.expr(flag_contains_sql(_sql(c), needle))


def flag_any_of_sql(arr: str, members: Sequence[str]) -> str:
    if not members:
        return "false"
    return f"coalesce(arrays_overlap({arr}, array({lits(members)})), false)"


def flag_only_of_sql(arr: str, members: Sequence[str]) -> str:
    if not members:
        return "false"
    return f"coalesce(forall({arr}, x -> x IN ({lits(members)})), false)"


def flag_any_of(arr: Column | str, members: Sequence[str]) -> Column:
    """True when some element equals a member; false for an empty member list; never NULL."""
    return F.expr(flag_any_of_sql(_sql(arr), members))


def flag_only_of(arr: Column | str, members: Sequence[str]) -> Column:
    """True when every element equals a member; false for an empty member list; never NULL."""
    return F.expr(flag_only_of_sql(_sql(arr), members))


def flag_by_year(year: str, arr: str, sets_by_year: Mapping[int, Sequence[str]], only: bool) -> Column:
    """Per-year title flag over a multi-year table; years without a set give false."""
    pick = flag_only_of_sql if only else flag_any_of_sql
    whens = " ".join(f"WHEN {ident(year)} = {int(y)} THEN {pick(ident(arr), m)}" for y, m in sets_by_year.items())
    return F.expr(f"CASE {whens} ELSE false END" if whens else "false")
