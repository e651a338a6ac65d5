"""Columns matched between waves, and technologies used together, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from wavelens.plans.fact import fact_from_raw
from wavelens.plans.matching import answer_shares, match_columns, match_wave_columns
from wavelens.plans.technologies import KINDS, technologies_used_together


def test_columns_match_by_answers(spark):
    older = spark.createDataFrame([("1", "Yes", "a;b", "x"), ("2", "No", " b ;b;", "NA"), ("3", "Yes", "c", "x")], "Id string, Works string, Tools string, Same string")
    newer = spark.createDataFrame([("Yes", "b", "x", None, "Yes"), ("No", "b;a", "x", None, "q")], "Job string, Kit string, Same string, Blank string, `Odd name.` string")
    got = {r.header: (r.previous_header, r.similarity) for r in match_columns(newer, older).collect()}
    # Tools: a 1, b 2, c 1 of 4. Kit: b 2, a 1 of 3.
    assert got == {"Job": ("Works", 0.833333), "Kit": ("Tools", 0.75), "Same": ("Same", 1.0), "Blank": (None, 0.0), "Odd name.": ("Works", 0.5)}


def test_answers_of_a_column_are_not_gathered_in_one_task(spark):
    shares = answer_shares(spark.createDataFrame([("1", "a;b"), ("2", "b")], "Id string, Tools string"))
    assert {tuple(r) for r in shares.collect()} == {(0, "1", 0.5), (0, "2", 0.5), (1, "a", 1 / 3), (1, "b", 2 / 3)}
    assert "Window" not in shares._jdf.queryExecution().executedPlan().toString()


def test_every_column_of_later_waves_is_listed(spark, sf001):
    rows = match_wave_columns(spark, sf001).collect()
    widths = {y: len(spark.read.parquet(f"{sf001}/wave_{y}_responses.parquet").columns) for y in (2018, 2019)}
    assert Counter(r.year for r in rows) == widths
    assert {(r.year, r.header): r.previous_header for r in rows}[2019, "Country"] == "Country"


@pytest.mark.parametrize("min_share", [0.05, 0.25])
def test_technologies_together(spark, sf001, min_share):
    fact = fact_from_raw(spark, sf001)
    held = defaultdict(list)
    for r in fact.collect():
        held[r.year].append({f"{kind}:{t.strip(' ')}" for kind, c in KINDS.items() for t in r[c] if t.strip(" ") not in ("", "Unset")})
    got = {(r.year, tuple(r.technologies)): r for r in technologies_used_together(fact, min_share).collect()}
    for year, rows in held.items():
        n = len(rows)
        alone = Counter(t for s in rows for t in s)
        pairs = Counter(p for s in rows for p in combinations(sorted(s), 2))
        triples = Counter(p for s in rows for p in combinations(sorted(s), 3))
        for size, counts in ((2, pairs), (3, triples)):
            want = {p: c for p, c in counts.items() if c / n >= min_share}
            assert {t: r.respondents for (y, t), r in got.items() if y == year and len(t) == size} == want
        for (a, b), c in pairs.items():
            if c / n >= min_share:
                assert got[year, (a, b)].lift == pytest.approx(c / n / (alone[a] / n * alone[b] / n))


def test_exactly_the_share_is_enough(spark):
    rows = [(2019, ["C"] if i < 7 else ["R"], ["X"], ["Vim"]) for i in range(140)]
    fact = spark.createDataFrame(rows, "year int, development_languages_used array<string>, databases_used array<string>, development_environments array<string>")
    got = {tuple(r.technologies): r.respondents for r in technologies_used_together(fact).collect()}
    assert got["database:X", "editor:Vim", "language:C"] == 7 and len(got) == 7
    assert technologies_used_together(fact.limit(0)).count() == 0
