"""Filters answered from the index against testing every row."""

from __future__ import annotations

import random

import pytest

from wavelens import jobs
from wavelens.plans.technology_index import count_matches, read_filter, technology_bits

FACT = "year int, development_languages_used array<string>, databases_used array<string>, development_environments array<string>"
FILTERS = {
    "'language:A'": lambda t: "language:A" in t,
    "NOT 'language:A' or 'database:A' and 'editor:it''s'": lambda t: "language:A" not in t or ("database:A" in t and "editor:it's" in t),
    "not ('language:A' or 'language:B c')": lambda t: not t & {"language:A", "language:B c"},
    "not not('database:A')and('language:A'or'language:none')": lambda t: {"database:A", "language:A"} <= t,
    "'language:none'": lambda t: False,
    "not 'language:none'": lambda t: True,
}


def test_filters_equal_testing_every_row(spark):
    draw = random.Random(1)
    some = lambda names: [n for n in names if draw.random() < 0.5] or ["Unset"]
    rows = [(2017 + i % 2, some(["A", "B c", " A"]), some(["A", ""]), some(["it's"])) for i in range(500)]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in count_matches(technology_bits(spark.createDataFrame(rows, FACT).repartition(3)), list(FILTERS)).collect()}
    for year in (2017, 2018):
        own = [{f"{kind}:{t.strip()}" for kind, names in zip(("language", "database", "editor"), r[1:]) for t in names} for r in rows if r[0] == year]
        for i, test in enumerate(FILTERS.values()):
            n = sum(test(t) for t in own)
            assert found[year, i] == (n, n / len(own))


@pytest.mark.parametrize("text", ["", "'a' 'b'", "'a' and", "('a'", "'a') or ('b'", "'a' & 'b'", "a", "'a", "()", "'a' not 'b'", "'a', 'b'"])
def test_unreadable_filters_fail(spark, text):
    with pytest.raises(ValueError, match="filter"):
        read_filter(text)


def test_answers_come_from_the_stored_index(spark, sf0001):
    first = sorted(map(tuple, jobs.technology_filter_counts(spark, sf0001).collect()))
    again = jobs.technology_filter_counts(spark, sf0001)
    assert sorted(map(tuple, again.collect())) == first and len(first) == 12
    assert all("wave_" not in f and "technology_index" in f for f in again.inputFiles())
