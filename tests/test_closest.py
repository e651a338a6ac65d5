"""Reworded answers and nearly identical respondents, against plain Python that compares all pairs."""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from wavelens.operators.agreement import closest_rows, likely_pairs
from wavelens.operators.wording import closest_wording, distinct_words
from wavelens.plans.matching import WORDED, match_wave_answers
from wavelens.plans.resubmissions import NOT_ANSWERED, nearly_identical_respondents
from wavelens.plans.waves import DEFAULT_WAVES
from wavelens.sources.waves import loaded_wave


def words(text: str) -> set[str]:
    return set(re.findall(r"[^\W_]+", unicodedata.normalize("NFC", text).lower()))


def closest_text(text: str, older: dict[str, int]) -> tuple:
    def rank(other: str) -> tuple:
        a, b = words(text), words(other)
        return -1.0 if other == text else -len(a & b) / max(1, len(a | b)), other != text, -older[other], other

    best = min(map(rank, older), default=(0.0,))
    return (best[3], -best[2], -best[0]) if best[0] else (None, None, 0.0)


def test_wording_of_random_texts(spark):
    draw = random.Random(9)
    pool = [*"abcdefgh", "É", "é", "12", "+"]
    texts = [{" ".join(draw.choices(pool, k=draw.randint(1, 6))): draw.randint(1, 3) for _ in range(150)} for _ in range(2)]
    texts[0] |= {"++": 1, "only here": 2}
    texts[1] |= {"++": 5, "--": 1}
    newer, older = (spark.createDataFrame([("q", t, n) for t, n in own.items()], "question string, answer string, respondents long").withColumn("words", distinct_words("answer")) for own in texts)
    got = {r.answer: tuple(r)[3:] for r in closest_wording(newer, older, ["question"], "answer", "respondents").collect()}
    assert got == {t: closest_text(t, texts[1]) for t in texts[0]}
    assert {r.similarity for r in closest_wording(newer, older.limit(0), ["question"], "answer", "respondents").collect()} == {0.0}


def test_answers_of_all_waves(spark, odd):
    given = {}
    for w in DEFAULT_WAVES:
        given[w.year] = defaultdict(Counter)
        for r in loaded_wave(spark, odd, w).collect():
            for q in WORDED:
                text = r[w.sources[q]]
                own = {t.strip(" ") for t in (text or "").split(";")} - {""} if q == "titles" else {text} - {None}
                given[w.year][q].update(own)
    want = {(y, q, a, n, *closest_text(a, given[y - 1][q])) for y in (2018, 2019) for q in WORDED for a, n in given[y][q].items()}
    assert {tuple(r) for r in match_wave_answers(spark, odd).collect()} == want


def closest_by_all_pairs(rows: list[tuple[int, list]], least: float, fewest: int = 10) -> set[tuple]:
    rows = [(i, a) for i, a in rows if sum(v is not None for v in a) >= fewest]
    codes: dict = {None: 0}
    ids = np.array([i for i, _ in rows])
    answers = np.array([[codes.setdefault(v, len(codes)) for v in a] for _, a in rows])
    best: dict[int, tuple] = {}
    for i, a in zip(ids.tolist(), answers):
        agreements = ((answers == a) & (a > 0)).sum(1) / ((answers > 0) | (a > 0)).sum(1)
        near = (agreements >= least) & (ids != i)
        best[i] = min([best.get(i, (0, 0)), *zip((-agreements[near]).tolist(), ids[near].tolist())])
    return {(i, j, -a) for i, (a, j) in best.items() if a}


@pytest.mark.parametrize("least", [0.6, 0.8, 0.9, 1.0])
def test_respondents_with_random_changes(spark, least):
    # Made-up answers: a few patterns, each repeated with some columns changed or left out.
    draw = random.Random(5)
    patterns = [[draw.choice([None, 1, 2, 3]) if k % 3 else draw.randint(1, 9) for k in range(23)] for _ in range(12)]
    rows = [(draw.randint(1, 150), [draw.choice([None, 7, v]) if draw.random() < 0.08 else v for v in draw.choice(patterns)]) for _ in range(260)]
    table = spark.createDataFrame([(2019, i, a) for i, a in rows] + [(2018, 1, rows[0][1]), (2019, None, rows[0][1])], "year int, respondent long, answers array<long>")
    got = closest_rows(table, least).collect()
    assert {tuple(r)[1:] for r in got} == closest_by_all_pairs(rows, least) and len(got) > 10
    assert closest_rows(table.limit(0), least).count() == 0


def test_rows_that_share_one_group_are_not_compared(spark):
    # Made-up groups: 0 is common to all rows, and only rows 1 and 2 share more.
    rows = [(2019, str(i), 2, g) for i in range(1, 60) for g in (0, *(100 * (1 if i == 2 else i) + k for k in range(3)), 10_000 + i)]
    pairs = likely_pairs(spark.createDataFrame(rows, "year int, name string, differing int, group long"))
    assert [tuple(r) for r in pairs.collect()] == [(2019, "1", "2")]


def test_respondents_of_all_waves(spark, odd):
    want = set()
    for w in DEFAULT_WAVES:
        loaded = loaded_wave(spark, odd, w)
        answers = [c for c in loaded.columns if c not in NOT_ANSWERED]
        rows = [(r.respondent, [r[c] for c in answers]) for r in loaded.collect()]
        want |= {(w.year, *found) for found in closest_by_all_pairs(rows, 0.75)}
    assert {tuple(r) for r in nearly_identical_respondents(spark, odd, 0.75).collect()} == want
