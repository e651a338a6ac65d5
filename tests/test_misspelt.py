"""The search for similar texts against comparing all pairs, and the suggestions drawn from it."""

from __future__ import annotations

import random

from wavelens.operators.similar import similar_texts
from wavelens.plans.misspelt import misspelt_answers


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_are_all_pairs_within_two_edits(spark):
    draw = random.Random(6)
    texts = {"", "é", "🙂", "ab" * 40, "ab" * 39 + "a"} | {"".join(draw.choices("abé🙂", k=draw.randint(1, 9))) for _ in range(150)}
    for text in ["Data scientist or machine learning specialist", "United States", "aaaaaaaaaaaaaaaaaaaa"]:
        for _ in range(25):
            changed = list(text)
            for _ in range(draw.randint(1, 3)):
                at = draw.randrange(len(changed))
                changed[at : at + draw.randint(0, 1)] = draw.choice(["", "x", "a"])
            texts.add("".join(changed))
    rows = [(k, t) for k in (1, 2) for t in sorted(texts)[k - 1 :: k]]
    found = sorted(map(tuple, similar_texts(spark.createDataFrame(rows, "k int, t string"), ["k"], "t").collect()))
    expected = [(k, a, b, _edits(a, b)) for k, a in rows for j, b in rows if k == j and a != b and _edits(a, b) <= 2]
    assert found == sorted(expected)


def test_suggestions(spark):
    answers = {"Germany": 40, "Germny ": 2, "germany": 10, "Gemany": 5, "Gxrmaxy": 3, "Unset": 90, "": 90, "Germani": 6}
    rows = [(2018, c, ["Tester", "tester ", "Unset"]) for c, n in answers.items() for _ in range(n)] + [(2018, None, ["Testr", None])] * 4 + [(2019, "Germny", [])]
    found = misspelt_answers(spark.createDataFrame(rows, "year int, country string, titles array<string>")).collect()
    assert sorted(map(tuple, found)) == [
        (2018, "country", "gemany", 5, "germany", 50, 1), (2018, "country", "germny", 2, "germany", 50, 1),
        (2018, "country", "gxrmaxy", 3, "germany", 50, 2), (2018, "titles", "testr", 4, "tester", 246, 1),
    ]
