"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from wavelens.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def _expected(docs, items, k):
    counted = [(i, _terms(text)) for i, text in docs]
    counted = [(i, own, own.total()) for i, own in counted if own]
    documents, words = len(counted), sum(n for *_, n in counted)
    holders = Counter(term for _, own, _ in counted for term in own)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in holders.items()}
    rows = []
    for item, text in items:
        scores = []
        for i, own, n in counted:
            length = 25 + 75 * n * documents // words
            score = sum(r * weight[t] * (10**9 * own[t] // (1000 * own[t] + 8 * length)) for t, r in _terms(text).items() if t in own)
            scores += [(-score, i)] if score > 0 else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def test_search_equals_scoring_every_document(spark, monkeypatch):
    draw = random.Random(8)
    words = [f"Word{i}" for i in range(60)] + ["naïve", "日本", "x_y", "1.5", "İ"]
    docs = [(i, " ".join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(0, 40)))) for i in range(900)]
    docs += [(1000, None), (1001, ""), (1002, "?!"), (1003, "word1 " * 5000), (1004, docs[0][1]), (1005, docs[0][1])]
    items = [(i, " ".join(draw.choices(words, k=6))) for i in range(12)] + [(20, None), (21, "absent"), (22, "word1 word1 WORD2")]
    columns = spark.createDataFrame([(i, text, "extra") for i, text in docs], "doc_id bigint, text string, terms string").repartition(3)
    found = search.search_documents(columns, spark.createDataFrame(items, "item_id bigint, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == _expected(docs, items, 7)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 4)
    found = search.search_documents(columns, spark.createDataFrame(items, "item_id bigint, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == _expected(docs, items, 7)


def test_best_documents_of_split_intervals(monkeypatch):
    monkeypatch.setattr(search, "SMALL_INTERVAL", 1)
    draw = np.random.default_rng(4)
    for documents in (1, 2, 50, 400):
        lists, scores = [], np.zeros(documents, np.int64)
        for _ in range(5):
            held = np.flatnonzero(draw.random(documents) < 0.4)
            impacts = draw.integers(0, 6, len(held))
            scores[held] += impacts
            lists += [search.PostingList(held, impacts)] if len(held) else []
        best = sorted((-score, place) for place, score in enumerate(scores) if score > 0)[:10]
        assert search.best_documents(lists, documents, 10) == [(-score, place) for score, place in best]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([(1, "word")], "item_id bigint, text string")
    assert search.search_documents(docs, items).count() == 0
    assert search.search_documents(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
