"""Frequent sets of items found in several blocks, against plain counting."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from wavelens.operators import frequent_sets as mining


def test_sets_are_counted_over_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(mining, "BLOCK", 40)
    draw = random.Random(3)
    # Made-up baskets: some items come mostly together, and the second half of a year differs from the first.
    baskets = [(year, sorted(draw.sample(range(12), draw.randint(0, 5)) if i % 3 else [i // 200, 3, 7])) for year in (2018, 2019) for i in range(400 if year == 2018 else 90)]
    rows, least = Counter(y for y, _ in baskets), {2018: 30, 2019: 9}
    counts = Counter((y, s) for y, b in baskets for size in range(2, 6) for s in combinations(b, size))
    table = spark.createDataFrame(baskets, "year int, items array<int>")
    got = {(r.year, tuple(r["items"])): r.n for r in mining.frequent_sets(table, 12, rows, least).collect()}
    assert got == {k: n for k, n in counts.items() if n >= least[k[0]]} and len(got) > 10
