"""Overlap groups against comparing every two documents."""

from __future__ import annotations

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from wavelens.llm import shingle_join
from wavelens.llm.shingle_join import overlap_groups

DOCS = "doc_id bigint, text string, size string"


def _shingles(text: str | None) -> set:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _expected(docs):
    sets = {i: _shingles(text) for i, text in docs}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i]) for i in sets)


def _made_up_documents() -> list[tuple[int, str | None]]:
    """Random texts, with copies that drift apart step by step, and a passage that most of them hold."""
    draw = random.Random(2)
    passage = " ".join(f"common{i}" for i in range(30))
    texts: list[str | None] = []
    for _ in range(25):
        words = [f"w{draw.randrange(4000)}" for _ in range(draw.randint(5, 150))]
        for _ in range(draw.randint(1, 14)):
            texts.append(" ".join(words) + (f" {passage}" if draw.random() < 0.7 else ""))
            words[draw.randrange(len(words))] = f"w{draw.randrange(4000)}"
    texts += [None, "", " \t", "one two", "One  two", "one two three", "A b c d e", "a b c d e", passage, f"{passage} more"] + [texts[0]] * 12
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("common, trie_sets", [(64, 500), (3, 4)])
def test_groups_equal_comparing_every_two_documents(spark, monkeypatch, common, trie_sets):
    # Low limits make passages common within a chunk and spread candidates over several tries.
    docs = _made_up_documents()
    monkeypatch.setattr(shingle_join, "TRIE_SETS", trie_sets)
    frame = spark.createDataFrame([(i, text, "extra") for i, text in docs], DOCS).repartition(3)
    assert sorted(map(tuple, overlap_groups(frame, common=common).collect())) == _expected(docs)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "a b c d e f g", ""), (None, "x", ""), (7, "a b c d e f g", ""), (7, "z", ""), (7, "z", "")]
    found = overlap_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(str, (r["component_id"] for r in found))) == ["7", "7", "7", "7", "None"]


def test_no_documents(spark):
    assert overlap_groups(spark.createDataFrame([], DOCS)).collect() == []


def test_packed_numbers_come_back():
    for numbers in ([], [5], [0, 0, 1, 2**56 - 1], list(range(300))):
        packed = shingle_join.pack(np.array(numbers, np.uint64))
        assert shingle_join.unpack(*packed).tolist() == numbers


def test_shingles_of_one_task_take_little_memory():
    # Chunks of different shingles, as many as one owner is sent of text with six bytes a word.
    draw = np.random.default_rng(3)
    chunks = [np.unique(draw.integers(0, 1 << 55, 20_000, dtype=np.uint64)) for _ in range(shingle_join.OWNER_BYTES // 6 // 20_000)]
    rows = pd.concat([shingle_join._chunk_rows([i], [own], i, 1, 64).iloc[1:] for i, own in enumerate(chunks)], ignore_index=True)
    tracemalloc.start()
    shingle_join._count_holders(rows)
    counted = tracemalloc.get_traced_memory()[1]
    sets = [np.unique(draw.integers(0, 1 << 56, 2_000, dtype=np.uint64)) for _ in range(500)]
    tracemalloc.reset_peak()
    before = tracemalloc.get_traced_memory()[0]
    shingle_join._chunk_rows(list(range(500)), sets, 0, 6, 64)
    sent = tracemalloc.get_traced_memory()[1] - before
    tracemalloc.stop()
    assert counted < 80 << 20
    assert sent < 50 * 1_000_000, "a shingle takes 50 bytes at most"
