"""The conversation trie against one built in memory."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from wavelens.llm.conversations import prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string, depth int"


def _expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, totals, rows = defaultdict(list), defaultdict(list), {}, []
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves = sum(totals[c][0] for c in children[node]) or 1
        totals[node] = leaves, own + sum(totals[c][1] for c in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def _trie(spark, conversations, **options):
    # Turn numbers have gaps, start anywhere, and one may be missing. The extra columns clash with names used inside.
    rows = [(c, None if not i else 3 * i - 5, role or None, text or None, 0) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    return sorted(map(tuple, prefix_trie(spark.createDataFrame(rows, TURNS), every, **options).collect()), key=str)


@pytest.mark.parametrize("shard_turns", [1, 40, 1 << 18])
def test_trie_equals_one_built_in_memory(spark, shard_turns):
    # Made-up chat turns from few words, so that many conversations begin alike.
    draw = random.Random(5)
    said = [("user", "Hi"), ("user", "Grüße"), ("", ""), ("assistant", "Hi")]
    conversations = {c: [draw.choice(said[: 1 + i % 4]) for i in range(draw.randint(0, 7))] for c in range(-3, 120)}
    conversations[500] = conversations[501] = [("user", str(i % 9)) for i in range(150)]
    assert _trie(spark, conversations, shard_turns=shard_turns) == _expected(conversations)


def test_role_and_text_do_not_run_together(spark):
    conversations = {1: [("ab", "c")], 2: [("a", "bc")], 3: [("a", "bc"), ("a", "bc")]}
    assert _trie(spark, conversations) == _expected(conversations)


def test_without_conversations_there_are_no_nodes(spark):
    turns = spark.createDataFrame([(None, 1, "user", "no conversation", 0)], TURNS)
    assert prefix_trie(turns).count() == 0
