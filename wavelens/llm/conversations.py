"""Shared beginnings of conversations, as a prefix trie with totals for every subtree.

A node stands for all conversations that begin with the same turns. Its key is a 128-bit hash of
these turns and their places, so every turn finds its node by itself, however long its conversation is.

Subtree totals are computed by time-forward processing: nodes come sorted by level, deepest first,
and each sends its totals to its parent through a priority queue, from which the parent takes them when its
turn comes. Only nodes that several conversations share take part, since below any other node there
is a single path. The trie is cut into shards: subtrees that hold up to ``SHARD_TURNS`` turns. Their roots then
send their totals to the few nodes above them, which are processed last. Spark's sort holds the
nodes and spills them; a queue holds at most the messages to one level of one shard.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelens.llm.staging import stored, whole_text

SHARD_TURNS = 1 << 18
ROOT = "0" * 32
NO_ENDS = hashlib.sha256(b"").hexdigest()
TOTALS = "key string, leaves long, saved long, children long"


def _key(a: Column, b: Column) -> Column:
    return F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0"))


def conversation_paths(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per turn: conv, depth (from 1), length of its conversation, key and parent of its node, and bytes of its text.

    Turns are sorted over all tasks by conversation and place. Only conversations that lie in several tasks, at most
    one for each task, get their counts and hashes carried over from the lower ones.
    """
    hashes = [F.xxhash64(F.lit(seed), whole_text(role), whole_text(text)).alias(name) for seed, name in enumerate("ab")]
    light = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), *hashes, F.octet_length(whole_text(text)).cast("long").alias("bytes")
    )
    place = [F.col("turn").asc_nulls_first(), "a", "b"]
    parts = stored(light.repartitionByRange("conv", *place).withColumn("part", F.spark_partition_id()), "turns")

    own = Window.partitionBy("part", "conv")
    so_far = own.orderBy(*place).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lower = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("conv", "part").agg(F.count(F.lit(1)).alias("n"))
    spread = sizes.select("conv", "part", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("conv")).alias("all"), "n")
    placed = parts.join(spread.where("all > n").drop("n"), ["conv", "part"], "left").select(
        "conv", "part", "bytes", "all", F.coalesce("all", F.count(F.lit(1)).over(own)).alias("length"),
        (F.coalesce("before", F.lit(0)) + F.row_number().over(so_far)).alias("depth"), "a", "b",
    )
    steps = placed.select("*", F.xxhash64("depth", "a", "b").alias("step_a"), F.xxhash64("b", "a", "depth").alias("step_b")).drop("a", "b")
    carried = steps.where(F.col("all").isNotNull()).groupBy("conv", "part").agg(F.bit_xor("step_a").alias("a"), F.bit_xor("step_b").alias("b"))
    carried = carried.select("conv", "part", F.bit_xor("a").over(lower).alias("low_a"), F.bit_xor("b").over(lower).alias("low_b"))
    by_depth = own.orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = steps.join(carried, ["conv", "part"], "left")
    a, b = (F.bit_xor(f"step_{h}").over(by_depth).bitwiseXOR(F.coalesce(f"low_{h}", F.lit(0))) for h in "ab")
    return joined.select("conv", "depth", "length", "bytes", a.alias("a"), b.alias("b"), "step_a", "step_b").select(
        "conv", "depth", "length", "bytes", _key(F.col("a"), F.col("b")).alias("key"),
        _key(F.col("a").bitwiseXOR(F.col("step_a")), F.col("b").bitwiseXOR(F.col("step_b"))).alias("parent"),
    )


def _pass_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up each subtree. Rows are sorted by shard, then deepest level first, then key."""
    waiting: list[tuple] = []
    for batch in batches:
        out = []
        for shard, level, key, parent, own, leaves, saved, children in batch.itertuples(index=False, name=None):
            while waiting and waiting[0][:3] == (shard, level, key):
                *_, more_leaves, more_saved = heapq.heappop(waiting)
                leaves, saved, children = leaves + more_leaves, saved + more_saved, children + 1
            leaves, saved = leaves or 1, saved + own
            if key != shard:
                heapq.heappush(waiting, (shard, level + 1, parent, leaves, saved))
            out.append((key, leaves, saved, children))
        yield pd.DataFrame(out, columns=["key", "leaves", "saved", "children"])


def _folded(nodes: DataFrame) -> DataFrame:
    """The subtree totals of ``nodes``: key, parent, shard, depth, own, leaves, saved, children."""
    rows = nodes.select("shard", (-F.col("depth")).alias("level"), "key", "parent", "own", "leaves", "saved", "children")
    return rows.repartition("shard").sortWithinPartitions("shard", "level", "key").mapInPandas(_pass_up, TOTALS)


def _digest_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each node's conversation ids, which arrive in order, joined by commas."""
    last, digest = None, hashlib.sha256()
    for batch in batches:
        out = []
        for key, conv in zip(batch["key"], batch["conv"]):
            if key != last:
                if last is not None:
                    out.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256(str(conv).encode())
            else:
                digest.update(f",{conv}".encode())
        yield pd.DataFrame(out, columns=["key", "ends_sha256"])
    if last is not None:
        yield pd.DataFrame({"key": [last], "ends_sha256": [digest.hexdigest()]})


def subtree_totals(nodes: DataFrame, paths: DataFrame, shard_turns: int) -> DataFrame:
    """(key, leaves, saved, children) of every node that several conversations share, and of the root."""
    shared = nodes.where((F.col("n_convs") > 1) | (F.col("key") == ROOT))
    # A node of one conversation is a path that ends in one leaf and saves nothing.
    single = nodes.where((F.col("n_convs") == 1) & (F.col("key") != ROOT)).groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("paths"))
    paths_below = F.coalesce("paths", F.lit(0))
    start = shared.join(single, "key", "left").select(
        "key", "parent", "depth", "conv_id", "turns", ((F.col("n_convs") - 1) * F.col("bytes")).alias("own"),
        paths_below.alias("leaves"), F.lit(0).cast("long").alias("saved"), paths_below.alias("children"),
    )
    start = stored(start, "shared-nodes")
    high = (F.col("turns") > shard_turns) | (F.col("key") == ROOT)
    above = start.where(high)
    # The shard of a conversation's nodes is named by the first of them that is small enough.
    tops = paths.join(above.select("key"), "key", "left_anti").groupBy(F.col("conv").alias("conv_id")).agg(F.min_by("key", "depth").alias("shard"))
    below = stored(_folded(start.where(~high).join(tops, "conv_id")).join(start.select("key", "parent"), "key"), "shard-totals")
    roots = below.join(above.select(F.col("key").alias("parent")), "parent").groupBy(F.col("parent").alias("key")).agg(
        F.sum("leaves").alias("l"), F.sum("saved").alias("s"), F.count(F.lit(1)).alias("c")
    )
    sums = {"leaves": "l", "saved": "s", "children": "c"}
    joined = above.join(roots, "key", "left").withColumns({total: F.col(total) + F.coalesce(more, F.lit(0)) for total, more in sums.items()})
    return _folded(joined.withColumn("shard", F.lit(ROOT))).unionByName(below.drop("parent"))


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    shard_turns: int = SHARD_TURNS,
) -> DataFrame:
    """One row per distinct beginning of a conversation, from the root (no turns) on.

    Columns: conv_id (smallest conversation that begins so), depth (number of turns), parent_conv_id (that of the
    node one turn shorter), n_convs, n_children, n_leaves (longest beginnings below), saved_tokens (bytes of text that
    need not be processed again below and at this node, if each beginning is processed once), ends_sha256 (of the
    ids of conversations that end here, in order, joined by commas).

    Turns are ordered by ``turn``, null first, then by a hash of their content. Null roles and texts are empty ones. A
    repeated row is a further turn. Rows without a conversation id are left out. ``conversations`` lists all conversation
    ids where some have no turns. Without any conversation there are no rows.
    """
    paths = stored(conversation_paths(turns, conv_id, turn, role, text), "conversation-paths")
    members = paths.select("conv")
    if conversations is not None:
        members = members.unionByName(conversations.select(F.col(conv_id).alias("conv")).where("conv IS NOT NULL"))
    members = members.distinct()
    root = members.agg(F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("key"), F.lit("").alias("parent"), F.lit(0).alias("depth"), "conv_id", "n_convs",
        F.lit(0).cast("long").alias("bytes"), F.lit(0).cast("long").alias("turns"), F.lit(0).cast("long").alias("ends"),
    )
    nodes = paths.groupBy("key").agg(
        F.min("parent").alias("parent"), F.min("depth").cast("int").alias("depth"), F.min("conv").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.max("bytes").alias("bytes"), F.sum(F.col("length") - F.col("depth") + 1).alias("turns"), F.count_if(F.col("depth") == F.col("length")).alias("ends"),
    )
    nodes = stored(nodes.unionByName(root), "trie-nodes")
    totals = subtree_totals(nodes, paths, shard_turns)

    without_turns = members.join(paths.where("depth = 1").select("conv"), "conv", "left_anti").select(F.lit(ROOT).alias("key"), "conv")
    ends = paths.where("depth = length").select("key", "conv").unionByName(without_turns)
    ends = ends.repartition("key").sortWithinPartitions("key", "conv").mapInPandas(_digest_ends, "key string, ends_sha256 string")
    # The parent of a node that isn't shared is either shared or of the same conversation.
    parents = nodes.where("n_convs > 1 OR depth = 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    parent_id = F.when(F.col("depth") > 0, F.coalesce("above", "conv_id"))
    return nodes.join(parents, "parent", "left").join(totals, "key", "left").join(ends, "key", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), parent_id.alias("parent_conv_id"), "n_convs",
        F.coalesce("children", 1 - F.col("ends")).alias("n_children"), F.coalesce("leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).cast("long").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
