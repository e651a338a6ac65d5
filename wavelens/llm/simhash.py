"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints within three bits of each other are found by deletion variants. Cut into two halves,
two such fingerprints differ by at most one bit in one of them. Each distinct fingerprint is
indexed under both halves, as they are and with each single bit blanked out, and an equality join
on these variants brings up every pair to verify. A pair that differs in the blanked bit meets
under that variant alone, one row holding the bit set and the other not, so no pair is met 32 times.

Equal fingerprints are one row from the start, however many documents have them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelens.llm.components import connected_components
from wavelens.llm.staging import boxed, stored, unboxed

SEED = 42
HALF = 32
VOTE_ROWS = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words.

    A-Z are lower-cased, words are joined by single spaces, and texts shorter than a shingle count as one.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[min(shingle, len(words)) - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), VOTE_ROWS):
        part = hashes[i : i + VOTE_ROWS]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_of(text: str, shingle: int) -> Column:
    """The fingerprint of the texts in column ``text``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t, shingle)).astype("int64")

    return of(F.col(text))


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document, stored."""
    return stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint_of(text, shingle).alias("fingerprint")), "fingerprints")


def linked(prints: DataFrame) -> DataFrame:
    """(fingerprint, first_id, component, component_id) of every distinct fingerprint; both ids are the smallest, null if all are."""
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    # Fingerprints are the nodes, so that missing or repeated ids can't merge groups.
    groups = connected_components(close_pairs(nodes.select("fingerprint", F.col("fingerprint").alias("node"))))
    named = nodes.join(groups, nodes.fingerprint == groups.node, "left").select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    # Most components are single fingerprints, so this side grows with the documents, as do the labels and survivors below.
    return named.join(named.groupBy("component").agg(F.min("first_id").alias("component_id")).hint("merge"), "component")


def close_pairs(prints: DataFrame) -> DataFrame:
    """(a, b): the nodes of every two fingerprints at most three bits apart. ``prints`` has distinct (fingerprint, node)."""
    halves = F.array(F.shiftrightunsigned("fingerprint", HALF), F.col("fingerprint").bitwiseAND(0xFFFFFFFF))
    variant = f"stack({HALF + 1}, {', '.join(map(str, range(HALF + 1)))})"
    split = prints.select("node", "fingerprint", F.posexplode(halves).alias("half", "value"))
    # Variant 32 is the half as it is; variant i has bit i cleared.
    wild = split.select("*", F.expr(variant).alias("i")).withColumn("bit", F.expr(f"IF(i = {HALF}, 0L, shiftleft(1L, i))"))
    index = wild.select(
        "node", "fingerprint", (F.expr(f"shiftleft(CAST(half * {HALF + 1} + i AS BIGINT), {HALF})") + F.col("value").bitwiseAND(F.bitwise_not("bit"))).alias("key"),
        (F.col("i") == HALF).alias("exact"), (F.col("value").bitwiseAND(F.col("bit")) != 0).alias("on"),
    )
    left = index.where("exact OR NOT on").select("key", "exact", F.col("node").alias("a"), F.col("fingerprint").alias("fa"))
    right = index.where("exact OR on").select("key", F.col("node").alias("b"), F.col("fingerprint").alias("fb"))
    # Sizes are estimated without the variants, 33 a half, so that Spark would broadcast a side far too large for it.
    return left.join(right.hint("merge"), "key").where("(NOT exact OR fa < fb) AND bit_count(fa ^ fb) <= 3").select("a", "b").distinct()


def near_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    A component holds the documents reachable over fingerprints at most three bits apart; its id is
    the smallest doc_id in it. Null, empty and blank texts have fingerprint zero and are linked like
    any other. Documents without an id join groups but never name one, unless they are alone in it.
    """
    prints = fingerprints(docs, doc_id, text, shingle)
    labels = linked(prints).select("fingerprint", "component_id")
    return prints.join(labels.hint("merge"), "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all its columns.

    A group whose ids are all null keeps one row. Survivors are looked up by id and fingerprint, so
    groups that share a missing or repeated id keep one row each.
    """
    rows = stored(docs.select(boxed(docs), F.col(doc_id).alias("doc_id"), fingerprint_of(text, shingle).alias("fingerprint")), "fingerprinted")
    groups = linked(rows.select("doc_id", "fingerprint")).where(F.col("first_id").eqNullSafe(F.col("component_id")))
    keep = groups.groupBy("component", F.col("component_id").alias("keep_id")).agg(F.min("fingerprint").alias("keep_print")).drop("component")
    kept = rows.join(keep.hint("merge"), F.expr("doc_id <=> keep_id AND fingerprint = keep_print"))
    return unboxed(kept.dropDuplicates(["doc_id", "fingerprint"]), docs)
