"""Exact duplicates found with an extendible-hash index kept as files on shared storage.

The index has one entry per distinct normalised text, under the 64-bit hash of that text. Its
directory starts as a single bucket and doubles where a bucket holds more entries than allowed,
so a bucket is a range of hashes: short for crowded ranges, long for sparse ones. Entries are
formed by grouping on hash *and* text, which compares the bytes and folds a text that a third of
the corpus repeats into one row per task before anything is shuffled. Each owner task then writes
the buckets of one key range; distinct texts that share a hash stand chained in their bucket.

Documents find their entry by hash and digest. Only short keys travel in that lookup, and
adaptive execution splits it where one text is very frequent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelens.llm.staging import SPACE, boxed, stored, unboxed, whole_text

BUCKET_ENTRIES = 50_000


def normalised(text: str) -> Column:
    """The text with every run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(whole_text(text), f"{SPACE}+", " ")


def text_key(text: Column, hash_bits: int = 64) -> Column:
    """The upper ``hash_bits`` bits of the text's 64-bit hash, as an unsigned prefix."""
    h = F.xxhash64(text)
    return h if hash_bits == 64 else F.shiftleft(F.shiftrightunsigned(h, 64 - hash_bits), 64 - hash_bits)


def directory(entries: DataFrame, bucket_entries: int) -> tuple[DataFrame, int]:
    """The index directory (slot, bucket, depth) of ``entries``, and its depth in bits.

    A slot is the first bits of the hash. Every overfull bucket splits in two until its halves
    fit, so a slot's bucket is as deep as it has overfull ancestors; ``bucket`` is its first slot.
    """
    bits = max(1, math.ceil(math.log2(max(entries.count(), 1) / bucket_entries + 1)) + 3)
    slots = entries.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    above = slots.select("slot", "n", F.explode(F.sequence(F.lit(1), F.lit(bits))).alias("up")).withColumn(
        "prefix", F.expr("shiftrightunsigned(slot, up)")
    )
    overfull = above.groupBy("up", "prefix").agg(F.sum("n").alias("n")).where(F.col("n") > bucket_entries)
    depths = above.select("slot", "up", "prefix").join(overfull.select("up", "prefix", F.lit(1).alias("split")), ["up", "prefix"], "left")
    depths = depths.groupBy("slot").agg(F.count("split").cast("int").alias("depth"))
    first = F.expr(f"shiftleft(shiftrightunsigned(slot, {bits} - depth), {bits} - depth)")
    return depths.select("slot", first.alias("bucket"), "depth"), bits


def build_index(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", bucket_entries: int = BUCKET_ENTRIES, hash_bits: int = 64
) -> DataFrame:
    """The stored index: key, chain (place among texts sharing the key), digest, keep_id, group_size, bucket.

    ``keep_id`` is the smallest id among equal texts (null only if all are null). ``hash_bits``
    shortens the hash so that chains can be exercised.
    """
    rows = docs.select(F.col(doc_id).alias("id"), normalised(text).alias("body")).withColumn("key", text_key(F.col("body"), hash_bits))
    same = rows.groupBy("key", "body").agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    entries = stored(same.select("key", F.sha2("body", 256).alias("digest"), "keep_id", "group_size"), "text-entries")
    slots, bits = directory(entries, bucket_entries)
    # The directory has a few slots per bucket; without the hint Spark may broadcast the entries instead.
    placed = entries.withColumn("slot", F.shiftrightunsigned("key", 64 - bits)).join(F.broadcast(slots), "slot")
    chained = placed.withColumn("chain", F.row_number().over(Window.partitionBy("key").orderBy("digest")))
    owned = chained.repartitionByRange("bucket").sortWithinPartitions("bucket", "key", "chain")
    return stored(owned.select("key", "chain", "digest", "keep_id", "group_size", "bucket", "depth"), "text-index")


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **index_options) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256 and its bucket and chain place.

    Documents are equal when their texts are, after white-space runs become single spaces; a null
    text is empty, and all empty texts are equal. The smallest id of a group is kept. Rows that
    repeat both id and text are one document and carry the same verdict. No rows give no rows.
    """
    index = build_index(docs, doc_id, text, **index_options)
    body = normalised(text)
    probes = docs.select(
        F.col(doc_id).alias("doc_id"), text_key(body, index_options.get("hash_bits", 64)).alias("key"), F.sha2(body, 256).alias("digest")
    )
    return probes.join(index, ["key", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"), "bucket", "chain",
    )


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **index_options) -> DataFrame:
    """One document of each group of equal texts, with all its columns: the one with the smallest id.

    Survivors are looked up by id and text hash, so rows of a very frequent text spread over all tasks.
    """
    index = build_index(docs, doc_id, text, **index_options)
    bits = index_options.get("hash_bits", 64)
    body = normalised(text)
    rows = docs.select(boxed(docs), F.col(doc_id).alias("id"), text_key(body, bits).alias("key"), F.sha2(body, 256).alias("digest"))
    keep = index.select("keep_id", F.col("key").alias("keep_key"), F.col("digest").alias("keep_digest"))
    # The index has a row per distinct text: too many to broadcast, though its compressed files may look small enough.
    found = rows.join(keep.hint("merge"), F.expr("id <=> keep_id AND key = keep_key AND digest = keep_digest"))
    return unboxed(found.dropDuplicates(["id", "key", "digest"]), docs)
