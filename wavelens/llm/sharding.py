"""Training shards in random order, made by a two-pass external shuffle.

The first pass scatters documents over buckets that fit in memory. A document's shard is the one
whose seeded hash with the document's id is highest, so id and number of shards decide it and a further shard only
takes documents over; a second hash, of id and text, picks one of the shard's buckets. The second pass shuffles each
bucket and writes it. It sorts the bucket by random draws, which are hashes of the rows, so any order is as likely as in a
Fisher-Yates shuffle, the same rows always get the same one, and Spark can spill. Rows that share an id, or have none, spread over buckets.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelens.llm.staging import boxed, whole_text
from wavelens.session import checkpoint_root

BUCKET_BYTES = 8 << 20


def highest_hash(doc_id: str, shards: int, seed: int) -> Column:
    """(h, s): the shard s of 0 to ``shards`` - 1 whose hash with this id is highest. Null ids share one shard."""
    return F.expr(f"array_max(transform(sequence(0, {shards - 1}), s -> struct(xxhash64(`{doc_id}`, {seed}, s) AS h, s AS s)))")


def text_bytes(text: str) -> Column:
    return F.octet_length(whole_text(text)).cast("long")


def write_shards(
    docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES, seed: int = 11,
    path: str | None = None,
) -> DataFrame:
    """Writes all documents, columns included, to ``path`` (a new folder) as shards and returns them read back.

    Rows gain shard, bucket, place (order within the bucket) and grown_shard (the shard with one more
    of them). Columns of ``docs`` go in a struct named ``document``, so names can't clash. Without
    ``path`` the shards go to the session's checkpoint directory. Null texts count as empty, repeated
    rows are all written, and the same rows and seed give the same order.
    """
    total = docs.agg(F.sum(text_bytes(text) + 16)).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    content = F.xxhash64(F.lit(seed + 1), F.col(doc_id), whole_text(text))
    scattered = docs.select(boxed(docs), F.expr(f"xxhash64(`{doc_id}`, {seed}, {shards})").alias("next"), highest_hash(doc_id, shards, seed).alias("top"), content.alias("content"))
    scattered = scattered.select(
        "document", F.col("top.s").alias("shard"), F.when(F.expr("next > top.h"), F.lit(shards)).otherwise(F.col("top.s")).alias("grown_shard"),
        F.pmod("content", F.lit(buckets)).alias("bucket"), F.xxhash64("content", F.lit(seed + 2)).alias("draw"),
    )
    order = Window.partitionBy("shard", "bucket").orderBy("draw", "document")
    shuffled = scattered.withColumn("place", F.row_number().over(order).cast("long") - 1)
    path = path or f"{checkpoint_root(docs.sparkSession)}/tables/shards-{uuid.uuid4().hex}"
    out = shuffled.select("shard", "bucket", "place", "grown_shard", "document")
    out.write.option("compression", "zstd").partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(out.schema).parquet(path)


def with_slots(written: DataFrame) -> DataFrame:
    """Adds each row's gapless ``slot`` in its shard: the rows of the shard's lower buckets, then its place."""
    sizes = written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    lower = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("offset"))
    return written.join(offsets, ["shard", "bucket"]).withColumn("slot", F.col("offset") + F.col("place")).drop("offset")
