"""Extra columns pass through unchanged whatever their names, shards don't depend on partitions, and word memory is limited."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wavelens.llm import tokens
from wavelens.llm.exact_dedup import drop_exact_copies
from wavelens.llm.mixing import mix_documents
from wavelens.llm.packing import pack_documents
from wavelens.llm.quality import keep_good
from wavelens.llm.sharding import with_slots, write_shards
from wavelens.llm.simhash import close_pairs, drop_near_copies, near_groups
from wavelens.llm.staging import stored

NAMES = ["_key", "_digest", "_print", "_copies", "_id", "id", "key", "digest", "document", "copies", "fingerprint", "draw", "bucket", "size", "a.b"]


@pytest.mark.parametrize("stage", [drop_exact_copies, drop_near_copies, mix_documents, keep_good])
def test_clashing_columns_stay_as_they_are(spark, stage):
    draw = random.Random(4)
    texts = [" ".join(draw.choices(["the", "of", "and", "tree", "house", "river", "stone", "was", "in", "old."], k=60)) for _ in range(30)]
    rows = [(i, texts[i % 25], f"s{i % 3}", *[f"{n}{i}" for n in NAMES]) for i in range(30)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *NAMES])
    kept = stage(docs)
    assert kept.columns == docs.columns
    found = [tuple(r) for r in kept.collect()]
    assert found and set(found) <= set(rows)


def test_shards_depend_on_rows_alone(spark):
    rows = spark.range(300).select(
        F.when(F.col("id") < 200, F.col("id")).alias("doc_id"), F.concat(F.lit("text "), F.col("id").cast("string")).alias("text")
    )
    places = [
        sorted((r.document.text, r.shard, r.slot, r.grown_shard) for r in with_slots(write_shards(rows.repartition(n), shards=3, bucket_bytes=500)).collect())
        for n in (2, 7)
    ]
    assert places[0] == places[1]
    # Rows without ids share a shard but not a bucket.
    written = write_shards(rows.where("doc_id IS NULL"), shards=3, bucket_bytes=300)
    assert written.select("shard").distinct().count() == 1 and written.select("bucket").distinct().count() > 1


def test_word_memory_is_limited_in_bytes(monkeypatch):
    monkeypatch.setattr(tokens, "WORD_BYTES", 20_000)
    encoder = tokens.TextEncoder(tokens.tokenizer_path())
    draw = random.Random(2)
    texts = ["".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(draw.choice([3, 500]))) for _ in range(600)]
    texts += ["".join(draw.choices("abcdefgh", k=9)) + " is new" for _ in range(600)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids == tokens.whole_ids(encoder.tokenizer, text)
        words = encoder.words
        assert sum(4 * len(w) + len(i) for own in (words, words.older) for w, i in own.items()) < 2 * 20_000
        assert max(map(len, words), default=0) <= tokens.LONGEST_WORD


def test_variants_of_fingerprints_are_not_broadcast(spark):
    # Each fingerprint has 33 variants a half, so this side outgrows any estimate made from the fingerprints.
    prints = spark.range(100).select(F.col("id").alias("fingerprint"), F.col("id").alias("node"))
    pairs = close_pairs(prints)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.count() == sum((a ^ b).bit_count() <= 3 for a in range(100) for b in range(a))


@pytest.mark.parametrize("stage", [drop_exact_copies, drop_near_copies, near_groups, mix_documents, pack_documents])
def test_documents_are_looked_up_without_broadcasting_a_row_for_each(spark, stage):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.concat(F.lit("text number "), F.col("id").cast("string")).alias("text"), F.lit("web").alias("source"))
    found = stage(docs)
    joins = re.findall(r"\w+Join\b", found._jdf.queryExecution().executedPlan().toString())
    # Near copies look up their component as well.
    first = 2 if stage in (drop_near_copies, near_groups) else 1
    assert joins[:first] == ["SortMergeJoin"] * first
    assert found.count() > 0


def test_intermediate_tables_have_small_row_groups(spark):
    random_bytes = F.unhex(F.concat(*[F.sha2(F.concat_ws(" ", "id", F.lit(i)), 512) for i in range(64)]))
    table = stored(spark.range(10_000, numPartitions=1).select(random_bytes.alias("content")), "large-rows")
    found = pq.ParquetFile(table.inputFiles()[0].removeprefix("file://")).metadata
    assert max(found.row_group(i).total_byte_size for i in range(found.num_row_groups)) < 24 << 20
