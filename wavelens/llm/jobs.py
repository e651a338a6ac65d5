"""Corpus jobs over a folder of tables: each takes a session and the folder, and reads its table whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.llm.exact_dedup import exact_groups
from wavelens.llm.mixing import fair_queue
from wavelens.llm.packing import pack_documents
from wavelens.llm.quality import judge_quality
from wavelens.llm.repeats import repeated_spans
from wavelens.llm.search import search_documents
from wavelens.llm.secrets import scan_secrets
from wavelens.llm.sharding import text_bytes, with_slots, write_shards
from wavelens.llm.shingle_join import overlap_groups
from wavelens.llm.simhash import near_groups
from wavelens.llm.staging import whole_text
from wavelens.llm.token_files import read_token_files, write_token_files
from wavelens.llm.url_rules import judge_urls

URL_RULES = "VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the document kept of its group of equal texts."""
    return exact_groups(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 1, 2 and 3 takes."""
    return fair_queue(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "finish"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page judged by the block and allow rules for its address."""
    rules = spark.sql(f"SELECT * FROM {URL_RULES} AS rules(verdict, host, path)")
    return judge_urls(read_table(spark, folder, "pages"), rules)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document stands in 40 shuffled shards, read from the shards written."""
    rows = with_slots(write_shards(read_table(spark, folder, "documents"), shards=40))
    return rows.select(
        "document.doc_id", (text_bytes("document.text") + 16).alias("size"), F.crc32(whole_text("document.text")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", "grown_shard",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_groups(read_table(spark, folder, "documents"), shingle=3)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets found in every document."""
    return scan_secrets(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and verdict."""
    return judge_quality(read_table(spark, folder, "documents"))


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids stand in the compressed files written, and their checksum, read from the files."""
    return read_token_files(write_token_files(read_table(spark, folder, "documents")), with_ids=False)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), with_ids=False)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes or more that occur elsewhere."""
    return repeated_spans(read_table(spark, folder, "documents"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of documents that share at least 80% of their five-word shingles."""
    return overlap_groups(read_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
