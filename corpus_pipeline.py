"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the documents that its predecessor kept, and the folder of source
tables, and returns what it keeps. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavelens.llm.exact_dedup import drop_exact_copies
from wavelens.llm.jobs import read_table
from wavelens.llm.mixing import mix_documents
from wavelens.llm.packing import pack_documents
from wavelens.llm.quality import keep_good
from wavelens.llm.simhash import drop_near_copies
from wavelens.llm.staging import stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group whose three-word fingerprints differ by at most three bits."""
    return drop_near_copies(docs, shingle=3)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mixes the sources at weights 1, 2 and 3 in turn; documents of small sources may repeat up to three times."""
    return mix_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids of all documents into sequences of at most 2,048."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source weights", source_weights),
    ("training sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in ``sf_dir``; each stage's result is stored before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
