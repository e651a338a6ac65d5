"""Intermediate tables on shared storage, and the text rules several operators use."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelens.session import SMALL_ROW_GROUPS, checkpoint_root

# The six ASCII white-space characters that separate words.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder of the session's checkpoint directory and reads it back.

    This cuts lineage like a checkpoint, survives lost executors, and costs one compressed copy.
    The folder stays until the checkpoint directory is cleaned, because lazy results read from it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{name}-{uuid.uuid4().hex}"
    df.write.options(compression="zstd", **SMALL_ROW_GROUPS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def boxed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one named ``document``, so that none can clash with those an operator adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")


def unboxed(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, from rows that hold them as ``document``."""
    return rows.select(*[F.col(f"document.`{c}`").alias(c) for c in docs.columns])


def whole_text(text: str) -> Column:
    """The text, null as the empty string."""
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str) -> Column:
    """Number of words as long, 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
