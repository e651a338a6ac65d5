"""Checks on raw exports: repeated ids, exact copies, spelling variants.

Exact copies always share their id, so whole rows are compared only among the
rows of repeated ids: the id count shuffles ids alone, and the repeated ids are
joined back with a left-semi join that adaptive execution broadcasts when the
set is small and shuffles otherwise.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def repeated_ids(raw: DataFrame, id_col: str) -> DataFrame:
    """Ids on two or more rows, with their row count ``rows``."""
    return (
        raw.groupBy(F.col(id_col).alias("_id"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def versions_of_repeated_ids(raw: DataFrame, id_col: str, rep: DataFrame | None = None) -> DataFrame:
    """Per repeated id: rows and distinct whole rows (``versions``; NULLs compare equal).

    ``rep`` (``_id``, ``rows``) may pass repeated ids already counted by the caller.
    """
    rep = repeated_ids(raw, id_col) if rep is None else rep
    rows = raw.join(rep.select(F.col("_id").alias(id_col)), id_col, "left_semi")
    versions = rows.distinct().groupBy(F.col(id_col).alias("_id")).agg(F.count(F.lit(1)).alias("versions"))
    return rep.join(versions, "_id").select(F.col("_id").alias(id_col), "rows", "versions")


def canonical_text(text: str | None) -> str | None:
    """NFC form, surrounding white space removed, then lower-cased (full Unicode)."""
    return None if text is None else unicodedata.normalize("NFC", text).strip().lower()


@pandas_udf(StringType())
def canonical_spelling(s: pd.Series) -> pd.Series:
    """:func:`canonical_text` of each text."""
    return s.map(canonical_text)


def spelling_variants(values: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Raw spellings that share a canonical form with another spelling, with their row counts.

    Counts are taken per distinct spelling first, so the Python canonicalization
    only sees distinct values.
    """
    per_spelling = (
        values.where(F.col(column).isNotNull())
        .groupBy(*keys, F.col(column).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("respondents"))
        .withColumn("canonical", canonical_spelling(F.col("spelling")))
    )
    group = Window.partitionBy(*keys, "canonical")
    return (
        per_spelling.withColumn("_n", F.count(F.lit(1)).over(group))
        .where(F.col("_n") >= 2)
        .select(*keys, "canonical", "spelling", "respondents")
    )
