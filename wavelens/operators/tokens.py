"""Counting tokens of multi-select arrays per group in a single scan.

Each row contributes its distinct tokens plus one marker element that stands for
the row itself, so the group's row total comes out of the same aggregation as
the token counts (no second scan, no join).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


ROW_MARKER = 0
REPORTING_MARKER = 1
TOKEN = 2


def token_rows(tokens: Column, with_reporting: bool = False) -> Column:
    """Array of (kind, token) structs: the row marker, optionally a reporting marker, then the tokens."""
    marker = F.array(F.struct(F.lit(ROW_MARKER).alias("kind"), F.lit(None).cast("string").alias("token")))
    items = F.transform(tokens, lambda t: F.struct(F.lit(TOKEN).alias("kind"), t.alias("token")))
    if with_reporting:
        reporting = F.when(
            F.size(tokens) > 0,
            F.array(F.struct(F.lit(REPORTING_MARKER).alias("kind"), F.lit(None).cast("string").alias("token"))),
        ).otherwise(F.array().cast("array<struct<kind:int,token:string>>"))
        return F.concat(marker, reporting, items)
    return F.concat(marker, items)


def token_counts(
    df: DataFrame,
    keys: Sequence[str],
    tokens: Column,
    name: str,
) -> DataFrame:
    """Rows holding each token per group, with the group's row total as ``_total``.

    ``tokens`` must already hold each token at most once per row.
    """
    exploded = df.select(*keys, F.explode(token_rows(tokens)).alias("_item"))
    counted = exploded.groupBy(*keys, F.col("_item.kind").alias("_kind"), F.col("_item.token").alias(name)).agg(
        F.count(F.lit(1)).alias("respondents")
    )
    by_group = Window.partitionBy(*keys)
    total = F.max(F.when(F.col("_kind") == ROW_MARKER, F.col("respondents"))).over(by_group)
    return counted.withColumn("_total", total).where(F.col("_kind") == TOKEN).drop("_kind")

