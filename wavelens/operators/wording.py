"""The most similarly worded text of another set, found without comparing all texts.

Similarity is the number of distinct words in both texts divided by the number in either. A first look through each text's
rarest word finds some similarity; whatever reaches it as well has one of a few rare words, so only texts that share
one of those are compared.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _composed_lower(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t).lower(), na_action="ignore")


def distinct_words(text: str) -> Column:
    """The text's runs of letters and digits in lower case and composed form, sorted, each once."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(_composed_lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))


def closest_wording(newer: DataFrame, older: DataFrame, keys: Sequence[str], text: str, rows: str) -> DataFrame:
    """``newer`` (keys, text, rows) with ``previous_{text}``, ``previous_{rows}`` and ``similarity`` of the closest text of ``older``.

    Both tables have each text of a group once, and its ``words`` (see :func:`distinct_words`). Among equally similar texts the same
    text wins, then the one with most rows, then the first by code point. Texts without a word in common with any other have
    similarity 0 and no match.
    """
    old = older.select(*keys, F.struct((-F.col(rows)).alias("fewer"), F.col(text).alias("text")).alias("old"), F.col("words").alias("old_words"))
    new = newer.select(*keys, text, rows, "words").join(older.select(*keys, text, F.col(rows).alias("same_rows")), [*keys, text], "left")

    # Texts with the same words are equally similar to any other, so the preferred one stands for all.
    index = old.groupBy(*keys, "old_words").agg(F.min("old").alias("old")).select("*", F.explode("old_words").alias("word"))
    held = index.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))
    asked = new.where("same_rows IS NULL").select(*keys, "words").distinct().select("*", F.explode("words").alias("word")).join(held, [*keys, "word"], "left")
    asked = asked.groupBy(*keys, "words").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word"))).alias("rare"))

    def best(probes: DataFrame) -> DataFrame:
        similarity = F.size(F.array_intersect("words", "old_words")) / F.size(F.array_union("words", "old_words"))
        return probes.join(index, [*keys, "word"]).groupBy(*keys, "words").agg(F.min(F.struct((-similarity).alias("unlike"), "old")).alias("best"))

    first = F.get(F.filter("rare", lambda w: w["n"] > 0), F.lit(0))["word"]
    reached = best(asked.select(*keys, "words", first.alias("word"))).select(*keys, "words", (-F.col("best.unlike")).alias("reached"))
    # A text as similar as ``reached`` has at least that share of the words, so it can't lack all of these.
    enough = F.size("words") - F.ceil(F.col("reached") * F.size("words") - 1e-9).cast("int") + 1
    rare = asked.join(reached, [*keys, "words"]).select(*keys, "words", F.explode(F.slice("rare", F.lit(1), enough)).alias("rare"))
    found = best(rare.select(*keys, "words", "rare.word"))

    equal = F.col("same_rows").isNotNull()
    return new.join(found, [*keys, "words"], "left").select(
        *keys, text, rows, F.when(equal, F.col(text)).otherwise(F.col("best.old.text")).alias(f"previous_{text}"),
        F.coalesce("same_rows", -F.col("best.old.fewer")).alias(f"previous_{rows}"),
        F.when(equal, 1.0).otherwise(F.coalesce(-F.col("best.unlike"), F.lit(0.0))).alias("similarity"),
    )
