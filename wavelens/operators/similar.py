"""Texts within two edits of each other, found by an equality join.

An edit inserts, removes or replaces a character. Texts at most ``edits`` apart have a common remainder after at most
that many characters are removed from the beginning of each, so they meet under it, and only those that meet are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of a text that are varied; more would bring up fewer pairs, from many more variants.
BEGINNING = 12


def _shorter_by_one(text: Column) -> Column:
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))


def remainders(text: Column, edits: int, beginning: int = BEGINNING) -> Column:
    """What is left of the text's beginning after up to ``edits`` of its characters are removed, without repeats."""
    found = F.array(F.substr(text, F.lit(1), F.lit(beginning)))
    for _ in range(edits):
        found = F.array_distinct(F.concat(found, F.flatten(F.transform(found, _shorter_by_one))))
    return found


def similar_texts(texts: DataFrame, keys: Sequence[str], text: str, edits: int = 2) -> DataFrame:
    """(*keys, a, b, edits): every two different texts of a group that are at most ``edits`` apart, both ways round.

    ``texts`` has each text of a group once.
    """
    index = texts.select(*keys, F.col(text).alias("text"), F.explode(remainders(F.col(text), edits)).alias("left"))
    pairs = index.withColumnRenamed("text", "a").join(index.withColumnRenamed("text", "b"), [*keys, "left"])
    pairs = pairs.where((F.col("a") != F.col("b")) & (F.abs(F.length("a") - F.length("b")) <= edits)).select(*keys, "a", "b").distinct()
    return pairs.withColumn("edits", F.levenshtein("a", "b", edits)).where("edits > 0")
