"""Technologies that respondents use together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelens.functions.multiselect import token_set
from wavelens.operators.frequent_sets import frequent_sets
from wavelens.session import checkpoint_root

KINDS = {"language": "development_languages_used", "database": "databases_used", "editor": "development_environments"}
RESULT = "year int, technologies array<string>, respondents bigint, share double, lift double"


def technologies_used_together(fact: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Per year: every set of two or more technologies that at least ``min_share`` of all respondents use together.

    ``lift`` compares a set's share with what it would be if its technologies were used independently. Sets grow from
    technologies that reach the share alone, and no set below the share is listed.
    """
    checkpoint_root(fact.sparkSession)
    rows = {r["year"]: r["count"] for r in fact.where("year IS NOT NULL").groupBy("year").count().collect()}
    least = {year: _fewest(n, min_share) for year, n in rows.items()}
    used = fact.where("year IS NOT NULL").select("year", technologies().alias("items"))
    # Few technologies reach the share alone: at most those a respondent uses on average, divided by it.
    enough = F.coalesce(*[F.when(F.col("year") == year, F.lit(n)) for year, n in least.items()]) if least else F.lit(1)
    alone = used.select("year", F.explode("items").alias("item")).groupBy("year", "item").count().where(F.col("count") >= enough).collect()
    names = sorted({r["item"] for r in alone})
    if not names:
        return fact.sparkSession.createDataFrame([], RESULT)

    listed = F.array(*map(F.lit, names))
    places = F.transform("items", lambda t: F.array_position(listed, t).cast("int") - 1)
    numbered = used.select("year", F.coalesce(F.filter(places, lambda i: i >= 0), F.array().cast("array<int>")).alias("items"))
    shares = {(r["year"], r["item"]): r["count"] / rows[r["year"]] for r in alone}
    by_year = F.create_map(*[c for y in rows for c in (F.lit(y), F.array(*[F.lit(shares.get((y, t), 0.0)) for t in names]))])
    total = F.create_map(*[F.lit(v) for pair in rows.items() for v in pair])
    together = frequent_sets(numbered, len(names), rows, least).select("*", (F.col("n") / total[F.col("year")]).alias("share"), by_year[F.col("year")].alias("alone"))
    chance = F.aggregate("items", F.lit(1.0), lambda product, i: product * F.get("alone", i))
    return together.select("year", F.transform("items", lambda i: F.get(listed, i)).alias("technologies"), F.col("n").alias("respondents"), "share", (F.col("share") / chance).alias("lift"))


def _fewest(rows: int, min_share: float) -> int:
    """The smallest number of respondents, at least one, that is ``min_share`` of ``rows``."""
    least = max(1, int(min_share * rows))
    return least + (least / rows < min_share)


def technologies() -> Column:
    """The languages, databases and editors of a fact row, as in 'language:Python', each once."""
    return F.concat(*(_named(kind, column) for kind, column in KINDS.items()))


def _named(kind: str, column: str) -> Column:
    return F.transform(token_set(column), lambda t: F.concat(F.lit(f"{kind}:"), t))
