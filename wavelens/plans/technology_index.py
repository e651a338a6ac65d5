"""Counting respondents by any combination of technologies, from a stored bitmap index.

Fact rows are numbered and taken 64 at a time. For each technology, the index has one 64-bit number for every such block in which a
row names it, with a bit for each row that does. A further one marks the rows themselves. Filters become bit operations on these
numbers, so only the parts of the index for the technologies they mention are read.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.sqltext import ident
from wavelens.plans.fact import fact_from_raw, fact_stamps
from wavelens.plans.technologies import technologies
from wavelens.session import table_path
from wavelens.sources.tables import is_current, read_stored, store

INDEX = "technology_index"
# The entry that marks all rows of a block; no technology has an empty name.
EVERY_ROW = ""
FILTERS = (
    "'language:Corvane' and 'database:StoneDB'",
    "'language:Rook' or 'language:Lumina QL' and not 'editor:Sable'",
    "not ('database:StoneDB' or 'database:MarlinSQL' or 'database:Tundra')",
    "('language:Fennec' or 'editor:Kettle') and not 'language:Corvane' and not 'database:Cinder'",
)
PIECE = re.compile(r"\s*(?:'((?:[^']|'')*)'|([()]|\w+|\S))")
OPERATORS = {"and": "&", "or": "|", "not": "~", "(": "(", ")": ")"}


def technology_bits(fact: DataFrame) -> DataFrame:
    """The index of ``fact``: year, technology, block and bits."""
    numbered = fact.select("year", F.concat(F.array(F.lit(EVERY_ROW)), technologies()).alias("names"), F.monotonically_increasing_id().alias("row"))
    named = numbered.select("year", F.explode("names").alias("technology"), F.shiftright("row", 6).alias("block"), F.expr("shiftleft(1L, CAST(row & 63 AS INT))").alias("bit"))
    return named.groupBy("year", "technology", "block").agg(F.bit_or("bit").alias("bits"))


def read_filter(text: str) -> tuple[Column, set[str]]:
    """A filter as a bit expression over one column per technology, and the technologies it names.

    Technologies stand in single quotes, doubled inside a name; 'not' binds strongest, then 'and', then 'or'. The
    bit operators bind in the same order, so Spark reads the rest. Anything else raises a ValueError.
    """
    names, parts, complete, inside = set(), [], False, 0
    for name, word in PIECE.findall(text.strip()):
        word = word.lower()
        # A name, 'not' and '(' start a part of the filter; anything else needs a part before it.
        if word and word not in OPERATORS or complete == (word in ("", "not", "(")):
            raise ValueError(f"the filter {text!r} can't be read at {word or name!r}")
        if not word:
            name = name.replace("''", "'")
            names.add(name)
        parts.append(OPERATORS[word] if word else ident(f"has {name}"))
        complete = word in ("", ")")
        inside += (word == "(") - (word == ")")
        if inside < 0:
            break
    if inside or not complete:
        raise ValueError(f"the filter {text!r} is not complete")
    return F.expr(" ".join(parts)), names


def count_matches(index: DataFrame, filters: Sequence[str]) -> DataFrame:
    """(year, filter, respondents, share): the rows that match each filter, by its place in ``filters``."""
    read = [read_filter(text) for text in filters]
    names = sorted(set().union(*(own for _, own in read)))
    bits = {n: F.coalesce(F.bit_or(F.when(F.col("technology") == n, F.col("bits"))), F.lit(0)) for n in [EVERY_ROW, *names]}
    blocks = index.where(F.col("technology").isin(list(bits))).groupBy("year", "block").agg(*[b.alias(f"has {n}") for n, b in bits.items()])
    rows = F.col(ident(f"has {EVERY_ROW}"))
    matches = F.array(*[F.sum(F.bit_count(test.bitwiseAND(rows)).cast("long")) for test, _ in read])
    sums = blocks.groupBy("year").agg(matches.alias("matches"), F.sum(F.bit_count(rows).cast("long")).alias("all"))
    return sums.select("year", "all", F.posexplode("matches").alias("filter", "respondents")).select(
        "year", "filter", "respondents", (F.col("respondents") / F.col("all")).alias("share")
    )


def technology_filter_counts(spark: SparkSession, raw_dir: str, filters: Sequence[str] = FILTERS) -> DataFrame:
    """Per year and filter: how many respondents match it, and their share of all.

    The index is built when it is missing or the waves have changed. Unknown technologies are held by nobody.
    """
    for text in filters:
        read_filter(text)
    path, stamps = table_path(spark, raw_dir, INDEX), fact_stamps(spark, raw_dir)
    if not is_current(spark, path, {0: "|".join(stamps.values())}):
        # Sorted by name, so that a filter skips the files and pages of other technologies.
        bits = technology_bits(fact_from_raw(spark, raw_dir)).repartitionByRange("technology", "year", "block").sortWithinPartitions("technology", "year", "block")
        store(spark, path, {0: bits}, {0: "|".join(stamps.values())})
    return count_matches(read_stored(spark, path), filters)
