"""Rows that give almost the same answers, found by equality joins on groups of columns.

The columns are cut into short groups. Two rows that agree in nearly all columns differ in fewer groups than they have
answers in, so they share at least two of each other's rarest groups of answers, and only rows that do are compared.
One shared group would bring together most rows of a large wave, since many respondents agree in a few columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def answer_hashes(columns: list[Column]) -> Column:
    """One 64-bit hash per column, null where the row has no answer. Different answers agree with a chance of 2^-64."""
    return F.array(*[F.when(c.isNotNull(), F.xxhash64(c)) for c in columns])


def closest_rows(rows: DataFrame, least: float = 0.9, fewest: int = 10) -> DataFrame:
    """(year, respondent, closest, agreement) for every respondent whose answers another one of the year nearly repeats.

    ``rows`` has year, respondent and ``answers`` (see :func:`answer_hashes`). The agreement of two rows is the number of
    columns that both answered equally, divided by those that either answered; that of two respondents is the highest among their rows.
    ``closest`` has the highest agreement, which must reach ``least`` (above 0.5), and of several the smallest id. Rows with fewer than
    ``fewest`` answers and rows without an id take no part.
    """
    if not 0.5 < least <= 1:
        raise ValueError(f"the least agreement must be above 0.5 and at most 1, not {least}")
    answered = F.size(F.filter("answers", lambda a: a.isNotNull()))
    # Hashed once: filters on hashes of many columns would also take the optimiser very long.
    hashed = rows.select("year", "respondent", "answers").checkpoint()
    name = F.unhex(F.md5(F.array_join(F.col("answers").cast("array<string>"), ",", "-")))
    held = hashed.where(F.col("respondent").isNotNull() & (answered >= fewest)).withColumn("name", name)

    # Equal answers are one set. Its two smallest ids are all that others need to know of it.
    order = Window.partitionBy("year", "name").orderBy("respondent")
    two = held.withColumn("place", F.dense_rank().over(order)).where("place <= 2")
    second = F.max(F.when(F.col("place") == 2, F.col("respondent"))).alias("second")
    sets = two.groupBy("year", "name").agg(F.first("answers").alias("answers"), F.min("respondent").alias("first"), second).checkpoint()
    copies = held.select("year", "respondent", "name").join(sets.where("second IS NOT NULL").select("year", "name", "first", "second"), ["year", "name"]).select(
        "year", "respondent", F.when(F.col("respondent") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("closest"), F.lit(1.0).alias("agreement")
    )

    # At most ``differing`` columns may differ, each spoiling one group; groups are short enough for more than that to be answered.
    width = 8 if least == 1 else max(1, min(8, int(least / (1 - least) / 2)))
    differing = F.floor((1 - least) * F.least(F.size("answers"), F.floor(answered / least + 1e-9)) + 1e-9).cast("int")

    def part(i: Column) -> Column:
        return F.slice("answers", i * width + 1, F.lit(width))

    places = F.filter(F.sequence(F.lit(0), F.floor((F.size("answers") - 1) / width).cast("int")), lambda i: F.exists(part(i), lambda a: a.isNotNull()))
    groups = sets.select("year", "name", differing.alias("differing"), F.explode(F.transform(places, lambda i: F.xxhash64(i, part(i)))).alias("group"))
    pairs = likely_pairs(groups)

    others = sets.select("year", *[F.col(c).alias(f"other_{c}") for c in ("answers", "first", "second")], F.col("name").alias("other"))
    both = F.zip_with("answers", "other_answers", lambda a, b: F.when(a == b, 2).when(F.coalesce(a, b).isNotNull(), 1))
    compared = pairs.join(sets, ["year", "name"]).join(others, ["year", "other"]).withColumn("both", both)
    agreement = F.size(F.filter("both", lambda v: v == 2)) / F.size(F.filter("both", lambda v: v.isNotNull()))
    near = compared.withColumn("agreement", agreement).where(F.col("agreement") >= least)
    # Both ways round. Respondents with copies have found a closer one already.
    sides = F.array(*[
        F.struct(F.col(a + "first").alias("respondent"), F.col(a + "second").alias("copy"), F.col(b + "first").alias("one"), F.col(b + "second").alias("two"))
        for a, b in (("", "other_"), ("other_", ""))
    ])
    links = near.select("year", "agreement", F.explode(sides).alias("side")).select("year", "agreement", "side.*").where("copy IS NULL")
    links = links.select("year", "respondent", F.when(F.col("respondent") == F.col("one"), F.col("two")).otherwise(F.col("one")).alias("closest"), "agreement")
    best = F.min(F.struct((-F.col("agreement")).alias("unlike"), "closest")).alias("best")
    found = copies.unionByName(links.where("closest IS NOT NULL")).groupBy("year", "respondent").agg(best)
    return found.select("year", "respondent", "best.closest", (-F.col("best.unlike")).alias("agreement"))


def likely_pairs(groups: DataFrame) -> DataFrame:
    """(year, name, other): the rows to compare, which share two of each other's rarest groups. ``groups`` has year, name, differing and group."""
    common = groups.groupBy("year", "group").agg(F.count(F.lit(1)).alias("n"))
    # In the order of rarity, the first two groups that two rows share come at most ``differing`` places late in either row.
    rarest = groups.join(common, ["year", "group"]).groupBy("year", "name").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("n", "group"))), F.lit(1), F.first("differing") + 2).alias("rarest"),
        (F.count(F.lit(1)) - F.first("differing")).alias("shared"), F.first("differing").alias("differing"),
    )
    shared = F.filter("rarest", lambda g: g["n"] > 1)
    twos = F.flatten(F.transform("found", lambda a, i: F.transform(F.slice("found", i + 2, F.size("found")), lambda b: F.xxhash64(a["group"], b["group"]))))
    # Rows with few groups may share only one.
    ones = F.transform(F.filter(F.slice("rarest", F.lit(1), F.col("differing") + 1), lambda g: g["n"] > 1), lambda g: g["group"])
    keys = F.when(F.col("shared") < 2, F.concat(twos, ones)).otherwise(twos)
    probes = rarest.withColumn("found", shared).select("year", "name", F.explode(keys).alias("group"))
    return probes.join(probes.withColumnRenamed("name", "other"), ["year", "group"]).where("name < other").select("year", "name", "other").distinct()
