"""Respondents who answered a wave more than once, also under several ids, and waves that were published more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.sqltext import ident
from wavelens.functions.text import null_missing
from wavelens.operators.agreement import answer_hashes, closest_rows
from wavelens.plans.fact import project_wave_sql
from wavelens.plans.waves import DEFAULT_WAVES, WaveSpec
from wavelens.session import checkpoint_root, table_path
from wavelens.sources.tables import read_source, store
from wavelens.sources.waves import load_responses, loaded_wave
from wavelens.streaming.tallies import submission_time

CLEAN_TABLE = "fct_clean_responses"


def latest_submissions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, set aside) rows of a raw wave, one kept row per ``Respondent``.

    Kept is the latest submission; among ties the one with most answers, then the one whose columns are greatest
    from left to right. It also tells how many ``copies`` of it and how many ``superseded`` rows there are. Set-aside
    rows stand once with their ``reason`` and number of ``rows``. Copies are counted before rows of one id meet, and only
    the greatest row of an id is held, so an id may hold any share of all rows.
    """
    columns = [F.col(ident(c)) for c in raw.columns]
    versions = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    answers = sum((null_missing(c.cast("string")).isNotNull().cast("int") for c in columns), F.lit(0))
    rank = F.struct(submission_time("SubmittedAt").alias("at"), answers.alias("answers"), F.struct(*columns).alias("row"), F.col("_n").alias("n"))
    best = versions.groupBy(F.col("Respondent").alias("_id")).agg(F.max(rank).alias("_best"), F.sum("_n").alias("_all"))
    kept = best.select("_best.row.*", (F.col("_best.n") - 1).alias("copies"), (F.col("_all") - F.col("_best.n")).alias("superseded"))
    repeated = best.where("_all > 1").select("_id", F.col("_best.row").alias("_row"))
    copy = F.struct(*columns).eqNullSafe(F.col("_row"))
    aside = versions.join(repeated, F.col("Respondent") == F.col("_id")).select(
        *columns, F.when(copy, "copy").otherwise("superseded").alias("reason"), (F.col("_n") - copy.cast("int")).alias("rows")
    )
    return kept, aside.where("rows > 0")


def clean_fact_responses(spark: SparkSession, raw_dir: str, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Builds the fact table with every respondent counted once; rows set aside go to ``quarantine/`` with their reason."""
    parts = {}
    for w in waves:
        kept, aside = latest_submissions(read_source(spark, raw_dir, w.raw_table))
        store(spark, table_path(spark, raw_dir, f"quarantine/{w.stored_table}"), {None: aside})
        parts[w.year] = load_responses(kept, w).selectExpr(*project_wave_sql(w), "copies", "superseded")
    return store(spark, table_path(spark, raw_dir, CLEAN_TABLE), parts)


def changed_respondents(old: DataFrame, new: DataFrame, key: str = "respondent") -> DataFrame:
    """Respondents whose rows differ between two loaded versions of a wave, and in which columns.

    Both versions have the same columns. All rows of an id are compared together: their order does not matter, their
    repeats do. For each id the 64-bit hashes of its values are summed, those of the old version negatively, so one
    aggregation finds the differences however many rows an id has.
    """
    def total(*columns: str) -> F.Column:
        # Hashing skips nulls, so where they stand is hashed as well.
        answers = [F.col(ident(c)) for c in columns]
        return F.sum(F.xxhash64(*answers, *[a.isNull() for a in answers]).cast("decimal(20,0)") * F.col("_side"))

    both = new.withColumn("_side", F.lit(1)).unionByName(old.withColumn("_side", F.lit(-1)))
    values = [c for c in old.columns if c != key]
    sums = both.groupBy(key).agg(
        F.count_if(F.col("_side") < 0).alias("old_rows"),
        F.count_if(F.col("_side") > 0).alias("new_rows"),
        total(*values).alias("_rows"),
        F.array(*[F.struct(F.lit(c).alias("name"), (total(c) != 0).alias("differs")) for c in values]).alias("_columns"),
    )
    status = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    changed = F.transform(F.filter("_columns", lambda c: c["differs"]), lambda c: c["name"])
    return sums.where((F.col("_rows") != 0) | (F.col("old_rows") != F.col("new_rows"))).select(
        key, status.alias("status"), "old_rows", "new_rows", F.when(status == "changed", changed).alias("changed_columns")
    )


# What a respondent doesn't answer.
NOT_ANSWERED = ("respondent", "submitted_at")


def nearly_identical_respondents(spark: SparkSession, raw_dir: str, least: float = 0.9, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Respondents whose answers another one of the wave repeats in at least a share ``least`` of all columns that either answered.

    Each stands once, with the closest other respondent and their agreement. Fewer than ten answers are too few to tell.
    """
    checkpoint_root(spark)
    parts = []
    for w in waves:
        loaded = loaded_wave(spark, raw_dir, w)
        # Adding zero makes -0.0 equal 0.0.
        answers = [F.col(ident(c)) + F.lit(0.0) if t == "double" else F.col(ident(c)) for c, t in loaded.dtypes if c not in NOT_ANSWERED]
        parts.append(loaded.select(F.lit(w.year).cast("int").alias("year"), "respondent", answer_hashes(answers).alias("answers")))
    return closest_rows(reduce(DataFrame.unionByName, parts), least)
