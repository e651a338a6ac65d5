"""Columns and answers of consecutive waves matched with each other, to find questions that were renamed and answers that were reworded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wavelens.functions.sqltext import ident
from wavelens.functions.text import null_missing_sql
from wavelens.operators.profiling import cell_text_sql
from wavelens.operators.wording import closest_wording, distinct_words
from wavelens.plans.waves import DEFAULT_WAVES, WaveSpec
from wavelens.session import checkpoint_root
from wavelens.sources.waves import loaded_wave, raw_wave


def answer_shares(raw: DataFrame) -> DataFrame:
    """(ordinal, token, share): each answer's share of all answers of its column. Several answers in a cell are split at ';'."""
    texts = [null_missing_sql(ident(f.name)) if isinstance(f.dataType, StringType) else t for f, t in zip(raw.schema.fields, cell_text_sql(raw))]
    cells = raw.selectExpr(f"inline(array({', '.join(f'named_struct("ordinal", {i}, "value", {t})' for i, t in enumerate(texts))}))")
    tokens = F.array_distinct(F.transform(F.split("value", ";"), lambda t: F.btrim(t, F.lit(" "))))
    counts = cells.select("ordinal", F.explode(tokens).alias("token")).where("token <> ''").groupBy("ordinal", "token").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("ordinal").agg(F.sum("n").alias("total"))
    return counts.join(totals, "ordinal").select("ordinal", "token", (F.col("n") / F.col("total")).alias("share"))


def match_columns(newer: DataFrame, older: DataFrame) -> DataFrame:
    """For every column of ``newer``: header, the ``previous_header`` with the most similar answers, and the similarity.

    Similarity is the overlap of the two columns' answer shares, from 0 (no answer in common; no match) to 1. Among
    equals the same header wins, then the leftmost. Pairs arise per distinct answer and column, not per respondent.
    """
    spark = newer.sparkSession
    headers = spark.createDataFrame(list(enumerate(newer.columns)), "ordinal int, header string")
    previous = spark.createDataFrame(list(enumerate(older.columns)), "old int, previous_header string")
    old = answer_shares(older).select(F.col("ordinal").alias("old"), "token", F.col("share").alias("old_share"))
    pairs = answer_shares(newer).join(old, "token").groupBy("ordinal", "old").agg(F.round(F.sum(F.least("share", "old_share")), 6).alias("similarity"))
    named = pairs.where("similarity > 0").join(previous, "old").join(headers, "ordinal")
    rank = F.struct("similarity", F.col("header") == F.col("previous_header"), -F.col("old"))
    best = named.groupBy("ordinal").agg(F.max_by(F.struct("previous_header", "similarity"), rank).alias("best"))
    return headers.join(best, "ordinal", "left").select("header", "best.previous_header", F.coalesce("best.similarity", F.lit(0.0)).alias("similarity"))


def match_wave_columns(spark: SparkSession, raw_dir: str, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Every column of each wave but the first, with the column of the wave before it whose answers are most similar."""
    ordered = sorted(waves, key=lambda w: w.year)
    found = [
        match_columns(raw_wave(spark, raw_dir, new), raw_wave(spark, raw_dir, old)).select(F.lit(new.year).cast("int").alias("year"), "*")
        for old, new in zip(ordered, ordered[1:])
    ]
    return reduce(DataFrame.unionByName, found)


# Questions whose answers are recoded or compared as texts, by fact column.
WORDED = ("company_size", "employment_status", "education_level", "years_professional_experience", "titles")


def given_answers(loaded: DataFrame, spec: WaveSpec) -> DataFrame:
    """(question, answer, respondents): rows holding each answer as exported. Titles are split, and count once per row."""
    texts = {q: F.col(ident(spec.sources[q])).cast("string") for q in WORDED}
    titles = F.filter(F.transform(F.split(texts["titles"], ";"), lambda t: F.btrim(t, F.lit(" "))), lambda t: t != "")
    lists = {q: F.array(t) for q, t in texts.items()} | {"titles": F.array_distinct(titles)}
    cells = loaded.select(F.explode(F.array(*[F.struct(F.lit(q).alias("question"), own.alias("answers")) for q, own in lists.items()])).alias("cell"))
    each = cells.select("cell.question", F.explode("cell.answers").alias("answer")).where("answer IS NOT NULL")
    return each.groupBy("question", "answer").agg(F.count(F.lit(1)).alias("respondents"))


def match_wave_answers(spark: SparkSession, raw_dir: str, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Every answer of each wave but the first, with the most similarly worded answer to the same question in the wave before it."""
    checkpoint_root(spark)
    ordered = sorted(waves, key=lambda w: w.year)
    counts = [given_answers(loaded_wave(spark, raw_dir, w), w).withColumn("wave", F.lit(i)) for i, w in enumerate(ordered)]
    answers = reduce(DataFrame.unionByName, counts).withColumn("words", distinct_words("answer")).checkpoint()
    found = closest_wording(answers.where("wave > 0"), answers.withColumn("wave", F.col("wave") + 1), ["wave", "question"], "answer", "respondents")
    year = F.get(F.array(*[F.lit(w.year).cast("int") for w in ordered]), F.col("wave")).alias("year")
    return found.select(year, *found.columns[1:])
