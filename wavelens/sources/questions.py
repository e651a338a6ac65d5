"""Question dictionaries: one row per response column of a wave, in column order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.text import snake_case
from wavelens.session import table_path
from wavelens.sources.tables import read_source, store

QUESTIONS_SOURCE = "wave_questions"


def dictionaries(raw_questions: DataFrame) -> DataFrame:
    """Dictionary rows with snake-case column names; ``ordinal`` keeps the row position.

    Input columns: ``year``, ``ordinal``, ``column``, ``question_text``.
    """
    return raw_questions.select(
        F.col("year").cast("int").alias("year"),
        F.col("ordinal").cast("int").alias("ordinal"),
        snake_case(F.col("column")).alias("column_name"),
        F.col("question_text").cast("string").alias("question_text"),
    )


def read_dictionaries(spark: SparkSession, raw_dir: str) -> DataFrame:
    return dictionaries(read_source(spark, raw_dir, QUESTIONS_SOURCE))


def load_question_dictionaries(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Writes one ``survey_{year}_questions`` table per dictionary year (replacing each) and returns all rows.

    The list of years comes from the dictionary table, whose size is fixed by the
    number of questions, not by the number of responses.
    """
    rows = read_dictionaries(spark, raw_dir)
    years = sorted(r["year"] for r in rows.select("year").distinct().collect())
    written = None
    for year in years:
        path = table_path(spark, raw_dir, f"survey_{year}_questions")
        back = store(spark, path, {None: rows.where(F.col("year") == year)}).select("year", "ordinal", "column_name", "question_text")
        written = back if written is None else written.unionByName(back)
    if written is None:
        return rows.limit(0)
    return written
