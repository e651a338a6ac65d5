"""Countries and job titles that are probably typing errors of a much more frequent answer."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from wavelens.functions.multiselect import UNSET
from wavelens.operators.quality import canonical_text
from wavelens.operators.similar import similar_texts

KEYS = ["year", "column"]


@F.pandas_udf(ArrayType(StringType()))
def _canonical_lists(lists: pd.Series) -> pd.Series:
    return lists.map(lambda own: [canonical_text(t) for t in own])


def answer_counts(fact: DataFrame) -> DataFrame:
    """(year, column, answer, respondents): rows holding each country and each title in canonical form, once per row.

    Equal lists of answers are counted before they are brought into canonical form.
    """
    given = F.explode(F.map_from_arrays(F.array(F.lit("country"), F.lit("titles")), F.array(F.array("country"), "titles"))).alias("column", "answers")
    real = F.filter("answers", lambda a: a.isNotNull() & (a != "") & (a != UNSET))
    lists = fact.select("year", given).select("year", "column", real.alias("answers")).groupBy("year", "column", "answers").agg(F.count(F.lit(1)).alias("n"))
    each = lists.select("year", "column", "n", F.explode(F.array_distinct(_canonical_lists("answers"))).alias("answer"))
    return each.where("answer <> ''").groupBy("year", "column", "answer").agg(F.sum("n").alias("respondents"))


def misspelt_answers(fact: DataFrame, edits: int = 2, times: int = 10) -> DataFrame:
    """Answers with a similar one that at least ``times`` as many rows of the same year hold, and that one as a suggestion.

    Similar answers are at most ``edits`` inserted, removed or replaced characters apart. Of several, the suggestion is the one with
    fewest edits, then most rows, then the first by code point.
    """
    counts = answer_counts(fact)
    by_name = counts.select(*KEYS, F.col("answer").alias("b"), F.col("respondents").alias("suggestion_respondents"))
    pairs = similar_texts(counts, KEYS, "answer", edits).withColumnRenamed("a", "answer").join(counts, [*KEYS, "answer"]).join(by_name, [*KEYS, "b"])
    best = F.min(F.struct("edits", (-F.col("suggestion_respondents")).alias("fewer"), F.col("b").alias("suggestion"))).alias("best")
    found = pairs.where(F.col("suggestion_respondents") >= times * F.col("respondents")).groupBy(*KEYS, "answer", "respondents").agg(best)
    return found.select(*KEYS, "answer", "respondents", "best.suggestion", (-F.col("best.fewer")).alias("suggestion_respondents"), "best.edits")
