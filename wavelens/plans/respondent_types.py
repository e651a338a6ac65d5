"""A few types of respondents by the technologies they use together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.operators.latent_classes import Classes, fit_classes, held_matrix
from wavelens.plans.fact import fact_from_raw
from wavelens.plans.technologies import technologies
from wavelens.session import table_path
from wavelens.sources.tables import store

TYPES = 5
RATES = "type int, share double, technology string, rate double"
RESULT = "year int, respondent bigint, type int, probabilities array<double>"


def _probabilities(classes: Classes, items: int):
    @F.pandas_udf("array<double>")
    def of(sets: pd.Series) -> pd.Series:
        return pd.Series(list(classes.probabilities(held_matrix(sets, items))[0][0]))

    return of


def respondent_types(spark: SparkSession, raw_dir: str, types: int = TYPES) -> DataFrame:
    """Every fact row with the probability of each type, and the likeliest type; the types are stored as ``respondent_types``.

    Types are numbered by how many respondents they hold. Rows without technologies have neither type nor probabilities. The
    stored table has each type's share and its rate for every technology.
    """
    used = fact_from_raw(spark, raw_dir).select("year", "respondent", F.array_sort(technologies()).alias("held"))
    return classify(spark, table_path(spark, raw_dir, "respondent_types"), used, types)


def classify(spark: SparkSession, path: str, used: DataFrame, types: int = TYPES) -> DataFrame:
    """:func:`respondent_types` for rows of year, respondent and ``held`` (a sorted array without repeats), storing the types at ``path``."""
    counted = used.where(F.size("held") > 0).groupBy("held").agg(F.count(F.lit(1)).alias("n"))
    names = [r["name"] for r in used.select(F.explode("held").alias("name")).distinct().orderBy("name").collect()]
    if not names:
        return used.select("year", "respondent", F.lit(None).cast("int").alias("type"), F.lit(None).cast("array<double>").alias("probabilities"))
    place = F.create_map(*[part for i, n in enumerate(names) for part in (F.lit(n), F.lit(i))])
    sets = store(spark, f"{path}_sets", {None: counted.select("held", F.transform("held", lambda t: place[t]).alias("items"), "n")})
    fit, _ = fit_classes(sets.select("items", "n"), len(names), types)
    known = sets.select("held", _probabilities(fit, len(names))("items").alias("probabilities"), "n")

    # The order of the types follows the probabilities given out.
    sums = known.select("n", F.posexplode("probabilities").alias("place", "p")).groupBy("place").agg(F.sum(F.col("n") * F.col("p")).alias("size")).toPandas()
    order = sums.sort_values(["size", "place"], ascending=[False, True])["place"].to_numpy()
    ordered = F.transform(F.array(*[F.lit(int(i)) for i in order]), lambda i: F.get("probabilities", i))
    likeliest = F.array_position(ordered, F.array_max(ordered)).cast("int")
    rates = [(t, float(fit.shares[0, i]), name, float(r)) for t, i in enumerate(order, 1) for name, r in zip(names, np.asarray(fit.rates[0, i]))]
    store(spark, path, {None: spark.createDataFrame(rates, RATES)})
    typed = known.select("held", likeliest.alias("type"), ordered.alias("probabilities"))
    return used.join(typed, "held", "left").select("year", "respondent", "type", "probabilities")
