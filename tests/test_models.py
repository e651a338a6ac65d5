"""Learned estimates beat trivial baselines on held-out rows of made-up data with a known signal."""

from __future__ import annotations

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from wavelens.plans.models import _multi, salary_model, title_classifier
from wavelens.plans.waves import FACT_SCHEMA


def synthetic_fact(spark, n=3000):
    # Made-up respondents: analysts tend to use SQL and R; salaries depend on country and experience.
    rnd = random.Random(5)
    rows = []
    for i in range(n):
        analyst = rnd.random() < 0.3
        langs = ["SQL", "R"] if analyst and rnd.random() < 0.8 else ["Java"] if rnd.random() < 0.7 else ["SQL"]
        country = rnd.choice(["US", "DE", "IN"])
        band = rnd.choice(["0-2 years", "3-5 years", "10+ years"])
        base = {"US": 100000, "DE": 60000, "IN": 20000}[country] * {"0-2 years": 0.7, "3-5 years": 1.0, "10+ years": 1.5}[band]
        salary = None if rnd.random() < 0.2 else base * rnd.uniform(0.8, 1.2)
        titles = ["Data scientist"] if analyst else ["Web developer"]
        rows.append((2019, i, country, None, titles, band, salary, "College", None, ["Unset"], langs, ["Unset"], ["Unset"], ["Unset"], False, analyst, analyst))
    schema = ", ".join(f"{n} {t}" for n, t in FACT_SCHEMA)
    return spark.createDataFrame(rows, schema)


def test_every_token_is_kept(spark):
    data = spark.createDataFrame([(["SQL", "R"],), (["SQL"],), (["Rare"],), ([],)], "_langs array<string>")
    (stage,) = _multi(data, ["langs"])
    assert set(stage.fit(data).vocabulary) == {"SQL", "R", "Rare"}


def test_classifier_held_out(spark):
    scored = title_classifier(synthetic_fact(spark))
    held = scored.where("held_out").withColumn("label", F.col("has_analytics_title").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    assert auc > 0.8
    assert scored.count() == 3000


def test_salary_model_held_out(spark):
    est = salary_model(synthetic_fact(spark))
    held = est.where("held_out AND annual_salary_usd IS NOT NULL")
    median = held.agg(F.percentile("annual_salary_usd", 0.5)).first()[0]
    err = held.agg(
        F.avg(F.abs(F.log("annual_salary_usd") - F.log("estimated_salary_usd"))).alias("model"),
        F.avg(F.abs(F.log("annual_salary_usd") - F.log(F.lit(median)))).alias("base"),
    ).first()
    assert err.model < 0.5 * err.base
    filled = est.where("imputed").agg(F.count_if(F.col("salary_usd_filled").isNull())).first()[0]
    assert filled == 0
