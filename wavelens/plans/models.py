"""Learned estimates over the fact table, with Spark ML pipelines.

Both jobs split respondents deterministically by a hash of (year, respondent),
so repeated rows of one respondent never straddle training and held-out data,
fit on the training side, and score every fact row. Multi-select answers become
sparse indicator vectors (CountVectorizer, binary); single answers are indexed
and one-hot encoded with unseen and missing values kept as their own level.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.multiselect import token_set
from wavelens.plans.fact import fact_from_raw

HOLDOUT_PERCENT = 20


def holdout_flag(percent: int = HOLDOUT_PERCENT) -> F.Column:
    """True for the held-out share of respondents, decided by a hash of (year, respondent)."""
    return F.pmod(F.xxhash64("year", "respondent"), F.lit(100)) < percent


def _categorical(cols: list[str]) -> list:
    stages = []
    for c in cols:
        stages.append(StringIndexer(inputCol=f"_{c}", outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
    return stages


def _multi(data: DataFrame, cols: list[str]) -> list:
    """Indicators of every token in ``data``, those held by a single respondent included."""
    tokens = data.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(f"_{c}").alias("t")) for c in cols])).alias("s"))
    sizes = dict(tokens.select("s.c", F.explode("s.t").alias("t")).groupBy("c").agg(F.count_distinct("t")).collect())
    return [CountVectorizer(inputCol=f"_{c}", outputCol=f"{c}_vec", binary=True, vocabSize=max(sizes.get(c, 0), 1)) for c in cols]


def _features(fact: DataFrame, target: str, categorical: list[str], multi: list[str]) -> DataFrame:
    return fact.withColumn("year_text", F.col("year").cast("string")).select(
        "year",
        "respondent",
        target,
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(f"_{c}") for c in categorical],
        *[token_set(c).alias(f"_{c}") for c in multi],
    )


CLASSIFIER_CATEGORICAL = ["education_level", "years_professional_experience", "year_text"]
CLASSIFIER_MULTI = ["development_languages_used", "databases_used"]


def title_classifier(fact: DataFrame) -> DataFrame:
    """Scores every fact row with the probability of holding an analytics title."""
    data = _features(fact, "has_analytics_title", CLASSIFIER_CATEGORICAL, CLASSIFIER_MULTI)
    data = data.withColumn("held_out", holdout_flag()).withColumn("label", F.col("has_analytics_title").cast("double"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    train = data.where(~F.col("held_out"))
    stages = _categorical(CLASSIFIER_CATEGORICAL) + _multi(train, CLASSIFIER_MULTI)
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in CLASSIFIER_CATEGORICAL + CLASSIFIER_MULTI], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    model = Pipeline(stages=stages).fit(train)
    data.unpersist()
    scored = model.transform(data)
    return scored.select(
        "year",
        "respondent",
        "has_analytics_title",
        vector_to_array("probability")[1].alias("score"),
        (F.col("prediction") == 1.0).alias("predicted"),
        "held_out",
    )


SALARY_CATEGORICAL = ["country", "years_professional_experience", "education_level", "year_text"]
SALARY_MULTI = ["titles"]


def salary_model(fact: DataFrame) -> DataFrame:
    """Estimates annual USD salary (fitted on log scale) for every fact row; fills the blanks."""
    data = _features(fact, "annual_salary_usd", SALARY_CATEGORICAL, SALARY_MULTI).withColumn("held_out", holdout_flag())
    data = data.withColumn("label", F.log1p(F.greatest(F.col("annual_salary_usd"), F.lit(0.0))))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    train = data.where(~F.col("held_out") & F.col("annual_salary_usd").isNotNull())
    stages = _categorical(SALARY_CATEGORICAL) + _multi(train, SALARY_MULTI)
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in SALARY_CATEGORICAL + SALARY_MULTI], outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0, maxIter=50))
    model = Pipeline(stages=stages).fit(train)
    data.unpersist()
    scored = model.transform(data)
    estimate = F.expm1(F.col("prediction"))
    return scored.select(
        "year",
        "respondent",
        "annual_salary_usd",
        estimate.alias("estimated_salary_usd"),
        F.coalesce("annual_salary_usd", estimate).alias("salary_usd_filled"),
        F.col("annual_salary_usd").isNull().alias("imputed"),
        "held_out",
    )


def analytics_title_classifier(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Learns who holds an analytics title from languages, databases, education and experience; scores everyone."""
    return title_classifier(fact_from_raw(spark, raw_dir))


def salary_estimate_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Learns salary from country, experience, education and titles; estimates it where it was left blank."""
    return salary_model(fact_from_raw(spark, raw_dir))
