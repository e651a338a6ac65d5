"""Rebuilding every stored table in one run: typed responses, question dictionaries, fact table and column profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.sqltext import ident
from wavelens.plans.fact import FACT_TABLE, fact_stamps, project_wave
from wavelens.plans.profile import METADATA_TABLE, paired_dictionaries, profile_stamps
from wavelens.operators.profiling import profile_table
from wavelens.plans.waves import DEFAULT_WAVES, WaveSpec
from wavelens.session import warehouse_path
from wavelens.sources.questions import read_dictionaries
from wavelens.sources.tables import publish, read_together


def row_counts(table: DataFrame) -> DataFrame:
    """One row: the table's ``rows`` and ``distinct_rows``, nulls being equal.

    Rows are counted by a hash of all columns. Whole rows are compared only where several share one.
    """
    hashed = table.withColumn("_hash", F.xxhash64(*[F.col(ident(c)) for c in table.columns]))
    counts = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    alone = counts.agg(F.sum("_n").alias("rows"), F.count_if(F.col("_n") == 1).alias("distinct_rows"))
    repeated = hashed.join(counts.where("_n > 1").select("_hash"), "_hash", "left_semi").distinct()
    both = alone.unionByName(repeated.agg(F.lit(0).cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")))
    return both.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.sum("distinct_rows").alias("distinct_rows"))


def rebuild_warehouse(spark: SparkSession, raw_dir: str, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Builds all stored tables from the raw ones and publishes them together; returns one row per table with its numbers of rows.

    A run that stops or fails leaves the old tables. A question dictionary that doesn't fit its wave fails the run before
    anything is written. Read several tables with :func:`~wavelens.sources.tables.read_together` to get them from one build.
    """
    pairs = paired_dictionaries(spark, raw_dir, list(waves))
    asked = read_dictionaries(spark, raw_dir)
    years = sorted(r["year"] for r in asked.select("year").distinct().collect())
    tables = {w.stored_table: {None: pairs[w.year][0]} for w in waves}
    tables |= {f"survey_{year}_questions": {None: asked.where(F.col("year") == year)} for year in years}
    tables[FACT_TABLE] = {w.year: project_wave(pairs[w.year][0], w) for w in waves}
    tables[METADATA_TABLE] = {year: profile_table(loaded, "respondent", questions, year) for year, (loaded, questions) in pairs.items()}
    stamps = {FACT_TABLE: fact_stamps(spark, raw_dir, waves), METADATA_TABLE: profile_stamps(spark, raw_dir, list(waves))}
    warehouse = warehouse_path(spark, raw_dir)
    publish(spark, warehouse, tables, stamps)

    of_year = {w.stored_table: w.year for w in waves} | {f"survey_{year}_questions": year for year in years}
    listed = [
        row_counts(table).select(F.lit(name).alias("table_name"), F.lit(of_year.get(name)).cast("int").alias("year"), "rows", "distinct_rows")
        for name, table in read_together(spark, warehouse, list(tables)).items()
    ]
    return reduce(DataFrame.unionByName, listed)
