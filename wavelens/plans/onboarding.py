"""Adding a survey wave that no preset covers, from a specification that the caller passes in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavelens.operators.profiling import profile_table
from wavelens.plans.fact import FACT_TABLE, project_wave, stored_fact
from wavelens.plans.profile import METADATA_TABLE, DictionaryMismatch, metadata
from wavelens.plans.waves import FACT_COLUMNS, WaveSpec
from wavelens.session import table_path
from wavelens.sources.questions import dictionaries
from wavelens.sources.tables import read_stored, store
from wavelens.sources.waves import load_responses


def onboard_wave(spark: SparkSession, raw_dir: str, responses: DataFrame, questions: DataFrame, spec: WaveSpec) -> DataFrame:
    """Loads one more wave, adds it to the stored fact table and column profile, and returns the fact table.

    ``responses`` is the raw export, ``questions`` its dictionary (``year``, ``ordinal``, ``column``,
    ``question_text``). The stored tables of ``raw_dir`` are built first when they are missing; other
    years stay as they are, and adding a wave again replaces it.
    """
    width, length = len(responses.columns), questions.count()
    if width != length:
        raise DictionaryMismatch(f"year {spec.year}: the question dictionary has {length} rows but the responses table has {width} columns")
    stored_fact(spark, raw_dir)
    metadata(spark, raw_dir)
    loaded = store(spark, table_path(spark, raw_dir, spec.stored_table), {None: load_responses(responses, spec)})
    asked = store(spark, table_path(spark, raw_dir, spec.questions_table), {None: dictionaries(questions)})
    profile = profile_table(loaded, "respondent", asked.select("ordinal", "column_name", "question_text"), spec.year)
    store(spark, table_path(spark, raw_dir, METADATA_TABLE), {spec.year: profile}, whole=False)
    store(spark, table_path(spark, raw_dir, FACT_TABLE), {spec.year: project_wave(loaded, spec)}, whole=False)
    return read_stored(spark, table_path(spark, raw_dir, FACT_TABLE)).select(*FACT_COLUMNS)
