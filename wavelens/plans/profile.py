"""The column profile of every loaded wave (the ``metadata`` table) and its upkeep."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.operators.profiling import approx_column_distinct, profile_table
from wavelens.plans.waves import DEFAULT_WAVES, WaveSpec
from wavelens.session import table_path
from wavelens.sources.questions import read_dictionaries
from wavelens.sources.tables import current_parts, is_current, read_stored, source_stamps, store
from wavelens.sources.waves import loaded_wave

METADATA_TABLE = "metadata"
PROFILE_COLUMNS = (
    "year", "column_name", "question_text", "nulls", "uniques", "response_1", "response_2", "response_3",
)


class DictionaryMismatch(ValueError):
    """A wave's question dictionary does not have one row per response column."""


def _waves_since(since: int, waves: tuple[WaveSpec, ...]) -> list[WaveSpec]:
    return [w for w in waves if w.year >= since]


def paired_dictionaries(spark: SparkSession, raw_dir: str, waves: list[WaveSpec]) -> dict[int, tuple[DataFrame, DataFrame]]:
    """Loaded wave and its dictionary for each wave, after checking they pair by position."""
    dicts = read_dictionaries(spark, raw_dir)
    sizes = {r["year"]: r["n"] for r in dicts.groupBy("year").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = {}
    for w in waves:
        loaded = loaded_wave(spark, raw_dir, w)
        width = len(loaded.columns)
        if sizes.get(w.year, 0) != width:
            raise DictionaryMismatch(
                f"year {w.year}: the question dictionary has {sizes.get(w.year, 0)} rows "
                f"but the responses table has {width} columns"
            )
        out[w.year] = (loaded, dicts.where(F.col("year") == w.year).select("ordinal", "column_name", "question_text"))
    return out


def wave_profiles(spark: SparkSession, raw_dir: str, since: int = 2017, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Profile rows of every wave since ``since`` (not stored)."""
    pairs = paired_dictionaries(spark, raw_dir, _waves_since(since, waves))
    parts = [profile_table(loaded, "respondent", d, year) for year, (loaded, d) in pairs.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def profile_stamps(spark: SparkSession, raw_dir: str, waves: list[WaveSpec]) -> dict[int, str]:
    return source_stamps(spark, raw_dir, {w.year: [w.raw_table, "wave_questions"] for w in waves})


def _store_profile(spark: SparkSession, raw_dir: str, waves: list[WaveSpec], whole: bool) -> DataFrame:
    pairs = paired_dictionaries(spark, raw_dir, waves)
    parts = {year: profile_table(loaded, "respondent", d, year) for year, (loaded, d) in pairs.items()}
    stamps = profile_stamps(spark, raw_dir, waves)
    return store(spark, table_path(spark, raw_dir, METADATA_TABLE), parts, stamps, whole).select(*PROFILE_COLUMNS)


def profile_waves(spark: SparkSession, raw_dir: str, since: int = 2017, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Profiles every raw column of each wave since ``since`` and replaces the stored ``metadata`` table.

    Fails with :class:`DictionaryMismatch` naming the year when a dictionary
    does not have one row per response column.
    """
    return _store_profile(spark, raw_dir, _waves_since(since, waves), whole=True)


def refresh_wave_profile(spark: SparkSession, raw_dir: str, year: int = 2019, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Recomputes one year's profile rows and replaces only those in the stored table. Fails for a year that ``waves`` doesn't describe."""
    if year not in {w.year for w in waves}:
        raise ValueError(f"no specification describes the wave of {year}")
    if not current_parts(spark, table_path(spark, raw_dir, METADATA_TABLE)):
        return profile_waves(spark, raw_dir, waves=waves)
    return _store_profile(spark, raw_dir, [w for w in waves if w.year == year], whole=False)


def metadata(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The stored column profile; the profiling job runs first when it is missing or was built from other inputs."""
    path = table_path(spark, raw_dir, METADATA_TABLE)
    if is_current(spark, path, profile_stamps(spark, raw_dir, list(DEFAULT_WAVES))):
        return read_stored(spark, path).select(*PROFILE_COLUMNS)
    return profile_waves(spark, raw_dir)


def approx_profile_distinct(spark: SparkSession, raw_dir: str, since: int = 2017) -> DataFrame:
    """Estimated distinct non-null answers per column (HyperLogLog++, about 1% error), one pass per wave."""
    pairs = paired_dictionaries(spark, raw_dir, _waves_since(since, DEFAULT_WAVES))
    parts = [
        d.join(approx_column_distinct(loaded), "ordinal", "left").select(
            F.lit(year).cast("int").alias("year"), "column_name", F.coalesce("approx_uniques", F.lit(0.0)).alias("approx_uniques")
        )
        for year, (loaded, d) in pairs.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)
