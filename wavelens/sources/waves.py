"""Raw survey waves: naming, missing answers and types, as the load jobs store them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wavelens.functions.sqltext import ident
from wavelens.functions.text import MISSING_TOKENS, null_missing_sql, parse_decimal_sql, stored_column_name
from wavelens.plans.waves import DEFAULT_WAVES, WaveSpec, wave_by_year
from wavelens.sources.tables import read_source, store
from wavelens.session import table_path

LONG_COLUMNS = ("respondent",)


def stored_names(headers: list[str], from_csv: bool = False) -> list[str]:
    """Stored column names of exported headers, by position."""
    return [stored_column_name(h, i, from_csv) for i, h in enumerate(headers)]


def load_responses(raw: DataFrame, spec: WaveSpec, from_csv: bool = False) -> DataFrame:
    """Types one raw export: snake-case names, missing tokens as NULL, numeric columns parsed.

    Text columns keep their exact text. Column order follows the export.
    ``from_csv`` marks headers read by Spark's CSV reader (blank ones arrive as ``_c{n}``).
    """
    names = stored_names(raw.columns, from_csv)
    exprs = []
    for field, name in zip(raw.schema.fields, names):
        src = ident(field.name)
        if isinstance(field.dataType, StringType):
            e = null_missing_sql(src)
            if name in spec.double_columns:
                e = parse_decimal_sql(f"({e})")
            elif name in LONG_COLUMNS:
                e = f"TRY_CAST(({e}) AS BIGINT)"
        elif name in spec.double_columns:
            e = f"CAST({src} AS DOUBLE)"
        elif name in LONG_COLUMNS:
            e = f"CAST({src} AS BIGINT)"
        else:
            e = src
        exprs.append(f"{e} AS {ident(name)}")
    return raw.selectExpr(*exprs)


def raw_wave(spark: SparkSession, raw_dir: str, spec: WaveSpec) -> DataFrame:
    return read_source(spark, raw_dir, spec.raw_table)


def raw_equals(raw: DataFrame, stored_equals: Mapping[str, str]) -> DataFrame:
    """Keeps raw rows whose text column (by stored name) equals a value.

    For a value that is not a missing-answer token this is the same as filtering
    the loaded column, but written on the raw column it reaches the Parquet scan.
    """
    names = dict(zip(stored_names(raw.columns), raw.columns))
    for stored, value in stored_equals.items():
        if value in MISSING_TOKENS or stored not in names:
            continue
        raw = raw.where(F.col(ident(names[stored])) == value)
    return raw


def loaded_wave(spark: SparkSession, raw_dir: str, spec: WaveSpec, equals: Mapping[str, str] | None = None) -> DataFrame:
    """The wave as its load job stores it, planned lazily from the raw table.

    ``equals`` (stored column -> text) restricts the rows already at the scan.
    """
    raw = raw_wave(spark, raw_dir, spec)
    if equals:
        raw = raw_equals(raw, equals)
    return load_responses(raw, spec)


def loaded_waves(
    spark: SparkSession,
    raw_dir: str,
    waves: tuple[WaveSpec, ...] = DEFAULT_WAVES,
    fact_equals: Mapping[str, str] | None = None,
) -> dict[int, DataFrame]:
    """Loaded waves by year; ``fact_equals`` (fact column -> text) is pushed to each wave's source column."""
    out = {}
    for w in waves:
        eq = {w.sources[c]: v for c, v in (fact_equals or {}).items() if c in w.sources}
        out[w.year] = loaded_wave(spark, raw_dir, w, eq)
    return out


def store_wave(spark: SparkSession, raw_dir: str, year: int) -> DataFrame:
    """Writes ``survey_{year}_responses`` (replacing it) and returns the stored table."""
    spec = wave_by_year(year)
    path = table_path(spark, raw_dir, spec.stored_table)
    return store(spark, path, {None: loaded_wave(spark, raw_dir, spec)})


def load_responses_2017(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads the 2017 export into the typed ``survey_2017_responses`` table."""
    return store_wave(spark, raw_dir, 2017)


def load_responses_2018(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads the 2018 export into the typed ``survey_2018_responses`` table."""
    return store_wave(spark, raw_dir, 2018)


def load_responses_2019(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Loads the 2019 export into the typed ``survey_2019_responses`` table."""
    return store_wave(spark, raw_dir, 2019)
