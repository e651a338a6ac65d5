"""Raw and stored tables. Stored tables are replaced whole or by year, without disturbing their readers."""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


# Inferred schemas of local raw files, keyed by path, size and modification time, so planning a
# job does not read the same Parquet footers again; a changed file gets a new key.
_SCHEMAS: dict[tuple, StructType] = {}


def _stamp(path: str) -> tuple | None:
    """(path, bytes, newest modification) of a local file or folder of data files; None when unknown."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" in local:
        return None
    if os.path.isfile(local):
        st = os.stat(local)
        return (os.path.abspath(local), st.st_size, st.st_mtime_ns)
    if os.path.isdir(local):
        size, newest, count = 0, 0, 0
        for root, dirs, files in os.walk(local):
            dirs[:] = [d for d in dirs if not d.startswith((".", "_"))]
            for f in files:
                if f.startswith((".", "_")):
                    continue
                st = os.stat(os.path.join(root, f))
                size, newest, count = size + st.st_size, max(newest, st.st_mtime_ns), count + 1
        return (os.path.abspath(local), size, f"{newest}.{count}")
    return None


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scans raw table ``name`` (``{folder}/{name}.parquet``)."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    key = _stamp(path)
    if key is not None and key in _SCHEMAS:
        return spark.read.schema(_SCHEMAS[key]).parquet(path)
    df = spark.read.parquet(path)
    if key is not None:
        _SCHEMAS[key] = df.schema
    return df


# Version of the stored-table layout and rules; stored tables written under another version are rebuilt.
STORAGE_VERSION = "3"
RECORD = "table string, part long, folder string, columns string, stamp string, whole boolean, at long"
WRITERS = 4

# Folders of rows that this process made, with the time of their making; only these are ever deleted.
_MADE: dict[str, int] = {}


def publish(
    spark: SparkSession,
    warehouse: str,
    tables: Mapping[str, Mapping[int | None, DataFrame]],
    stamps: Mapping[str, Mapping[int, str]] | None = None,
    whole: bool = True,
    at: int | None = None,
) -> None:
    """Stores the parts of each table (by year, or a single one under None) in ``warehouse`` and makes all of them readable at once.

    Rows always go to new folders, several at a time. One small record file then names the folders of all these tables, and
    readers follow the latest records. So a run that stops early changes nothing, jobs that overlap each leave complete
    tables, and results that are still being read keep their files. ``whole`` starts the tables anew; otherwise their
    other parts stay. ``at`` is the time of the new versions, now by default.
    """
    parts = [(table, part, df, f"{warehouse}/{table}/rows/{uuid.uuid4().hex}") for table, own in tables.items() for part, df in own.items()]

    def write(df: DataFrame, folder: str) -> None:
        _MADE[folder] = at or time.time_ns()
        df.write.parquet(folder)

    with ThreadPoolExecutor(WRITERS) as pool:
        tasks = [pool.submit(inheritable_thread_target(spark)(write), df, folder) for _, _, df, folder in parts]
        try:
            for task in tasks:
                task.result()
        except BaseException:
            pool.shutdown(cancel_futures=True)
            raise
    at = at or time.time_ns()
    rows = [(table, part, folder, df.schema.json(), (stamps or {}).get(table, {}).get(part), whole, at) for table, part, df, folder in parts]
    write_record(spark, f"{warehouse}/records", rows, RECORD, at)


def write_record(spark: SparkSession, folder: str, rows: list[tuple], schema: str, at: int) -> None:
    """Adds one file of ``rows`` to ``folder``; it appears whole or not at all."""
    spark.createDataFrame(rows, schema).coalesce(1).write.json(f"{folder}/{at}-{uuid.uuid4().hex}")


def read_records(spark: SparkSession, folder: str, schema: str) -> list[Row]:
    """The rows of all files in ``folder``, none when nothing was written there."""
    try:
        return spark.read.schema(schema).json(f"{folder}/*").collect()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return []


def parts_at(records: Sequence[Row]) -> dict[int | None, Row]:
    """The latest record of each part, given all records of one table up to some time."""
    records = sorted(records, key=lambda r: (r["at"], r["folder"]))
    begun = max((r["at"] for r in records if r["whole"]), default=0)
    last = [r for r in records if r["at"] == begun and r["whole"]]
    # Of two jobs that start the table anew in the same instant, all parts of each are complete.
    return {r["part"]: r for r in [*last, *(r for r in records if r["at"] > begun)]}


def read_parts(spark: SparkSession, parts: Mapping[int | None, Row]) -> DataFrame:
    """The rows that the records of a table's parts name, in order of the parts."""
    tables = [spark.read.schema(StructType.fromJson(json.loads(r["columns"]))).parquet(r["folder"]) for _, r in sorted(parts.items(), key=lambda p: p[0] or 0)]
    return reduce(DataFrame.unionByName, tables)


def read_together(spark: SparkSession, warehouse: str, tables: Sequence[str]) -> dict[str, DataFrame]:
    """Several stored tables as they were at one time: all from before or all from after anything published meanwhile."""
    records = read_records(spark, f"{warehouse}/records", RECORD)
    parts = {table: parts_at([r for r in records if r["table"] == table]) for table in tables}
    missing = [table for table in tables if not parts[table]]
    if missing:
        raise FileNotFoundError(f"nothing is stored in {warehouse} under {missing}")
    return {table: read_parts(spark, own) for table, own in parts.items()}


def store(spark: SparkSession, path: str, parts: Mapping[int | None, DataFrame], stamps: Mapping[int, str] | None = None, whole: bool = True) -> DataFrame:
    """Publishes a single table, ``path`` being its warehouse and name, and returns it read back."""
    warehouse, table = os.path.split(path)
    publish(spark, warehouse, {table: parts}, {table: stamps or {}}, whole)
    return read_stored(spark, path)


def current_parts(spark: SparkSession, path: str) -> dict[int | None, Row]:
    """The latest record of each part of a stored table; none when it was never stored."""
    warehouse, table = os.path.split(path)
    return parts_at([r for r in read_records(spark, f"{warehouse}/records", RECORD) if r["table"] == table])


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored table at ``path``, its parts in order."""
    warehouse, table = os.path.split(path)
    return read_together(spark, warehouse, [table])[table]


def source_stamps(spark: SparkSession, folder: str, names: Mapping[int, Sequence[str]]) -> dict[int, str]:
    """For each part, what it is built from: the storage version, and the size and time of its raw tables' files on any storage."""
    files = [
        spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{name}.parquet").agg(
            F.lit(name).alias("name"), F.concat_ws(":", F.count(F.lit(1)), F.sum("length"), F.max("modificationTime").cast("double")).alias("seen")
        )
        for name in dict.fromkeys(n for own in names.values() for n in own)
    ]
    seen = {r["name"]: r["seen"] for r in reduce(DataFrame.unionByName, files).collect()} if files else {}
    return {part: "|".join([STORAGE_VERSION, *(f"{n}:{seen[n]}" for n in own)]) for part, own in names.items()}


def is_current(spark: SparkSession, path: str, stamps: Mapping[int, str]) -> bool:
    """True when the stored table has these parts, built from the same inputs by the same storage version. It may have others."""
    stored = {p: r["stamp"] for p, r in current_parts(spark, path).items()}
    return all(stored.get(p) == stamp for p, stamp in stamps.items())
