"""Stored survey archives: which files are archives, which members to load, and loading them.

An archive is ``survey_{id}_{year}.zip``. Zip files do not split, so each
archive is read by one task, which streams its chosen members through the
ISO-8859-2 decoder and a CSV reader. The records go to Parquet, from where the
load jobs type and store them in parallel.

Archives come as a ``binaryFile`` scan returns them: path, modificationTime and content. Large ones may
come in pieces instead, one row each, numbered from 0 in a further column ``piece``.
"""

from __future__ import annotations

import csv
import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelens.plans.waves import DEFAULT_WAVES, WaveSpec
from wavelens.session import SMALL_ROW_GROUPS, checkpoint_root, table_path
from wavelens.sources.inferred import load_inferred
from wavelens.sources.questions import dictionaries
from wavelens.sources.tables import store
from wavelens.sources.waves import load_responses

ARCHIVE_NAME = r"^survey_(.+)_([0-9]{4})\.zip\z"

# Member names loaded from an archive, exact and case-sensitive; {year} is the archive's year.
ALLOWED_MEMBERS = (
    "survey_results_public.csv",
    "survey_results_schema.csv",
    "{year} Developer Survey Results.csv",
    "{year} Developer Survey Responses.csv",
    "{year} Developer Survey Results/{year} Developer Survey Responses.csv",
)

ARCHIVE_ENCODING = "iso8859_2"
# Characters of text handed to Spark at a time while a member is read. As Python strings, short answers take several times as many bytes.
BATCH_CHARACTERS = 2 * 1024 * 1024


def file_name(path: F.Column | str) -> F.Column:
    c = F.col(path) if isinstance(path, str) else path
    return F.substring_index(c, "/", -1)


def stored_archives(listing: DataFrame) -> DataFrame:
    """(path, survey_id, year) of files named exactly ``survey_{id}_{year}.zip``; other files are skipped."""
    name = file_name("path")
    return listing.where(name.rlike(ARCHIVE_NAME)).select(
        F.col("path"),
        F.regexp_extract(name, ARCHIVE_NAME, 1).alias("survey_id"),
        F.regexp_extract(name, ARCHIVE_NAME, 2).cast("int").alias("year"),
    )


def member_kind(name: F.Column) -> F.Column:
    return F.when(name.contains("schema"), F.lit("questions")).otherwise(F.lit("responses"))


def allowed_names(year: F.Column, templates: Sequence[str] = ALLOWED_MEMBERS) -> F.Column:
    y = year.cast("string")
    return F.array(*[F.replace(F.lit(t), F.lit("{year}"), y) for t in templates])


def select_members(archives: DataFrame, members: DataFrame, templates: Sequence[str] = ALLOWED_MEMBERS) -> DataFrame:
    """Allow-listed members of accepted archives; ``chosen`` marks the last member of each kind per archive."""
    joined = members.join(archives, "path")
    ok = joined.where(F.array_contains(allowed_names(F.col("year"), templates), F.col("member_name")))
    kind = member_kind(F.col("member_name"))
    last = Window.partitionBy("path", "kind")
    return ok.withColumn("kind", kind).select(
        "path",
        "year",
        "survey_id",
        F.col("position").cast("int").alias("position"),
        "member_name",
        "kind",
        (F.col("position") == F.max("position").over(last)).alias("chosen"),
    )


def latest_members(chosen: DataFrame, archives: DataFrame) -> DataFrame:
    """For each year and kind, the chosen member of the most recently modified archive that has one (ties: greatest path).

    ``archives`` gives ``path`` and ``modificationTime``.
    """
    newest = Window.partitionBy("year", "kind").orderBy(F.col("modificationTime").desc(), F.col("path").desc())
    dated = chosen.where("chosen").join(archives.select("path", "modificationTime"), "path")
    return dated.withColumn("_r", F.row_number().over(newest)).where("_r = 1").select("path", "year", "kind", "member_name", "position")


def _files(archive_files: DataFrame) -> DataFrame:
    """(path, modificationTime) of each archive, once."""
    whole = "piece" not in archive_files.columns
    return (archive_files if whole else archive_files.where("piece = 0")).select("path", "modificationTime")


def _contents(archive_files: DataFrame) -> DataFrame:
    """(path, piece, content), with all pieces of an archive in one task and in order."""
    if "piece" not in archive_files.columns:
        return archive_files.select("path", F.lit(0).alias("piece"), "content")
    together = archive_files.select("path", "modificationTime", "piece", "content").repartition("path")
    return together.sortWithinPartitions("path", "modificationTime", "piece").select("path", "piece", "content")


def _opened(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, zipfile.ZipFile]]:
    """Each archive of a task with its path. A temporary file holds its bytes, so memory holds no more than a batch of pieces."""
    path, file = None, None
    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.piece == 0:
                if file is not None:
                    yield from _archive(path, file)
                path, file = row.path, tempfile.TemporaryFile()
            file.write(row.content)
    if file is not None:
        yield from _archive(path, file)


def _archive(path: str, file: io.BufferedRandom) -> Iterator[tuple[str, zipfile.ZipFile]]:
    with file, zipfile.ZipFile(file) as archive:
        yield path, archive


RECORD_SCHEMA = "path string, year int, kind string, record bigint, fields array<string>"


def read_members(wanted: Mapping[str, Sequence[tuple[int, int, str]]]):
    """A ``mapInPandas`` function: the CSV records of the wanted (position, year, kind) members of each archive.

    Record 0 is the header; blank lines are skipped. A task holds one batch of records.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(2**31 - 1)
        for path, archive in _opened(batches):
            for position, year, kind in wanted[path]:
                with archive.open(archive.infolist()[position]) as member:
                    text = io.TextIOWrapper(member, encoding=ARCHIVE_ENCODING, newline="")
                    for first, records in _record_batches(filter(None, csv.reader(text))):
                        yield pd.DataFrame({"path": path, "year": year, "kind": kind, "record": range(first, first + len(records)), "fields": records})

    return run


def _with_headers(wanted: Mapping[str, Sequence[tuple[int, int, str]]]):
    """A ``mapInPandas`` function: the data records of the wanted members, each with its member's header."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        header: list[str] = []
        for part in read_members(wanted)(batches):
            if part["record"].iloc[0] == 0:
                header, part = part["fields"].iloc[0], part.iloc[1:]
            yield part.assign(header=[header] * len(part))[["path", "year", "kind", "header", "fields"]]

    return run


def read_survey_archives(archive_files: DataFrame, members: DataFrame, where: str = "true") -> DataFrame:
    """The records of the chosen members of all stored archives, without loading them: path, year, kind, header and fields.

    ``archive_files`` is a ``binaryFile`` scan of the archive folder, or the same in pieces, and ``members`` lists what each archive holds. ``where`` is an SQL
    test of year and kind ('responses' or 'questions'); archives and members that it rules out aren't opened. Responses and
    questions are read by separate tasks. Fields are text exactly as in the file; nothing is trimmed, typed or taken for missing.
    """
    chosen = select_members(stored_archives(_files(archive_files)), members).where("chosen").where(where)
    kinds: dict[str, dict[str, list[tuple[int, int, str]]]] = {}
    for r in chosen.select("path", "year", "kind", "position").collect():
        kinds.setdefault(r["kind"], {})[r["path"]] = [(r["position"], r["year"], r["kind"])]
    schema = "path string, year int, kind string, header array<string>, fields array<string>"
    parts = [
        _contents(archive_files.where(F.col("path").isin(*wanted))).mapInPandas(_with_headers(wanted), schema) for _, wanted in sorted(kinds.items())
    ]
    return reduce(DataFrame.unionByName, parts) if parts else archive_files.sparkSession.createDataFrame([], schema)


def _record_batches(records: Iterator[list[str]]) -> Iterator[tuple[int, list[list[str]]]]:
    """(number of the first record, records) in batches of about BATCH_CHARACTERS."""
    first, held, size = 0, [], 0
    for record in records:
        held.append(record)
        size += sum(map(len, record)) + len(record)
        if size >= BATCH_CHARACTERS:
            yield first, held
            first, held, size = first + len(held), [], 0
    if held:
        yield first, held


def _unique_headers(headers: Sequence[str]) -> list[str]:
    """Repeated headers (in any case) get their position appended, so that each names one column."""
    lower = [h.lower() for h in headers]
    return [f"{h}{i}" if lower.count(h.lower()) > 1 and h.strip() else h or f"Unnamed: {i}" for i, h in enumerate(headers)]


MEMBER_SCHEMA = "path string, position int, member_name string, compressed_length bigint, uncompressed_length bigint"


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for path, archive in _opened(batches):
        out = [(path, i, info.filename, info.compress_size, info.file_size) for i, info in enumerate(archive.infolist())]
        yield pd.DataFrame(out, columns=["path", "position", "member_name", "compressed_length", "uncompressed_length"]).astype(
            {"position": "int32"}
        )


def archive_members(archive_files: DataFrame) -> DataFrame:
    """The member directory of each archive (path, position, member_name, sizes), one task per archive."""
    return _contents(archive_files).mapInPandas(_list_members, MEMBER_SCHEMA)


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """``binaryFile`` scan of the archive folder (only names ending in .zip)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)


def load_archives(
    spark: SparkSession,
    archive_files: DataFrame,
    namespace_dir: str,
    members: DataFrame | None = None,
    waves: tuple[WaveSpec, ...] = DEFAULT_WAVES,
) -> DataFrame:
    """Loads the stored archives into one ``survey_{year}_responses`` and one ``survey_{year}_questions`` table per year.

    ``archive_files`` is a ``binaryFile`` scan (path, modificationTime,
    content) of the archive folder, or the same in pieces; ``members`` lists each archive's members
    and is read from the archives when not given. When several archives of a year
    have a member of one kind, that of the most recently modified archive is loaded.
    Years without a specification in ``waves`` get inferred types. Fields beyond the header are ignored and
    absent ones are missing. The tables are stored under ``archives/``, apart from those of the normal load.
    Returns one row per written table.
    """
    if members is None:
        members = archive_members(archive_files)
    files = _files(archive_files)
    chosen = select_members(stored_archives(files), members)
    # At most two members a year, so the list of them is small and the archives need no join.
    wanted: dict[str, list[tuple[int, int, str]]] = {}
    for r in latest_members(chosen, files).collect():
        wanted.setdefault(r["path"], []).append((r["position"], r["year"], r["kind"]))
    folder = f"{checkpoint_root(spark)}/archive-records/{uuid.uuid4().hex}"
    records = _contents(archive_files.where(F.col("path").isin(*wanted))).mapInPandas(read_members(wanted), RECORD_SCHEMA)
    records.write.options(**SMALL_ROW_GROUPS).partitionBy("kind", "year").parquet(folder)
    records = spark.read.schema(RECORD_SCHEMA).parquet(folder)

    specs = {w.year: w for w in waves}
    results = []
    for head in records.where("record = 0").orderBy("year", F.desc("kind")).collect():
        year, kind = head["year"], head["kind"]
        rows = records.where((F.col("kind") == kind) & (F.col("year") == year) & (F.col("record") > 0))
        if kind == "questions":
            loaded = dictionaries(
                rows.select("year", (F.col("record") - 1).alias("ordinal"), F.get("fields", F.lit(0)).alias("column"), F.get("fields", F.lit(1)).alias("question_text"))
            )
        else:
            raw = rows.select(*[F.get("fields", F.lit(i)).alias(h) for i, h in enumerate(_unique_headers(head["fields"]))])
            loaded = load_responses(raw, specs[year]) if year in specs else load_inferred(raw)
        name = f"survey_{year}_{kind}"
        stored = store(spark, table_path(spark, namespace_dir, f"archives/{name}"), {None: loaded})
        results.append((name, year, kind, head["path"], stored.count(), len(stored.columns)))
    return spark.createDataFrame(results, "table_name string, year int, kind string, path string, rows bigint, columns int")
