"""Running tallies over raw waves read as streams.

Each wave's export folder is a file stream; rows are typed as the load jobs
type them, aggregated with Structured Streaming state, and every micro-batch
emits the groups it changed into a changelog (see :mod:`wavelens.streaming.sinks`).
Progress lives in the stream's checkpoint, so a restarted job resumes after the
last committed batch: no row is lost or counted twice.

No watermark is set: late submissions must still count, and the state is one
row per group (wave and country, or wave and hour), which grows with the number
of countries or calendar hours, not with the number of responses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelens.functions.recode import flag_any_of_sql
from wavelens.plans.fact import title_array_sql
from wavelens.plans.waves import DEFAULT_WAVES, WaveSpec
from wavelens.session import table_path
from wavelens.sources.tables import read_source
from wavelens.sources.waves import load_responses
from wavelens.streaming.sinks import latest_rows, update_changelog

SUBMITTED_FORMAT = "yyyy-MM-dd HH:mm:ssX"
SUBMITTED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def wave_stream(spark: SparkSession, raw_dir: str, spec: WaveSpec, files_per_batch: int = 1000) -> DataFrame:
    """The raw export of one wave as a stream of typed rows.

    The wave is ``{raw_dir}/{table}.parquet``: either one file (picked out of the
    folder by name) or a folder of part files, read ``files_per_batch`` at a time.
    """
    schema = read_source(spark, raw_dir, spec.raw_table).schema
    path = f"{raw_dir.rstrip('/')}/{spec.raw_table}.parquet"
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    # The file source reads folders; a wave that is a single file is picked out of its folder by name.
    files = read_source(spark, raw_dir, spec.raw_table).inputFiles()
    if not (len(files) == 1 and files[0].endswith(f"/{spec.raw_table}.parquet")):
        raw = reader.parquet(path)
    else:
        raw = reader.option("pathGlobFilter", f"{spec.raw_table}.parquet").parquet(raw_dir)
    return load_responses(raw, spec)


def tally_rows(loaded: DataFrame, spec: WaveSpec) -> DataFrame:
    """(year, country, analytics) per row: the wave, the loaded country and the any-analytics-title flag."""
    titles = title_array_sql(spec)
    return loaded.selectExpr(
        f"CAST({int(spec.year)} AS INT) AS year",
        "country",
        flag_any_of_sql(titles, spec.analytics_titles) + " AS analytics",
    )


def submission_time(column: str = "submitted_at") -> Column:
    """The UTC time in a text column; null where it is missing or malformed."""
    text = F.when(F.col(column).rlike(SUBMITTED_PATTERN), F.concat(column, F.lit("Z")))
    return F.try_to_timestamp(text, F.lit(SUBMITTED_FORMAT))


def submission_rows(loaded: DataFrame, spec: WaveSpec) -> DataFrame:
    """(year, submitted) per row with a well-formed UTC submission time; other rows are skipped."""
    return loaded.select(F.lit(spec.year).cast("int").alias("year"), submission_time().alias("submitted")).where(
        F.col("submitted").isNotNull()
    )


TALLY_SCHEMA = "year int, country string, responses bigint, analytics bigint"
WINDOW_SCHEMA = "year int, window_start timestamp, responses bigint"


def streaming_wave_tally(spark: SparkSession, raw_dir: str, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Running response and analytics-title counts per wave and country, kept by a streaming aggregation."""
    rows = reduce(lambda a, b: a.unionByName(b), [tally_rows(wave_stream(spark, raw_dir, w), w) for w in waves])
    counts = rows.groupBy("year", "country").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if("analytics").alias("analytics")
    )
    log = table_path(spark, raw_dir, "streaming_wave_tally")
    update_changelog(counts, log)
    return latest_rows(spark, log, ["year", "country"], TALLY_SCHEMA)


def hourly_submission_windows(spark: SparkSession, raw_dir: str, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Submissions per wave in one-hour event-time windows, late rows included."""
    rows = reduce(lambda a, b: a.unionByName(b), [submission_rows(wave_stream(spark, raw_dir, w), w) for w in waves])
    counts = rows.groupBy("year", F.window("submitted", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("responses"))
    flat = counts.select("year", F.col("w.start").alias("window_start"), "responses")
    log = table_path(spark, raw_dir, "hourly_submission_windows")
    update_changelog(flat, log)
    return latest_rows(spark, log, ["year", "window_start"], WINDOW_SCHEMA)
