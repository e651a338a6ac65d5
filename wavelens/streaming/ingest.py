"""Incremental ingest: response files landing in a folder, appended to the typed wave table.

The landing folder is a CSV file stream (each file has the export's header
line). Rows are typed exactly like the batch load and appended by Spark's file
sink, whose commit log makes every micro-batch land exactly once; the source's
checkpoint remembers which files were read, so a restarted job picks up only
files it has not seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from wavelens.plans.waves import WaveSpec
from wavelens.sources.waves import load_responses

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def landing_stream(spark: SparkSession, landing_dir: str, headers: Sequence[str], files_per_batch: int = 1000) -> DataFrame:
    """New CSV files of ``landing_dir`` as a stream of text columns named by the export headers."""
    schema = StructType([StructField(h, StringType()) for h in headers])
    return (
        spark.readStream.schema(schema)
        .options(**CSV_OPTIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .csv(landing_dir)
    )


def ingest_landed_files(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint: str,
    headers: Sequence[str],
    spec: WaveSpec,
    files_per_batch: int = 1000,
) -> None:
    """Appends the typed rows of every not-yet-seen landed file to ``table_dir``, then stops."""
    typed = load_responses(landing_stream(spark, landing_dir, headers, files_per_batch), spec, from_csv=True)
    q = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def ingested_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The appended table (only files the sink committed)."""
    return spark.read.parquet(table_dir)
