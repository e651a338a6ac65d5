"""The relational-database connector: replace a table from a DataFrame and read it back."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None) -> None:
    """Replaces ``table`` with the rows of ``df`` (truncating when the table exists, so grants and indexes stay)."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .options(**(options or {}))
        .mode("overwrite")
        .save()
    )


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    options: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Reads a table or a ``(query) alias``; with a numeric ``partition_column`` it reads in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(options or {}))
    if partition_column is not None and lower is not None and upper is not None and partitions > 1:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


def sync_table(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """Replaces the database table with ``df`` and returns it as read back through the same connection."""
    write_jdbc(df, url, table, options)
    return read_jdbc(df.sparkSession, url, table, options)
