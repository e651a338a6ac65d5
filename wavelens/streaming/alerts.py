"""Alerts for stretches in which a wave's submissions stop or surge, kept right while they stream in.

The stream keeps three values per wave and clock hour: how many submissions it has, and the first and last time among them. That is
enough to find every alert, and it doesn't depend on the order in which rows arrive. After each batch the alerts
are worked out anew from these hours, so late rows correct or withdraw earlier ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelens.plans.waves import DEFAULT_WAVES, WaveSpec
from wavelens.session import table_path
from wavelens.streaming.sinks import latest_rows, update_changelog
from wavelens.streaming.tallies import submission_rows, wave_stream

HOUR, HOURS_BEFORE = 3600, 24
HOURS = "year int, hour timestamp, responses bigint, first timestamp, last timestamp"


def hourly_submissions(rows: DataFrame) -> DataFrame:
    """Per year and clock hour with submissions (``submitted``): their number, and the first and last time."""
    return rows.groupBy("year", F.window("submitted", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("responses"), F.min("submitted").alias("first"), F.max("submitted").alias("last")
    ).select("year", F.col("w.start").alias("hour"), "responses", "first", "last")


def submission_alerts(hours: DataFrame, stall_hours: float = 6, surge_least: int = 10, surge_times: float = 3) -> DataFrame:
    """(year, alert, started_at, ended_at, responses) from :func:`hourly_submissions`.

    A 'stall' lies between two successive submissions at least ``stall_hours`` apart. A 'surge' is a longest run of clock hours that
    each have at least ``surge_least`` submissions and more than ``surge_times`` the hourly average of the 24 hours before.
    """
    at = F.unix_seconds("hour")
    in_order = Window.partitionBy("year").orderBy(at)
    before = in_order.rangeBetween(-HOURS_BEFORE * HOUR, -HOUR)
    seen = hours.select("*", F.lag("last").over(in_order).alias("previous"), F.coalesce(F.sum("responses").over(before), F.lit(0)).alias("earlier"))
    stalls = seen.where(F.unix_seconds("first") - F.unix_seconds("previous") >= stall_hours * HOUR).select(
        "year", F.lit("stall").alias("alert"), F.col("previous").alias("started_at"), F.col("first").alias("ended_at"), F.lit(0).cast("long").alias("responses")
    )
    high = seen.where((F.col("responses") >= surge_least) & (F.col("responses") * HOURS_BEFORE > surge_times * F.col("earlier")))
    # Successive hours keep the same distance to their place among the high ones.
    runs = high.withColumn("run", at - F.row_number().over(in_order) * HOUR)
    surges = runs.groupBy("year", "run").agg(F.min("hour").alias("started_at"), F.max("hour").alias("last_hour"), F.sum("responses").alias("responses")).select(
        "year", F.lit("surge").alias("alert"), "started_at", (F.col("last_hour") + F.expr("INTERVAL 1 HOUR")).alias("ended_at"), "responses"
    )
    return stalls.unionByName(surges)


def submission_stall_alerts(spark: SparkSession, raw_dir: str, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Alerts of all waves over the submissions that have arrived; those after each batch are kept under ``alerts/epoch=N``."""
    rows = reduce(DataFrame.unionByName, [submission_rows(wave_stream(spark, raw_dir, w), w) for w in waves])
    log = table_path(spark, raw_dir, "submission_stall_alerts")

    def current() -> DataFrame:
        return submission_alerts(latest_rows(spark, log, ["year", "hour"], HOURS))

    update_changelog(hourly_submissions(rows), log, lambda epoch: current().write.mode("overwrite").parquet(f"{log}/alerts/epoch={epoch}"))
    return current()
