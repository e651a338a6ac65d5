"""When the responses of each wave arrived, measured from the wave's opening."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavelens.plans.waves import DEFAULT_WAVES, WaveSpec
from wavelens.sources.tables import read_source
from wavelens.sources.waves import loaded_wave
from wavelens.streaming.tallies import submission_time

DAY = 24 * 60 * 60


def utc(df: DataFrame, name: str) -> Column:
    """A time column as a moment; times stored without a zone are in UTC, whatever the session's zone is."""
    zoned = dict(df.dtypes)[name] == "timestamp"
    return F.col(name) if zoned else F.concat(F.col(name).cast("string"), F.lit("Z")).cast("timestamp")


def submission_lag_by_wave(spark: SparkSession, raw_dir: str, waves: tuple[WaveSpec, ...] = DEFAULT_WAVES) -> DataFrame:
    """Per wave, country and day since opening: responses, those after the close, and the share arrived by then.

    Rows without a valid submission time and waves missing from the schedule are left out.
    """
    rows = [loaded_wave(spark, raw_dir, w).select(F.lit(w.year).alias("year"), "country", submission_time().alias("submitted")) for w in waves]
    sent = reduce(DataFrame.unionByName, rows).where("submitted IS NOT NULL")
    schedule = read_source(spark, raw_dir, "wave_schedule")
    schedule = schedule.select("year", *[utc(schedule, c).alias(c) for c in ("opened_at", "closed_at")])
    timed = sent.join(schedule, "year").where("opened_at IS NOT NULL")
    day = F.floor((F.unix_micros("submitted") - F.unix_micros("opened_at")) / (DAY * 1_000_000)).cast("int")
    late = F.sum((F.col("submitted") > F.col("closed_at")).cast("long"))
    days = timed.groupBy("year", "country", day.alias("day")).agg(F.count(F.lit(1)).alias("responses"), late.alias("late_responses"))
    group = Window.partitionBy("year", "country")
    arrived = F.sum("responses").over(group.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.withColumn("share_arrived", arrived / F.sum("responses").over(group))
