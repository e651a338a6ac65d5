"""Streaming jobs: the result equals the batch answer and a restart neither loses nor double counts."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wavelens.plans.fact import fact_from_raw
from wavelens.plans.waves import WAVE_2019
from wavelens.sources.waves import loaded_wave
from wavelens.streaming.ingest import CSV_OPTIONS, ingest_landed_files, ingested_table
from wavelens.streaming.sinks import latest_rows, update_changelog
from wavelens.streaming.tallies import hourly_submission_windows, streaming_wave_tally


def test_tally_matches_batch_and_survives_restart(spark, sf0001):
    first = {(r.year, r.country): (r.responses, r.analytics) for r in streaming_wave_tally(spark, sf0001).collect()}
    again = {(r.year, r.country): (r.responses, r.analytics) for r in streaming_wave_tally(spark, sf0001).collect()}
    fact = fact_from_raw(spark, sf0001)
    batch = {
        (r.year, r.country): (r.n, r.a)
        for r in fact.groupBy("year", "country").agg(F.count(F.lit(1)).alias("n"), F.count_if("has_analytics_title").alias("a")).collect()
    }
    assert first == batch
    assert again == batch


def _counts(spark, source):
    rows = spark.readStream.schema("k string").json(source)
    return rows.groupBy("k").agg(F.count(F.lit(1)).alias("n"))


@pytest.mark.parametrize("lost", ["changes", "checkpoint"])
def test_stream_stops_when_half_of_its_state_is_lost(spark, lost):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, folder = f"{root}/source", f"{root}/tally"
    spark.createDataFrame([("a",), ("a",)], "k string").write.json(source)
    update_changelog(_counts(spark, source), folder)
    assert latest_rows(spark, folder, ["k"], "k string, n bigint").collect() == [("a", 2)]
    os.rename(f"{folder}/{lost}", f"{root}/elsewhere")
    with pytest.raises(RuntimeError, match=lost):
        update_changelog(_counts(spark, source), folder)


def test_stream_without_input_can_start_later(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, folder = f"{root}/source", f"{root}/tally"
    os.makedirs(source)
    for _ in range(2):
        update_changelog(_counts(spark, source), folder)
        assert latest_rows(spark, folder, ["k"], "k string, n bigint").collect() == []
    spark.createDataFrame([("a",)], "k string").write.mode("append").json(source)
    update_changelog(_counts(spark, source), folder)
    assert latest_rows(spark, folder, ["k"], "k string, n bigint").collect() == [("a", 1)]


def test_hourly_windows_match_batch(spark, sf0001):
    got = {(r.year, r.window_start): r.responses for r in hourly_submission_windows(spark, sf0001).collect()}
    fact_rows = 0
    for w in (2017, 2018, 2019):
        raw = spark.read.parquet(f"{sf0001}/wave_{w}_responses.parquet")
        ok = raw.where(F.col("SubmittedAt").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"))
        fact_rows += ok.count()
        hours = ok.groupBy(F.date_trunc("hour", F.to_timestamp("SubmittedAt")).alias("h")).count().collect()
        for h in hours:
            assert got[(w, h["h"])] == h["count"]
    assert sum(got.values()) == fact_rows


def test_ingest_each_file_once(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/wave_2019_responses.parquet")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, table, ckpt = f"{root}/landing", f"{root}/table", f"{root}/ckpt"
    os.makedirs(landing)
    parts = raw.randomSplit([1.0, 1.0], seed=7)
    for i, part in enumerate(parts):
        part.write.options(**CSV_OPTIONS).csv(f"{root}/staged{i}")
        for f in glob.glob(f"{root}/staged{i}/part-*.csv"):
            os.replace(f, f"{landing}/{i}-{os.path.basename(f)}")
        ingest_landed_files(spark, landing, table, ckpt, raw.columns, WAVE_2019)
    ingest_landed_files(spark, landing, table, ckpt, raw.columns, WAVE_2019)
    got = ingested_table(spark, table)
    ref = loaded_wave(spark, sf0001, WAVE_2019)
    assert got.columns == ref.columns
    assert got.exceptAll(ref).count() == 0 and ref.exceptAll(got).count() == 0


def test_tally_over_many_batches(spark, sf0001):
    # Waves stored as folders of several part files, one of which holds a single file.
    import os as _os

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for y in (2017, 2018, 2019):
        spark.read.parquet(f"{sf0001}/wave_{y}_responses.parquet").repartition(1 if y == 2018 else 4).write.parquet(
            _os.path.join(folder, f"wave_{y}_responses.parquet")
        )
    got = {(r.year, r.country): (r.responses, r.analytics) for r in streaming_wave_tally(spark, folder).collect()}
    fact = fact_from_raw(spark, sf0001)
    batch = {
        (r.year, r.country): (r.n, r.a)
        for r in fact.groupBy("year", "country").agg(F.count(F.lit(1)).alias("n"), F.count_if("has_analytics_title").alias("a")).collect()
    }
    assert got == batch
