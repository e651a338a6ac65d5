"""Submission lag against hand-worked days, in a session whose time zone is not UTC, and against the raw rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow.parquet as pq

from wavelens import jobs


def test_lag_matches_raw_rows(spark, sf0001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = {(r.year, r.country, r.day): (r.responses, r.late_responses, r.share_arrived) for r in jobs.submission_lag_by_wave(spark, sf0001).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    schedule = {r["year"]: r for r in pq.read_table(f"{sf0001}/wave_schedule.parquet").to_pylist()}
    count, late, total = Counter(), Counter(), Counter()
    for year in (2017, 2018, 2019):
        opened, closed = (schedule[year][c].replace(tzinfo=None) for c in ("opened_at", "closed_at"))
        for r in pq.read_table(f"{sf0001}/wave_{year}_responses.parquet", columns=["Country", "SubmittedAt"]).to_pylist():
            try:
                at = dt.datetime.strptime(r["SubmittedAt"], "%Y-%m-%d %H:%M:%S")
            except (TypeError, ValueError):
                continue
            country = None if r["Country"] in (None, "", "NA", "N/A", "n/a", "null", "NaN") else r["Country"]
            key = (year, country, (at - opened) // dt.timedelta(days=1))
            count[key] += 1
            late[key] += at > closed
            total[key[:2]] += 1
    assert {k: v[:2] for k, v in got.items()} == {k: (n, late[k]) for k, n in count.items()}
    for (year, country, day), (_, _, share) in got.items():
        arrived = sum(n for k, n in count.items() if k[:2] == (year, country) and k[2] <= day)
        assert abs(share - arrived / total[year, country]) < 1e-12
