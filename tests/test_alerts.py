"""Stall and surge alerts against a plain reading of all submission times, batch by batch."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from wavelens.streaming.alerts import HOURS, hourly_submissions, submission_alerts
from wavelens.streaming.sinks import latest_rows, update_changelog

START = dt.datetime(2019, 3, 1)
HOUR = dt.timedelta(hours=1)


def _expected(times):
    found = []
    for year in {y for y, _ in times}:
        own = sorted(t for y, t in times if y == year)
        found += [(year, "stall", a, b, 0) for a, b in zip(own, own[1:]) if b - a >= 6 * HOUR]
        hours = Counter(t.replace(minute=0, second=0) for t in own)
        high = [h for h in sorted(hours) if hours[h] >= 10 and hours[h] > 3 * sum(hours[h - k * HOUR] for k in range(1, 25)) / 24]
        for h in high:
            if h - HOUR not in high:
                end = h
                while end in high:
                    end += HOUR
                found.append((year, "surge", h, end, sum(n for k, n in hours.items() if h <= k < end)))
    return sorted(found)


def _made_up_times(seed: int):
    draw, times = random.Random(seed), []
    for year in (2018, 2019):
        for hour in range(200):
            n = draw.choice([0, 0, 1, 2, 3]) if hour % 50 > 9 else draw.choice([0, 0, 0, 0, 12, 40])
            times += [(year, START + hour * HOUR + dt.timedelta(seconds=draw.choice([0, 3599, draw.randrange(3600)]))) for _ in range(n)]
    # Exactly six hours apart, and one second less.
    times += [(2020, START), (2020, START + 6 * HOUR), (2020, START + 12 * HOUR - dt.timedelta(seconds=1))]
    draw.shuffle(times)
    return times


def test_alerts_follow_late_rows_and_restarts(spark, tmp_path):
    times, folder, log = _made_up_times(1), str(tmp_path / "arriving"), str(tmp_path / "log")
    rows = lambda part: spark.createDataFrame(part, "year int, submitted timestamp")
    for end in (len(times) // 3, len(times)):
        # The second run is a restart that finds further files.
        start = 0 if end < len(times) else len(times) // 3
        rows(times[start:end]).repartition(2).write.mode("append").parquet(folder)
        stream = spark.readStream.schema("year int, submitted timestamp").option("maxFilesPerTrigger", 1).parquet(folder)
        reported = []
        update_changelog(hourly_submissions(stream), log, reported.append)
        assert len(reported) == 2
        found = submission_alerts(latest_rows(spark, log, ["year", "hour"], HOURS)).collect()
        assert sorted(map(tuple, found)) == _expected(times[:end])
