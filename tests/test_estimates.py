"""Approximate and Unicode-dependent jobs against exact or brute-force answers."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from wavelens import jobs
from wavelens.plans.fact import fact_from_raw
from wavelens.plans.profile import wave_profiles


def test_approx_distinct_within_bound(spark, sf001):
    exact = {(r.year, r.column_name): r.uniques for r in wave_profiles(spark, sf001).collect()}
    approx = {(r.year, r.column_name): r.approx_uniques for r in jobs.approx_profile_distinct(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        err = abs(approx[key] - n)
        assert err <= (1 if n < 20 else 0.05 * n), (key, n, approx[key])


def test_approx_quantiles_rank_error(spark, sf001):
    fact = fact_from_raw(spark, sf001).where(F.col("annual_salary_usd").isNotNull())
    values = defaultdict(list)
    for r in fact.select("year", "has_analytics_title", "annual_salary_usd").collect():
        values[(r.year, r.has_analytics_title)].append(r.annual_salary_usd)
    for r in jobs.approx_salary_quantiles(spark, sf001).collect():
        vals = sorted(values[(r.year, r.has_analytics_title)])
        n = len(vals)
        assert r.n == n
        assert r.p25 <= r.p50 <= r.p75
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (q, got)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n, (r.year, q)


def test_spelling_variants_brute_force(spark, sf001):
    rows = []
    for year, table in ((2017, "wave_2017_responses"), (2018, "wave_2018_responses"), (2019, "wave_2019_responses")):
        for r in spark.read.parquet(f"{sf001}/{table}.parquet").select("Country").collect():
            rows.append((year, r.Country))
    missing = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>", "#N/A", "#N/A N/A", "#NA",
               "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}
    counts = Counter((y, c) for y, c in rows if c is not None and c not in missing)
    groups = defaultdict(set)
    for (y, c) in counts:
        groups[(y, unicodedata.normalize("NFC", c).strip().lower())].add(c)
    expected = {(y, canon, s, counts[(y, s)]) for (y, canon), spellings in groups.items() if len(spellings) > 1 for s in spellings}
    got = {tuple(r) for r in jobs.country_spelling_variants(spark, sf001).collect()}
    assert got == expected
    assert expected
