"""Latent classes: planted ones are found again, likelihood never falls, and the fit has settled."""

from __future__ import annotations

import numpy as np

from wavelens.operators.latent_classes import fit_classes
from wavelens.plans.respondent_types import classify
from wavelens.sources.tables import read_stored

ITEMS = 16


def _planted(rows: int = 3000):
    """Rows of three clearly different kinds, of half, a third and a sixth of all rows, and what they hold."""
    draw = np.random.default_rng(9)
    kind = np.repeat([0, 1, 2], [rows // 2, rows // 3, rows // 6])
    rates = np.where(np.arange(ITEMS)[None, :] // 5 == np.arange(3)[:, None], 0.8, 0.06)
    return kind, draw.random((len(kind), ITEMS)) < rates[kind]


def test_planted_types_are_found_again(spark, tmp_path):
    kind, held = _planted()
    names = [f"t{i:02}" for i in range(ITEMS)]
    rows = [(2018, i, [n for n, h in zip(names, own) if h]) for i, own in enumerate(held)]
    path = str(tmp_path / "types")
    result = classify(spark, path, spark.createDataFrame(rows, "year int, respondent long, held array<string>"), types=3).collect()
    assert len(result) == len(rows)
    known = [r for r in result if r.type is not None]
    assert {r.respondent for r in result if r.type is None} == {i for i, own in enumerate(held) if not own.any()}
    assert np.mean([r.type == kind[r.respondent] + 1 for r in known]) > 0.97
    p = np.array([r.probabilities for r in known])
    assert np.allclose(p.sum(axis=1), 1) and all(r.type == np.argmax(r.probabilities) + 1 for r in known)
    assert list(p.sum(axis=0)) == sorted(p.sum(axis=0), reverse=True)

    # Shares and rates computed from the output give the same probabilities again.
    own = held[[r.respondent for r in known]].astype(float)
    shares, rates = p.mean(axis=0), np.clip(p.T @ own / p.sum(axis=0)[:, None], 1e-9, 1 - 1e-9)
    joint = shares * np.exp(own @ np.log(rates).T + (1 - own) @ np.log(1 - rates).T)
    assert np.abs(joint / joint.sum(axis=1, keepdims=True) - p).max() <= 0.01
    stored = read_stored(spark, path).toPandas()
    assert len(stored) == 3 * ITEMS and abs(stored.groupby("type")["share"].first().sum() - 1) < 1e-9


def test_likelihood_never_falls_and_beats_a_single_type(spark):
    _, held = _planted(600)
    sets = spark.createDataFrame([([int(i) for i in np.flatnonzero(own)], 1) for own in held], "items array<int>, n long")
    _, several = fit_classes(sets, ITEMS, 3, starts=3, first_steps=5)
    _, single = fit_classes(sets, ITEMS, 1, starts=1, first_steps=1)
    assert all(b >= a - 1e-6 for a, b in zip(several, several[1:]))
    assert several[-1] > single[-1]


def test_no_technologies(spark, tmp_path):
    rows = spark.createDataFrame([(2018, 1, [])], "year int, respondent long, held array<string>")
    assert [tuple(r) for r in classify(spark, str(tmp_path / "types"), rows).collect()] == [(2018, 1, None, None)]
