"""Latent classes of rows that hold sets of items, fitted by expectation-maximisation over the distinct sets.

Each row belongs to one of a few classes, and within a class every item is held independently, at a rate of its own. A
step of the fit reads the distinct sets once, in parallel, and brings back only sums per class and item. Several random
starts are fitted side by side at first; the likeliest goes on until its probabilities settle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_RATE = 1e-6


@dataclass(frozen=True)
class Classes:
    """Shares (start, class) and item rates (start, class, item) of several fits."""

    shares: np.ndarray
    rates: np.ndarray

    def log_joint(self, held: np.ndarray) -> np.ndarray:
        """Log probability of each row (of a 0/1 matrix) together with each class: (start, row, class)."""
        absent = np.log1p(-self.rates)
        weights = np.log(self.rates) - absent
        return np.einsum("ri,ski->srk", held, weights, optimize=True) + (np.log(self.shares) + absent.sum(axis=2))[:, None, :]

    def probabilities(self, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each class for each row, and the row's log likelihood."""
        joint = self.log_joint(held)
        top = joint.max(axis=2, keepdims=True)
        parts = np.exp(joint - top)
        total = parts.sum(axis=2, keepdims=True)
        return parts / total, (top + np.log(total))[:, :, 0]

    def only(self, start: int) -> Classes:
        return Classes(self.shares[start : start + 1], self.rates[start : start + 1])


def held_matrix(sets: Sequence[Sequence[int]], items: int) -> np.ndarray:
    """The sets of item numbers as rows of zeros and ones."""
    held = np.zeros((len(sets), items))
    sizes = [len(s) for s in sets]
    if sum(sizes):
        held[np.repeat(np.arange(len(sets)), sizes), np.concatenate([np.asarray(s, np.int64) for s in sets])] = 1
    return held


def _sums(classes: Classes, before: Classes | None, items: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per task: rows in each class, the items they hold, the log likelihood, and the largest change of a probability."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        starts, kinds = classes.shares.shape
        sums, likelihood, change = np.zeros((starts, kinds, items + 1)), np.zeros(starts), np.zeros(starts)
        for batch in batches:
            if len(batch):
                held, n = held_matrix(batch["items"], items), batch["n"].to_numpy(float)
                p, own = classes.probabilities(held)
                weighted = p * n[None, :, None]
                sums[:, :, :-1] += np.einsum("srk,ri->ski", weighted, held, optimize=True)
                sums[:, :, -1] += weighted.sum(axis=1)
                likelihood += own @ n
                if before is not None:
                    change = np.maximum(change, np.abs(p - before.probabilities(held)[0]).max(axis=(1, 2)))
        cells = np.concatenate([sums.ravel(), likelihood])
        yield pd.DataFrame({"cell": np.arange(len(cells)), "total": cells, "change": np.resize(change, len(cells))})

    return run


def fit_classes(sets: DataFrame, items: int, classes: int, starts: int = 8, first_steps: int = 12, settled: float = 0.006, most_steps: int = 400, seed: int = 7) -> tuple[Classes, list[float]]:
    """The likeliest fit found for ``sets`` (items: array of numbers below ``items``, n: rows), and its log likelihood at each step.

    It is settled when no probability changed by more than ``settled`` in the last step.
    """
    random = np.random.default_rng(seed)
    held = sets.agg(F.sum("n")).first()[0]
    alone = {r["item"]: r["n"] / held for r in sets.select(F.explode("items").alias("item"), "n").groupBy("item").agg(F.sum("n").alias("n")).collect()}
    overall = np.clip([alone.get(i, 0.0) for i in range(items)], LEAST_RATE, 1 - LEAST_RATE)
    odds = np.log(overall / (1 - overall)) + random.normal(0, 1, (starts, classes, items))
    fit, before, likelihoods = Classes(np.full((starts, classes), 1 / classes), 1 / (1 + np.exp(-odds))), None, []
    for step in range(most_steps):
        summed = sets.mapInPandas(_sums(fit, before, items), "cell int, total double, change double")
        cells = summed.groupBy("cell").agg(F.sum("total").alias("total"), F.max("change").alias("change")).orderBy("cell").toPandas()
        now = len(fit.shares)
        sums, likelihood = cells["total"].to_numpy()[:-now].reshape(now, classes, items + 1), cells["total"].to_numpy()[-now:]
        likelihoods.append(likelihood)
        if now == 1 and before is not None and cells["change"].max() <= settled:
            break
        rows = np.maximum(sums[:, :, -1], LEAST_RATE)
        before, fit = fit, Classes(rows / rows.sum(axis=1, keepdims=True), np.clip(sums[:, :, :-1] / rows[:, :, None], LEAST_RATE, 1 - LEAST_RATE))
        if step + 1 == first_steps:
            best = int(likelihood.argmax())
            before, fit, likelihoods = before.only(best), fit.only(best), [own[best : best + 1] for own in likelihoods]
    # Types are numbered by size.
    order = np.argsort(-fit.shares[0], kind="stable")
    return Classes(fit.shares[:, order], fit.rates[:, order]), [float(own[0]) for own in likelihoods]
