"""Raking (iterative proportional fitting) of respondent weights to target margins.

Respondents sharing a group and every raking dimension always get the same
weight, so the fit runs on the cell table: one row per group and combination of
categories with its respondent count. Its size depends on the number of
categories, not of respondents. Cells and targets of one group are co-grouped
and fitted in one task with numpy (the iteration needs many passes over a small
table, which Spark jobs would make needlessly slow), and the cell weights are
joined back to the respondents once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

_NULL = "\u0000null"


def _key(v) -> str:
    return _NULL if v is None or (isinstance(v, float) and np.isnan(v)) else str(v)


def fit_cells(cells: pd.DataFrame, targets: pd.DataFrame, dims: Sequence[str], max_passes: int, tolerance: float) -> tuple[np.ndarray, bool]:
    """Per-respondent weights of the cells of one group, and whether the fit converged; the group's weighted total stays its respondent count.

    Target shares are renormalized over the categories present in the group, so
    the margins are consistent and the fit converges; categories without a
    target keep their weighted mass.
    """
    n = cells["n"].to_numpy(dtype=float)
    w = np.ones(len(cells))
    codes, shares = {}, {}
    for d in dims:
        cats = cells[d].map(_key).to_numpy()
        uniq, code = np.unique(cats, return_inverse=True)
        t = targets[targets["dimension"] == d]
        tmap = {_key(c): s for c, s in zip(t["category"], t["share"]) if s is not None and not np.isnan(s)}
        share = np.array([tmap.get(u, np.nan) for u in uniq])
        has = ~np.isnan(share)
        if has.any() and share[has].sum() > 0:
            share[has] = share[has] / share[has].sum()
        codes[d], shares[d] = code, share
    for _ in range(max_passes):
        worst = 0.0
        for d in dims:
            code, share = codes[d], shares[d]
            mass = np.bincount(code, weights=n * w, minlength=len(share))
            has = ~np.isnan(share) & (mass > 0)
            targeted = mass[has].sum()
            factor = np.ones(len(share))
            factor[has] = share[has] * targeted / mass[has]
            w = w * factor[code]
            worst = max(worst, float(np.max(np.abs(factor - 1.0))) if len(factor) else 0.0)
        if worst < tolerance:
            return w, True
    return w, False


def rake_cells(
    cells: DataFrame,
    targets: DataFrame,
    groups: Sequence[str],
    dims: Sequence[str],
    max_passes: int = 100,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Adds ``weight`` to a cell table (groups, dims, ``n``) so weighted margins match the targets, and ``converged``.

    ``converged`` is false where a group's margins still moved by more than ``tolerance`` in the last pass,
    as they do when no weights can meet all targets.

    ``targets``: groups, ``dimension``, ``category``, ``share``.
    """
    groups, dims = list(groups), list(dims)
    fields = [f for f in cells.schema.fields if f.name in groups + dims]
    schema = StructType(fields + [StructField("weight", DoubleType()), StructField("converged", BooleanType())])

    def fit(cell_pdf: pd.DataFrame, target_pdf: pd.DataFrame) -> pd.DataFrame:
        if cell_pdf.empty:
            return pd.DataFrame(columns=[f.name for f in schema.fields])
        out = cell_pdf[groups + dims].copy()
        out["weight"], out["converged"] = fit_cells(cell_pdf, target_pdf, dims, max_passes, tolerance)
        return out

    # Fresh column identities, so tables derived from the same source can be co-grouped.
    cells = cells.select(*[F.col(c).alias(c) for c in cells.columns])
    targets = targets.select(*[F.col(c).alias(c) for c in targets.columns])
    return cells.groupBy(*groups).cogroup(targets.groupBy(*groups)).applyInPandas(fit, schema)


def raking_weights(
    respondents: DataFrame,
    targets: DataFrame,
    groups: Sequence[str],
    dims: Sequence[str],
    max_passes: int = 100,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Each respondent row with its raking weight, and whether its group's fit converged."""
    keys = list(groups) + list(dims)
    cells = respondents.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    raked = rake_cells(cells, targets, groups, dims, max_passes, tolerance)
    raked = raked.select(*[F.col(c).alias(f"_r_{c}") for c in keys], "weight", "converged")
    on = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in keys]
    return respondents.join(raked, on, "left").select(*respondents.columns, "weight", "converged")
