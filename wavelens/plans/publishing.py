"""Respondent counts that can be published without giving away anything about a few respondents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelens.operators.suppression import Cube

CUBE_COLUMNS = ("year", "country", "years_professional_experience", "education_level")
CUBE = "grouped_by string, year int, country string, years_professional_experience string, education_level string, respondents bigint"


def _publish(minimum: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(cells: pd.DataFrame) -> pd.DataFrame:
        columns = list(CUBE_COLUMNS)
        values, places = [], []
        for c in columns:
            # A missing answer is a value of its own, and the last one.
            place, known = pd.factorize(cells[c], sort=True)
            places.append(np.where(place < 0, len(known), place))
            values.append([*known, None])
        base = np.zeros([len(v) for v in values], np.int64)
        base[tuple(places)] = cells["respondents"]
        cube = Cube(base, minimum, shown=columns.index("year"))
        cube.protect()
        rows = []
        for grouping, counts in cube.counts.items():
            named = ",".join(columns[a] for a in grouping)
            for cell in map(tuple, np.argwhere(counts > 0)):
                count = None if cube.hidden[grouping][cell] else int(counts[cell])
                rows.append((named, *(values[a][cell[a]] if a in grouping else None for a in cube.axes), count))
        return pd.DataFrame(rows, columns=["grouped_by", *columns, "respondents"]).astype({"year": "Int32", "respondents": "Int64"})

    return run


def publishable_cohort_cube(fact: DataFrame, minimum: int = 10) -> DataFrame:
    """Respondents by year, country, experience and education, with all subtotals; small counts are null and can't be worked out.

    ``grouped_by`` names the columns that a row fixes; in these a null is a missing answer. Counts below ``minimum`` are hidden, and
    further ones where they would give a hidden one away. Years that reach it always show their total. Respondents are
    counted by Spark; what to hide is then decided in one task over the counts, whose number depends on the answers
    that exist, not on how many respondents gave them.
    """
    cells = fact.groupBy(*CUBE_COLUMNS).agg(F.count(F.lit(1)).alias("respondents"))
    return cells.groupBy().applyInPandas(_publish(minimum), CUBE)
