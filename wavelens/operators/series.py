"""Chart data: ordered labelled series, stacking baselines and axis bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Height of a chart's axis relative to its largest value.
HEADROOM = 1.5


def chart_series(df: DataFrame, xcol: str, series: Sequence[tuple[str, str]]) -> DataFrame:
    """Long format (x, series_index, series, value) of the chosen columns, in the given order."""
    items = F.array(
        *[
            F.struct(F.lit(i).alias("series_index"), F.lit(label).alias("series"), F.col(c).cast("double").alias("value"))
            for i, (c, label) in enumerate(series)
        ]
    )
    return df.select(F.col(xcol).alias("x"), F.inline(items))


def stack_offsets(series: DataFrame) -> DataFrame:
    """Adds ``bottom``: the sum of lower-index series at the same x (NULL values count as 0)."""
    below = Window.partitionBy("x").orderBy("series_index").rowsBetween(Window.unboundedPreceding, -1)
    return series.withColumn("bottom", F.coalesce(F.sum("value").over(below), F.lit(0.0)).cast("double"))


def series_bounds(series: DataFrame, stacked: bool, headroom: float = HEADROOM) -> DataFrame:
    """One row (y_min, y_max): 0 to ``headroom`` times the largest stack height or value; NULL if all NULL."""
    if stacked:
        heights = series.groupBy("x").agg(F.sum("value").alias("h"))
        top = heights.agg(F.max("h").alias("top"))
    else:
        top = series.agg(F.max("value").alias("top"))
    return top.select(F.lit(0.0).alias("y_min"), (F.col("top") * headroom).alias("y_max"))
