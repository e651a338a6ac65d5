"""Exact discrete percentiles per group, without pulling a group into one task.

A discrete percentile q of n values is the value at 1-based position ceil(q * n)
in ascending order: always an input value, never an interpolation.

``percentile_disc`` would hold each group's values in one task's memory, and a
group here can be a third of all rows. Instead the plan

1. pre-aggregates to one row per (group, distinct value) with its multiplicity;
2. cuts every group into value-range chunks with a fixed, order-preserving
   function of the value (steps of 1/64 in log scale, about 1.6% wide), so a
   hot group spreads over many tasks without a pre-pass over the data;
3. takes running sums inside each chunk (one task per chunk) and adds the
   chunk's offset: the total of all lower chunks of its group, summed from the
   same pre-aggregated rows, so the input is read once;
4. per group and q, keeps the smallest value whose global running count
   reaches ceil(q * n). Only partial/final aggregates remain.

Groups are carried as one struct column, so NULL keys form their own group and
every join stays a plain equi-join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Chunks per unit of natural log: each chunk spans about 1.6% of the value range.
CHUNKS_PER_LOG_UNIT = 64


def value_chunk(v: str = "_v", resolution: int = CHUNKS_PER_LOG_UNIT) -> Column:
    """Order-preserving chunk number of a double, never null: equal values share a chunk, larger values never get a smaller one."""
    return F.expr(
        f"CASE WHEN {v} IS NULL THEN -9223372036854775807 WHEN isnan({v}) THEN 9223372036854775807 "
        f"WHEN {v} = double('inf') THEN 9223372036854775806 "
        f"WHEN {v} = double('-inf') THEN -9223372036854775808 "
        f"WHEN {v} >= 0 THEN CAST(floor(log1p({v}) * {resolution}) AS BIGINT) "
        f"ELSE -CAST(floor(log1p(-{v}) * {resolution}) AS BIGINT) - 1 END"
    )


def ranked_values(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per group and distinct value: _g (struct of the keys), _v, _rank (place of its last occurrence) and _n (the group's values).

    A group also has a row with a null value, rank 0 and its number of values if any of its values are null.
    """
    base = df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v"))
    group = F.struct(*[F.col(k) for k in keys]).alias("_g")
    # Rows without a value stay in both branches below, and their chunk has a number, so that both need the same rows
    # and columns of this aggregation and it runs once.
    hist = base.groupBy(group, "_v").agg(F.count("_v").alias("_c")).withColumn("_b", F.coalesce(value_chunk("_v"), F.lit(0)))

    running = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = hist.withColumn("_cum", F.sum("_c").over(running))

    totals = hist.groupBy("_g", "_b").agg(F.sum("_c").alias("_t"))
    lower = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_g",
        "_b",
        F.coalesce(F.sum("_t").over(lower), F.lit(0)).alias("_off"),
        F.sum("_t").over(Window.partitionBy("_g")).alias("_n"),
    )
    return local.join(offsets, ["_g", "_b"]).withColumn("_rank", F.col("_cum") + F.col("_off"))


def value_at(rank: Column) -> Column:
    """The aggregate that picks a group's value at a 1-based rank from :func:`ranked_values`."""
    return F.min(F.when(F.col("_rank") >= rank, F.col("_v")))


def discrete_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    count_name: str | None = None,
    keep_empty_groups: bool = False,
) -> DataFrame:
    """One row per group with a non-null ``value``: keys, optional count, one column per quantile.

    ``quantiles`` maps output column names to q in (0, 1]. Nulls are ignored;
    repeated values count each time. With ``keep_empty_groups`` a group whose
    values are all NULL also gets a row (count 0, NULL quantiles).
    """
    picked = [value_at(F.ceil(F.lit(q).cast("decimal(12,9)") * F.col("_n"))).alias(name) for name, q in quantiles.items()]
    out = ranked_values(df, keys, value).groupBy("_g").agg(F.max("_n").alias("_n"), *picked)
    if not keep_empty_groups:
        out = out.where("_n > 0")
    cols = [F.col(f"_g.{k}").alias(k) for k in keys]
    if count_name:
        cols.append(F.col("_n").cast("long").alias(count_name))
    cols += [F.col(name) for name in quantiles]
    return out.select(*cols)
