"""Column profiling of a wide table: null share, distinct count and sample answers.

The table is unpivoted to (ordinal, text) cells inside each task, so one
aggregation profiles every column at once: null shares come from partial
counts, distinct counts from a shuffle of distinct (ordinal, value) pairs only,
and samples from a distributed top-k. Columns are identified by position, which
is how the question dictionary pairs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from wavelens.functions.sqltext import ident
from wavelens.functions.text import double_text_sql

SAMPLES = 3
# Bytes from which on a text is longer than its digest.
LONG_TEXT = 64


def cell_text_sql(df: DataFrame) -> list[str]:
    """SQL text giving each column's values as text (doubles in plain decimal, '.0' when whole)."""
    out = []
    for f in df.schema.fields:
        c = ident(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            out.append(double_text_sql(c))
        elif isinstance(f.dataType, StringType):
            out.append(c)
        else:
            out.append(f"CAST({c} AS STRING)")
    return out


def _cells(df: DataFrame) -> DataFrame:
    # Adding zero turns -0.0 into 0.0, so that equal doubles have one text. Long texts are told apart by their digests.
    doubles = [f"{ident(f.name)} + 0.0D AS {ident(f.name)}" if isinstance(f.dataType, (DoubleType, FloatType)) else ident(f.name) for f in df.schema.fields]
    df = df.selectExpr(*doubles)
    texts = [f"IF(octet_length({t}) > {LONG_TEXT}, sha2({t}, 256), {t})" if isinstance(f.dataType, StringType) else t for f, t in zip(df.schema.fields, cell_text_sql(df))]
    structs = ", ".join(f"named_struct('ordinal', {i}, 'value', {t})" for i, t in enumerate(texts))
    return df.selectExpr(f"inline(array({structs}))")


def column_stats(df: DataFrame) -> DataFrame:
    """Per column position: rows, non-null share as ``nulls`` (1 - filled / rows) and exact distinct count."""
    return (
        _cells(df)
        .groupBy("ordinal")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("value").alias("_filled"),
            F.count_distinct("value").alias("uniques"),
        )
        .select(
            F.col("ordinal").cast("int").alias("ordinal"),
            (F.lit(1.0) - F.col("_filled") / F.col("_rows")).alias("nulls"),
            F.col("uniques").cast("long").alias("uniques"),
        )
    )


def approx_column_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column position: HyperLogLog++ estimate of distinct non-null values (no distinct shuffle)."""
    return (
        _cells(df)
        .groupBy("ordinal")
        .agg(F.approx_count_distinct("value", rsd).cast("double").alias("approx_uniques"))
        .select(F.col("ordinal").cast("int").alias("ordinal"), "approx_uniques")
    )


def sample_values(df: DataFrame, order_first: str, n: int = SAMPLES) -> DataFrame:
    """Per column position: the values of the first ``n`` rows as text, NULLs kept and padded.

    Rows are ordered by ``order_first`` ascending, ties broken by every column's
    text in column order with NULLs first. Only ``n`` rows per task reach the
    final merge (a distributed top-k).
    """
    texts = cell_text_sql(df)
    cols = [f"{ident(order_first)} AS _key"] + [f"{t} AS _t{i}" for i, t in enumerate(texts)]
    ordered = [F.col("_key").asc_nulls_first()] + [F.col(f"_t{i}").asc_nulls_first() for i in range(len(texts))]
    top = df.selectExpr(*cols).orderBy(*ordered).limit(n)
    ranked = top.withColumn("_rank", F.row_number().over(Window.orderBy(*ordered)))
    structs = ", ".join(f"named_struct('ordinal', {i}, 'value', _t{i})" for i in range(len(texts)))
    cells = ranked.selectExpr("_rank", f"inline(array({structs}))")
    return cells.groupBy("ordinal").agg(
        *[F.max(F.when(F.col("_rank") == k, F.col("value"))).alias(f"response_{k}") for k in range(1, n + 1)]
    ).select(F.col("ordinal").cast("int").alias("ordinal"), *[f"response_{k}" for k in range(1, n + 1)])


def profile_table(df: DataFrame, order_first: str, dictionary: DataFrame, year: int) -> DataFrame:
    """Profile rows of one table paired by position with its dictionary (``ordinal``, ``column_name``, ``question_text``)."""
    stats = column_stats(df)
    samples = sample_values(df, order_first)
    return (
        dictionary.join(stats, "ordinal", "left")
        .join(samples, "ordinal", "left")
        .select(
            F.lit(year).cast("int").alias("year"),
            "column_name",
            "question_text",
            "nulls",
            "uniques",
            *[f"response_{k}" for k in range(1, SAMPLES + 1)],
        )
    )
