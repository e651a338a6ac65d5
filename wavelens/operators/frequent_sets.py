"""Sets of items that many baskets hold completely.

Baskets are dealt at random into blocks. A block keeps a bitmap per item, and finds by itself the sets that are frequent
in it. A set that reaches the share over all baskets reaches it in at least one block, so the blocks name every candidate,
and a second pass counts all candidates in all blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Baskets of a block, fewer when there are so many items that their bitmaps would get large.
BLOCK = 1 << 18
BLOCK_CELLS = 1 << 26


def frequent_sets(baskets: DataFrame, items: int, rows: Mapping[int, int], least: Mapping[int, int]) -> DataFrame:
    """(year, items, n): every set of two or more items that at least ``least[year]`` baskets of the year hold, in ascending order.

    ``baskets`` has year and ``items``, an array of numbers from 0 to ``items`` - 1 without repeats. ``rows`` is its number of baskets by year.
    """
    size = min(BLOCK, max(1, BLOCK_CELLS // items))
    blocks = _by_year({y: -(-n // size) for y, n in rows.items()})
    dealt = baskets.select("year", F.pmod(F.xxhash64(F.monotonically_increasing_id()), blocks).alias("block"), "items")

    def mined(block: pa.Table) -> pa.Table:
        year, n = block["year"][0].as_py(), block.num_rows
        bits = _bitmaps(block["items"].combine_chunks(), items)
        sets = list(_held_together(bits, -(-least[year] * n // rows[year])))
        return pa.table({"year": [year], "block": [block["block"][0].as_py()], "bits": [bits.tobytes()], "sets": [sets]}, schema)

    schema = pa.schema({"year": pa.int32(), "block": pa.int64(), "bits": pa.binary(), "sets": pa.list_(pa.list_(pa.int32()))})
    found = dealt.groupBy("year", "block").applyInArrow(mined, "year int, block bigint, bits binary, sets array<array<int>>").checkpoint()
    candidates = found.select("year", F.explode("sets").alias("items")).distinct()
    asked = candidates.join(found.select("year", "block"), "year").select(F.col("year").alias("of"), F.col("block").alias("in"), "items")

    def counted(block: pd.DataFrame, sets: pd.DataFrame) -> pd.DataFrame:
        if not len(sets):
            return pd.DataFrame({"year": [], "items": [], "n": []}, dtype=object)
        bits = np.frombuffer(block["bits"].iloc[0], np.uint64).reshape(items, -1)
        return sets[["of", "items"]].assign(n=[int(np.bitwise_count(np.bitwise_and.reduce(bits[s])).sum(dtype=np.int64)) for s in sets["items"]]).rename(columns={"of": "year"})

    counts = found.select("year", "block", "bits").groupBy("year", "block").cogroup(asked.groupBy("of", "in")).applyInPandas(counted, "year int, items array<int>, n bigint")
    return counts.groupBy("year", "items").agg(F.sum("n").alias("n")).where(F.col("n") >= _by_year(least))


def _by_year(values: Mapping[int, int]) -> F.Column:
    return F.create_map(*[F.lit(v) for pair in values.items() for v in pair])[F.col("year")]


def _bitmaps(baskets: pa.ListArray, items: int) -> np.ndarray:
    """One row of bits per item, telling which baskets hold it."""
    held = np.zeros((items, -(-len(baskets) // 64) * 64), bool)
    held[baskets.flatten().to_numpy(), np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())] = True
    return np.packbits(held, axis=1).view(np.uint64)


def _held_together(bits: np.ndarray, least: int) -> Iterator[list[int]]:
    """Every set of two or more items that at least ``least`` baskets hold. Sets grow by one item as long as they are frequent."""

    def grow(start: list[int], common: np.ndarray | None, rest: np.ndarray) -> Iterator[list[int]]:
        both = bits[rest] if common is None else bits[rest] & common
        frequent = np.bitwise_count(both).sum(axis=1, dtype=np.int64) >= least
        rest, both = rest[frequent], both[frequent]
        for i, item in enumerate(rest.tolist()):
            if start:
                yield [*start, item]
            yield from grow([*start, item], both[i], rest[i + 1 :])

    return grow([], None, np.arange(len(bits)))
