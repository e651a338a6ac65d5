"""Passages that occur more than once anywhere in a corpus, to the byte.

A byte is repeated if a window of 200 bytes around it also starts at another place. Sorting every
suffix would move hundreds of bytes per byte of text, so windows are grouped by content first:

1. Every window takes the smallest hash of its 32-byte grams as key. Neighbouring windows mostly
   share it, so a text becomes a few *units*, runs of windows with one key. Equal windows have equal keys wherever they stand.
2. Keys with one unit are unique text, most of the corpus. Where all units of a key have the same
   bytes, all their windows are repeated. Both are settled by counting.
3. What is left are the edges of copied passages. One unit of each distinct content is compared
   window by window, in lots that fit in a task. Keys with too many distinct contents for that are
   compared through a shuffle of their window hashes.

Only texts with repeated units are shuffled, and no group of copies ever meets in one task.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelens.llm.staging import stored, whole_text

WIDTH = 200
GRAM = 32
PART = 1 << 20
LOT_UNITS = 20_000

BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
CODES = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


UP, DOWN = _powers(BASE, 1024), _powers(UNBASE, 1024)


class Hasher:
    """Hashes of any stretches of ``data`` that depend on their bytes alone."""

    def __init__(self, data: bytes) -> None:
        global UP, DOWN
        n = len(data)
        if len(UP) < n + 1:
            UP, DOWN = _powers(BASE, 2 * n), _powers(UNBASE, 2 * n)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(CODES[np.frombuffer(data, np.uint8)] * UP[:n], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self.sums[ends] - self.sums[starts]) * DOWN[starts]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours, in a logarithmic number of passes."""
    size = 1
    while size * 2 <= width:
        x = pick(x[:-size], x[size:])
        size *= 2
    return pick(x[: len(x) - width + size], x[width - size :]) if size < width else x


def text_units(data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one key: first and last window, key, hash of the whole stretch, and whether the key's gram recurs.

    Long texts are taken in parts. That may cut a run in two, which never separates equal windows.
    """
    span = WIDTH - GRAM + 1
    for at in range(0, len(data) - WIDTH + 1, PART):
        part = data[at : at + PART + WIDTH - 1]
        hasher = Hasher(part)
        grams = np.arange(len(part) - GRAM + 1)
        g = hasher.of(grams, grams + GRAM)
        low = sliding(g, span, np.minimum)
        first = np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1])
        last = np.concatenate([first[1:] - 1, [len(low) - 1]])
        keys = low[first]
        # Windows of one run can only be equal if the gram of their key stands there twice.
        edge = np.zeros(span - 1, np.uint64)
        chosen = g[g == sliding(np.concatenate([edge, low, edge]), span, np.maximum)]
        names, counts = np.unique(chosen, return_counts=True)
        again = np.isin(keys, names[counts > 1])
        yield first + at, last + at, keys.view(np.int64), hasher.of(first, last + WIDTH).view(np.int64), again


def window_units(docs: DataFrame) -> DataFrame:
    """The units of every text of (doc, body)."""
    columns = ["first", "last", "key", "content", "again"]

    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(doc, part) for doc, body in zip(batch["doc"], batch["body"]) for part in text_units(body)]
            if found:
                rows = {c: np.concatenate([part[i] for _, part in found]) for i, c in enumerate(columns)}
                yield pd.DataFrame({"doc": np.repeat([d for d, _ in found], [len(part[0]) for _, part in found]), **rows})

    return docs.where(F.length("body") >= WIDTH).mapInPandas(units, "doc long, first int, last int, key long, content long, again boolean")


def window_hashes(units: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, window, hash) of every window of the units' bytes."""
    sizes = units["bytes"].map(len).to_numpy()
    counts = sizes - WIDTH + 1
    row = np.repeat(np.arange(len(units)), counts)
    inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(np.cumsum(sizes) - sizes, counts) + inside
    hashes = Hasher(b"".join(units["bytes"])).of(starts, starts + WIDTH)
    return row, units["first"].to_numpy()[row] + inside, hashes


RUNS = "doc long, first int, last int"


def runs_of(units: pd.DataFrame, row: np.ndarray, window: np.ndarray) -> pd.DataFrame:
    """Neighbouring windows of one unit as runs."""
    if not len(row):
        return pd.DataFrame({"doc": np.empty(0, np.int64), "first": np.empty(0, np.int32), "last": np.empty(0, np.int32)})
    cut = np.flatnonzero((row[1:] != row[:-1]) | (window[1:] != window[:-1] + 1))
    a, b = np.concatenate([[0], cut + 1]), np.concatenate([cut, [len(row) - 1]])
    return pd.DataFrame({"doc": units["doc"].to_numpy()[row[a]], "first": window[a], "last": window[b]})


def compare_in_lots(units: DataFrame, lot_units: int) -> DataFrame:
    """Runs of repeated windows among ``units``, comparing all units of a key in one task."""

    def compare(lot: pd.DataFrame) -> pd.DataFrame:
        row, window, hashes = window_hashes(lot)
        _, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        twice = counts[place] > 1
        return runs_of(lot, row[twice], window[twice])

    lots = max(1, math.ceil(units.count() / lot_units))
    return units.groupBy(F.pmod(F.xxhash64("key"), F.lit(lots))).applyInPandas(compare, RUNS)


def compare_by_shuffle(units: DataFrame) -> DataFrame:
    """Runs of repeated windows among ``units`` of very common keys: window hashes are counted over all tasks."""

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            row, window, h = window_hashes(batch)
            yield pd.DataFrame({"doc": batch["doc"].to_numpy()[row], "window": window, "hash": h.view(np.int64)})

    windows = units.mapInPandas(hashes, "doc long, window int, hash long")
    twice = windows.groupBy("hash").count().where("count > 1").select("hash")
    return windows.join(twice, "hash").select("doc", F.col("window").alias("first"), F.col("window").alias("last"))


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lot_units: int = LOT_UNITS) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the spans of repeated bytes.

    Spans (start, end) are maximal, in UTF-8 bytes, and judged on the input as given: every copy of a passage is
    reported, the first too. Matches never cross documents; null and short texts have none. ``kept_sha256`` is of the bytes
    outside all spans. Rows that repeat another are copies like any other.
    """
    body = F.encode(whole_text(text), "UTF-8")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(doc_id, text).alias("doc"), body.alias("body"))
    units = window_units(rows.select("doc", "body"))
    repeated = units.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("a"), F.max("content").alias("b"), F.max("again").alias("again"))
    repeated = stored(repeated.where("n > 1 OR again").select("key", (F.col("again") | (F.col("a") != F.col("b"))).alias("mixed")), "repeated-keys")
    hits = stored(units.drop("again").join(repeated, "key"), "repeated-units")

    contents = hits.where("mixed").groupBy("key", "content").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "first", "last")).alias("one"))
    contents = stored(contents, "unit-contents")
    copied = hits.where("mixed").join(contents.where("n > 1").select("key", "content"), ["key", "content"])
    whole = hits.where("NOT mixed").select("doc", "first", "last").unionByName(copied.select("doc", "first", "last")).distinct()
    common = contents.groupBy("key").count().where(F.col("count") > lot_units).select("key", F.lit(True).alias("common"))
    edges = contents.join(common, "key", "left").select("key", "one.*", F.coalesce("common", F.lit(False)).alias("common"))
    marks = whole.withColumn("edge", F.lit(None).cast("struct<key: long, common: boolean>")).unionByName(
        edges.select("doc", "first", "last", F.struct("key", "common").alias("edge"))
    )
    marks = marks.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "edge")).alias("marks"))
    texts = stored(rows.select("doc", "body").join(marks, "doc"), "repeating-texts")

    pieces = texts.select("doc", "body", F.explode(F.filter("marks", lambda m: m["edge"].isNotNull())).alias("m"))
    pieces = pieces.select("doc", "m.first", "m.edge.key", "m.edge.common", F.expr(f"substring(body, m.first + 1, m.last - m.first + {WIDTH})").alias("bytes"))
    pieces = stored(pieces, "edge-units")
    found = compare_in_lots(pieces.where("NOT common").drop("common"), lot_units).unionByName(compare_by_shuffle(pieces.where("common")))
    found = found.distinct().groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("found"))

    @F.pandas_udf("spans array<struct<start: int, end: int>>, n_removed long, kept_sha256 string")
    def cut(bodies: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for data, windows in zip(bodies, runs):
            spans: list[list[int]] = []
            for a, b in sorted((w["first"], w["last"] + WIDTH) for w in windows):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(b, spans[-1][1])
                else:
                    spans.append([a, b])
            kept, at = hashlib.sha256(), 0
            for a, b in spans:
                kept.update(data[at:a])
                at = b
            kept.update(data[at:])
            out.append(([{"start": a, "end": b} for a, b in spans], sum(b - a for a, b in spans), kept.hexdigest()))
        return pd.DataFrame(out, columns=["spans", "n_removed", "kept_sha256"])

    settled = F.transform(F.filter("marks", lambda m: m["edge"].isNull()), lambda m: F.struct(m["first"].alias("first"), m["last"].alias("last")))
    runs = F.concat(settled, F.coalesce("found", F.array().cast("array<struct<first: int, last: int>>")))
    cuts = texts.join(found, "doc", "left").select("doc", cut(F.col("body"), runs).alias("cut")).dropDuplicates(["doc"])
    plain = rows.select("doc_id", "doc", F.length("body").cast("long").alias("n_bytes"), F.sha2("body", 256).alias("sha"))
    return plain.join(cuts, "doc", "left").select(
        "doc_id", "n_bytes", F.coalesce("cut.n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce(F.size("cut.spans"), F.lit(0)).cast("long").alias("n_spans"), F.coalesce("cut.kept_sha256", "sha").alias("kept_sha256"), "cut.spans",
    )
