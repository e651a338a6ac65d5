"""Mixing sources to target weights with weighted fair queueing.

Each source's documents are shuffled by a seeded hash and served in that order. A document's
virtual finish time is the number of its source's words served up to its end, divided by the
source's target. Sorted by that time over all sources, documents interleave in proportion to the
targets, and cutting the queue at time 1 takes exactly the total budget. A source whose target is
above its size is served again from its start, up to ``max_passes`` times.

Running word totals are summed inside 1,024 hash ranges per source and offset by the totals of
the lower ranges, so a source holding a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavelens.llm.staging import boxed, stored, unboxed, word_count

RANGE_BITS = 10


def source_targets(sizes: DataFrame, weights: Sequence[float], max_passes: int, share: float) -> DataFrame:
    """(source, source_size, target): word targets by weight, none above ``max_passes`` times its source.

    Sources take the weights in turn, by code point, null last. What a full source can't take is
    shared among the others by weight. With sources ordered by how soon they fill up, the common
    level of the rest follows from running sums, so no repeated passes are needed.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    s = by_source.withColumn("weight", F.get(cycle, rank % len(weights))).withColumn("cap", F.col("source_size") * float(max_passes))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.sum("source_size").over(Window.partitionBy(F.lit(1))) * share
    s = s.withColumns({"level": (budget - full) / rest, "place": F.row_number().over(order)})
    first = F.min(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.struct("place", "level"))).over(Window.partitionBy(F.lit(1)))
    target = F.coalesce(F.least("cap", first["level"] * F.col("weight")), F.col("cap"))
    return s.select("source", "source_size", target.alias("target"))


def fair_queue(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (1, 2, 3),
    max_passes: int = 3,
    share: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """One row per document in order of its virtual finish time.

    Columns: doc_id, source, size (words), source_size, target (words of its source), finish,
    taken (words served before the cut, all passes together) and copies (passes in which at least
    half of it was served). The document in service at the cut is cut with it, so each source's
    taken words equal its target, rounded. Null and empty texts have size 0 and are taken as 0
    words and one copy. Null sources form one source; the same seed gives the same mix.
    """
    light = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), word_count(text).alias("size")), "mix-sizes")
    targets = source_targets(light, weights, max_passes, share)
    h = light.withColumn("h", F.xxhash64("doc_id", F.lit(seed))).withColumn("range", F.shiftrightunsigned("h", 64 - RANGE_BITS))
    lower = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = h.groupBy("source", "range").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("_source"), F.col("range").alias("_range"), F.coalesce(F.sum("n").over(lower), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("source", "range").orderBy("h", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    run = h.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    run = run.join(offsets, run.source.eqNullSafe(offsets._source) & (run.range == offsets._range))
    targets = targets.withColumnRenamed("source", "_of")
    run = run.join(targets, run.source.eqNullSafe(targets._of)).withColumn("before", F.col("offset") + F.col("inside"))

    def served(turn: int) -> Column:
        left = F.round("target").cast("long") - F.col("source_size") * turn - F.col("before")
        return F.greatest(F.lit(0), F.least(left, F.col("size")))

    turns = [served(k) for k in range(max_passes)]
    copies = sum((F.when((t * 2 >= F.col("size")) & (t > 0), 1).otherwise(0) for t in turns), F.lit(0))
    return run.select(
        "doc_id", "source", "size", "source_size", "target",
        F.try_divide(F.col("before") + F.col("size"), F.col("target")).alias("finish"),
        sum(turns, F.lit(0)).cast("long").alias("taken"),
        F.when(F.col("size") == 0, 1).otherwise(copies).alias("copies"),
    ).orderBy("finish", "doc_id")


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix as whole documents with all their columns, each as often as the queue serves at least half of it.

    Documents that repeat an id, source and size share their copies evenly, rounded.
    """
    queue = fair_queue(docs, doc_id, text, source, **options)
    copies = queue.groupBy(F.col("doc_id").alias("of_id"), F.col("source").alias("of_source"), F.col("size").alias("of_size")).agg(
        F.round(F.avg("copies")).cast("int").alias("copies")
    )
    rows = docs.select(boxed(docs), F.col(doc_id).alias("id"), F.col(source).cast("string").alias("source"), word_count(text).alias("size"))
    # Both sides have a row per document, so neither is broadcast.
    kept = rows.join(copies.where("copies > 0").hint("merge"), F.expr("id <=> of_id AND source <=> of_source AND size = of_size"))
    return unboxed(kept.select("document", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs)
