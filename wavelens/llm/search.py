"""Ranked search: the best documents for each query text, by weighted term matches.

Documents are counted once, for the terms of the queries only. Their posting lists are then
searched in shards of neighbouring documents. Every list has a range-maximum table, so the highest
score that an interval of documents could reach is a sum of one look-up per term. The most promising
interval is taken first and split at its document of highest impact, until no interval left can
beat the documents found. The best of all shards are ranked last.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from wavelens.llm.staging import stored

# Terms are runs of ASCII letters and digits and of any other characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Queries searched together; their terms are sent to every task.
BLOCK_QUERIES = 10_000
SHARD_DOCUMENTS = 16_384
# Intervals of so few documents are scored whole.
SMALL_INTERVAL = 512


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included; none for null."""
    return (text or "").encode("utf-8", "replace").translate(TERM_BYTES).split()


class PostingList:
    """The documents of one term with their impacts, and the place of the highest impact in any range."""

    def __init__(self, documents: np.ndarray, impacts: np.ndarray) -> None:
        self.documents, self.impacts = documents, impacts
        self.highest = [np.arange(len(documents), dtype=np.int32)]
        width = 1
        while 2 * width <= len(documents):
            a, b = self.highest[-1][:-width], self.highest[-1][width:]
            self.highest.append(np.where(impacts[a] >= impacts[b], a, b))
            width *= 2

    def range(self, low: int, high: int) -> tuple[int, int]:
        """The places of the documents from ``low`` to before ``high``."""
        a, b = self.documents.searchsorted((low, high))
        return int(a), int(b)

    def best(self, low: int, high: int) -> tuple[int, int]:
        """(impact, document) of the highest impact from ``low`` to before ``high``; impact 0 if there is none."""
        a, b = self.range(low, high)
        if a == b:
            return 0, low
        level = (b - a).bit_length() - 1
        i, j = self.highest[level][a], self.highest[level][b - (1 << level)]
        place = i if self.impacts[i] >= self.impacts[j] else j
        return int(self.impacts[place]), int(self.documents[place])


def best_documents(lists: Sequence[PostingList], documents: int, k: int) -> list[tuple[int, int]]:
    """(score, document) of the ``k`` highest sums of impacts above 0, equal ones by document, best first."""
    found: list[tuple[int, int]] = []

    def keep(score: int, document: int) -> None:
        if score > 0:
            (heapq.heappush if len(found) < k else heapq.heappushpop)(found, (score, -document))

    def interval(low: int, high: int) -> None:
        best = [p.best(low, high) for p in lists]
        bound = sum(impact for impact, _ in best)
        if bound > 0:
            heapq.heappush(waiting, (-bound, low, high, max(best, key=lambda b: b[0])[1]))

    waiting: list[tuple[int, int, int, int]] = []
    interval(0, documents)
    while waiting and (len(found) < k or -waiting[0][0] >= found[0][0]):
        _, low, high, split = heapq.heappop(waiting)
        if high - low > SMALL_INTERVAL:
            keep(sum(p.best(split, split + 1)[0] for p in lists), split)
            interval(low, split)
            interval(split + 1, high)
            continue
        scores = np.zeros(high - low, np.int64)
        for p in lists:
            a, b = p.range(low, high)
            scores[p.documents[a:b] - low] += p.impacts[a:b]
        for place in np.lexsort((np.arange(high - low), -scores))[:k]:
            keep(int(scores[place]), low + int(place))
    return [(score, -document) for score, document in sorted(found, reverse=True)]


def _count_terms(vocabulary: dict[bytes, int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, held = [], []
            for text in batch["text"]:
                words = terms_of(text)
                sizes.append(len(words))
                held.append([(vocabulary[w], n) for w, n in Counter(words).items() if w in vocabulary])
            terms, counts = ([[pair[i] for pair in own] for own in held] for i in (0, 1))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "size": sizes, "terms": terms, "counts": counts})

    return run


def _search_shards(queries: Sequence[Counter], weights: np.ndarray, documents: int, words: int, k: int):
    """A ``mapInPandas`` function from counted documents, in order of their ids, to the best ones of each query and shard."""

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        held = shard["terms"].map(len).to_numpy()
        document = np.repeat(np.arange(len(shard)), held)
        term = np.concatenate(shard["terms"].to_numpy()).astype(np.int64)
        count = np.concatenate(shard["counts"].to_numpy()).astype(np.int64)
        length = 100 - 75 + 75 * shard["size"].to_numpy(np.int64) * documents // words
        impact = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * length[document]))
        order = np.lexsort((document, term))
        term, document, impact = term[order], document[order], impact[order]
        starts = term.searchsorted(np.arange(len(weights) + 1))
        rows = []
        for number, query in enumerate(queries):
            own = [(slice(starts[t], starts[t + 1]), repeats) for t, repeats in query.items() if starts[t] < starts[t + 1]]
            lists = [PostingList(document[s], impact[s] * repeats) for s, repeats in own]
            rows += [(number, place, score) for score, place in best_documents(lists, len(shard), k)]
        found = pd.DataFrame(rows, columns=["query", "place", "score"])
        return found.assign(doc_id=shard["doc_id"].to_numpy()[found["place"].to_numpy(np.int64)])[["query", "doc_id", "score"]]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= SHARD_DOCUMENTS:
                yield search(pd.concat(held, ignore_index=True))
                held = []
        if any(map(len, held)):
            yield search(pd.concat(held, ignore_index=True))

    return run


def _search_block(docs: DataFrame, items: Sequence[Row], item_type: str, k: int) -> DataFrame:
    words = [terms_of(i["text"]) for i in items]
    vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for own in words for w in own))}
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.mapInPandas(_count_terms(vocabulary), f"doc_id {id_type}, size long, terms array<int>, counts array<int>")
    counted = stored(counted.where("size > 0").sortWithinPartitions(F.col("doc_id").asc_nulls_last()), "counted-terms")
    total = counted.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("size"), F.lit(0)).alias("words")).first()
    # One row per term of this block's queries.
    held = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, n in held:
        weights[term] = math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * n + 1)))
    queries = [Counter(vocabulary[w] for w in own) for own in words]
    best = counted.mapInPandas(_search_shards(queries, weights, total["documents"], total["words"], k), f"query int, doc_id {id_type}, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(n, i["item_id"]) for n, i in enumerate(items)], f"query int, item_id {item_type}")
    return ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")


def search_documents(
    docs: DataFrame, queries: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", k: int = 10
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` highest-scoring documents of every query, best first.

    A term counts more the fewer documents hold it, and less with every repeat and in long documents; terms that a
    query repeats count each time. Equal scores go by ascending id. Documents without any matching
    term aren't returned. Null and empty texts have no terms. Rows that repeat an id are separate
    documents, and separate queries. Queries go through all documents in blocks of ``BLOCK_QUERIES``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = queries.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    item_type, id_type = items.schema["item_id"].dataType.simpleString(), texts.schema["doc_id"].dataType.simpleString()
    waiting, found = items.toLocalIterator(), None
    while block := list(islice(waiting, BLOCK_QUERIES)):
        best = stored(_search_block(texts, block, item_type, k), "search-results")
        found = best if found is None else found.unionByName(best)
    empty = f"item_id {item_type}, rank int, doc_id {id_type}, score long"
    return spark.createDataFrame([], empty) if found is None else found
