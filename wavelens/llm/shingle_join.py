"""Documents that share most of their word shingles, found by an exact set-similarity join.

Shingles are put in one global order, those held by few documents first. Two sets that are similar
enough then share a shingle among the first of each, so documents are compared only where that
happens. A shingle that no other document holds can't be shared, so the sets that travel are
without these, and most documents drop out before any comparison.

1. Documents are read in chunks. A chunk sends its shingles, packed, to the task that owns their range of hashes, and a
   shingle that many of its documents hold only once with their number. The owner tells the chunk which ones other
   documents hold too, and how many.
2. Candidates that share an early shingle meet at the first of them. Each is compared with that one; a set
   that differs from it is then compared with all that met there.
3. The sets compared with are stored in a trie in global order. A search of it adds up the overlap of a shared beginning
   once, and leaves a branch when the shingles left can't make up the overlap needed. Of sets linked already it reports one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelens.llm.components import connected_components
from wavelens.llm.staging import stored, whole_text

CHUNK_SHINGLES, CHUNK_DOCUMENTS = 2_000_000, 30_000
# Shingles of more documents than this in one chunk are sent once for all of them.
COMMON = 64
# Text whose shingles one owner counts; each task holds them several times over, in Spark and in Python.
OWNER_BYTES = 8 << 20
TRIE_SETS = 500
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A shingle is a 56-bit hash; above it stands in how many documents it occurs, up to 255, so numbers sort in global order.
HASH_BITS = 56
RARITY = np.uint64(HASH_BITS)
HASH = np.uint64((1 << HASH_BITS) - 1)


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """The distinct hashes of a text's word shingles, sorted; A-Z are lower-cased, and a shorter text is one shingle."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        mixed = mixed * MULTIPLIER + hashes[i : i + len(mixed)]
    return np.unique(mixed >> np.uint64(64 - HASH_BITS))


def pack(numbers: np.ndarray) -> tuple[bytes, int]:
    """Sorted numbers as their differences, and how many bytes each takes."""
    steps = np.diff(numbers, prepend=np.uint64(0))
    width = max(1, (int(steps.max(initial=0)).bit_length() + 7) // 8)
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(), width


def unpack(packed: bytes, width: int) -> np.ndarray:
    steps = np.zeros((len(packed) // width, 8), np.uint8)
    steps[:, :width] = np.frombuffer(packed, np.uint8).reshape(-1, width)
    return np.cumsum(steps.view("<u8")[:, 0], dtype=np.uint64)


def _chunk_rows(ids: list, sets: list[np.ndarray], chunk: int, owner_bits: int, most: int) -> pd.DataFrame:
    """A chunk's row about itself, then one for each owner of its shingles. Empties ``sets``, since a chunk fills much of a task's memory."""
    sizes = np.fromiter(map(len, sets), np.int32, len(sets))
    digests = b"".join(xxhash.xxh128_digest(s.tobytes()) for s in sets)
    hashes, places = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int16), sizes)
    sets.clear()
    order = np.argsort(hashes, kind="stable").astype(np.int32)
    hashes, places = hashes[order], places[order]
    del order
    starts = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]]).astype(np.int32) if len(hashes) else np.empty(0, np.int32)
    held = np.diff(starts, append=np.int32(len(hashes)))
    common = np.repeat(held > most, held)
    # A common shingle is sent once, with the number of its documents below zero in place of a document.
    sent = ~common
    sent[starts[held > most]] = True
    values = np.where(common, np.repeat(-np.minimum(held, 255).astype(np.int16), held), places)
    del starts, held
    rows = [(-1 - chunk, chunk, hashes[common].tobytes(), 8, places[common].tobytes(), ids, sizes.tobytes(), digests)]
    hashes, values = hashes[sent], values[sent]
    shift = np.uint64(HASH_BITS - owner_bits)
    a = 0
    while a < len(hashes):
        owner = int(hashes[a] >> shift)
        b = int(hashes.searchsorted(np.uint64((owner + 1) << int(shift))))
        packed, width = pack(hashes[a:b])
        rows.append((owner, chunk, packed, width, values[a:b].tobytes(), None, None, None))
        a = b
    return pd.DataFrame(rows, columns=["owner", "chunk", "hashes", "width", "places", "ids", "sizes", "digests"])


def _chunks(shingle: int, owner_bits: int, common: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk, ids, sets, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["text"]):
                ids.append(doc_id)
                sets.append(shingle_set(text, shingle))
                held += len(sets[-1])
                if held >= CHUNK_SHINGLES or len(ids) == CHUNK_DOCUMENTS:
                    yield _chunk_rows(ids, sets, chunk, owner_bits, common)
                    chunk, ids, sets, held = chunk + 1, [], [], 0
        if ids:
            yield _chunk_rows(ids, sets, chunk, owner_bits, common)

    return run


def _count_holders(rows: pd.DataFrame) -> pd.DataFrame:
    """One owner's shingles: keeps those that several documents hold and puts their number on top. Other rows pass."""
    if rows["owner"].iloc[0] < 0:
        return rows
    hashes = [unpack(*r) for r in zip(rows["hashes"], rows["width"])]
    places = [np.frombuffer(p, np.int16) for p in rows["places"]]
    found, holders = np.unique(np.concatenate(hashes), return_counts=True)
    for own, place in zip(hashes, places):
        # A chunk sends a common shingle once, so none of these is repeated here.
        holders[found.searchsorted(own[place < 0])] -= place[place < 0] + np.int64(1)
    found, holders = found[holders > 1], np.minimum(holders[holders > 1], 255).astype(np.uint64)
    keys, kept = [], []
    for own, place in zip(hashes, places):
        at = found.searchsorted(own)
        shared = np.append(found, ~np.uint64(0))[at] == own
        keys.append((own[shared] | holders[at[shared]] << RARITY).tobytes())
        kept.append(place[shared].tobytes())
    return rows.assign(hashes=keys, places=kept)


def needed_shared(size: int) -> int:
    """How many shingles of a set must be in any set similar to it: four fifths, rounded up."""
    return -(-4 * size // 5)


def _candidates(rows: pd.DataFrame) -> pd.DataFrame:
    """One chunk's documents with the shingles that others hold, in global order, if these can suffice for a link."""
    about = rows[rows["owner"] < 0].iloc[0]
    told = rows[rows["owner"] >= 0]
    keys = np.frombuffer(b"".join(told["hashes"]), np.uint64)
    places = np.frombuffer(b"".join(told["places"]), np.int16)
    common = np.sort(keys[places < 0] & HASH), keys[places < 0][np.argsort(keys[places < 0] & HASH)]
    repeated = np.frombuffer(about["hashes"], np.uint64)
    keys = np.concatenate([keys[places >= 0], common[1][common[0].searchsorted(repeated)] if len(repeated) else repeated])
    places = np.concatenate([places[places >= 0], np.frombuffer(about["places"], np.int16)])
    order = np.lexsort((keys, places))
    sizes = np.frombuffer(about["sizes"], np.int32)
    out = []
    for place, own in enumerate(np.split(keys[order], np.searchsorted(places[order], np.arange(1, len(sizes))))):
        size, digest = int(sizes[place]), about["digests"][16 * place : 16 * place + 16]
        linkable = 0 < needed_shared(size) <= len(own)
        early = own[: len(own) - needed_shared(size) + 1].view(np.int64).tolist() if linkable else None
        out.append((about["ids"][place], size, digest, own.tobytes() if linkable else None, early))
    return pd.DataFrame(out, columns=["doc_id", "size", "digest", "shared", "early"])


def shared_shingles(docs: DataFrame, doc_id: str, text: str, shingle: int, common: int = COMMON) -> DataFrame:
    """One row per document: doc_id, size and digest of its shingle set, ``shared`` shingles and the ``early`` ones of them."""
    id_type = docs.schema[doc_id].dataType.simpleString()
    total = docs.agg(F.sum(F.octet_length(whole_text(text)))).first()[0] or 0
    owner_bits = max(1, (total // OWNER_BYTES).bit_length())
    columns = f"owner long, chunk long, hashes binary, width int, places binary, ids array<{id_type}>, sizes binary, digests binary"
    sent = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(_chunks(shingle, owner_bits, common), columns)
    told = sent.groupBy("owner").applyInPandas(_count_holders, columns)
    return told.groupBy("chunk").applyInPandas(_candidates, f"doc_id {id_type}, size long, digest binary, shared binary, early array<long>")


@dataclass
class Branch:
    """Sets that begin alike: the shingles they go on with together, then those that end or part there."""

    run: np.ndarray
    smallest: int
    largest: int
    longest: int
    ends: list[int] = field(default_factory=list)
    parts: list[Branch] = field(default_factory=list)


def build_trie(sets: list[np.ndarray], sizes: list[int], members: list[int], at: int = 0) -> Branch:
    """The trie of the sets ``members``, which are equal up to position ``at``."""
    first = sets[members[0]]
    stop = min(len(sets[m]) for m in members)
    for m in members[1:]:
        differ = np.flatnonzero(sets[m][at:stop] != first[at:stop])
        stop = at + int(differ[0]) if len(differ) else stop
    own = [sizes[m] for m in members]
    branch = Branch(first[at:stop], min(own), max(own), max(len(sets[m]) for m in members) - stop)
    parting: dict[int, list[int]] = {}
    for m in members:
        if len(sets[m]) == stop:
            branch.ends.append(m)
        else:
            parting.setdefault(int(sets[m][stop]), []).append(m)
    branch.parts = [build_trie(sets, sizes, part, stop) for part in parting.values()]
    return branch


class LinkedTrie:
    """A trie of sets that remembers which of them are linked, so that no group is linked twice."""

    def __init__(self, nodes: list[int], sets: list[np.ndarray], sizes: list[int]) -> None:
        self.nodes, self.sizes = nodes, sizes
        self.group = list(range(len(nodes)))
        self.top = build_trie(sets, sizes, self.group[:])

    def _group(self, member: int) -> int:
        while self.group[member] != member:
            self.group[member] = member = self.group[self.group[member]]
        return member

    def links(self, node: int, probe: np.ndarray, size: int) -> list[int]:
        """Nodes of sets similar to the probe, one at least of each linked group that has any."""
        found: list[int] = []
        waiting = [(self.top, 0)]
        while waiting:
            branch, overlap = waiting.pop()
            if len(branch.run):
                at = probe.searchsorted(branch.run)
                overlap += int((probe[np.minimum(at, len(probe) - 1)] == branch.run).sum())
                left = len(probe) - int(probe.searchsorted(branch.run[-1], "right"))
            else:
                left = len(probe)
            # Similar means 9 * overlap >= 4 * (both sizes).
            if 9 * (overlap + min(left, branch.longest)) < 4 * (size + branch.smallest):
                continue
            for m in branch.ends:
                if self.nodes[m] != node and 9 * overlap >= 4 * (size + self.sizes[m]) and not (found and self._group(m) == self._group(found[0])):
                    if found:
                        self.group[self._group(m)] = self._group(found[0])
                    found.append(m)
            waiting += [(part, overlap) for part in branch.parts]
        return [self.nodes[m] for m in found]


def _search_tries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each group of rows; its stored sets come first, then those to search for."""
    at, trie, stored_rows = None, None, []
    for batch in batches:
        out = []
        for group, part, probe, node, size, shared in batch[["hub", "part", "probe", "node", "size", "shared"]].itertuples(index=False, name=None):
            if (group, part) != at:
                at, trie, stored_rows = (group, part), None, []
            own = np.frombuffer(shared, np.uint64)
            if not probe:
                stored_rows.append((node, own, size))
                continue
            if trie is None:
                trie = LinkedTrie(*map(list, zip(*stored_rows)))
            out += [(node, other) for other in trie.links(node, own, size)]
        yield pd.DataFrame(out, columns=["a", "b"]).astype("int64")


def _search(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): similar sets among ``rows`` (hub, part, probe, node)."""
    full = rows.join(sets, "node").repartition("hub", "part").sortWithinPartitions("hub", "part", "probe", "node")
    return stored(full.mapInPandas(_search_tries, "a long, b long"), "shingle-links")


def similar_sets(sets: DataFrame, part_rows: int = 10_000) -> DataFrame:
    """(a, b): links that connect all similar sets of ``sets`` (node, size, shared, early), directly or through others."""
    index = sets.select("node", F.explode("early").alias("shingle"))
    hubs = index.groupBy("shingle").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    met = stored(index.join(hubs, "shingle").where("node <> hub").select("hub", "node").distinct(), "shingle-candidates")

    # First all sets with their hub, which is copied to as many parts as a large group needs.
    parts = met.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("parts"))
    probes = met.join(parts, "hub").select("hub", F.pmod(F.xxhash64("node"), "parts").alias("part"), F.lit(True).alias("probe"), "node")
    stars = parts.select("hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(False).alias("probe"), F.col("hub").alias("node"))
    links = _search(probes.unionByName(stars), sets)

    # Then those that aren't like their hub with all that met there, in tries of limited size.
    other = met.join(links.select(F.col("b").alias("hub"), F.col("a").alias("node")), ["hub", "node"], "left_anti")
    blocks = other.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / (TRIE_SETS // 2)).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), "blocks")
    tries = other.join(blocks, "hub").select("hub", block.alias("part"), F.lit(False).alias("probe"), "node")
    again = met.join(blocks, "hub").select("hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("part"), F.lit(True).alias("probe"), "node")
    used = tries.select("hub", "part").distinct()
    return links.unionByName(_search(tries.unionByName(again.join(used, ["hub", "part"], "left_semi")), sets))


def overlap_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, common: int = COMMON) -> DataFrame:
    """One row per document: doc_id, n_shingles (distinct ones) and component_id.

    Documents are linked when they share at least 80% of all their distinct shingles together; a component holds those
    reachable over links, and its id is the smallest doc_id in it. A text with fewer words than a shingle is one shingle.
    Null, empty and blank texts have none and are linked with nothing. Equal sets are one from the start, however many
    documents have them. Documents without an id join components but never name one, unless they are alone in it.
    """
    rows = stored(shared_shingles(docs, doc_id, text, shingle, common), "shingle-sets")
    distinct = rows.where("size > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("shared").alias("shared"), F.first("early").alias("early")
    )
    sets = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    groups = connected_components(similar_sets(sets.where("shared IS NOT NULL").select("node", "size", "shared", "early")))
    named = sets.select("digest", "first_id", "node").join(groups, "node", "left").select("digest", "first_id", F.coalesce("component", "node").alias("component"))
    ids = named.join(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select("digest", "component_id")
    component = F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return rows.join(ids, "digest", "left").select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
