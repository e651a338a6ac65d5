"""Packing documents into as few training sequences as possible.

Pieces are dealt into groups that each fit in a task, and every group is packed best-fit decreasing.
Lower bounds from dual feasible functions then certify a group whose number of sequences
can't be less. Groups with a gap to their bound keep their full sequences, put the pieces of all others
into a shared pool, and the pool is dealt into fewer groups and packed again.

Only lengths move between tasks. Token ids are joined to their places at the end.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelens.llm.staging import stored
from wavelens.llm.tokens import text_encoder, tokenizer_path

LENGTH = 2048
GROUP_PIECES = 50_000
ROUNDS = 4
# Token ids handed over at a time, which bounds a task's memory.
BATCH_IDS = 1 << 20


def token_pieces(
    docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """Every document's ids and end id, cut only if longer than ``length``: doc_id, piece, start, length, ids_crc32 and ids.

    All pieces of a cut document are ``length`` long except the first, which takes the rest. Null and empty texts are one end id.
    """
    path = tokenizer_path(tokenizer)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end = np.array([end_id], "<u4").tobytes()

        def frame(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

        for batch in batches:
            rows, held = [], 0
            for name, ids in zip(batch["id"], text_encoder(path).encode(batch["text"])):
                ids += end
                n = len(ids) // 4
                a = 0
                for piece, b in enumerate(range((n - 1) % length + 1, n + 1, length)):
                    part = ids[4 * a : 4 * b]
                    rows.append((None if pd.isna(name) else int(name), piece, a, b - a, zlib.crc32(part), part)[: len(columns)])
                    a = b
                held += n
                if held > BATCH_IDS:
                    yield frame(rows)
                    rows, held = [], 0
            yield frame(rows)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select(F.col(doc_id).cast("string").alias("id"), F.col(text).alias("text")).mapInPandas(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece, packed longest first into the fullest sequence that has room, and the room left in each sequence."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r is set while a sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[i])
        fits = some >> n
        if fits:
            r = n + (fits & -fits).bit_length() - 1
            s = by_room[r].pop()
            if not by_room[r]:
                some ^= 1 << r
        else:
            r, s = capacity, len(room)
            room.append(capacity)
        sequence[i], offset[i], room[s] = s, capacity - r, r - n
        if r > n:
            by_room[r - n].append(s)
            some |= 1 << (r - n)
    return sequence, offset, np.array(room, np.int64)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the number of sequences, the best of two families of dual feasible functions.

    The first counts pieces above ``capacity - k`` as whole sequences and leaves out those below k. The second rounds
    a piece's share down to a multiple of 1/k, unless it is a multiple of 1/(k + 1).
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * size)
    k = np.arange(1, capacity // 2 + 1)
    whole = number[-1] - number[capacity - k]
    first = whole + -(-(total[capacity - k] - total[k - 1]) // capacity)
    best = max(int(first.max()), -(-int(total[-1]) // capacity))
    for k in range(1, 51):
        share = size * (k + 1)
        # In units of 1 / (k (k + 1)).
        value = np.where(share % capacity == 0, share // capacity * k, share // capacity * (k + 1))
        best = max(best, -(-int((count * value).sum()) // (k * (k + 1))))
    return best


def pack_pieces(pieces: DataFrame, capacity: int = LENGTH, group_pieces: int = GROUP_PIECES, rounds: int = ROUNDS) -> DataFrame:
    """Adds sequence_id and offset to ``pieces``, whose ``length`` is between 1 and ``capacity``.

    Offsets in a sequence are gapless from 0. After ``rounds`` rounds, or when a single group is left,
    the packing stands even where its bound isn't reached.
    """
    columns = pieces.columns
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema.fields)}, _row long, sequence_id long, offset long, open boolean"
    waiting, done = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces"), None
    for turn in range(rounds):
        groups = math.ceil(waiting.count() / group_pieces)
        last = turn == rounds - 1 or groups <= 1

        def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            lengths = group["length"].to_numpy()
            sequence, offset, room = best_fit(lengths, capacity)
            certified = last or len(room) == fewest_sequences(lengths, capacity)
            first = (turn << 56) + (int(key[0]) << 28)
            return group[[*columns, "_row"]].assign(sequence_id=first + sequence, offset=offset, open=(room[sequence] > 0) & (not certified))

        lot = F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(max(groups, 1))).alias("lot")
        packed = stored(waiting.groupBy(lot).applyInPandas(pack, schema), "packed")
        closed = packed.where("NOT open").drop("open", "_row")
        done = closed if done is None else done.unionByName(closed)
        if last:
            break
        waiting = packed.where("open").select(*columns, "_row")
    return done


def pack_documents(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None, with_ids: bool = True) -> DataFrame:
    """All documents as pieces with their place in a sequence: doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset."""
    if not with_ids:
        return pack_pieces(token_pieces(docs, length, doc_id, text, tokenizer, with_ids=False), length)
    pieces = stored(token_pieces(docs, length, doc_id, text, tokenizer).withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    places = pack_pieces(pieces.select("row", "length"), length).select("row", "sequence_id", "offset")
    # Both sides have a row per piece, so neither is broadcast.
    return pieces.join(places.hint("merge"), "row").drop("row")
