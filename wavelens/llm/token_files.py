"""A corpus as files of compressed token ids, in order of document id.

Documents are range-partitioned by id and tokenized where they arrive. A file row holds a segment:
up to ``SEGMENT`` ids of consecutive documents (more for a single longer document), the frequency
table that its blocks share, and the blocks with their checkpoints and checksums (see
:mod:`wavelens.llm.rans`). Rows are written by Spark's own writer, so a lost task leaves no partial
segment and any storage that Spark writes to will do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavelens.llm.rans import decode, encode
from wavelens.llm.staging import stored
from wavelens.llm.tokens import text_encoder, tokenizer_path

SEGMENT = 1 << 22
END_ID = 2
SEGMENT_ROW = (
    "part int, segment int, doc_ids array<long>, lengths array<long>, symbols binary, freqs binary, "
    "blocks array<struct<n: long, states: binary, words: binary, crc: long>>"
)


def write_token_files(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None, end_id: int = END_ID, segment: int = SEGMENT
) -> DataFrame:
    """Writes every document's ids, each followed by ``end_id``, and returns the segments read back.

    Null and empty texts are just the end id. Null document ids come first; documents that share an id stand side by side.
    """
    path = tokenizer_path(tokenizer)

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, n, end = TaskContext.get().partitionId(), 0, np.array([end_id], "<u4").tobytes()
        names, ids, held = [], [], 0

        def row() -> pd.DataFrame:
            symbols, freqs, blocks = encode(np.frombuffer(b"".join(ids), "<u4"))
            return pd.DataFrame([(part, n, names, [len(b) // 4 for b in ids], symbols, freqs, blocks)], columns=["part", "segment", "doc_ids", "lengths", "symbols", "freqs", "blocks"])

        for batch in batches:
            for name, found in zip(batch["id"], text_encoder(path).encode(batch["text"])):
                if held and held + len(found) // 4 >= segment:
                    yield row()
                    names, ids, held, n = [], [], 0, n + 1
                names.append(None if pd.isna(name) else int(name))
                ids.append(found + end)
                held += len(found) // 4 + 1
        if names:
            yield row()

    # Nullable ids go as text, since pandas would turn them into floats.
    ordered = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    return stored(ordered.select(F.col("id").cast("string"), "text").mapInPandas(segments, SEGMENT_ROW), "token-files")


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and its ids.

    Segments are decoded in parallel; ids are little-endian unsigned 32-bit numbers in a binary column,
    left out without ``with_ids``.
    """
    columns = ["part", "segment", "doc_id", "ahead", "n_tokens", "ids_crc32", *["ids"] * with_ids]
    schema = "part int, segment int, doc_id long, ahead long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                data = decode(s.symbols, s.freqs, s.blocks).tobytes()
                ends = np.cumsum(np.asarray(s.lengths, np.int64))
                spans = [data[4 * (b - n) : 4 * b] for n, b in zip(s.lengths, ends)]
                rows = {
                    "part": s.part, "segment": s.segment, "doc_id": pd.array(s.doc_ids, "Int64"), "ahead": ends - s.lengths,
                    "n_tokens": s.lengths, "ids_crc32": [zlib.crc32(x) for x in spans], "ids": spans,
                }
                yield pd.DataFrame(rows)[columns]

    lengths = files.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    earlier = Window.orderBy("part", "segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lengths.select("part", "segment", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    found = files.mapInPandas(documents, schema).join(offsets, ["part", "segment"])
    return found.select("doc_id", (F.col("before") + F.col("ahead")).alias("start"), *columns[4:])
