"""A static range asymmetric numeral system for token ids.

Ids are dealt in turn to interleaved coder states that numpy advances together. All blocks use one
table of frequencies. A block keeps its final states as the checkpoint from which it is decoded on
its own, and a checksum of its ids.
"""

from __future__ import annotations

import zlib

import numpy as np

SCALE_BITS = 20
SCALE = 1 << SCALE_BITS
LANES = 4096
BLOCK = 1 << 20
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, and their frequencies scaled to sum to SCALE with none below one."""
    if len(ids) and int(ids.max()) >= 1 << 24:
        raise ValueError("token ids must be below 2 ** 24")
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    if len(symbols) > SCALE:
        raise ValueError(f"{len(symbols)} distinct ids; at most {SCALE} can be coded")
    if not len(symbols):
        return symbols.astype(np.uint32), counts.astype(np.uint32)
    spare = SCALE - len(symbols)
    freqs = 1 + counts * spare // counts.sum()
    freqs[np.argmax(freqs)] += SCALE - freqs.sum()
    return symbols.astype(np.uint32), freqs.astype(np.uint32)


def encode_block(ranks: np.ndarray, freqs: np.ndarray) -> tuple[bytes, bytes]:
    """(states, words) of one block; ``ranks`` are places in the table of ``freqs``."""
    f = freqs.astype(np.uint64)
    below = np.cumsum(f) - f
    most = f << np.uint64(63 - SCALE_BITS)
    states = np.full(LANES, LOWEST)
    words = []
    for at in range((len(ranks) - 1) // LANES * LANES, -1, -LANES):
        r = ranks[at : at + LANES]
        x, fr = states[: len(r)], f[r]
        over = x >= most[r]
        words.append(x[over].astype("<u4"))
        x = np.where(over, x >> WORD, x)
        whole, rest = np.divmod(x, fr)
        states[: len(r)] = (whole << np.uint64(SCALE_BITS)) + rest + below[r]
    return states.astype("<u8").tobytes(), np.concatenate(words[::-1]).tobytes() if words else b""


def decode_block(n: int, states: bytes, words: bytes, freqs: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The ranks of a block of ``n`` ids. ``slots`` maps each of SCALE slots to its rank."""
    f = freqs.astype(np.uint64)
    below = np.cumsum(f) - f
    x_all = np.frombuffer(states, "<u8").copy()
    stream = np.frombuffer(words, "<u4").astype(np.uint64)
    out = np.empty(n, np.uint32)
    used = 0
    for at in range(0, n, LANES):
        x = x_all[: min(LANES, n - at)]
        slot = x & np.uint64(SCALE - 1)
        r = slots[slot]
        out[at : at + len(x)] = r
        x = f[r] * (x >> np.uint64(SCALE_BITS)) + slot - below[r]
        low = np.flatnonzero(x < LOWEST)
        if used + len(low) > len(stream):
            raise ValueError("a block of token ids ends too early")
        x[low] = (x[low] << WORD) | stream[used : used + len(low)]
        used += len(low)
        x_all[: len(x)] = x
    return out


def encode(ids: np.ndarray) -> tuple[bytes, bytes, list[dict]]:
    """The table of ``ids`` (symbols, frequencies) and their blocks: n, states, words and crc."""
    symbols, freqs = frequencies(ids)
    places = np.zeros(int(symbols[-1]) + 1 if len(symbols) else 1, np.uint32)
    places[symbols] = np.arange(len(symbols))
    ranks = places[ids]
    blocks = []
    for at in range(0, len(ids), BLOCK):
        states, words = encode_block(ranks[at : at + BLOCK], freqs)
        part = ids[at : at + BLOCK].astype("<u4").tobytes()
        blocks.append({"n": len(part) // 4, "states": states, "words": words, "crc": zlib.crc32(part)})
    return symbols.astype("<u4").tobytes(), freqs.astype("<u4").tobytes(), blocks


def decode(symbols: bytes, freqs: bytes, blocks: list[dict]) -> np.ndarray:
    """The ids of all given blocks, which may be any of those coded with the table. Fails on a wrong checksum."""
    names, f = np.frombuffer(symbols, "<u4"), np.frombuffer(freqs, "<u4")
    slots = np.repeat(np.arange(len(f), dtype=np.uint32), f)
    parts = []
    for b in blocks:
        ids = names[decode_block(b["n"], b["states"], b["words"], f, slots)]
        if zlib.crc32(ids.tobytes()) != b["crc"]:
            raise ValueError("a block of token ids does not match its checksum")
        parts.append(ids)
    return np.concatenate(parts) if parts else np.empty(0, np.uint32)
