"""Secrets in texts: known formats, and strings too random to be words.

Beside three fixed formats, strings of key characters are searched with a sliding window. The window's Shannon entropy is
kept up to date by counts as it moves one character at a time, and compared with the threshold of
the window's character class. Long words reach the same entropy as random letters, so windows whose letters follow each
other as in words are passed over. An allow-list suppresses other harmless strings.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Formats, in the order in which spans at the same place are listed: pattern and what a match must satisfy.
FORMATS = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII),
        lambda m: len(m[2]) >= 6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), lambda m: True),
}
KINDS = (*FORMATS, "entropy")
WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")
# Least bits per character of a random window, by character class; the first class that fits the window counts.
# 99 of 100 random windows of a class have more. Digits and hex among signs are mostly dates and ids, so they need more.
CLASSES = (
    (re.compile(r"[0-9]+"), 2.5),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 2.9),
    (re.compile(r"[0-9a-fA-F+/_=-]+"), 3.8),
    (re.compile(r"[a-z+/_=-]+|[A-Z+/_=-]+"), 3.2),
    (re.compile(r"[a-z0-9+/_=-]+|[A-Z0-9+/_=-]+"), 3.34),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.64),
)
LEAST = min(bits for _, bits in CLASSES)
# How often each letter (a row) is followed by each other (a column) in words of 13 European languages, as a
# power of two: 6 is as often as in random letters, 7 twice as often.
FOLLOWS = """
    67784576757989473989765365 73218122731612610643602041 80507008736511811526600035 83149233843434830554623044
    66786675857889464998664655 62026521711511710545501021 73038155723536620764713021 72038101723534610535623020
    86878674457879864798473456 60026100503212510040510001 82217125725524830666634031 94369453924855740267742052
    97238231802464770244622021 84788694846546732489753065 46675564646779573987666244 81237334602622760855601030
    20000000100000000000600000 95579464936676842678754055 84738546847654773479744065 93439336934544830877734065
    66667553646778561877444344 72118111700214600332420020 70116012601103510230301041 31313000401000240014100010
    62545232534454550355413021 72227022612324520112504043
""".split()
# The same for a seam inside a string (a new capital or a digit), and for what says nothing: signs, short parts between
# signs, UUIDs, and characters in sequence, as in an alphabet.
SEAM, NEUTRAL = 3, 7
UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
PART = re.compile(rf"{UUID}|[A-Za-z0-9]+")
PLAIN = re.compile(rf"{UUID}|[A-Za-z]{{1,3}}|[0-9]{{1,4}}")
# Least mean of a window of words; 1 of 100 windows of random letters has more.
WORDY = 5.75
# Harmless strings: UUIDs, runs of signs, and documentation keys.
ALLOWED = (
    UUID,
    r"[+/_=-]+",
    r".*EXAMPLE.*",
)
TERMS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def word_scores(s: str) -> list[int]:
    """For every two neighbouring characters of ``s``, how usual they are in words."""
    scores = [NEUTRAL] * (len(s) - 1)
    for m in PART.finditer(s):
        for i in range(m.start(), m.end() - 1) if not PLAIN.fullmatch(m[0]) else ():
            a, b = s[i], s[i + 1]
            if ord(b) - ord(a) != 1:
                joined = a.isalpha() and b.isalpha() and not (a.islower() and b.isupper())
                scores[i] = int(FOLLOWS[ord(a.lower()) - 97][ord(b.lower()) - 97]) if joined else SEAM
    return scores


def random_runs(s: str) -> list[tuple[int, int]]:
    """Maximal stretches of ``s`` covered by windows that are random for their character class and don't read as words."""
    counts = Counter(s[:WINDOW])
    total = sum(TERMS[n] for n in counts.values())
    scores = word_scores(s)
    wordy = sum(scores[: WINDOW - 1])
    runs: list[tuple[int, int]] = []
    for i in range(len(s) - WINDOW + 1):
        if i:
            for c, step in ((s[i - 1], -1), (s[i + WINDOW - 1], 1)):
                total += TERMS[counts[c] + step] - TERMS[counts[c]]
                counts[c] += step
            wordy += scores[i + WINDOW - 2] - scores[i - 1]
        bits = math.log2(WINDOW) - total / WINDOW + 1e-9
        if bits < LEAST or wordy >= WORDY * (WINDOW - 1):
            continue
        if bits >= next(least for chars, least in CLASSES if chars.fullmatch(s, i, i + WINDOW)):
            start = runs.pop()[0] if runs and runs[-1][1] >= i else i
            runs.append((start, i + WINDOW))
    return runs


def find_spans(text: str | None, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of every secret, in order; offsets count characters."""
    text = text or ""
    known = sorted((m.start(), k, m.end()) for k, (pattern, fits) in enumerate(FORMATS.values()) for m in pattern.finditer(text) if fits(m))
    spans, at = list(known), 0
    # What lies between known spans is searched by itself, so a secret that touches one is found too.
    for start, _, end in [*known, (len(text), 0, len(text))]:
        for m in CANDIDATE.finditer(text, at, max(at, start)):
            if not allowed.fullmatch(m[0]):
                spans += [(m.start() + a, len(FORMATS), m.start() + b) for a, b in random_runs(m[0])]
        at = max(at, end)
    return sorted(spans)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", allow: Sequence[str] = ALLOWED) -> DataFrame:
    """One row per document: doc_id, a count per known format, base_sha256 of their spans, and all spans.

    Spans read ``kind:start:end``, joined by commas in order of place. Strings of the known formats are always
    reported; entropy spans lie outside them, in strings that no pattern of ``allow`` matches whole.
    Null and empty texts have no spans.
    """
    allowed = re.compile("|".join(f"(?:{p})" for p in allow) if allow else r"(?!)")

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            spans = find_spans(t, allowed)
            base = [s for s in spans if s[1] < len(FORMATS)]
            n = Counter(k for _, k, _ in base)
            rows.append((n[0], n[1], n[2], hashlib.sha256(written(base).encode()).hexdigest(), written(spans)))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col(doc_id).alias("doc_id"), scan(F.col(text)).alias("found")).select("doc_id", "found.*")
