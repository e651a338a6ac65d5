"""Document quality by weak supervision: rules vote or abstain, and their votes are weighed by how they agree.

Each rule looks at one trait of a text and votes bad, good or abstains. Expectation-maximisation
estimates, from the votes of all documents and no labels, how often each rule casts each vote on good and on bad
documents. The posterior probability that a document is good then decides, so a single unreliable
rule can't reject it as it could if all rules had to pass.

Only counts per combination of votes reach the driver: at most 3 ** 7 rows, however large the corpus.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavelens.llm.staging import stored

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
SYMBOL_WORD = re.compile(rf"[{SYMBOLS}]\S*")
PLAIN_WORD = re.compile(r"(?<!\S)[^\W\d_]+(?:['’-][^\W\d_]+)*[.,;:!?]?(?!\S)")
NOT_CAPITAL = bytes(b for b in range(256) if not 65 <= b <= 90)
WINDOW = 5
BAD, ABSTAIN, GOOD = "-", "0", "+"
# How often good and bad documents are expected to draw a bad, an abstaining and a good vote, and how many
# documents this expectation weighs as, as a share of all. It keeps the classes from swapping or
# settling on another split of the corpus, such as long and short documents.
EXPECTED = ((0.01, 0.14, 0.85), (0.3, 0.2, 0.5))
EXPECTED_SHARE = 0.1
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    twice = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[i : i + len(windows)] |= twice
    return int(covered.sum())


def vote(value: float, bad_above: float, good_below: float) -> str:
    return BAD if value > bad_above else GOOD if value < good_below else ABSTAIN


def measure(text: str | None) -> tuple:
    """The base counts of a text and the rules' votes as one string."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    n = len(words)
    chars = len(text) - sum(map(text.count, BLANKS))
    symbols = sum(map(text.count, SYMBOLS))
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    dup_lines = len(lines) - len(set(lines))
    repeats = repeated_words(words)
    if n < 2:
        return n, chars, symbols, dup_lines, repeats, ABSTAIN * 7
    capitals = len(text.encode("utf-8", "replace").translate(None, NOT_CAPITAL))
    return n, chars, symbols, dup_lines, repeats, "".join((
        vote(symbols / n, 0.25, 0.02),
        vote(len(SYMBOL_WORD.findall(text)) / n, 0.2, 0.02),
        vote(1 - len(PLAIN_WORD.findall(text)) / n, 0.35, 0.15),
        vote(dup_lines / len(lines), 0.5, 0.1),
        vote(capitals / chars, 0.35, 0.1),
        vote(sum(a == b for a, b in zip(words, words[1:])) / n, 0.2, 0.05),
        vote(abs(chars / n - 6.5), 5.5, 3.5),
    ))


MEASURED = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, votes string"


def measured(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, base counts, votes) of every document."""

    @F.pandas_udf(MEASURED)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[*BASE, "votes"])

    return docs.select(F.col(doc_id).alias("doc_id"), of(F.col(text)).alias("m")).select("doc_id", "m.*")


def base_failed() -> Column:
    """True for texts under ten words and those with over a fifth of their words in repeated windows."""
    return (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)


def good_probability(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The posterior probability of being good for each combination of votes, fitted to their counts.

    Two classes, each with its own chance of every vote of every rule. The fit starts from documents
    without a bad vote as good, and stops when no probability moves by 1e-6.
    """
    if not patterns:
        return {}
    keys = sorted(patterns)
    n = np.array([patterns[k] for k in keys], float)
    cast = np.array([[[v == kind for kind in (BAD, ABSTAIN, GOOD)] for v in k] for k in keys], float)
    extra = EXPECTED_SHARE * n.sum()
    good = np.array([0.05 if BAD in k else 0.95 for k in keys])
    for _ in range(rounds):
        logs = []
        for share, expected in zip((good, 1 - good), EXPECTED):
            w = n * share
            chance = (np.einsum("p,prv->rv", w, cast) + extra * np.array(expected)) / (w.sum() + extra)
            logs.append(np.log((w.sum() + 1) / (n.sum() + 2)) + np.einsum("prv,rv->p", cast, np.log(chance)))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
        done = np.abs(new - good).max() < 1e-6
        good = new
        if done:
            break
    return dict(zip(keys, good.tolist()))


def fit_votes(rows: DataFrame) -> dict[str, float]:
    """Fits the vote model to the votes of all rows that pass the base checks; the others need no model."""
    counts = rows.where(~base_failed()).groupBy("votes").count().collect()
    return good_probability({r["votes"]: r["count"] for r in counts})


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per document: doc_id, the base counts, base_failed, kept and the posterior ``quality`` (null for
    those that fail the base checks).

    A document is kept if it passes the base checks and is good with at least probability ``threshold``.
    Null and empty texts have zero counts and fail the base checks. Repeated rows are judged alike.
    """
    rows = stored(measured(docs, doc_id, text), "quality")
    model = fit_votes(rows)
    table = docs.sparkSession.createDataFrame(list(model.items()), "votes string, quality double")
    judged = rows.join(F.broadcast(table), "votes", "left").withColumn("quality", F.when(~base_failed(), F.col("quality")))
    return judged.select(
        "doc_id", *BASE, base_failed().alias("base_failed"), F.coalesce(F.col("quality") >= threshold, F.lit(False)).alias("kept"), "quality"
    )


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents that are kept, with all their columns. Reads the texts twice instead of shuffling them."""
    model = fit_votes(measured(docs, text, text))

    @F.pandas_udf("boolean")
    def kept(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> bool:
            n, *_, repeats, votes = measure(t)
            return n >= 10 and repeats * 100 <= n * 20 and model.get(votes, 0.0) >= threshold

        return texts.map(one, na_action=None).astype(bool)

    return docs.where(kept(F.col(text)))
