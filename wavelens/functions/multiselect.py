"""Column functions on multi-select answers (';'-joined text and the arrays made from it)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavelens.functions.sqltext import lit

UNSET = "Unset"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_multiselect_sql(expr: str, sep: str = ";", default: str = UNSET) -> str:
    return f"coalesce(split({expr}, {lit(sep)}), array({lit(default)}))"


def split_multiselect(c: Column | str, sep: str = ";", default: str = UNSET) -> Column:
    """Splits on ``sep`` exactly: no trimming, empty tokens kept; NULL gives ``[default]``."""
    return F.coalesce(F.split(_col(c), sep), F.array(F.lit(default)))


def token_set(c: Column | str, drop: tuple[str, ...] = ("", UNSET)) -> Column:
    """The distinct tokens of an array after trimming spaces, without empty and placeholder tokens.

    Order is that of first occurrence; case and Unicode form are kept.
    """
    trimmed = F.transform(_col(c), lambda x: F.btrim(x, F.lit(" ")))
    kept = F.filter(trimmed, lambda x: ~x.isin(*drop))
    return F.array_distinct(kept)


def pairs_of(sorted_set: Column | str) -> Column:
    """All pairs (a, b) with a before b of an array, as an array of structs."""
    s = _col(sorted_set)
    return F.flatten(
        F.transform(
            s,
            lambda a, i: F.transform(
                F.slice(s, i + 2, F.greatest(F.size(s) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("a"), b.alias("b")),
            ),
        )
    )
