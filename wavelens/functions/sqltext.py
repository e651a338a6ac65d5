"""Helpers that write Spark SQL expression text.

Wide projections (every column of an export, every rule of a wave) are built as
SQL text and handed to ``selectExpr`` in one call; the plan is the same as with
Column objects but costs one round trip instead of one per literal.
"""

from __future__ import annotations

from collections.abc import Iterable


def ident(name: str) -> str:
    """A quoted column identifier."""
    return "`" + name.replace("`", "``") + "`"


def lit(value: str | None) -> str:
    """A SQL string literal (NULL for None)."""
    if value is None:
        return "CAST(NULL AS STRING)"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def lits(values: Iterable[str]) -> str:
    return ", ".join(lit(v) for v in values)
