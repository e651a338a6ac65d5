"""Column functions on text: header names, missing-answer tokens, numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wavelens.functions.sqltext import ident, lit, lits

# Answers treated as missing when loading an export: the missing-value tokens of
# the pandas CSV reader, matched exactly (no trimming). 'None' is deliberately
# absent: it is a real survey answer.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Plain decimal numbers as written in exports: '85000', '85000.0', '-1.5', '.5'.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snake_case(c: Column | str) -> Column:
    """'_' before every ASCII capital that is not the first character, then lower case.

    'DevType' -> 'dev_type', 'IDE' -> 'i_d_e', 'A_B' -> 'a__b'.
    """
    return F.lower(F.regexp_replace(_col(c), r"(?<!^)(?=[A-Z])", "_"))


def snake_case_name(name: str) -> str:
    """The same rule as :func:`snake_case` for a header name held on the driver."""
    out = []
    for i, ch in enumerate(name):
        if i > 0 and "A" <= ch <= "Z":
            out.append("_")
        out.append(ch)
    return "".join(out).lower()


def stored_column_name(header: str, position: int, from_csv: bool = False) -> str:
    """Stored name of an exported header: blank or 'Unnamed' headers get a positional name.

    With ``from_csv`` the name Spark's CSV reader gives a blank header (``_c{n}``)
    also counts as blank.
    """
    blank = header is None or header.strip() == "" or "Unnamed" in header
    if blank or (from_csv and header == f"_c{position}"):
        return f"col_{position}_unnamed"
    return snake_case_name(header)


def null_missing_sql(expr: str, tokens: tuple[str, ...] = MISSING_TOKENS) -> str:
    """SQL text of :func:`null_missing` over SQL expression ``expr``.

    The token test is made non-nullable so Catalyst can split predicates on the
    result (``country = 'X'``) into a conjunct on the raw column that reaches the
    Parquet scan.
    """
    return f"IF(coalesce({expr} IN ({lits(tokens)}), false), CAST(NULL AS STRING), {expr})"


def null_missing(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL for a missing-answer token (exact match), the text otherwise."""
    if isinstance(c, str):
        return F.expr(null_missing_sql(ident(c), tokens))
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number."""
    return _col(c).rlike(DECIMAL_TEXT)


def parse_decimal_sql(expr: str) -> str:
    """SQL text of :func:`parse_decimal` over SQL expression ``expr``."""
    return f"CASE WHEN {expr} RLIKE {lit(DECIMAL_TEXT)} THEN CAST({expr} AS DOUBLE) END"


def parse_decimal(c: Column | str) -> Column:
    """Double from decimal text; NULL for missing or any other text."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_TEXT), col.cast("double"))


def strip_spaces(c: Column | str) -> Column:
    """Removes every space character, interior ones included."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


# Number pattern printing a double's shortest digits without exponent: at least one digit on
# each side of the point, and room for every fraction digit a double can have.
PLAIN_DECIMAL = "0.0" + "#" * 340


def double_text(c: Column | str) -> Column:
    """Shortest decimal text of a double without exponent, '.0' for whole values.

    85000.0 -> '85000.0', 1.5E7 -> '15000000.0', 1.0E-4 -> '0.0001'.
    """
    return F.call_function("format_number", _col(c), F.lit(PLAIN_DECIMAL))


def double_text_sql(expr: str) -> str:
    """SQL text of :func:`double_text` over SQL expression ``expr``."""
    return f"format_number({expr}, {lit(PLAIN_DECIMAL)})"
