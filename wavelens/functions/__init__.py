"""Column functions used by the jobs: all built from Spark's native expressions."""

from wavelens.functions.multiselect import UNSET, pairs_of, split_multiselect, token_set
from wavelens.functions.numeric import percent, ratio, usd_label
from wavelens.functions.recode import (
    bucket_experience,
    flag_any_of,
    flag_by_year,
    flag_contains,
    flag_only_of,
    normalize_education,
)
from wavelens.functions.text import (
    MISSING_TOKENS,
    double_text,
    is_decimal_text,
    null_missing,
    parse_decimal,
    snake_case,
    snake_case_name,
    stored_column_name,
    strip_spaces,
)

__all__ = [
    "MISSING_TOKENS", "UNSET", "bucket_experience", "double_text", "flag_any_of", "flag_by_year",
    "flag_contains", "flag_only_of", "is_decimal_text",
    "normalize_education", "null_missing", "pairs_of", "parse_decimal",
    "percent", "ratio", "snake_case", "snake_case_name",
    "split_multiselect", "stored_column_name", "strip_spaces", "token_set", "usd_label",
]
