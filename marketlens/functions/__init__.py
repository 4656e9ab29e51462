"""Column expressions shared by operators and jobs."""

from marketlens.functions.text import (
    NULL_TOKENS,
    collapse_spaces,
    measure,
    null_tokens_to_null,
    sku_key,
    whole_number,
)
from marketlens.functions.dates import (
    midnight_utc,
    parse_dotted_date,
    parse_short_date,
    utc_date,
)

__all__ = [
    "NULL_TOKENS",
    "collapse_spaces",
    "measure",
    "null_tokens_to_null",
    "sku_key",
    "whole_number",
    "midnight_utc",
    "parse_dotted_date",
    "parse_short_date",
    "utc_date",
]
