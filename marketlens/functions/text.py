"""Text expressions: exported measure text, NULL spellings, keys and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings the marketplace exports use for a missing value.
NULL_TOKENS = ("—", "UNKNOWN", "")

# Characters removed from a measure before it is read as a number: the euro
# sign, the percent sign and the thousands comma.
MEASURE_SYMBOLS = "€%,"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c, tokens=NULL_TOKENS) -> Column:
    """NULL for the export's missing-value spellings, the text otherwise."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def measure(c, dtype: str = "double", symbols: str = MEASURE_SYMBOLS, tokens=NULL_TOKENS) -> Column:
    """Read exported measure text as a number.

    ``€``, ``%`` and every comma are removed wherever they appear, so
    ``€1,020.48`` is 1020.48, ``2800€`` is 2800 and ``1,5`` is 15 (a comma is
    always a thousands mark).  Missing-value spellings and unparsable text give
    NULL.  Integer types truncate toward zero.
    """
    c = _col(c)
    cleaned = null_tokens_to_null(c, tokens)
    for symbol in symbols:  # several times as fast as a regular expression
        cleaned = F.replace(cleaned, F.lit(symbol), F.lit(""))
    as_double = cleaned.try_cast("double")
    if dtype == "double":
        return as_double
    return as_double.try_cast(dtype)


def collapse_spaces(c) -> Column:
    """Trim and collapse runs of spaces (not tabs) to one."""
    return F.trim(F.regexp_replace(_col(c), " +", " "))


def sku_key(c) -> Column:
    """A SKU as compared across tables: blanks trimmed, leading zeros removed."""
    return F.regexp_replace(F.trim(_col(c)), "^0+", "")


def whole_number(c) -> Column:
    """The text as a bigint when it is a whole number (digits only), else NULL."""
    c = F.trim(_col(c))
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))
