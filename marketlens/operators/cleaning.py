"""Row-level cleaning of raw exports: NULL spellings, measures, labels, filters.

Every operator here is a narrow projection or filter, so it pipelines inside
one whole-stage-codegen span and never shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import NULL_TOKENS, collapse_spaces, measure, null_tokens_to_null

# Labels a report shows for a missing hierarchy level or owner.
UNASSIGNED_LABELS = {
    "prodh1_description": "UNASSIGNED",
    "prodh2_description": "UNASSIGNED",
    "prodh3_description": "UNASSIGNED FAMILY",
    "prodh4_description": "UNASSIGNED BRAND",
    "prodh5_description": "UNASSIGNED",
    "prodh6_description": "UNASSIGNED",
}

# Ad kinds as the dashboards name them.
AD_KIND_LABELS = {
    "SB": "Sponsored Brands (SB)",
    "HSA": "Sponsored Brands (SB)",
    "SP": "Sponsored Products (SP)",
}


def scrub_columns(df: DataFrame, cols: Iterable[str], tokens=NULL_TOKENS) -> DataFrame:
    """Turn the export's missing-value spellings into NULL in text columns."""
    return df.withColumns({c: null_tokens_to_null(c, tokens) for c in cols})


def parse_numbers(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Read measure text as numbers, ``{column: type}``; bad text gives NULL."""
    return df.withColumns({c: measure(c, t) for c, t in types.items()})


def conform(df: DataFrame, spec: Iterable[tuple[str, object, str | None]]) -> DataFrame:
    """Select, rename and cast to an output shape.

    ``spec`` holds ``(name, source, type)``; ``source`` is a column name or a
    Column, ``type`` a DDL type or None to keep the type.
    """
    cols = []
    for name, source, dtype in spec:
        c = F.col(source) if isinstance(source, str) else source
        if dtype is not None:
            c = c.try_cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def clean_report(df: DataFrame, text_cols: Iterable[str], numeric: Mapping[str, str],
                 date_col: str = "start_date") -> DataFrame:
    """Front end shared by the daily retail reports.

    Scrubs NULL spellings from text, parses measures and drops rows without a
    report day.
    """
    return (df.filter(F.col(date_col).isNotNull())
            .transform(scrub_columns, text_cols)
            .transform(parse_numbers, numeric))


def drop_header_rows(df: DataFrame, col: str, header: str | None = None) -> DataFrame:
    """Drop header lines stored as data (the column holds its own name), and NULLs."""
    return df.filter(F.col(col).isNotNull() & (F.col(col) != (header or col)))


def fill_blank(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """NULL becomes the empty string, so blank key parts match in a join."""
    return df.fillna("", subset=list(cols))


def owner_label(c) -> Column:
    """Brand owner as reports show it: trimmed and upper-cased."""
    c = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(c))


def fill_unassigned(df: DataFrame, defaults: Mapping[str, str] | None = None,
                    owner_col: str | None = "zrptbown_txt", owner_out: str = "brand_partner",
                    drop_deleted: bool = True) -> DataFrame:
    """Fill missing hierarchy descriptions and owner with report labels.

    NULL descriptions take their level's label; the owner is trimmed and
    upper-cased, or ``UNASSIGNED`` when NULL or empty.  With ``drop_deleted``,
    rows whose owner reads ``DELETED`` go.
    """
    defaults = dict(UNASSIGNED_LABELS if defaults is None else defaults)
    present = {c: v for c, v in defaults.items() if c in df.columns}
    out = df.fillna(present)
    if owner_col is not None:
        owner = owner_label(owner_col)
        if drop_deleted:
            out = out.filter(owner.isNull() | (owner != "DELETED"))
        out = out.withColumn(owner_out, F.when(F.coalesce(owner, F.lit("")) == "", "UNASSIGNED")
                             .otherwise(owner))
    return out


def recode(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Exact-match relabelling of one column; other values pass unchanged."""
    c = F.col(col)
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(c == src, F.lit(dst)) if expr is None else expr.when(c == src, F.lit(dst)))
    return df if expr is None else df.withColumn(col, expr.otherwise(c))


def keep_period(df: DataFrame, date_col: str, start=None, end=None, exclude=None) -> DataFrame:
    """Keep rows whose date lies in ``[start, end]`` and outside ``exclude``.

    Bounds are ISO date strings or dates; ``exclude`` is a ``(first, last)``
    inclusive pair.  Literal bounds reach the Parquet scan as pushed filters.
    """
    d = F.col(date_col)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (d <= F.lit(end).cast("date"))
    if exclude is not None:
        lo, hi = exclude
        cond = cond & ~d.between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    return df.filter(cond)


def keep_recent_years(df: DataFrame, year_col: str, as_of, years_back: int = 1) -> DataFrame:
    """Keep rows with ``year >= year(as_of) - years_back``."""
    return df.filter(F.col(year_col) >= F.year(F.lit(as_of).cast("date")) - years_back)


def keep_listed(df: DataFrame, col: str, allow) -> DataFrame:
    """Keep rows whose value is in an allow-list (a sequence or a one-column DataFrame)."""
    if isinstance(allow, DataFrame):
        key = allow.columns[0]
        return df.join(allow.select(F.col(key).alias(col)).distinct(), col, "left_semi")
    return df.filter(F.col(col).isin(*list(allow)))


def copy_columns(df: DataFrame, cols: Iterable[str], suffix: str = "_aux") -> DataFrame:
    """Keep ``<col><suffix>`` copies of columns."""
    return df.withColumns({f"{c}{suffix}": F.col(c) for c in cols})


def normalize_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim and collapse runs of spaces in text columns."""
    return df.withColumns({c: collapse_spaces(c) for c in cols})
