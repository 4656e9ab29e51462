"""Key-based combination of feeds and dimensions.

Dimension joins are plain equi-joins: adaptive execution turns them into
broadcast hash joins at runtime when the measured dimension is below
``spark.sql.adaptive.autoBroadcastJoinThreshold`` and keeps a shuffled join
beyond it, so no dimension is broadcast on an unchecked size.  Dimensions are
reduced to one row per key before they are joined, so a join never multiplies
fact rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.baselines import year_later
from marketlens.session import deal_out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row greatest by ``order`` (NULLs lowest).

    Ties on ``order`` are broken by the carried values themselves, so the
    result never depends on partitioning.  Runs as one aggregate with partial
    aggregation, so a key holding many rows costs no single task more than its
    share.
    """
    fields = list(order) + [c for c in carry if c not in order]
    best = F.expr(f"max(struct({', '.join(f'`{c}`' for c in fields)}))").alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.selectExpr(*[f"`{k}`" for k in keys], "_best.*")


def latest_attributes(df: DataFrame, key: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Replace ``cols`` on all of a key's rows with those of its latest row."""
    latest = latest_per_key(df, [key], [order, *cols], cols).drop(order)
    return df.drop(*cols).join(latest, key, "left")


def attach_catalog(df: DataFrame, catalog: DataFrame, key: str = "asin",
                   order: Sequence[str] = ("ean", "product_title"), cols: Sequence[str] = ("ean", "product_title",
                                                                                          "parent_asin")) -> DataFrame:
    """Add catalog attributes by listing, one catalog row per listing.

    A listing listed twice uses its row greatest by ``order``; the fact's own
    copies of those attributes are replaced.
    """
    one = latest_per_key(catalog, [key], list(order), list(cols))
    return df.drop(*[c for c in cols if c in df.columns]).join(one, key, "left")


def merge_feeds(frames: dict[str, DataFrame], keys: Sequence[str], measures: dict[str, Sequence[str]],
                prefer: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Merge daily feeds into one row per key, keeping keys found in only one feed.

    Written as a tagged union and one aggregate instead of a chain of full outer
    joins: each feed is shuffled once, and a key found in one feed only needs no
    NULL-padding join.  ``measures`` maps a
    feed to its summed columns; ``prefer`` lists ``(column, feed)`` attributes
    taken from that feed first (greatest value), then from the others in order.
    ``in_<feed>`` flags are 1 when the feed has the key.
    """
    pref_cols = sorted({c for c, _ in prefer})
    pref_types = {}
    for df in frames.values():
        for c in pref_cols:
            if c in df.columns:
                pref_types.setdefault(c, df.schema[c].dataType)
    parts = []
    all_measures = [m for ms in measures.values() for m in ms]
    for name, df in frames.items():
        cols = [F.col(k) for k in keys]
        cols += [F.col(m) if m in measures[name] else F.lit(None).cast("double").alias(m) for m in all_measures]
        cols += [F.col(c) if c in df.columns else F.lit(None).cast(pref_types.get(c, "string")).alias(c)
                 for c in pref_cols]
        cols.append(F.lit(name).alias("_feed"))
        parts.append(df.select(*cols))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    aggs = []
    for name, ms in measures.items():
        aggs += [F.sum(F.when(F.col("_feed") == name, F.col(m))).alias(m) for m in ms]
        aggs.append(F.max(F.when(F.col("_feed") == name, 1).otherwise(0)).alias(f"in_{name}"))
    for c in pref_cols:
        order = [feed for col, feed in prefer if col == c] + [f for f in frames if (c, f) not in prefer]
        aggs.append(F.coalesce(*[F.max(F.when(F.col("_feed") == f, F.col(c))) for f in order]).alias(c))
    return deal_out(union, *keys).groupBy(*keys).agg(*aggs)


def lookup_year_earlier(daily: DataFrame, keys: Sequence[str], date_col: str, measures: dict[str, str],
                        history_start=None, carry: Sequence[str] = ()) -> DataFrame:
    """Add the values of the same keys on the same calendar day one year earlier.

    ``measures`` maps a column to its output name.  Each row is emitted twice
    by one generator -- as itself and as a year later (29 February has no
    counterpart) -- and one aggregate pairs every day with the day a year
    before.  That is a single pass and a single shuffle, where a self-join
    would scan and shuffle the input twice.  Earlier days before
    ``history_start`` are ignored.  ``carry`` columns of a one-row-per-key input
    pass through unchanged.
    """
    src = list(measures)
    d = F.col(date_col)
    usable = F.lit(True) if history_start is None else d >= F.lit(history_start).cast("date")
    null = {c: F.lit(None).cast("double") for c in src}
    carry = [c for c in carry if c not in src]
    as_is = F.struct(d.alias("_day"), F.lit(1).alias("_cur"),
                     *[F.col(c).cast("double").alias(c) for c in src],
                     *[null[c].alias(f"_ly_{c}") for c in src],
                     *[F.col(c) for c in carry])
    later = F.struct(year_later(date_col).alias("_day"), F.lit(0).alias("_cur"),
                     *[null[c].alias(c) for c in src],
                     *[F.when(usable, F.col(c).cast("double")).alias(f"_ly_{c}") for c in src],
                     *[F.lit(None).cast(daily.schema[c].dataType).alias(c) for c in carry])
    both = daily.select(*keys, F.inline(F.array(as_is, later))).filter(F.col("_day").isNotNull())
    out = (deal_out(both, *keys, "_day").groupBy(*keys, F.col("_day").alias(date_col))
           .agg(F.max("_cur").alias("_cur"),
                *[F.sum(c).alias(c) for c in src],
                *[F.sum(f"_ly_{c}").alias(measures[c]) for c in src],
                *[F.max(c).alias(c) for c in carry])
           .filter(F.col("_cur") == 1).drop("_cur"))
    return out.withColumns({c: F.col(c).cast(daily.schema[c].dataType) for c in src})


def allocate_by_ratio(detail: DataFrame, totals: DataFrame, keys: Sequence[str],
                      rules: Iterable[tuple[str, str, str, str, bool]]) -> DataFrame:
    """Estimate detail values from national ratios.

    Each rule is ``(out, detail_col, numerator, denominator, round_it)``:
    ``out = detail_col * numerator / denominator`` per key, NULL when the
    denominator is zero or missing.  ``totals`` must hold one row per key.
    """
    rules = list(rules)
    joined = detail.join(totals, list(keys), "left")
    exprs = {}
    for out, dcol, num, den, round_it in rules:
        e = F.try_divide(F.col(dcol).cast("double") * F.col(num).cast("double"), F.col(den).cast("double"))
        exprs[out] = F.round(e) if round_it else e
    return joined.withColumns(exprs)


def attach_hierarchy(df: DataFrame, hierarchy: DataFrame, on: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Left-join a one-row-per-key hierarchy; NULL keys never match."""
    cols = list(cols) if cols is not None else [c for c in hierarchy.columns if c != on]
    dim = hierarchy.select(on, *cols)
    keep = [c for c in df.columns if c not in cols]
    return df.select(*keep).join(dim, on, "left")


def scalar_of(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate of ``df`` usable as a Column (a scalar subquery)."""
    return df.agg(expr).scalar()
