"""Grouped reductions: daily collapses, activity masks, canonical labels, pivots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import deal_out


def row_hashes(columns: Sequence[str]) -> dict[str, Column]:
    """128 bits that tell rows apart: two 64-bit hashes of ``columns`` that begin with different values.

    Hashes pass over NULLs, so whether a column is NULL is hashed too.
    """
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return {f"_hash_{start}": F.xxhash64(F.lit(start), *values) for start in (1, 2)}


def distinct_rows(df: DataFrame, keys: Sequence[str] | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop exact repeated rows.

    With ``keys``, rows are first hash-partitioned on them: the dedupe and any
    later aggregate on the same keys then share that one shuffle, since a
    partitioning on a subset of the columns satisfies both.

    With ``columns``, each distinct row comes with only these and the keys.  Its
    other columns still tell rows apart, but are shuffled as :func:`row_hashes`.
    """
    hashes = {}
    if columns is not None:
        kept = list(dict.fromkeys([*(keys or ()), *columns]))
        hashes = row_hashes([c for c in df.columns if c not in kept])
        df = df.withColumns(hashes).select(*kept, *hashes)
    if keys:
        df = deal_out(df, *keys)
    return df.dropDuplicates().drop(*hashes)


def dedupe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact duplicate rows removed, or the distinct values of ``cols``."""
    return df.select(*cols).distinct() if cols else df.distinct()


def collapse_daily(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
                   aggregate: Mapping[str, str] | None = None) -> DataFrame:
    """One row per key: each measure summed (or the aggregate named per measure)."""
    aggregate = aggregate or {}
    fns = {"sum": F.sum, "max": F.max, "min": F.min, "avg": F.avg, "first": F.first}
    return df.groupBy(*keys).agg(*[fns[aggregate.get(m, "sum")](m).alias(m) for m in measures])


def first_active_week(df: DataFrame, key: str, date_col: str, signal: str | Sequence[str], year: int,
                      none_active: int = 55) -> DataFrame:
    """Each key's first ISO week of ``year`` whose summed signal is non-NULL and non-zero.

    Several signals are summed per week each and then added; a week in which
    one of them is NULL throughout is not active.
    ``df`` holds one row per key and day.  Returns ``key, start_week,
    masked_days`` (days of the year in weeks before ``start_week``); keys with
    no active week get ``none_active``.  Weeks are at most 53 per key, so the
    per-key window runs on a small pre-aggregated frame.
    """
    d = F.col(date_col)
    total = reduce(add, [F.sum(s) for s in ([signal] if isinstance(signal, str) else signal)])
    weekly = (df.filter(F.year(d) == year)
              .groupBy(key, F.weekofyear(d).alias("_week"))
              .agg(total.alias("_signal"), F.count_distinct(d).alias("_days")))
    per_key = Window.partitionBy(key)
    active = F.when(F.col("_signal").isNotNull() & (F.col("_signal") != 0), F.col("_week"))
    return (weekly.withColumn("start_week", F.coalesce(F.min(active).over(per_key), F.lit(none_active)))
            .groupBy(key)
            .agg(F.first("start_week").alias("start_week"),
                 F.coalesce(F.sum(F.when(F.col("_week") < F.col("start_week"), F.col("_days"))),
                            F.lit(0)).cast("bigint").alias("masked_days")))


def mask_before_first_activity(df: DataFrame, key: str, date_col: str, starts: DataFrame,
                               measures: Sequence[str]) -> DataFrame:
    """Set ``measures`` to 0 on rows whose ISO week is before the key's ``start_week``.

    ``starts`` comes from :func:`first_active_week`; keys without a start are
    left as they are.  The comparison is by week number in every year.
    """
    joined = df.join(starts.select(key, "start_week"), key, "left")
    before = F.col("start_week").isNotNull() & (F.weekofyear(F.col(date_col)) < F.col("start_week"))
    return joined.withColumns({m: F.when(before, F.lit(0).cast(df.schema[m].dataType)).otherwise(F.col(m))
                               for m in measures}).drop("start_week")


def flag_month_end(df: DataFrame, date_col: str = "start_date", out: str = "last_day_inventory",
                   source: DataFrame | None = None) -> DataFrame:
    """``out`` is 1 on the latest day present in ``source`` (default ``df``) in each month.

    The month-end table has one row per calendar month, a size bounded by the
    calendar, so it is broadcast.
    """
    src = df if source is None else source
    d = F.col(date_col)
    ends = (src.filter(d.isNotNull()).groupBy(F.year(d).alias("_y"), F.month(d).alias("_m"))
            .agg(F.max(d).alias("_month_end")))
    joined = df.join(F.broadcast(ends), (F.year(d) == F.col("_y")) & (F.month(d) == F.col("_m")), "left")
    return (joined.withColumn(out, F.when(d == F.col("_month_end"), F.lit(1)))
            .drop("_y", "_m", "_month_end"))


def canonical_label(df: DataFrame, key: str, col: str) -> DataFrame:
    """Give every row of a key the key's greatest ``col`` in code-point order."""
    best = df.groupBy(key).agg(F.max(col).alias("_label"))
    return df.join(best, key, "inner").withColumn(col, F.col("_label")).drop("_label")


def actual_vs_budget(df: DataFrame, dims: Sequence[str], version_col: str, versions: Mapping[str, str],
                     measures: Mapping[str, str]) -> DataFrame:
    """Pivot a ledger: one column per version and measure, ``<measure>_<version>``.

    ``versions`` maps a version code to its label, ``measures`` an output name
    to its source column.  Empty cells stay NULL.
    """
    aggs = [F.sum(F.when(F.col(version_col) == code, F.col(src))).alias(f"{name}_{label}")
            for code, label in versions.items() for name, src in measures.items()]
    return df.groupBy(*dims).agg(*aggs)


def collapse_mixed(df: DataFrame, key: str, labels: Mapping[str, str]) -> DataFrame:
    """One value per key and column: the value when all non-NULL values agree, else the label.

    Each column is judged on its own distinct values.
    """
    aggs = []
    for c, label in labels.items():
        aggs.append(F.when(F.min(c) != F.max(c), F.lit(label)).otherwise(F.max(c)).alias(c))
    return df.groupBy(key).agg(*aggs)


def organic_residual(ads: DataFrame, sales: DataFrame, keys: Sequence[str], ad_revenue: str, ad_units: str,
                     sales_revenue: str, sales_units: str, name_col: str = "campaign_name",
                     status_col: str = "status", name: str = "Without Campaign",
                     status: str = "UNDETERMINED") -> DataFrame:
    """One organic row per advertised key: sales minus the summed paid values.

    ``number_of_campaigns`` counts the paid rows.  Values may be negative or
    NULL, so paid plus organic always equals the sales total.
    """
    paid = ads.groupBy(*keys).agg(F.sum(ad_revenue).alias("_paid_rev"), F.sum(ad_units).alias("_paid_units"),
                                  F.count(F.lit(1)).alias("number_of_campaigns"))
    joined = paid.join(sales.select(*keys, sales_revenue, sales_units), list(keys), "left")
    return joined.select(
        *keys, F.lit(name).alias(name_col), F.lit(status).alias(status_col),
        (F.col(sales_revenue) - F.coalesce(F.col("_paid_rev"), F.lit(0.0))).alias("revenue"),
        (F.col(sales_units) - F.coalesce(F.col("_paid_units"), F.lit(0.0))).alias("units"),
        F.col("number_of_campaigns"))


def downsample_daily(df: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    """Per key: the latest timestamp and, independently, the greatest value."""
    return df.groupBy(*keys).agg(F.max(ts).alias(ts), F.max(value).alias(value))
