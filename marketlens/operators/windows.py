"""Ordered operators: gap filling, carry-forward, event durations, runs, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import midnight_utc, utc_date


def fill_date_gaps(df: DataFrame, keys: Sequence[str], ts: str, value: str,
                   carry: Sequence[str] = (), tie_break: Sequence[str] = ()) -> DataFrame:
    """Add a midnight row with a NULL value for each day strictly between two observations.

    Added rows take ``carry`` columns from the earlier observation; nothing is
    added after a series' last row.  Each row and the gap days after it come
    out of one generator, so the input is read once.  Series are expected to
    be pre-reduced to daily rows, which bounds a window partition by the
    number of days.
    """
    w = Window.partitionBy(*keys).orderBy(ts, *tie_break)
    d1 = utc_date(ts)
    df = df.withColumn("_d2", F.lead(d1).over(w))
    d2 = F.col("_d2")
    value_type = df.schema[value].dataType
    itself = F.array(F.struct(F.col(ts).alias("_ts"), F.col(value).alias("_v")))
    gap_days = F.sequence(F.date_add(d1, 1), F.date_sub(d2, 1))
    gaps = F.transform(gap_days, lambda day: F.struct(midnight_utc(day).alias("_ts"),
                                                       F.lit(None).cast(value_type).alias("_v")))
    rows = F.when(F.datediff(d2, d1) > 1, F.concat(itself, gaps)).otherwise(itself)
    out = df.select(*keys, *carry, F.inline(rows))
    return out.withColumnsRenamed({"_ts": ts, "_v": value})


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Replace NULLs with the last earlier non-NULL value of the series."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.last(c, ignorenulls=True).over(w) for c in cols})


def next_event_time(df: DataFrame, key: str, ts: str, bucket: Column, tie_break: Sequence[str] = ()) -> DataFrame:
    """Add ``_next_ts``: the timestamp of the key's next event, skew-safe.

    A key may hold a large share of all events, so events are not ordered per
    key in one task.  Instead they are ordered within ``(key, bucket)``
    partitions; the last event of a bucket takes the first timestamp of the
    key's next non-empty bucket, found on a small per-bucket summary.
    """
    b = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(key, "_bucket").orderBy(ts, *tie_break)
    local_next = F.lead(ts).over(within)
    b = b.withColumn("_next_local", local_next)
    summary = b.groupBy(key, "_bucket").agg(F.min(ts).alias("_first_ts"))
    across = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_next_bucket_ts", F.lead("_first_ts").over(across)).drop("_first_ts")
    return (b.join(summary, [key, "_bucket"], "left")
            .withColumn("_next_ts", F.coalesce("_next_local", "_next_bucket_ts"))
            .drop("_bucket", "_next_local", "_next_bucket_ts"))


def duration_parts(seconds: str) -> dict[str, Column]:
    """Hours, minutes, seconds and ``h:m:s`` text of a whole number of seconds."""
    s = F.col(seconds)
    hours = F.floor(s / 3600)
    minutes = F.floor((s - 3600 * hours) / 60)
    secs = s - 3600 * hours - 60 * minutes
    return {
        "hours": hours.cast("int"),
        "minutes": minutes.cast("int"),
        "seconds": secs.cast("int"),
        "duration": F.when(s.isNotNull(), F.concat_ws(":", hours.cast("string"), minutes.cast("string"),
                                                      secs.cast("string"))),
    }


def event_durations(df: DataFrame, key: str, ts: str, value: str, end_values=(-1.0,),
                    bucket: Column | None = None, tie_break: Sequence[str] = ()) -> DataFrame:
    """Seconds from each event to the next event of its key, with ``h:m:s`` parts.

    Events whose value is NULL or in ``end_values`` only end the previous
    event and are dropped afterwards.  The last event has NULL duration.
    """
    bucket = utc_date(ts) if bucket is None else bucket
    timed = next_event_time(df, key, ts, bucket, tie_break)
    secs = (F.unix_micros(F.col("_next_ts")) - F.unix_micros(F.col(ts))) / 1_000_000
    out = (timed.withColumn("duration_seconds", F.floor(secs).cast("bigint")).drop("_next_ts")
           .filter(F.col(value).isNotNull() & ~F.col(value).isin(*end_values)))
    return out.withColumns(duration_parts("duration_seconds"))


def number_runs(df: DataFrame, key: str, order: str, fingerprint: Sequence[str], out: str = "scenario",
                null_is_change: bool = False) -> DataFrame:
    """Number each key's runs of an unchanged fingerprint from 0.

    A, A, B, A gives 0, 0, 1, 2.  A comparison involving NULL is no change
    unless ``null_is_change``.  A running sum keeps the numbering independent of
    partitioning.
    """
    w = Window.partitionBy(key).orderBy(order)
    changed = F.lit(False)
    for c in fingerprint:
        prev = F.lag(c).over(w)
        diff = F.col(c) != prev
        if null_is_change:
            diff = ~F.col(c).eqNullSafe(prev)
        changed = changed | F.coalesce(diff, F.lit(False))
    flagged = df.withColumn("_changed", F.when(F.lag(order).over(w).isNull(), 0)
                            .otherwise(F.when(changed, 1).otherwise(0)))
    running = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return flagged.withColumn(out, F.sum("_changed").over(running).cast("int")).drop("_changed")


def flag_latest_periods(df: DataFrame, period_cols: Sequence[str], n: int = 12,
                        out: str = "last_twelve_month") -> DataFrame:
    """``out`` is 1 on rows of the ``n`` latest periods present, NULL otherwise.

    The latest periods are found with an ordered ``limit`` (at most ``n`` rows,
    so broadcasting them is bounded) and joined back; nothing reaches the
    driver.
    """
    periods = df.select(*period_cols).distinct()
    latest = (periods.orderBy(*[F.col(c).desc() for c in period_cols]).limit(n)
              .withColumn(out, F.lit(1)))
    return df.join(F.broadcast(latest), list(period_cols), "left")


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, spread_key: str,
                    out: str = "rank", buckets: int = 64) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n.

    A group may be very large, so the ranking runs in two steps: first within
    ``(group, hash(spread_key) % buckets)``, keeping ``n`` rows per bucket, then
    over at most ``n * buckets`` survivors per group.  The global top ``n`` is
    always among the per-bucket survivors.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_key)), F.lit(buckets))
    local = Window.partitionBy(*group, "_b").orderBy(*order)
    pre = (df.withColumn("_b", bucket).withColumn("_r", F.row_number().over(local))
           .filter(F.col("_r") <= n).drop("_b", "_r"))
    final = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn(out, F.row_number().over(final)).filter(F.col(out) <= n)


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Number all rows 1, 2, 3 ... by ``order`` without a single-partition window.

    Rows are range-partitioned and sorted (a distributed sort), written once so
    their ids stay stable, and numbered as the partition's offset plus the
    row's position in it.  Offsets come from one count per partition, a table
    bounded by the partition count.  ``order`` must be a total order.
    """
    from marketlens.session import cut_lineage

    sorted_rows = cut_lineage(df.repartitionByRange(*order).sortWithinPartitions(*order)
                              .withColumn("_mid", F.monotonically_increasing_id()), "ranking")
    pid = F.shiftright(F.col("_mid"), 33)
    counts = sorted_rows.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    numbered = sorted_rows.withColumn("_pid", pid).join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), 33)
    return numbered.withColumn(out, (F.col("_offset") + local + 1).cast("int")).drop("_mid", "_pid", "_offset")
