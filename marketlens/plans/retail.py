"""Retail jobs: daily ordered, shipped and forecast reports to typed sales tables.

Functions taking DataFrames build the plans; functions taking
``(spark, base)`` read the raw exports from the folder ``base`` and return the
job's result without running it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import measure, null_tokens_to_null
from marketlens.operators.aggregates import distinct_rows, first_active_week as _first_active_week
from marketlens.operators.baselines import as_date, derive_baselines, year_earlier
from marketlens.operators.calendar import add_calendar
from marketlens.operators.joins import latest_per_key, lookup_year_earlier, merge_feeds
from marketlens.operators.windows import flag_latest_periods, top_n_per_group
from marketlens.session import deal_out
from marketlens.sources.io import load_table
from marketlens.sources.schemas import forecast_week_columns

HISTORY_START = "2017-06-29"
DAY_KEYS = ("asin", "start_date")

# ---------------------------------------------------------------- ordered feed


def ordered_rows(raw: DataFrame, columns=None) -> DataFrame:
    """Distinct ordered-report rows that carry a report day.

    Rows are partitioned by listing-day before the dedupe, so the per-day sums
    that follow need no second shuffle.  ``columns`` names those needed besides
    the listing-day, which spares shuffling the others; by default all are kept.
    """
    return distinct_rows(raw.filter(F.col("start_date").isNotNull()), DAY_KEYS, columns)


def stage_ordered_sales(raw: DataFrame, keep=()) -> DataFrame:
    """Typed ordered sales with calendar parts, baselines and increments, one row per distinct row.

    ``keep`` names raw attribute columns (such as ``ean``) carried through as
    they are.
    """
    typed = ordered_rows(raw).select(
        "asin", "start_date", *keep,
        measure("ordered_revenue").alias("ordered_revenue"),
        measure("ordered_units", "int").alias("ordered_units"),
        measure("ordered_revenue_last_year").alias("_rev_ly_pct"),
        measure("ordered_units_last_year").alias("_units_ly_pct"),
        measure("ordered_revenue_prior_period").alias("_rev_pp_pct"),
        measure("ordered_units_prior_period").alias("_units_pp_pct"),
    )
    staged = derive_baselines(typed, [
        ("ordered_revenue", "_rev_ly_pct", "ordered_revenue_last_year", "abs", "double", True),
        ("ordered_units", "_units_ly_pct", "ordered_units_last_year", "abs_trunc", "int", True),
        ("ordered_revenue", "_rev_pp_pct", "ordered_revenue_prior_period", "abs", "double", False),
        ("ordered_units", "_units_pp_pct", "ordered_units_prior_period", "abs_round", "double", False),
    ])
    staged = add_calendar(staged, "start_date", ("year", "month", "day"))
    return staged.select(
        "asin", "start_date", *keep, "year", "month", "day", "ordered_revenue", "ordered_units",
        "ordered_revenue_last_year", "ordered_units_last_year", "ordered_revenue_prior_period",
        "ordered_units_prior_period", "ordered_revenue_inc_last_year", "ordered_units_inc_last_year",
        "ordered_revenue_inc_prior_period", "ordered_units_inc_prior_period")


def ordered_sales(spark: SparkSession, base: str) -> DataFrame:
    """Staged daily ordered sales."""
    return stage_ordered_sales(load_table(spark, base, "ordered_report"))


def report_measures_of(raw: DataFrame) -> DataFrame:
    """Typed measures and scrubbed text of the ordered report, row for row."""
    return raw.select(
        "asin", "start_date",
        null_tokens_to_null("brand").alias("brand"),
        null_tokens_to_null("product_title").alias("product_title"),
        measure("ordered_revenue").alias("ordered_revenue"),
        measure("ordered_revenue_last_year").alias("ordered_revenue_last_year"),
        measure("ordered_units", "bigint").alias("ordered_units"),
        measure("ordered_units_last_year").alias("ordered_units_last_year"),
        measure("average_sales_price").alias("average_sales_price"),
        measure("subcategory_sales_rank", "bigint").alias("subcategory_sales_rank"),
        measure("lbb").alias("lbb"),
    )


def report_measures(spark: SparkSession, base: str) -> DataFrame:
    """Parsed ordered-report measures, one row per input row."""
    return report_measures_of(load_table(spark, base, "ordered_report"))


def daily_ordered(raw: DataFrame, measures=("ordered_revenue", "ordered_units")) -> DataFrame:
    """Per listing-day sums of parsed ordered measures over distinct rows."""
    rows = ordered_rows(raw)
    return (rows.select(*DAY_KEYS, *[measure(m).alias(m) for m in measures])
            .groupBy(*DAY_KEYS).agg(*[F.sum(m).alias(m) for m in measures]))


# ---------------------------------------------------------------- shipped feed

_SHIPPED_MEASURES = {
    "shipped_revenue": "double",
    "shipped_units": "bigint",
    "ordered_units": "bigint",
    "customer_returns": "bigint",
    "free_replacements": "bigint",
    "shipped_revenue_last_year": "double",
    "shipped_units_last_year": "double",
    "shipped_revenue_priod_period": "double",
    "shipped_units_priod_period": "double",
}


def collapse_shipped(raw: DataFrame, rates=()) -> DataFrame:
    """One row per listing-day of the shipped report, every parsed measure summed.

    ``rates`` names further measures, such as average prices, of which a day shows the mean.
    """
    rows = raw.filter(F.col("start_date").isNotNull())
    sums = {c: t for c, t in _SHIPPED_MEASURES.items() if c in raw.columns}
    typed = rows.select(*DAY_KEYS, *[measure(c, t).alias(c) for c, t in sums.items()], *[measure(c).alias(c) for c in rates])
    return deal_out(typed, *DAY_KEYS).groupBy(*DAY_KEYS).agg(*[F.sum(c).alias(c) for c in sums], *[F.avg(c).alias(c) for c in rates])


def catalog_attributes(catalog: DataFrame) -> DataFrame:
    """Each listing's catalog row greatest by ``(ean, product_title)``, NULLs lowest."""
    return latest_per_key(catalog, ["asin"], ["ean", "product_title"], ["ean", "product_title", "parent_asin"])


def stage_shipped_sales(raw: DataFrame, catalog: DataFrame, keep=(), rates=()) -> DataFrame:
    """Typed shipped sales, one row per listing-day, with catalog attributes and baselines.

    ``keep`` names reported changes (such as ``_rev_ly_pct``) that are kept beside the baselines, ``rates``
    further measures of which a day shows the mean.
    """
    daily = collapse_shipped(raw, rates).withColumnsRenamed({
        "shipped_revenue_last_year": "_rev_ly_pct", "shipped_units_last_year": "_units_ly_pct",
        "shipped_revenue_priod_period": "_rev_pp_pct", "shipped_units_priod_period": "_units_pp_pct"})
    staged = derive_baselines(daily, [
        ("shipped_revenue", "_rev_ly_pct", "shipped_revenue_last_year", "round", "double", True),
        ("shipped_units", "_units_ly_pct", "shipped_units_last_year", "round_round", "double", True),
        ("shipped_revenue", "_rev_pp_pct", "shipped_revenue_prior_period", "round", "double", False),
        ("shipped_units", "_units_pp_pct", "shipped_units_prior_period", "round_round", "double", False),
    ])
    staged = add_calendar(staged, "start_date", ("year", "month", "day"))
    joined = staged.join(catalog_attributes(catalog), "asin", "left")
    return joined.select(
        "asin", "start_date", "year", "month", "day", "ean", "parent_asin", "product_title",
        "shipped_revenue", "shipped_units", "ordered_units", "customer_returns", "free_replacements",
        "shipped_revenue_last_year", "shipped_units_last_year", "shipped_revenue_prior_period",
        "shipped_units_prior_period", "shipped_revenue_inc_last_year", "shipped_units_inc_last_year", *keep, *rates)


def shipped_sales(spark: SparkSession, base: str) -> DataFrame:
    """Staged daily shipped sales."""
    return stage_shipped_sales(load_table(spark, base, "shipped_report"), load_table(spark, base, "product_catalog"))


# ---------------------------------------------------------------- merged feeds


def merge_ordered_shipped(ordered_raw: DataFrame, shipped_raw: DataFrame) -> DataFrame:
    """One row per listing-day found in either feed, with both feeds' sums."""
    ordered = ordered_rows(ordered_raw, ["product_title", "ordered_revenue", "ordered_units"]).select(
        *DAY_KEYS, "product_title", measure("ordered_revenue").alias("ordered_revenue"),
        measure("ordered_units").alias("ordered_units"))
    shipped = shipped_raw.filter(F.col("start_date").isNotNull()).select(
        *DAY_KEYS, "product_title", measure("shipped_revenue").alias("shipped_revenue"),
        measure("shipped_units").alias("shipped_units"))
    merged = merge_feeds({"ordered": ordered, "shipped": shipped}, DAY_KEYS,
                         {"ordered": ["ordered_revenue", "ordered_units"],
                          "shipped": ["shipped_revenue", "shipped_units"]},
                         prefer=[("product_title", "ordered"), ("product_title", "shipped")])
    return merged.select(*DAY_KEYS, "product_title", "ordered_revenue", "ordered_units", "shipped_revenue",
                         "shipped_units", F.col("in_ordered").cast("int"), F.col("in_shipped").cast("int"))


def feed_merge(spark: SparkSession, base: str) -> DataFrame:
    """Ordered and shipped feeds merged per listing-day."""
    return merge_ordered_shipped(load_table(spark, base, "ordered_report"), load_table(spark, base, "shipped_report"))


# ---------------------------------------------------------------- calendar


def calendar_of(*reports: DataFrame) -> DataFrame:
    """Calendar attributes of every report day seen in the given reports."""
    days = None
    for r in reports:
        d = r.select("start_date").filter(F.col("start_date").isNotNull())
        days = d if days is None else days.unionByName(d)
    days = days.distinct()
    return add_calendar(days, "start_date", ("year", "month", "day", "quarter", "week", "week_retail",
                                             "month_str")).select(
        "start_date", "year", "month", "day", "quarter", "week", "week_retail", "month_str")


def retail_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Calendar with the Sunday-start retail week for all report days."""
    return calendar_of(load_table(spark, base, "ordered_report"), load_table(spark, base, "shipped_report"))


# ---------------------------------------------------------------- last-year logic


def first_active_week_of(raw: DataFrame, year: int = 2018) -> DataFrame:
    """Each listing's first week of ``year`` with reported last-year activity."""
    rows = ordered_rows(raw).filter(F.year("start_date") == year)
    daily = (rows.select(*DAY_KEYS, measure("ordered_units_last_year").alias("_signal"))
             .groupBy(*DAY_KEYS).agg(F.sum("_signal").alias("_signal")))
    return _first_active_week(daily, "asin", "start_date", "_signal", year).select(
        "asin", F.col("start_week").cast("int"), "masked_days")


def first_active_week(spark: SparkSession, base: str, year: int = 2018) -> DataFrame:
    """First active last-year week per listing."""
    return first_active_week_of(load_table(spark, base, "ordered_report"), year)


def ordered_with_last_year(raw: DataFrame, history_start=HISTORY_START) -> DataFrame:
    """Daily ordered sums beside the same listing's sums one year earlier."""
    daily = daily_ordered(raw)
    out = lookup_year_earlier(daily, ["asin"], "start_date",
                              {"ordered_revenue": "revenue_year_earlier", "ordered_units": "units_year_earlier"},
                              history_start=history_start)
    return out.select("asin", "start_date", "ordered_revenue", "ordered_units", "revenue_year_earlier",
                      "units_year_earlier")


def ordered_last_year(spark: SparkSession, base: str, history_start=HISTORY_START) -> DataFrame:
    """Ordered sales paired with year-earlier actuals."""
    return ordered_with_last_year(load_table(spark, base, "ordered_report"), history_start)


def backfill_window(history_start) -> tuple[_dt.date, _dt.date]:
    """First source day of estimates for days before history, and the day after the last one."""
    start = as_date(history_start)
    day = 28 if (start.month, start.day) == (2, 29) else start.day
    return _dt.date(start.year + 1, 1, 1), _dt.date(start.year + 1, start.month, day)


def backfill_prior_year(raw: DataFrame, history_start=HISTORY_START) -> DataFrame:
    """Estimated rows for days before history starts, from the next year's last-year values.

    Source rows are the report days of the calendar year after ``history_start``'s, up to the
    day before its anniversary; each yields an estimate dated a year earlier.  29 February has no earlier day.
    """
    first, end = backfill_window(history_start)
    rows = ordered_rows(raw).filter((F.col("start_date") >= F.lit(first)) & (F.col("start_date") < F.lit(end)))
    est = rows.select(
        "asin", year_earlier("start_date").alias("start_date"),
        derive_estimate("ordered_revenue", "ordered_revenue_last_year", "abs", "double"),
        derive_estimate("ordered_units", "ordered_units_last_year", "abs_trunc", "int"),
    ).filter(F.col("start_date").isNotNull()).distinct()
    return add_calendar(est, "start_date", ("year", "month", "day")).select(
        "asin", "start_date", "year", "month", "day", "ordered_revenue", "ordered_units")


def derive_estimate(value: str, pct: str, method: str, dtype: str):
    from marketlens.operators.baselines import baseline

    v = measure(value, "int" if dtype == "int" else "double")
    return baseline(v, measure(pct), method).try_cast(dtype).alias(value)


def prior_year_backfill(spark: SparkSession, base: str, history_start=HISTORY_START) -> DataFrame:
    """Pre-history rows estimated from the following year's last-year values."""
    return backfill_prior_year(load_table(spark, base, "ordered_report"), history_start)


def latest_attributes_of(raw: DataFrame) -> DataFrame:
    """Each listing's barcode and title from its most recent report day."""
    rows = raw.filter(F.col("start_date").isNotNull())
    out = latest_per_key(rows, ["asin"], ["start_date", "ean", "product_title"], [])
    return out.select("asin", F.col("start_date").alias("latest_date"), "ean", "product_title")


def latest_listing_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Latest barcode and title per listing."""
    return latest_attributes_of(load_table(spark, base, "ordered_report"))


def latest_months_of(raw: DataFrame, n: int = 12) -> DataFrame:
    """Distinct report year-months with the ``n`` latest flagged."""
    months = (raw.filter(F.col("start_date").isNotNull())
              .select(F.year("start_date").alias("year"), F.month("start_date").alias("month")).distinct())
    return flag_latest_periods(months, ["year", "month"], n).select("year", "month", "last_twelve_month")


def latest_twelve_months(spark: SparkSession, base: str) -> DataFrame:
    """Year-months of the ordered report with the twelve latest flagged."""
    return latest_months_of(load_table(spark, base, "ordered_report"))


# ---------------------------------------------------------------- stock and forecast


def month_ends(forecast_raw: DataFrame) -> DataFrame:
    """The latest report day present in each calendar month of the forecast table."""
    d = F.col("start_date")
    return (forecast_raw.filter(d.isNotNull())
            .groupBy(F.year(d).alias("_y"), F.month(d).alias("_m")).agg(F.max(d).alias("_month_end")))


def _flag_month_end(df: DataFrame, ends: DataFrame) -> DataFrame:
    # One row per calendar month: bounded by the calendar, safe to broadcast.
    d = F.col("start_date")
    joined = df.join(F.broadcast(ends), (F.year(d) == F.col("_y")) & (F.month(d) == F.col("_m")), "left")
    return joined.withColumn("last_day_inventory", F.when(d == F.col("_month_end"), F.lit(1))).drop(
        "_y", "_m", "_month_end")


def long_forecast(forecast_raw: DataFrame) -> DataFrame:
    """117 long rows per forecast snapshot row, with stock and the month-end flag.

    The snapshot is melted before any measure is parsed, so no stage carries
    141 parsed columns.
    """
    rows = forecast_raw.filter(F.col("start_date").isNotNull())
    stock = rows.select("asin", "start_date", measure("available_inventory").alias("available_inventory"),
                        *forecast_week_columns())
    from marketlens.operators.reshape import unpivot_forecast

    long = unpivot_forecast(stock, ["asin", "start_date", "available_inventory"], forecast_week_columns())
    flagged = _flag_month_end(long, month_ends(forecast_raw))
    return flagged.select("asin", "start_date", "week_model", "model", "value_model", "available_inventory",
                          "last_day_inventory")


def ordered_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Long form of the daily forecast snapshot."""
    return long_forecast(load_table(spark, base, "forecast_ordered"))


def inventory_of(ordered_raw: DataFrame, forecast_raw: DataFrame) -> DataFrame:
    """Daily ordered sums beside the listing-day's stock and the month-end flag.

    Stock is reduced to one value per listing-day before the join, so repeated
    or conflicting stock rows never multiply sales rows.
    """
    sales = daily_ordered(ordered_raw, ("ordered_units", "ordered_revenue"))
    stock = (forecast_raw.filter(F.col("start_date").isNotNull())
             .select(*DAY_KEYS, measure("available_inventory").alias("available_inventory"))
             .groupBy(*DAY_KEYS).agg(F.max("available_inventory").alias("available_inventory")))
    joined = sales.join(stock, list(DAY_KEYS), "left")
    return _flag_month_end(joined, month_ends(forecast_raw)).select(
        "asin", "start_date", "ordered_units", "ordered_revenue", "available_inventory", "last_day_inventory")


def inventory_report(spark: SparkSession, base: str) -> DataFrame:
    """Ordered sales with stock on hand and month-end flag."""
    return inventory_of(load_table(spark, base, "ordered_report"), load_table(spark, base, "forecast_ordered"))


FORECAST_WEEKS = 26


def runout_of(forecast_raw: DataFrame, model: str = "p90") -> DataFrame:
    """When each listing's stock runs out under forecast demand, and what is missing until new stock can arrive.

    Uses each listing's latest snapshot; of several rows that day every column takes its greatest number.
    ``runout_week`` is the first week whose demand so far exceeds the stock.  ``units_short`` is the demand of
    the vendor's lead time beyond stock and open orders.  ``model`` names the forecast: mean, p70, p80 or p90.
    """
    rows = forecast_raw.filter(F.col("start_date").isNotNull())
    latest = rows.groupBy("asin").agg(F.max("start_date").alias("start_date"))
    weeks = [f"week_{w:02d}_{model}_forecast" for w in range(1, FORECAST_WEEKS + 1)]
    cells = {"stock": "available_inventory", "open_orders": "open_purchase_order_quantity",
             "lead_days": "overall_vendor_lead_time_in_days", **{w: w for w in weeks}}
    snapshot = (rows.join(latest, list(DAY_KEYS), "left_semi").groupBy(*DAY_KEYS)
                .agg(*[F.max(measure(c)).alias(name) for name, c in cells.items()]))
    demand = F.array(*[F.coalesce(F.col(w), F.lit(0.0)) for w in weeks])
    snapshot = snapshot.select("asin", F.col("start_date").alias("snapshot_date"), "stock", "open_orders", "lead_days",
                               demand.alias("_demand"))
    start = F.struct(F.lit(0).alias("week"), F.lit(0.0).alias("used"), F.lit(None).cast("int").alias("out"))
    fold = F.aggregate("_demand", start, lambda so_far, units: F.struct(
        (so_far["week"] + 1).alias("week"), (so_far["used"] + units).alias("used"),
        F.coalesce(so_far["out"], F.when(so_far["used"] + units > F.col("stock"), so_far["week"] + 1)).alias("out")))
    lead_weeks = F.greatest(F.least(F.ceil(F.col("lead_days") / 7), F.lit(FORECAST_WEEKS)), F.lit(0)).cast("int")
    needed = F.aggregate(F.slice("_demand", F.lit(1), lead_weeks), F.lit(0.0), lambda used, units: used + units)
    short = F.greatest(needed - F.col("stock") - F.coalesce("open_orders", F.lit(0.0)), F.lit(0.0))
    return snapshot.select("asin", "snapshot_date", "stock", "open_orders", "lead_days", fold["out"].alias("runout_week"),
                           F.when(F.col("stock").isNotNull() & F.col("lead_days").isNotNull(), short).alias("units_short"))


def stock_runout(spark: SparkSession, base: str, model: str = "p90") -> DataFrame:
    """Week in which each listing's stock runs out, and the units missing until new stock can arrive."""
    return runout_of(load_table(spark, base, "forecast_ordered"), model)


def stockout_of(inventory: DataFrame) -> DataFrame:
    """Out-of-stock days per listing and month, and the units ordered on them."""
    rows = inventory.filter(F.col("available_inventory").isNotNull())
    zero = F.col("available_inventory") == 0
    return (rows.groupBy("asin", F.year("start_date").alias("year"), F.month("start_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("stock_days"),
                 F.count(F.when(zero, 1)).alias("zero_stock_days"),
                 F.coalesce(F.sum(F.when(zero, F.col("ordered_units"))), F.lit(0.0)).alias("units_on_zero_stock")))


def stockout_days(spark: SparkSession, base: str) -> DataFrame:
    """Monthly out-of-stock day counts per listing."""
    return stockout_of(inventory_report(spark, base))


def forecast_accuracy_of(forecast_raw: DataFrame, ordered_raw: DataFrame, horizon: int = 7) -> DataFrame:
    """Week-one demand forecasts against the units ordered in the next ``horizon`` days.

    Each snapshot is expanded to its ``horizon`` following days (a fixed
    fan-out) and equi-joined to daily sales, which replaces a range join.
    """
    snaps = (forecast_raw.filter(F.col("start_date").isNotNull())
             .select("asin", "start_date",
                     measure("week_01_mean_forecast").alias("forecast_mean"),
                     measure("week_01_p90_forecast").alias("forecast_p90"))
             .filter(F.col("forecast_mean").isNotNull()).distinct())
    daily = daily_ordered(ordered_raw, ("ordered_units",))
    last_day = daily.agg(F.max("start_date")).scalar()
    snaps = snaps.filter(F.date_add("start_date", horizon) <= last_day)
    days = snaps.select("asin", "start_date", "forecast_mean", "forecast_p90",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_k"))
    days = days.withColumn("_day", F.date_add("start_date", F.col("_k")))
    joined = days.join(daily.select("asin", F.col("start_date").alias("_day"), "ordered_units"),
                       ["asin", "_day"], "left")
    actual = (joined.groupBy("asin", "start_date", "forecast_mean", "forecast_p90")
              .agg(F.coalesce(F.sum("ordered_units"), F.lit(0.0)).alias("actual_units")))
    return actual.select(
        "asin", "start_date", "forecast_mean", "forecast_p90", "actual_units",
        F.abs(F.col("forecast_mean") - F.col("actual_units")).alias("abs_error"),
        F.when(F.col("forecast_p90").isNull(), F.lit(None).cast("int"))
        .when(F.col("actual_units") <= F.col("forecast_p90"), 1).otherwise(0).alias("within_p90"))


def forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Forecast error against next-week actual orders."""
    return forecast_accuracy_of(load_table(spark, base, "forecast_ordered"), load_table(spark, base, "ordered_report"))


# ---------------------------------------------------------------- pack sizes and volumes

PACK_PATTERN = r"\(\s*([0-9]+)\s*[xX]\s*([0-9]+(?:[.,][0-9]+)?)\s*[lL]\s*\)"
NINE_LITRE_CASE_ML = 9000
BOTTLE_ML = 700


def pack_columns(title) -> dict:
    """Bottles per pack and bottle size in ml read from a title's first ``(N x S l)``."""
    t = F.col(title) if isinstance(title, str) else title
    n = F.regexp_extract(t, PACK_PATTERN, 1)
    s = F.regexp_replace(F.regexp_extract(t, PACK_PATTERN, 2), ",", ".")
    n_int = F.when(n != "", n.try_cast("int"))
    size = F.when(s != "", F.round(s.try_cast("double") * 1000).try_cast("int"))
    bottles = F.when(n_int.isNull() | (n_int > 1000), F.lit(1)).otherwise(n_int)
    return {"num_bottles": F.coalesce(bottles, F.lit(1)), "size_ml": size}


def pack_sizes_of(catalog: DataFrame) -> DataFrame:
    """Pack size per distinct listing title."""
    rows = catalog.filter(F.col("product_title").isNotNull()).select("asin", "product_title").distinct()
    cols = pack_columns("product_title")
    return rows.select("asin", "product_title", cols["num_bottles"].alias("num_bottles"),
                       cols["size_ml"].alias("size_ml"))


def pack_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Pack sizes read from catalog titles."""
    return pack_sizes_of(load_table(spark, base, "product_catalog"))


def size_or_title(size, title_size) -> Column:
    """Bottle size in ml from the SKU master; where that is missing or 0, from the title."""
    return F.coalesce(F.when(F.col(size) != 0, F.col(size)), title_size)


def volumes(df: DataFrame, units: str, bottles: str = "num_bottles", size: str = "size_ml") -> dict:
    """9-litre case and 0.7-litre bottle equivalents of a unit count."""
    litres_ml = F.col(bottles).cast("double") * F.col(size).cast("double") * F.col(units).cast("double")
    return {"volume_9l": litres_ml / NINE_LITRE_CASE_ML, "bottles_07": litres_ml / BOTTLE_ML}


def ordered_volumes_of(ordered_raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily ordered units as 9-litre cases and 0.7-litre bottles."""
    daily = daily_ordered(ordered_raw, ("ordered_units",))
    cat = catalog_attributes(catalog).select("asin", "product_title")
    cols = pack_columns("product_title")
    pack = cat.select("asin", cols["num_bottles"].alias("num_bottles"), cols["size_ml"].alias("size_ml"))
    joined = daily.join(pack, "asin", "left").withColumn(
        "num_bottles", F.coalesce(F.col("num_bottles"), F.lit(1)))
    return joined.withColumns(volumes(joined, "ordered_units")).select(
        "asin", "start_date", "ordered_units", "num_bottles", "size_ml", "volume_9l", "bottles_07")


def ordered_volumes(spark: SparkSession, base: str) -> DataFrame:
    """Daily ordered volumes per listing."""
    return ordered_volumes_of(load_table(spark, base, "ordered_report"), load_table(spark, base, "product_catalog"))


# ---------------------------------------------------------------- rankings and shares


def top_listings_of(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling listings of each month by ordered revenue.

    Revenue is summed in decimal arithmetic, so ties and ranks never depend on
    the order in which partial sums meet.
    """
    rows = ordered_rows(raw, ["ordered_revenue"])
    monthly = (rows.select("asin", F.year("start_date").alias("year"), F.month("start_date").alias("month"),
                           measure("ordered_revenue").alias("ordered_revenue"))
               .groupBy("asin", "year", "month")
               .agg(F.sum(F.col("ordered_revenue").cast("decimal(38,10)")).cast("double").alias("ordered_revenue"))
               .filter(F.col("ordered_revenue").isNotNull()))
    ranked = top_n_per_group(monthly, ["year", "month"], [F.col("ordered_revenue").desc(), F.col("asin").asc()],
                             n, spread_key="asin")
    return ranked.select("year", "month", F.col("rank").cast("int"), "asin", "ordered_revenue")


def top_listings_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Top ten listings per month."""
    return top_listings_of(load_table(spark, base, "ordered_report"))


def lost_buy_box_of(raw: DataFrame) -> DataFrame:
    """Revenue lost to other buy-box holders per brand and month, and its share."""
    rows = ordered_rows(raw)
    monthly = (rows.select(F.upper(F.trim("brand")).alias("brand"), F.year("start_date").alias("year"),
                           F.month("start_date").alias("month"), measure("lbb").alias("lbb"),
                           measure("ordered_revenue").alias("ordered_revenue"))
               .groupBy("brand", "year", "month")
               .agg(F.sum("lbb").alias("lost_revenue"), F.sum("ordered_revenue").alias("ordered_revenue")))
    total = F.col("lost_revenue") + F.col("ordered_revenue")
    return monthly.withColumn("lost_share", F.when(total != 0, F.col("lost_revenue") / total))


def lost_buy_box(spark: SparkSession, base: str) -> DataFrame:
    """Lost buy-box revenue per brand and month."""
    return lost_buy_box_of(load_table(spark, base, "ordered_report"))
