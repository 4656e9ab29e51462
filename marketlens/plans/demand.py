"""Forecast weekly demand half a year ahead from the vendor's own sales.

Single bulk orders exceed a listing's usual week many times over and can't be foreseen, so the model is built
on medians and quantiles, which they hardly move: a usual week and a busy week for each listing, and a seasonal
factor for each week ahead that all listings share.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.retail import daily_ordered
from marketlens.session import job_dir
from marketlens.sources.io import load_table

YEAR = 52  # weeks
HORIZON = 26
#: The share of weeks that stay at or below the upper forecast.
UPPER = 0.9


def weekly_units(daily: DataFrame, as_of: str, years: int = 3) -> DataFrame:
    """Units of each listing in each of the weeks up to ``as_of``, weeks without sales as 0.

    Week 0 ends on ``as_of`` and earlier ones count down.  Listings without sales in the last year are left out.
    """
    day = F.lit(as_of).cast("date")
    week = F.floor((F.date_diff("start_date", day) + 6) / 7).cast("int")
    sold = (daily.filter((F.col("start_date") <= day) & (F.col("start_date") > F.date_sub(day, 7 * YEAR * years)))
            .groupBy("asin", week.alias("week")).agg(F.sum("ordered_units").cast("double").alias("units")))
    active = (sold.filter(F.col("week") > -YEAR).groupBy("asin").agg(F.sum("units").alias("total"))
              .filter("total > 0").select("asin", F.explode(F.sequence(F.lit(1 - YEAR * years), F.lit(0))).alias("week")))
    return active.join(sold, ["asin", "week"], "left").select("asin", "week", F.coalesce("units", F.lit(0.0)).alias("units"))


def fit_levels(weeks: DataFrame) -> DataFrame:
    """``usual`` and ``busy`` week of each listing: median and upper quantile of its last year."""
    return (weeks.filter(F.col("week") > -YEAR).groupBy("asin")
            .agg(F.percentile("units", F.lit(0.5)).alias("usual"), F.percentile("units", F.lit(UPPER)).alias("busy")))


def fit_season(weeks: DataFrame, levels: DataFrame) -> DataFrame:
    """``factor`` of each week ahead: how the same weeks of the last two years compared with a usual one.

    The median over all listings and the neighbouring weeks.  Ratios are rounded to hundredths, which bounds what the
    exact median has to count.
    """
    ratio = F.round(F.col("units") / F.col("usual"), 2)
    target = F.explode(F.array(*[F.col("week") + YEAR * y + near for y in (1, 2) for near in (-1, 0, 1)]))
    known = (weeks.join(levels.filter("usual > 0"), "asin").select(ratio.alias("ratio"), target.alias("week"))
             .filter(F.col("week").between(1, HORIZON)))
    return known.groupBy("week").agg(F.percentile("ratio", F.lit(0.5)).alias("factor"))


def forecast_of(levels: DataFrame, season: DataFrame, as_of: str) -> DataFrame:
    """Expected and upper units of each listing in each week after ``as_of``."""
    ahead = levels.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
    # One row a week.
    both = ahead.join(F.broadcast(season), "week", "left").withColumn("factor", F.coalesce("factor", F.lit(1.0)))
    expected = F.col("usual") * F.col("factor")
    return both.select("asin", "week", F.date_add(F.lit(as_of).cast("date"), F.col("week") * 7 - 6).alias("week_start"),
                       expected.alias("forecast"), F.greatest(expected, F.col("busy") * F.col("factor")).alias("forecast_p90"))


def demand_forecast(spark: SparkSession, base: str, as_of: str = "2019-06-30", model_dir: str | None = None) -> DataFrame:
    """Weekly demand of each listing sold in the last year, for half a year after ``as_of``.

    Only sales up to ``as_of`` are read.  The fitted model is stored in ``model_dir`` (by default in the job's own
    folder) and read back for the forecast.
    """
    folder = os.path.join(model_dir or job_dir(spark, "demand_model", base), as_of)
    levels, season = os.path.join(folder, "levels"), os.path.join(folder, "season")
    weeks = weekly_units(daily_ordered(load_table(spark, base, "ordered_report"), ("ordered_units",)), as_of)
    fit_levels(weeks).write.mode("overwrite").parquet(levels)
    fit_season(weeks, spark.read.parquet(levels)).write.mode("overwrite").parquet(season)
    return forecast_of(spark.read.parquet(levels), spark.read.parquet(season), as_of)
