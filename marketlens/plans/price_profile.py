"""Price level and advertising of listings over any twelve months, from one stored summary a listing and month.

A summary holds sketches that can be merged: quantiles of prices (KLL) and distinct campaigns (HLL).  Daily rows
are read once, when their month is summarised.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.plans.prices import MARKETPLACE, NO_OFFER, dense_price_series
from marketlens.session import job_dir
from marketlens.sources.io import load_table

KEYS = ["asin", "year", "month"]
#: Size of the quantile sketches: ranks are off by less than 1 %.
QUANTILE_SIZE = 400
#: Binary logarithm of the size of the distinct-count sketches: counts are off by about 2 %.
DISTINCT_SIZE = 12


def monthly_summaries(dense: DataFrame, product_days: DataFrame) -> DataFrame:
    """One row per listing and month: number of price rows, price sketch and campaign sketch.

    ``dense`` is a gap-free daily series, ``product_days`` the daily advertised-product report.  A month with
    prices only, or with campaigns only, has NULL for the other sketch.
    """
    prices = (dense.filter((F.col("data_type") == MARKETPLACE) & (F.col("data_value") != NO_OFFER)).groupBy(*KEYS)
              .agg(F.count("*").alias("price_rows"), F.kll_sketch_agg_double("data_value", QUANTILE_SIZE).alias("prices")))
    campaigns = (product_days.filter(F.col("asin").isNotNull() & F.col("start_date").isNotNull())
                 .groupBy("asin", F.year("start_date").alias("year"), F.month("start_date").alias("month"))
                 .agg(F.hll_sketch_agg("campaign_name", DISTINCT_SIZE).alias("campaigns")))
    return prices.join(campaigns, KEYS, "full").select(*KEYS, "price_rows", "prices", "campaigns")


def store_summaries(summaries: DataFrame, path: str) -> None:
    """Write summaries below ``path``, replacing the months they hold and leaving all others as they are.

    A price gap is filled once the next observation arrives, so a new month comes with the months since each
    listing's last observation.
    """
    (summaries.repartition("year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(path))


def profile_of(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Prices and campaigns over the ``months`` up to each month in which a listing has prices."""
    number = F.col("year") * 12 + F.col("month")
    span = Window.partitionBy("asin").orderBy(number).rangeBetween(1 - months, 0)
    merged = summaries.select(
        *KEYS, F.col("price_rows").alias("own_rows"), F.sum("price_rows").over(span).alias("price_rows"),
        F.collect_list("prices").over(span).alias("prices"), F.collect_list("campaigns").over(span).alias("campaigns"))
    asked = merged.filter("own_rows > 0")
    prices = F.reduce(F.slice("prices", 2, months), F.get("prices", F.lit(0)), lambda a, b: F.kll_sketch_merge_double(a, b))
    campaigns = F.reduce(F.slice("campaigns", 2, months), F.get("campaigns", F.lit(0)), lambda a, b: F.hll_union(a, b))
    return (asked.select(*KEYS, "price_rows", prices.alias("prices"), campaigns.alias("campaigns"))
            .select(*KEYS, "price_rows", F.kll_sketch_get_quantile_double("prices", F.lit(0.5)).alias("p50"),
                    F.kll_sketch_get_quantile_double("prices", F.lit(0.9)).alias("p90"),
                    F.coalesce(F.hll_sketch_estimate("campaigns"), F.lit(0)).alias("campaigns")))


def rolling_year_profile(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Typical and high price and number of campaigns per listing over the twelve months up to each month.

    Summaries of all months are stored in ``store`` (by default in the job's own folder) and answer every window.
    """
    path = os.path.join(store or job_dir(spark, "price_profile", base), "summaries")
    summaries = monthly_summaries(dense_price_series(spark, base), load_table(spark, base, "campaign_products"))
    store_summaries(summaries, path)
    return profile_of(spark.read.schema(summaries.schema).parquet(path))
