"""Cross-area reports: brand trends against last year and the paid share of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.joins import lookup_year_earlier
from marketlens.operators.windows import flag_latest_periods
from marketlens.plans import advertising, products, retail

UNASSIGNED_BRAND = "UNASSIGNED BRAND"


def brand_of(df: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Add ``brand``: the listing's level-4 description, or the unassigned label."""
    dim = hierarchy.select("asin", F.col("prodh4_description").alias("_brand"))
    return (df.join(dim, "asin", "left")
            .withColumn("brand", F.coalesce(F.col("_brand"), F.lit(UNASSIGNED_BRAND))).drop("_brand"))


def brand_month_vs_last_year_of(merged: DataFrame, hierarchy: DataFrame, months: int = 12,
                                report_days: DataFrame | None = None) -> DataFrame:
    """Ordered and shipped revenue per brand and month, beside the same listing-days a year earlier.

    ``report_days`` (a ``start_date`` column) names the days whose months
    count; by default the merged feed's own days.  The months are found first,
    so that older history is neither merged nor paired.  Passing the raw
    reports' dates lets that be a one-column scan instead of a second pass over
    the merged feed.
    """
    days = (merged if report_days is None else report_days).filter(F.col("start_date").isNotNull())
    month_list = days.select(F.year("start_date").alias("year"), F.month("start_date").alias("month")).distinct()
    # At most ``months`` rows.
    latest = flag_latest_periods(month_list, ["year", "month"], months).filter(
        F.col("last_twelve_month") == 1).select("year", "month").collect()
    first_year, first_month = min(latest, default=(9999, 12))
    needed = merged.filter(F.col("start_date") >= F.make_date(F.lit(first_year - 1), F.lit(first_month), F.lit(1)))
    paired = lookup_year_earlier(needed, ["asin"], "start_date",
                                 {"ordered_revenue": "ordered_revenue_ly", "shipped_revenue": "shipped_revenue_ly"})
    dated = paired.withColumns({"year": F.year("start_date"), "month": F.month("start_date")})
    recent = dated.filter((F.col("year") * 12 + F.col("month")).isin([year * 12 + month for year, month in latest]))
    return (brand_of(recent, hierarchy).groupBy("brand", "year", "month")
            .agg(*[F.sum(c).alias(c) for c in ["ordered_revenue", "shipped_revenue", "ordered_revenue_ly",
                                               "shipped_revenue_ly"]]))


def brand_month_vs_last_year(spark: SparkSession, base: str) -> DataFrame:
    """Brand revenue trend over the latest twelve months against last year."""
    from marketlens.sources.io import load_table

    days = (load_table(spark, base, "ordered_report").select("start_date")
            .unionByName(load_table(spark, base, "shipped_report").select("start_date")))
    return brand_month_vs_last_year_of(retail.feed_merge(spark, base), products.listing_hierarchy(spark, base),
                                       report_days=days)


def paid_share_of(sales: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Paid and organic revenue and the paid share per brand and month."""
    organic = F.col("campaign_name") == advertising.ORGANIC_NAME
    monthly = (brand_of(sales, hierarchy)
               .groupBy("brand", F.year("start_date").alias("year"), F.month("start_date").alias("month"))
               .agg(F.sum(F.when(~organic, F.col("revenue"))).alias("paid_revenue"),
                    F.sum(F.when(organic, F.col("revenue"))).alias("organic_revenue")))
    total = F.col("paid_revenue") + F.col("organic_revenue")
    return monthly.withColumn("paid_share", F.when(total != 0, F.col("paid_revenue") / total))


def paid_share_by_brand_month(spark: SparkSession, base: str) -> DataFrame:
    """Advertising-driven share of ordered revenue per brand and month."""
    return paid_share_of(advertising.campaign_sales(spark, base), products.listing_hierarchy(spark, base))
