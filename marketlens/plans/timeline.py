"""Product-timeline jobs: per-listing returns, metric stacks and the tagged
timeline behind the product dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.cleaning import fill_unassigned
from marketlens.operators.reshape import stack_metrics
from marketlens.operators.sets import union_tagged
from marketlens.plans import advertising, prices, products, retail


def yearly_returns_of(shipped: DataFrame) -> DataFrame:
    """Customer returns and free replacements per listing, title and year."""
    return (shipped.groupBy("asin", "product_title", "year")
            .agg(F.sum("customer_returns").alias("customer_returns"),
                 F.sum("free_replacements").alias("free_replacements")))


def yearly_returns(spark: SparkSession, base: str) -> DataFrame:
    """Yearly returns per listing."""
    return yearly_returns_of(retail.shipped_sales(spark, base))


def metric_stack_of(inventory: DataFrame, shipped: DataFrame) -> DataFrame:
    """Sales, stock and returns of each listing-day as tagged long rows."""
    sales = stack_metrics(inventory, ["asin", "start_date"], [
        ("ORDERED_REVENUE", "ordered_revenue", "ordered_units"),
        ("AVAILABLE INVENTORY", "available_inventory", None)])
    returns = stack_metrics(shipped, ["asin", "start_date"], [
        ("CUSTOMER RETURN", "customer_returns", None),
        ("FREE REPLACEMENTS", "free_replacements", None)])
    return sales.unionByName(returns)


def listing_metric_stack(spark: SparkSession, base: str) -> DataFrame:
    """Listing-day metrics stacked for one timeline chart."""
    return metric_stack_of(retail.inventory_report(spark, base), retail.shipped_sales(spark, base))


def timeline_of(history: DataFrame, inventory: DataFrame, last_year: DataFrame, returns: DataFrame,
                marketing: DataFrame, hierarchy: DataFrame, as_of="2019-12-31") -> DataFrame:
    """Price, sales, stock, return and marketing rows per listing under ``type_info``.

    ``graph`` rows are the daily prices, sales, last year's sales and stock,
    ``data_year`` the returns and replacements of a year, ``marketing`` the
    monthly paid advertising; all from the year before ``as_of`` on.  Each row
    carries the listing's hierarchy, labelled where missing.  Listings of an
    owner marked as deleted are left out.
    """
    first = F.year(F.lit(as_of).cast("date")) - 1
    days = ["asin", "start_date"]
    sales = stack_metrics(inventory, days, [("ORDERED_REVENUE", "ordered_revenue", "ordered_units"),
                                            ("AVAILABLE INVENTORY", "available_inventory", None)])
    earlier = stack_metrics(last_year, days, [("ORDERED_REVENUE_LY", "revenue_year_earlier", "units_year_earlier")])
    daily = sales.unionByName(earlier).withColumns({"year": F.year("start_date"), "month": F.month("start_date")})
    yearly = stack_metrics(returns, ["asin", "year"], [("CUSTOMER RETURN", "customer_returns", None),
                                                       ("FREE REPLACEMENTS", "free_replacements", None)])
    stacked = union_tagged({"graph": history.unionByName(daily, allowMissingColumns=True), "data_year": yearly,
                            "marketing": marketing.drop("product_title")}, "type_info").filter(F.col("year") >= first)
    joined = stacked.join(hierarchy.select("asin", *[f"prodh{i}_description" for i in range(1, 7)], "brand_partner"),
                          "asin", "left")
    return fill_unassigned(joined, owner_col="brand_partner")


def product_timeline(spark: SparkSession, base: str, as_of="2019-12-31") -> DataFrame:
    """The product dashboard's timeline of every listing."""
    return timeline_of(prices.price_history(spark, base, as_of), retail.inventory_report(spark, base),
                       retail.ordered_last_year(spark, base), yearly_returns(spark, base),
                       advertising.monthly_marketing(spark, base), products.listing_hierarchy(spark, base), as_of)
