"""Write each area's tables to the layers a dashboard reads.

Layers are folders under one root: ``harmonized`` (typed staging),
``functional`` (enriched and joined) and ``reporting`` (what dashboards read).
Every write replaces the table as a whole, so a rerun never appends; daily facts
are partitioned by year so reports read only the years they show.

Tables that must fit together are published as one set: all are written first, and one small file then
makes the new versions current.  A run that stops midway leaves the old set as it was.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.cleaning import keep_recent_years
from marketlens.plans import advertising, geography, prices, products, retail, reviews, sales, timeline
from marketlens.session import job_dir
from marketlens.sources.io import publish, read_or_create, write_table

HARMONIZED = "harmonized"
FUNCTIONAL = "functional"
REPORTING = "reporting"


def publish_retail(spark: SparkSession, base: str, root: str) -> dict[str, str]:
    """Staged ordered and shipped sales, the long forecast and the reporting inventory table."""
    return {
        "ordered_sales": write_table(retail.ordered_sales(spark, base), root, HARMONIZED, "ordered_sales", ["year"]),
        "shipped_sales": write_table(retail.shipped_sales(spark, base), root, HARMONIZED, "shipped_sales", ["year"]),
        "ordered_forecast": write_table(retail.ordered_forecast(spark, base), root, HARMONIZED, "ordered_forecast"),
        "inventory_report": write_table(retail.inventory_report(spark, base), root, REPORTING, "inventory_report"),
    }


def publish_products(spark: SparkSession, base: str, root: str) -> dict[str, str]:
    """The listing crosswalk, listing hierarchy and barcode dimension."""
    return {
        "listing_crosswalk": write_table(products.listing_crosswalk(spark, base), root, HARMONIZED,
                                         "listing_crosswalk"),
        "listing_hierarchy": write_table(products.listing_hierarchy(spark, base), root, HARMONIZED,
                                         "listing_hierarchy"),
        "barcode_dimension": write_table(products.barcode_dimension(spark, base), root, FUNCTIONAL,
                                         "barcode_dimension"),
    }


def publish_advertising(spark: SparkSession, base: str, root: str) -> dict[str, str]:
    """Staged campaign tables, the paid/organic split, hierarchies, radar, scenarios and analytics."""
    out = {
        "campaign_days": write_table(advertising.campaign_days(spark, base), root, HARMONIZED, "campaign_days"),
        "campaign_product_days": write_table(advertising.campaign_product_days(spark, base), root, HARMONIZED,
                                             "campaign_product_days"),
        "campaign_keyword_days": write_table(advertising.campaign_keyword_days(spark, base), root, HARMONIZED,
                                             "campaign_keyword_days"),
        "campaign_sales": write_table(advertising.campaign_sales(spark, base), root, FUNCTIONAL, "campaign_sales"),
        "campaign_hierarchy": write_table(advertising.campaign_hierarchy(spark, base), root, FUNCTIONAL,
                                          "campaign_hierarchy"),
        "keyword_sales": write_table(advertising.keyword_sales(spark, base), root, FUNCTIONAL, "keyword_sales"),
        "campaign_radar": write_table(advertising.campaign_radar(spark, base), root, FUNCTIONAL, "campaign_radar"),
        "campaign_scenarios": write_table(advertising.campaign_scenarios(spark, base), root, FUNCTIONAL,
                                          "campaign_scenarios"),
        "campaign_analytics": write_table(advertising.campaign_analytics(spark, base), root, FUNCTIONAL,
                                          "campaign_analytics"),
        "marketing_report": write_table(advertising.marketing_report(spark, base), root, REPORTING,
                                        "marketing_report"),
    }
    out["campaign_analytics_reporting"] = publish(spark, root, "campaign_analytics", FUNCTIONAL, REPORTING)
    return out


def publish_prices(spark: SparkSession, base: str, root: str, as_of="2019-12-31") -> dict[str, str]:
    """The full-dates price history and the product timeline, copied to reporting."""
    out = {
        "price_history": write_table(prices.price_history(spark, base, as_of), root, HARMONIZED, "price_history",
                                     ["year"]),
        "product_timeline": write_table(timeline.product_timeline(spark, base, as_of), root, FUNCTIONAL,
                                        "product_timeline"),
    }
    out["price_history_reporting"] = publish(spark, root, "price_history", HARMONIZED, REPORTING)
    out["product_timeline_reporting"] = publish(spark, root, "product_timeline", FUNCTIONAL, REPORTING)
    return out


def publish_reviews(spark: SparkSession, base: str, root: str) -> dict[str, str]:
    """The review table in each layer."""
    path = write_table(reviews.review_report(spark, base), root, HARMONIZED, "review_report")
    return {"review_report": path,
            "review_report_functional": publish(spark, root, "review_report", HARMONIZED, FUNCTIONAL),
            "review_report_reporting": publish(spark, root, "review_report", FUNCTIONAL, REPORTING)}


# ---------------------------------------------------------------- sets of tables

MANIFEST = ("version long, table_name string, path string, rows_written long, first_date date, last_date date, "
            "listings long")


def current_tables(spark: SparkSession, root: str) -> DataFrame:
    """The manifest rows of the set that is current: each table with its folder below ``root`` and what it holds."""
    manifest = read_or_create(spark, os.path.join(root, "manifest"), MANIFEST)
    return manifest.filter(F.col("version") == manifest.agg(F.max("version")).scalar())


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the current set."""
    found = current_tables(spark, root).filter(F.col("table_name") == name).first()
    if found is None:
        raise LookupError(f"no table {name!r} is published in {root}")
    return spark.read.parquet(os.path.join(root, found.path))


def publish_set(spark: SparkSession, root: str, tables: dict[str, tuple[str, DataFrame, list[str]]]) -> DataFrame:
    """Write several tables and make them current together; returns their manifest rows.

    ``tables`` maps a name to its layer, its rows (with ``asin`` and ``start_date``) and the columns to partition by.  Each
    table has two folders used in turn, so a run replaces the set before the current one and storage
    stays bounded; jobs that read the current set go on undisturbed until the run after the next begins.
    The figures are read back from what was written.
    """
    previous = current_tables(spark, root).agg(F.max("version")).first()[0] or 0
    version, rows = previous + 1, []
    for name, (layer, df, partition_by) in tables.items():
        path = os.path.join(name, "even" if version % 2 == 0 else "odd")
        written = write_table(df, root, layer, path, partition_by)
        held = spark.read.schema(df.schema).parquet(written).agg(
            F.count("*"), F.min("start_date"), F.max("start_date"), F.count_distinct("asin")).first()
        rows.append((version, name, os.path.join(layer, path), *held))
    # One file, so it appears as a whole or not at all.
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.mode("append").parquet(os.path.join(root, "manifest"))
    return current_tables(spark, root)


def publish_sales_tables(spark: SparkSession, base: str, root: str | None = None, as_of="2019-12-31") -> DataFrame:
    """Rebuild and publish the daily sales, forecast, regional and inventory tables, and report what each holds.

    Regional sales begin with the year before ``as_of``.  ``root`` is the job's own folder unless given.
    """
    root = root or job_dir(spark, "sales_tables", base)
    regional = keep_recent_years(geography.geographic_report(spark, base), "year", as_of, 1)
    published = publish_set(spark, root, {
        "ordered_sales": (HARMONIZED, retail.ordered_sales(spark, base), ["year"]),
        "shipped_sales": (HARMONIZED, retail.shipped_sales(spark, base), ["year"]),
        "ordered_forecast": (HARMONIZED, retail.ordered_forecast(spark, base), []),
        "sales_diagnostic": (REPORTING, sales.sales_diagnostic(spark, base), ["year"]),
        "geographic_report": (REPORTING, regional, ["year"]),
        "inventory_report": (REPORTING, retail.inventory_report(spark, base), []),
    })
    return published.select("table_name", "rows_written", "first_date", "last_date", "listings")
