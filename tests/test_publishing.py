"""Layer writes replace their tables, so a rerun leaves the same rows."""

from pyspark.sql import functions as F

from marketlens.plans import publishing
from marketlens.sources.io import read_table


def test_publish_reviews_replaces_tables(spark, odd_dir, scratch_path):
    publishing.publish_reviews(spark, odd_dir, scratch_path)
    first = read_table(spark, scratch_path, "reporting", "review_report").count()
    publishing.publish_reviews(spark, odd_dir, scratch_path)
    assert read_table(spark, scratch_path, "reporting", "review_report").count() == first > 0
    assert read_table(spark, scratch_path, "harmonized", "review_report").count() == first


def test_publish_retail_partitions_by_year(spark, odd_dir, scratch_path):
    paths = publishing.publish_retail(spark, odd_dir, scratch_path)
    staged = spark.read.parquet(paths["ordered_sales"])
    assert "year" in staged.columns and staged.count() > 0


def test_manual_hierarchy_rows_win(spark, sf001):
    from marketlens.plans import products
    from marketlens.sources.io import load_table

    derived = products.listing_hierarchy(spark, sf001)
    asin = derived.first().asin
    manual = derived.filter(derived.asin == asin).withColumn("prodh4_description", F.lit("HAND KEPT"))
    out = products.resolve_listing_hierarchy(
        products.build_crosswalk(load_table(spark, sf001, "listing_barcodes"), load_table(spark, sf001, "product_catalog"),
                                 load_table(spark, sf001, "material_barcodes")),
        load_table(spark, sf001, "material_master"), manual=manual)
    rows = out.filter(out.asin == asin).collect()
    assert len(rows) == 1 and rows[0].prodh4_description == "HAND KEPT"
    assert out.count() == derived.count()
