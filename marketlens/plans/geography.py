"""Regional sales: geocoded regional shipped sales, estimated regional orders per
city bucket, and monthly regional figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import collapse_spaces, measure
from marketlens.operators.calendar import add_calendar
from marketlens.operators.cleaning import keep_recent_years
from marketlens.operators.joins import allocate_by_ratio, latest_per_key
from marketlens.operators.windows import flag_latest_periods
from marketlens.plans import products
from marketlens.plans.retail import merge_ordered_shipped, pack_columns, size_or_title, volumes
from marketlens.sources.io import load_table

# City buckets of the regional report, matched in this order against the
# upper-cased city; anything else is OTHERS.
CITY_BUCKETS = ("BERLIN", "MÜNCHEN", "HAMBURG", "FRANKFURT", "DÜSSELDORF", "STUTTGART", "KÖLN")
OTHERS = "OTHERS"


def bucket_places(df: DataFrame, city: str = "city", state: str = "state", plz: str = "plz",
                  keywords=CITY_BUCKETS) -> DataFrame:
    """Upper-case the city into the first bucket name it contains, else OTHERS.

    NULL city, state and postal code become OTHERS; state is upper-cased.
    """
    c = F.upper(F.col(city))
    bucket = F.coalesce(*[F.when(c.contains(k), F.lit(k)) for k in keywords], F.lit(OTHERS))
    return df.withColumns({
        "city_bucket": F.when(F.col(city).isNull(), F.lit(OTHERS)).otherwise(bucket),
        state: F.coalesce(F.upper(F.col(state)), F.lit(OTHERS)),
        plz: F.coalesce(F.col(plz).cast("string"), F.lit(OTHERS)),
    })


def postal_centroids(postal_codes: DataFrame) -> DataFrame:
    """One mean coordinate per postal code, over its distinct coordinates."""
    return (postal_codes.select(F.col("postal_codes").try_cast("int").alias("plz"), "latitude", "longitude").distinct()
            .groupBy("plz").agg(F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")))


def stage_geographic_sales(regional: DataFrame, postal_codes: DataFrame) -> DataFrame:
    """Typed regional shipped sales with coordinates and each listing's latest barcode and title.

    Repeated rows count once; several lines of one place stay apart.
    """
    rows = regional.filter(F.col("start_date").isNotNull()).distinct().select(
        "asin", "start_date", "ean", "product_title", F.col("plz").try_cast("int").alias("plz"), "city", "state",
        measure("shipped_revenue").alias("shipped_revenue"), measure("shipped_units", "bigint").alias("shipped_units"))
    geo = rows.join(postal_centroids(postal_codes), "plz", "left")
    latest = latest_per_key(rows, ["asin"], ["start_date", "ean", "product_title"], []).drop("start_date")
    staged = geo.drop("ean", "product_title").join(latest, "asin", "left")
    return add_calendar(staged, "start_date", ("year", "month", "day"))


def estimate_regional_orders(geo: DataFrame, national: DataFrame, barcode_dim: DataFrame,
                             months: int = 12) -> DataFrame:
    """Regional ordered sales estimated per listing, day and city bucket.

    Regional shipped values are scaled by the listing-day's national ordered to
    shipped ratio (units rounded).  City coordinates are the mean over the
    bucket's distinct coordinates, however many sales each has; the bucket table is bounded by the bucket list, so
    it is broadcast.  The bottle size is the dimension's ``size``, and the title's where that is missing or 0.
    """
    bucketed = bucket_places(geo)
    per_bucket = (bucketed.groupBy("asin", "start_date", "city_bucket", "ean", "product_title")
                  .agg(F.sum("shipped_revenue").alias("shipped_revenue"),
                       F.sum("shipped_units").alias("shipped_units")))
    ratios = national.select("asin", "start_date", F.col("ordered_revenue").alias("_nat_ordered_revenue"),
                             F.col("ordered_units").alias("_nat_ordered_units"),
                             F.col("shipped_revenue").alias("_nat_shipped_revenue"),
                             F.col("shipped_units").alias("_nat_shipped_units"))
    est = allocate_by_ratio(per_bucket, ratios, ["asin", "start_date"], [
        ("ordered_revenue_estimated", "shipped_revenue", "_nat_ordered_revenue", "_nat_shipped_revenue", False),
        ("ordered_units_estimated", "shipped_units", "_nat_ordered_units", "_nat_shipped_units", True),
    ]).drop("_nat_ordered_revenue", "_nat_ordered_units", "_nat_shipped_revenue", "_nat_shipped_units")
    cities = (bucketed.select("city_bucket", "latitude", "longitude").distinct().groupBy("city_bucket")
              .agg(F.avg("latitude").alias("latitude_city"), F.avg("longitude").alias("longitude_city")))
    est = est.join(F.broadcast(cities), "city_bucket", "left")
    dim = barcode_dim.select(F.col("eanupc").alias("ean"), *[f"prodh{i}_description" for i in range(1, 5)],
                             "brand_partner", "size")
    est = est.join(dim, "ean", "left").withColumn("product_title", collapse_spaces("product_title"))
    pack = pack_columns("product_title")
    est = est.withColumns({"num_bottles": pack["num_bottles"], "size_ml": size_or_title("size", pack["size_ml"])}).drop("size")
    est = est.withColumns({f"{kind}_{tag}": volume for tag, units in (("shipped", "shipped_units"), ("estimated", "ordered_units_estimated"))
                           for kind, volume in volumes(est, units).items()})
    est = add_calendar(est, "start_date", ("year", "month", "day", "quarter", "week", "month_str"))
    return flag_latest_periods(est, ["year", "month"], months)


def monthly_regional(report: DataFrame, hierarchy: DataFrame, as_of, years_back: int = 1) -> DataFrame:
    """Monthly estimated ordered revenue and units per listing and place, with hierarchy."""
    recent = keep_recent_years(report, "year", as_of, years_back)
    monthly = (recent.groupBy("asin", "city_bucket", "year", "month")
               .agg(F.sum("ordered_revenue_estimated").alias("ordered_revenue_estimated"),
                    F.sum("ordered_units_estimated").alias("ordered_units_estimated")))
    dim = hierarchy.select("asin", *[f"prodh{i}_description" for i in range(1, 5)], "brand_partner")
    return monthly.join(dim, "asin", "left")


def geographic_sales(spark: SparkSession, base: str) -> DataFrame:
    """Staged regional shipped sales."""
    return stage_geographic_sales(load_table(spark, base, "regional_report"), load_table(spark, base, "postal_codes"))


def geographic_report(spark: SparkSession, base: str) -> DataFrame:
    """Estimated regional ordered sales per listing, day and city bucket."""
    dim = products.build_barcode_dimension(load_table(spark, base, "material_barcodes"),
                                           load_table(spark, base, "material_master"), with_size=True)
    national = merge_ordered_shipped(load_table(spark, base, "ordered_report"), load_table(spark, base, "shipped_report"))
    return estimate_regional_orders(geographic_sales(spark, base), national, dim)


def geographic_monthly(spark: SparkSession, base: str, as_of="2019-12-31") -> DataFrame:
    """Monthly estimated ordered sales per listing and city bucket."""
    return monthly_regional(geographic_report(spark, base), products.listing_hierarchy(spark, base), as_of)
