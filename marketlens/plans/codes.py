"""Suggest the code meant where a listing's SKU or barcode is mistyped.

Two codes one typing error apart share a text that is left when at most one character is taken out of each.
Codes are therefore joined on these remainders, not compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import sku_key
from marketlens.sources.io import load_table


def known_codes(material_barcodes: DataFrame) -> DataFrame:
    """Distinct codes of the vendor with their kind, ``sku`` or ``barcode``."""
    skus = material_barcodes.select(sku_key("material").alias("code"), F.lit("sku").alias("kind"))
    barcodes = material_barcodes.select(sku_key(F.col("eanupc").cast("string")).alias("code"), F.lit("barcode").alias("kind"))
    return skus.unionByName(barcodes).filter("code <> ''").distinct()


def listing_codes(listing_barcodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct codes that the price tracker or the catalog give for each listing."""
    tracked = listing_barcodes.select("asin", sku_key("eanupc").alias("code"))
    models = catalog.select("asin", sku_key("model_number").alias("code"))
    return tracked.unionByName(models).filter("code <> ''").distinct()


def remainders(code: Column) -> Column:
    """The code itself and what is left of it without each one of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(code)),
                          lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, F.length(code))))
    return F.array_distinct(F.array_append(shorter, code))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one added, missing or replaced character, or two swapped neighbours, turn ``a`` into ``b``."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a)), lambda i: b == F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.length(a))))
    return (F.levenshtein(a, b) == 1) | ((a != b) & (F.length(a) == F.length(b)) & swapped)


def check_digit_ok(code: Column) -> Column:
    """1 if the code, padded to 13 digits, ends in its EAN-13 check digit, else 0; NULL if it can't be a barcode.

    With weights 1 and 3 in turn, the digits of a valid barcode add up to a multiple of ten.
    """
    digits = F.lpad(code, 13, "0")
    total = sum((F.substring(digits, i, 1).try_cast("int") * (1 if i % 2 else 3) for i in range(1, 14)), F.lit(0))
    return F.when(code.rlike(r"\A[0-9]{1,13}\z"), (total % 10 == 0).cast("int"))


def suggest_codes(listings: DataFrame, known: DataFrame) -> DataFrame:
    """Every known code one typing error away from a listing's code that is not known itself.

    ``listings`` has ``asin`` and ``code``, ``known`` has ``code`` and ``kind``.  Each distinct code is looked up once,
    however many listings carry it.
    """
    unknown = listings.join(known, "code", "left_anti")
    asked = unknown.select("code").distinct().select("code", F.explode(remainders(F.col("code"))).alias("rest"))
    offered = (known.select(F.col("code").alias("suggestion")).distinct()
               .select("suggestion", F.explode(remainders(F.col("suggestion"))).alias("rest")))
    pairs = (asked.join(offered, "rest").filter(one_error_apart(F.col("code"), F.col("suggestion")))
             .select("code", "suggestion").distinct())
    kinds = known.select(F.col("code").alias("suggestion"), "kind")
    return (unknown.join(pairs, "code").join(kinds, "suggestion")
            .select("asin", "code", "kind", "suggestion", check_digit_ok(F.col("code")).alias("check_digit_ok")))


def mistyped_codes(spark: SparkSession, base: str) -> DataFrame:
    """Likely meant SKUs and barcodes of listings whose codes match nothing; a table of its own beside the exact links."""
    return suggest_codes(listing_codes(load_table(spark, base, "listing_barcodes"), load_table(spark, base, "product_catalog")),
                         known_codes(load_table(spark, base, "material_barcodes")))
