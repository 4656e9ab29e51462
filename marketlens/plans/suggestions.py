"""Suggest a product hierarchy for listings that no SKU link reaches.

A naive Bayes classifier learns from the linked listings which words go with which hierarchy path.
Its weights are a table of one row per word and path that were seen together, so training and
use are joins and aggregates.  The vendor's hierarchy bounds the number of paths.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.products import listing_hierarchy
from marketlens.session import job_dir
from marketlens.sources.io import load_table

LEVELS = ["prodh1", "prodh2", "prodh3", "prodh4"]
WORD_COLUMNS = ["product_title", "brand", "author_artist", "color"]
#: Columns taken as one value each; they tell the brand where a title does not.
VALUE_COLUMNS = ["brand_code", "manufacturer_code", "parent_manufacturer_code"]
#: How often every word counts as seen with every path, so that one unseen word rules nothing out.
SMOOTHING = 0.1
SCORE = "decimal(28,12)"


def listing_words(catalog: DataFrame) -> DataFrame:
    """Each listing with the distinct words of all its catalog rows, whatever their case and spacing."""
    words = [F.split(F.lower(F.coalesce(F.col(c), F.lit(""))), r"[^\p{L}\p{N}]+") for c in WORD_COLUMNS]
    values = F.array(*[F.concat(F.lit(f"{c}="), F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))) for c in VALUE_COLUMNS])
    return (catalog.select("asin", F.explode(F.concat(*words, values)).alias("word"))
            .filter((F.col("word") != "") & ~F.col("word").rlike("=(—|unknown)?$")).distinct())


def learn_paths(words: DataFrame, known: DataFrame) -> DataFrame:
    """Weights of words for hierarchy paths, from listings of known hierarchy.

    ``words`` has ``asin`` and ``word``, ``known`` one row a listing with ``prodh1`` to ``prodh4``.  Returns
    ``word``, the path, ``weight`` and the path's own ``share`` and ``size``, all as logarithms.  The rows with
    NULL as word stand for the path itself.
    """
    seen = known.select("asin", F.struct(*LEVELS).alias("path")).join(words, "asin", "left")
    sizes = seen.groupBy("path").agg(F.count_distinct("asin").alias("listings"), F.count("word").alias("words"))
    vocabulary = F.coalesce(seen.agg(F.count_distinct("word")).scalar(), F.lit(0))
    sizes = sizes.select("path", F.log(F.col("listings").cast("double")).alias("share"),
                         F.log(F.col("words") + SMOOTHING * (vocabulary + 1)).alias("size"))
    pairs = seen.groupBy("word", "path").agg(F.count("*").alias("times")).filter("word is not null")
    weighted = pairs.select("word", "path", F.log1p(F.col("times") / SMOOTHING).alias("weight"))
    own = sizes.select(F.lit(None).cast("string").alias("word"), "path", F.lit(0.0).alias("weight"))
    return weighted.unionByName(own).join(sizes, "path").select("word", "path.*", "weight", "share", "size")


def suggest_paths(words: DataFrame, listings: DataFrame, model: DataFrame) -> DataFrame:
    """The likeliest hierarchy path of each listing under the weights of :func:`learn_paths`.

    Paths that share no word with a listing compete through the commonest of them alone, which also serves
    listings without any word.  Sums are decimal and ties go to the first path, so the order of rows never matters.
    """
    path = F.struct(*LEVELS).alias("path")
    asked = listings.select("asin").distinct()
    own = words.join(asked, "asin", "left_semi")
    lengths = own.groupBy("asin").agg(F.count("*").alias("length"))
    matched = (own.join(model.select("word", path, "weight", "share", "size"), "word")
               .groupBy("asin", "path").agg(F.sum(F.col("weight").cast(SCORE)).alias("weight"), F.max("share").alias("share"),
                                            F.max("size").alias("size")))
    score = F.col("weight") + (F.col("share") - F.col("length") * F.col("size")).cast(SCORE)
    common = (model.filter("word is null").select(path, "share", "size").orderBy(F.col("share").desc(), "path").limit(1)
              .select(F.col("path").alias("common"), F.col("share").alias("common_share"), F.col("size").alias("common_size")))
    best = (matched.join(lengths, "asin").select("asin", score.alias("score"), "path")
            .groupBy("asin").agg(F.min(F.struct((-F.col("score")).alias("cost"), "path")).alias("best")))
    # One row: the commonest path.
    out = asked.join(best, "asin", "left").join(lengths, "asin", "left").join(F.broadcast(common), F.lit(True), "left")
    plain = (F.col("common_share") - F.coalesce("length", F.lit(0)) * F.col("common_size")).cast(SCORE)
    chosen = F.when(F.col("best").isNotNull() & (-F.col("best.cost") >= plain), F.col("best.path")).otherwise(F.col("common"))
    return out.select("asin", *[chosen[c].alias(c) for c in LEVELS])


def held_out() -> Column:
    """Listings kept for checking the suggestions: those whose id ends in a digit."""
    return F.col("asin").rlike("[0-9]$")


def hierarchy_suggestions(spark: SparkSession, base: str, model_dir: str | None = None) -> DataFrame:
    """Suggested hierarchy of every catalog listing that has none or is held out, beside the known one.

    The weights are stored in ``model_dir`` (by default in the job's own folder) and read back for use.
    """
    catalog = load_table(spark, base, "product_catalog")
    linked = listing_hierarchy(spark, base).select("asin", *LEVELS).filter("prodh4 is not null")
    words = listing_words(catalog)
    path = os.path.join(model_dir or job_dir(spark, "hierarchy_model", base), "weights")
    in_catalog = catalog.select("asin").distinct()
    learn_paths(words, linked.filter(~held_out()).join(in_catalog, "asin", "left_semi")).write.mode("overwrite").parquet(path)
    known = in_catalog.join(linked.select("asin", F.col("prodh4").alias("known_prodh4")), "asin", "left")
    asked = known.filter(F.col("known_prodh4").isNull() | held_out())
    suggested = suggest_paths(words, asked, spark.read.parquet(path))
    return asked.join(suggested, "asin").select("asin", "known_prodh4", *LEVELS)
