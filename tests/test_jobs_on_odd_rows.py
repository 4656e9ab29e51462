"""Every job over the project's own exports runs on tables with NULLs, repeats and
repeated keys, with ANSI mode on, and keeps the invariants it promises."""

import pytest
from pyspark.sql import functions as F

from marketlens.plans import advertising, retail, reviews


def test_paid_plus_organic_equals_sales(spark, sf001):
    sales = advertising.campaign_sales(spark, sf001)
    per_day = sales.groupBy("asin", "start_date").agg(F.sum("revenue").alias("split"))
    from marketlens.sources.io import load_table

    daily = retail.daily_ordered(load_table(spark, sf001, "ordered_report"))
    joined = per_day.join(daily, ["asin", "start_date"]).filter(F.col("ordered_revenue").isNotNull())
    bad = joined.filter(F.abs(F.col("split") - F.col("ordered_revenue")) > 1e-6).count()
    assert joined.count() > 0 and bad == 0


def test_forecast_melt_multiplies_rows_exactly(spark, sf001):
    from marketlens.sources.io import load_table

    snap = load_table(spark, sf001, "forecast_ordered").filter(F.col("start_date").isNotNull()).count()
    assert retail.ordered_forecast(spark, sf001).count() == 117 * snap


def test_approximate_counts_within_bounds(spark, sf001):
    from marketlens.functions.text import collapse_spaces
    from marketlens.sources.io import load_table

    approx = advertising.approx_keyword_reach(spark, sf001)
    kw = load_table(spark, sf001, "campaign_keywords")
    exact = (kw.groupBy(advertising.brand_code().alias("brand_code"), F.year("start_date").alias("year"),
                        F.month("start_date").alias("month"))
             .agg(F.countDistinct(F.lower(collapse_spaces("keyword"))).alias("exact")))
    joined = approx.join(exact, ["brand_code", "year", "month"])
    assert joined.filter(F.abs(F.col("keywords") - F.col("exact")) > 0.1 * F.col("exact")).count() == 0


def test_rating_model_balanced_accuracy(spark, sf001):
    report = reviews.review_report(spark, sf001)
    pred = reviews.rating_predictions(report).join(report.select("id_review", "review_body"), "id_review")
    pred = pred.filter(F.length(F.trim("review_body")) > 0).toPandas()

    def cls(r):
        return 0 if r <= 2 else (1 if r == 3 else 2)

    actual, guess = pred.rating.map(cls), pred.predicted_rating.map(cls)
    recalls = [((guess == k) & (actual == k)).sum() / max((actual == k).sum(), 1) for k in range(3)]
    assert sum(recalls) / 3 >= 0.6


def test_reviewer_reach_within_bounds(spark, sf001):
    from marketlens.sources.io import load_table

    approx = reviews.approx_reviewer_reach(spark, sf001)
    report = reviews.review_report(spark, sf001).filter(F.col("review_date").isNotNull())
    pages = load_table(spark, sf001, "review_pages").filter(F.col("author_url").isNotNull())
    exact = (report.join(pages.select("id_review", "author_url").distinct(), "id_review")
             .groupBy("asin", "year").agg(F.countDistinct("author_url").alias("exact")))
    joined = approx.join(exact, ["asin", "year"])
    assert joined.count() == approx.count()
    assert joined.filter(F.abs(F.col("reviewers") - F.col("exact")) > 0.1 * F.col("exact")).count() == 0
