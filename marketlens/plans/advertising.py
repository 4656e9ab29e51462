"""Advertising jobs: campaign reports staged, split into paid and organic sales,
given product hierarchies, numbered into configuration scenarios and laid out
for the marketing dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_dotted_date, parse_short_date
from marketlens.functions.text import collapse_spaces
from marketlens.operators.aggregates import canonical_label, collapse_mixed
from marketlens.operators.calendar import add_calendar
from marketlens.operators.cleaning import AD_KIND_LABELS, keep_period, owner_label, recode
from marketlens.operators.joins import latest_per_key
from marketlens.operators.reshape import radar_points
from marketlens.operators.sets import union_tagged
from marketlens.operators.windows import global_row_number, number_runs
from marketlens.plans.products import listing_hierarchy_of
from marketlens.plans.retail import daily_ordered
from marketlens.session import cut_lineage, deal_out
from marketlens.sources.io import load_table

# The reporting period left out of campaign reports (inclusive bounds).
EXCLUDED_PERIOD = ("2018-01-01", "2018-07-31")
ORGANIC_NAME = "Without Campaign"
ORGANIC_STATUS = "UNDETERMINED"

# Labels for a campaign whose listings disagree, levels 1 to 4 and the owner.
MIXED_LABELS = {
    "prodh1_description": "MIXED",
    "prodh2_description": "MIXED FAMILIES",
    "prodh3_description": "MIXED BRANDS",
    "prodh4_description": "OTHERS",
    "brand_partner": "OTHERS",
}
# Labels for a campaign whose brand code matches no product, levels 2 to 4 and the owner.
UNMATCHED_BRAND_LABELS = {
    "prodh2_description": "MIXED",
    "prodh3_description": "MIXED FAMILIES",
    "prodh4_description": "MIXED BRANDS",
    "brand_partner": "OTHERS",
}
OWNER_SPELLING = {"THIRD PARTY": "THIRD-PARTY"}
MEASURES = ["impressions", "clicks", "cost_of_campaign", "marketing_campaign_orders", "marketing_campaign_revenue"]


def brand_code(name="campaign_name"):
    """The trimmed second ``-`` token of a campaign name (``KIND - BRAND - ...``)."""
    return F.trim(F.get(F.split(F.col(name), "-"), 1))


def stage_campaign_days(summary: DataFrame, exclude=EXCLUDED_PERIOD) -> DataFrame:
    """Daily campaign rows with launch date, ad-kind label and calendar parts."""
    rows = keep_period(summary.filter(F.col("start_date_campaign").isNotNull()), "start_date", exclude=exclude)
    rows = recode(rows, "type_advertisement", AD_KIND_LABELS)
    rows = rows.withColumns({"launch_date": parse_short_date("start_date_campaign"),
                             "marketing_campaign_orders": F.col("marketing_campaign_units")})
    rows = add_calendar(rows, "start_date", ("year", "month", "day", "quarter", "week", "month_str"))
    return rows.select("campaign_name", "start_date", "launch_date", "status", "type_advertisement", "type_campaign",
                       "budget", "impressions", "clicks", "cost_of_campaign", "marketing_campaign_orders",
                       "marketing_campaign_revenue", "year", "month", "day", "quarter", "week", "month_str")


def campaign_days(spark: SparkSession, base: str) -> DataFrame:
    """Staged daily campaign report."""
    return stage_campaign_days(load_table(spark, base, "campaign_summary"))


def stage_product_days(products: DataFrame, days: DataFrame) -> DataFrame:
    """Advertised-product rows with one title per listing and the campaign's kind and budget."""
    rows = products.filter(F.col("asin").isNotNull()).withColumn("status", F.col("enabled"))
    rows = canonical_label(rows, "asin", "product_title")
    camp = days.select("campaign_name", "start_date", "type_advertisement", "type_campaign", "budget", "launch_date")
    joined = rows.join(camp, ["campaign_name", "start_date"], "inner")
    joined = add_calendar(joined, "start_date", ("year", "month", "day"))
    return joined.select("campaign_name", "start_date", "asin", "product_title", "status", *MEASURES,
                         "type_advertisement", "type_campaign", "budget", "launch_date", "year", "month", "day")


def campaign_product_days(spark: SparkSession, base: str) -> DataFrame:
    """Staged advertised-product rows."""
    return stage_product_days(load_table(spark, base, "campaign_products"), campaign_days(spark, base))


def stage_keyword_days(keywords: DataFrame, days: DataFrame) -> DataFrame:
    """Keyword rows of all ad kinds with the campaign's kind, type and budget."""
    rows = keywords.withColumn("status", F.col("enabled"))
    camp = days.select("campaign_name", "start_date", "type_advertisement", "type_campaign", "budget")
    joined = add_calendar(rows.join(camp, ["campaign_name", "start_date"], "inner"), "start_date",
                          ("year", "month", "day"))
    return joined.select("campaign_name", "start_date", "keyword", "match_type", "keyword_bid", "status", *MEASURES,
                         "type_advertisement", "type_campaign", "budget", "year", "month", "day")


def campaign_keyword_days(spark: SparkSession, base: str) -> DataFrame:
    """Staged keyword rows."""
    return stage_keyword_days(load_table(spark, base, "campaign_keywords"), campaign_days(spark, base))


def split_paid_organic(ads: DataFrame, sales: DataFrame) -> DataFrame:
    """Paid rows per ad row plus one organic remainder row per advertised listing-day.

    Paid units are the ad revenue over the listing-day's average price.  The
    organic row is derived from the paid rows by one aggregate, so sales are
    joined once.
    """
    sales = deal_out(sales, "asin", "start_date")
    price = F.try_divide(F.col("_sales_revenue"), F.col("_sales_units"))
    paid = (ads.select("asin", "start_date", "campaign_name", "status",
                       F.col("marketing_campaign_revenue").cast("double").alias("revenue"))
            .join(sales.select("asin", "start_date", F.col("ordered_revenue").alias("_sales_revenue"),
                               F.col("ordered_units").alias("_sales_units")), ["asin", "start_date"], "left")
            .withColumn("units", F.round(F.try_divide(F.col("revenue"), price))))
    organic = (paid.groupBy("asin", "start_date")
               .agg((F.max("_sales_revenue") - F.sum("revenue")).alias("revenue"),
                    (F.max("_sales_units") - F.sum("units")).alias("units"),
                    F.count(F.lit(1)).alias("number_of_campaigns"))
               .select("asin", "start_date", F.lit(ORGANIC_NAME).alias("campaign_name"),
                       F.lit(ORGANIC_STATUS).alias("status"), "revenue", "units", "number_of_campaigns"))
    paid_rows = paid.select("asin", "start_date", "campaign_name", "status", "revenue", "units",
                            F.lit(None).cast("bigint").alias("number_of_campaigns"))
    return paid_rows.unionByName(organic)


def campaign_sales_of(products: DataFrame, summary: DataFrame, ordered_raw: DataFrame) -> DataFrame:
    ads = stage_product_days(products, stage_campaign_days(summary))
    # Paid and organic rows both need the sales; stored, the wide export rows are compared once and in tasks of their own.
    return split_paid_organic(ads, cut_lineage(daily_ordered(ordered_raw), "daily_ordered"))


def campaign_sales(spark: SparkSession, base: str) -> DataFrame:
    """Paid and organic ordered sales per advertised listing-day."""
    return campaign_sales_of(load_table(spark, base, "campaign_products"), load_table(spark, base, "campaign_summary"),
                             load_table(spark, base, "ordered_report"))


def hierarchy_per_campaign(products: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """One hierarchy per campaign, labelled mixed where its listings disagree."""
    pairs = products.filter(F.col("asin").isNotNull()).select("campaign_name", "asin").distinct()
    with_h = pairs.join(hierarchy.select("asin", *MIXED_LABELS), "asin", "inner")
    mixed = collapse_mixed(with_h, "campaign_name", MIXED_LABELS)
    campaigns = products.select("campaign_name").distinct()
    return campaigns.join(mixed, "campaign_name", "left").select("campaign_name", *MIXED_LABELS)


def _hierarchy(spark: SparkSession, base: str) -> DataFrame:
    return listing_hierarchy_of(load_table(spark, base, "listing_barcodes"), load_table(spark, base, "product_catalog"),
                                load_table(spark, base, "material_barcodes"), load_table(spark, base, "material_master"))


def campaign_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Campaign hierarchy table."""
    return hierarchy_per_campaign(load_table(spark, base, "campaign_products"), _hierarchy(spark, base))


def brand_lookup(master: DataFrame) -> DataFrame:
    """Hierarchy levels 2-4 and owner per brand code (``prodh4``), from the latest version."""
    rows = master.select(F.col("prodh4").alias("_code"), parse_dotted_date("changedon").alias("_changed"),
                         "prodh2_description", "prodh3_description", "prodh4_description",
                         owner_label("zrptbown_txt").alias("brand_partner"))
    cols = ["prodh2_description", "prodh3_description", "prodh4_description", "brand_partner"]
    return latest_per_key(rows.filter(F.col("_code").isNotNull()), ["_code"], ["_changed", *cols], cols).drop(
        "_changed")


def keyword_sales_of(keyword_days: DataFrame, campaign_h: DataFrame, master: DataFrame) -> DataFrame:
    """Keyword rows with levels 2-4 and owner from the campaign, else from the brand code."""
    cols = list(UNMATCHED_BRAND_LABELS)
    named = brand_lookup(master).select("_code", F.lit(1).alias("_hit"), *[F.col(c).alias(f"_n_{c}") for c in cols])
    rows = (keyword_days.join(campaign_h.select("campaign_name", *cols), "campaign_name", "left")
            .withColumn("_code", brand_code()))
    joined = rows.join(named, "_code", "left")
    fills = {c: F.coalesce(F.col(c), F.when(F.col("_hit") == 1, F.col(f"_n_{c}"))
                           .otherwise(F.lit(UNMATCHED_BRAND_LABELS[c]))) for c in cols}
    out = joined.withColumns(fills)
    out = recode(out, "brand_partner", OWNER_SPELLING)
    return out.select("campaign_name", "start_date", "keyword", "match_type", "keyword_bid", "type_advertisement",
                      *MEASURES, *cols)


def keyword_sales(spark: SparkSession, base: str) -> DataFrame:
    """Keyword rows with product hierarchy."""
    products = load_table(spark, base, "campaign_products")
    return keyword_sales_of(campaign_keyword_days(spark, base), hierarchy_per_campaign(products, _hierarchy(spark, base)),
                            load_table(spark, base, "material_master"))


def radar_of(days: DataFrame) -> DataFrame:
    """Six radar vertices per campaign-day."""
    return radar_points(days, ["campaign_name", "start_date", "type_advertisement"]).select(
        "campaign_name", "start_date", "type_advertisement", "point", "result_type", "result", "x_point", "y_point")


def campaign_radar(spark: SparkSession, base: str) -> DataFrame:
    """Radar polygon rows per campaign-day."""
    return radar_of(campaign_days(spark, base))


def set_fingerprint(df: DataFrame, keys, col: str, prefix: str) -> DataFrame:
    """An order-independent fingerprint of each group's set of distinct non-NULL values.

    The count and two independent 64/32-bit hash sums (added as decimals, so
    exact and free of overflow) identify the set without collecting it: a
    group of any size is reduced by partial aggregation.
    """
    values = df.select(*keys, col).filter(F.col(col).isNotNull()).distinct()
    return values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"{prefix}_n"),
        F.sum(F.xxhash64(col).cast("decimal(38,0)")).alias(f"{prefix}_h1"),
        F.sum(F.hash(col).cast("decimal(38,0)")).alias(f"{prefix}_h2"))


def scenarios_of(days: DataFrame, keyword_days: DataFrame, product_days: DataFrame) -> DataFrame:
    """Number each campaign's runs of unchanged configuration.

    A configuration is the day's keyword set, advertised title set and total
    bid.  Sets are compared by fingerprint and bids summed as decimals, so the
    numbering never depends on partitioning and no set is ever collected.
    """
    keys = ["campaign_name", "start_date"]
    rows = keyword_days.distinct()
    bids = rows.groupBy(*keys).agg(F.sum(F.col("keyword_bid").cast("decimal(30,6)")).alias("_bid"))
    kw = set_fingerprint(rows, keys, "keyword", "_kw")
    titles = set_fingerprint(product_days, keys, "product_title", "_ti")
    qualifying = days.select(*keys).distinct().join(bids, keys).join(kw, keys).join(titles, keys)
    fingerprint = ["_kw_n", "_kw_h1", "_kw_h2", "_ti_n", "_ti_h1", "_ti_h2"]
    numbered = number_runs(qualifying, "campaign_name", "start_date", fingerprint + ["_bid"])
    return numbered.select("campaign_name", "start_date", "scenario")


def scenarios_for(spark: SparkSession, base: str) -> DataFrame:
    days = campaign_days(spark, base)
    return scenarios_of(days, stage_keyword_days(load_table(spark, base, "campaign_keywords"), days),
                        stage_product_days(load_table(spark, base, "campaign_products"), days))


def campaign_scenarios(spark: SparkSession, base: str) -> DataFrame:
    """Configuration scenario number per campaign-day."""
    return scenarios_for(spark, base)


def change_effects_of(days: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Spend and return of each configuration of a campaign, and their change against the one before.

    Days are summed for each scenario first, so the window sees one row a scenario.
    """
    sums = (scenarios.join(days, ["campaign_name", "start_date"]).groupBy("campaign_name", "scenario")
            .agg(F.min("start_date").alias("first_date"), F.max("start_date").alias("last_date"), F.count("*").alias("days"),
                 exact_sum("cost_of_campaign").alias("cost"), exact_sum("marketing_campaign_revenue").alias("revenue"),
                 F.sum("marketing_campaign_orders").alias("orders"))
            .withColumn("roas", F.when(F.col("cost") != 0, F.col("revenue") / F.col("cost"))))
    order = Window.partitionBy("campaign_name").orderBy("scenario")

    def change(value):
        return value - F.lag(value).over(order)

    return sums.select("*", change(F.col("cost") / F.col("days")).alias("cost_per_day_change"),
                       change(F.col("revenue") / F.col("days")).alias("revenue_per_day_change"),
                       change(F.col("roas")).alias("roas_change"))


def campaign_change_effects(spark: SparkSession, base: str) -> DataFrame:
    """What each change of a campaign's configuration did to its spend and return."""
    return change_effects_of(campaign_days(spark, base), scenarios_for(spark, base))


def analytics_of(keyword_rows: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Keyword performance rows tagged with their campaign's scenario."""
    rows = keyword_rows.filter(F.col("type_advertisement").isNotNull() & F.col("match_type").isNotNull())
    joined = rows.join(scenarios, ["campaign_name", "start_date"], "inner")
    return joined.select("scenario", "campaign_name", "start_date", "keyword", "match_type", "type_advertisement",
                         "keyword_bid", *MEASURES, "prodh4_description", "brand_partner")


def campaign_analytics(spark: SparkSession, base: str) -> DataFrame:
    """Keyword performance per configuration scenario."""
    return analytics_of(keyword_sales(spark, base), scenarios_for(spark, base))


def marketing_report(spark: SparkSession, base: str) -> DataFrame:
    """Product sales, keyword sales and radar rows stacked under a report tag.

    Product-sales rows carry the listing's hierarchy labels; keyword rows carry
    the campaign's.
    """
    from marketlens.operators.cleaning import fill_unassigned

    hierarchy = _hierarchy(spark, base)
    sales = campaign_sales(spark, base).join(
        hierarchy.select("asin", *[f"prodh{i}_description" for i in range(1, 5)], "brand_partner"), "asin", "left")
    sales = fill_unassigned(sales, owner_col=None)
    sales = sales.withColumn("brand_partner", F.coalesce("brand_partner", F.lit("UNASSIGNED")))
    return union_tagged({"products": sales, "keywords": keyword_sales(spark, base),
                         "radar": campaign_radar(spark, base)}, "keywords_products")


def monthly_marketing_of(product_days: DataFrame) -> DataFrame:
    """Monthly paid advertising totals per listing and title."""
    return (product_days.groupBy("asin", "product_title", "year", "month")
            .agg(*[F.sum(m).alias(m) for m in ["impressions", "clicks", "cost_of_campaign",
                                               "marketing_campaign_revenue", "marketing_campaign_orders"]],
                 F.count_distinct("campaign_name").alias("number_of_campaigns")))


def monthly_marketing(spark: SparkSession, base: str) -> DataFrame:
    """Monthly advertising totals per advertised listing."""
    return monthly_marketing_of(campaign_product_days(spark, base))


def budget_pacing_of(days: DataFrame) -> DataFrame:
    """Per campaign and month: active days, days over budget, spend and budget."""
    over = F.col("cost_of_campaign") > F.col("budget")
    return (days.groupBy("campaign_name", "year", "month")
            .agg(F.count_distinct("start_date").alias("active_days"),
                 F.count_distinct(F.when(over, F.col("start_date"))).alias("over_budget_days"),
                 F.sum("cost_of_campaign").alias("spend"), F.sum("budget").alias("budget_total")))


def budget_pacing(spark: SparkSession, base: str) -> DataFrame:
    """Budget pacing per campaign and month."""
    return budget_pacing_of(campaign_days(spark, base))


def exact_sum(c):
    """Sum of a double column computed in decimal arithmetic, returned as a double."""
    return F.sum(F.col(c).cast("decimal(38,10)")).cast("double")


def normalized_keyword(c="keyword"):
    """Keyword text as compared: trimmed, single-spaced, lower-case."""
    return F.lower(collapse_spaces(c))


def keyword_efficiency_of(keyword_days: DataFrame) -> DataFrame:
    """Keywords ranked by return on ad spend across all campaigns."""
    rows = keyword_days.distinct().withColumn("keyword", normalized_keyword())
    # Money is summed as decimals: the totals, and so the ranking, cannot depend on
    # the order in which partitions are added up.
    agg = (rows.groupBy("keyword", "match_type")
           .agg(exact_sum("cost_of_campaign").alias("cost"), exact_sum("marketing_campaign_revenue").alias("revenue"),
                F.sum("clicks").alias("clicks"), F.sum("marketing_campaign_orders").alias("orders")))
    agg = agg.withColumn("roas", F.when(F.col("cost") != 0, F.col("revenue") / F.col("cost")))
    ranked = global_row_number(agg, [F.col("roas").desc_nulls_last(), F.col("keyword").asc_nulls_first(),
                                     F.col("match_type").asc_nulls_first()])
    return ranked.select("keyword", "match_type", "cost", "revenue", "clicks", "orders", "roas", "rank")


def keyword_efficiency(spark: SparkSession, base: str) -> DataFrame:
    """Keyword ranking by return on ad spend."""
    return keyword_efficiency_of(campaign_keyword_days(spark, base))


def keyword_reach_of(keywords: DataFrame, products: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct keywords and listings per brand code and month.

    HyperLogLog++ sketches are merged map-side, so each group costs a fixed
    few kilobytes however many rows it holds.
    """
    d = F.col("start_date")
    kw = keywords.select(brand_code().alias("brand_code"), F.year(d).alias("year"), F.month(d).alias("month"),
                         normalized_keyword().alias("_kw"), F.lit(None).cast("string").alias("_asin"))
    pr = products.select(brand_code().alias("brand_code"), F.year(d).alias("year"), F.month(d).alias("month"),
                         F.lit(None).cast("string").alias("_kw"), F.col("asin").alias("_asin"))
    return (kw.unionByName(pr).groupBy("brand_code", "year", "month")
            .agg(F.approx_count_distinct("_kw", rsd).alias("keywords"),
                 F.approx_count_distinct("_asin", rsd).alias("listings")))


def approx_keyword_reach(spark: SparkSession, base: str) -> DataFrame:
    """Approximate keyword and listing reach per brand code and month."""
    return keyword_reach_of(load_table(spark, base, "campaign_keywords"), load_table(spark, base, "campaign_products"))
