"""Declared schemas of the raw marketplace exports.

Columns are declared by name and type in export order.  Measures of the retail
reports stay text (``€1,020.48``, ``9.85%``) until a job parses them.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_RETAIL_LEAD = (
    "asin string, parent_asin string, ean bigint, upc string, product_title string, "
    "brand string, subcategory string, category string"
)
_RETAIL_TAIL = (
    "subcategory_sales_rank string, subcategory_better_worse string, average_sales_price string, "
    "average_sales_price_prior_period string, change_in_gv_prior_period string, "
    "change_in_gv_last_year string, rep_oos string, rep_oos_percentage_total string, "
    "rep_oos_prior_period string, lbb string, start_date date, end_date date"
)

ORDERED_REPORT = (
    f"{_RETAIL_LEAD}, ordered_revenue string, ordered_revenue_percentage_total string, "
    "ordered_revenue_prior_period string, ordered_revenue_last_year string, ordered_units string, "
    "ordered_units_percentage_total string, ordered_units_prior_period string, "
    f"ordered_units_last_year string, {_RETAIL_TAIL}"
)


def _shipped_measures() -> str:
    # The export spells the prior-period suffix "priod_period".
    parts = []
    for m in ("shipped_revenue", "shipped_units", "ordered_units"):
        parts += [f"{m} string", f"{m}_percentage_total string", f"{m}_priod_period string",
                  f"{m}_last_year string"]
    return ", ".join(parts)


SHIPPED_REPORT = (
    f"{_RETAIL_LEAD}, {_shipped_measures()}, customer_returns string, free_replacements string, "
    f"{_RETAIL_TAIL}"
)

FORECAST_MODELS = ("mean", "p70", "p80", "p90")
FORECAST_WEEKS = 26
HISTORY_WEEKS = 13


def forecast_week_columns() -> list[str]:
    """The 117 weekly columns of the forecast snapshot, in export order."""
    history = [f"week_{w:02d}_ordered_units" for w in range(HISTORY_WEEKS, 0, -1)]
    forecast = [f"week_{w:02d}_{m}_forecast" for m in FORECAST_MODELS for w in range(1, FORECAST_WEEKS + 1)]
    return history + forecast


FORECAST_ORDERED = (
    f"{_RETAIL_LEAD}, rep_oos string, rep_oos_pct_total string, rep_oos_prior_period string, "
    "ordered_units string, ordered_units_prior_period string, unfilled_customer_ordered_units string, "
    "available_inventory string, available_inventory_prior_period string, weeks_on_hand string, "
    "open_purchase_order_quantity string, open_purchase_order_quantity_prior_period string, "
    "receive_fill_rate_pct string, overall_vendor_lead_time_in_days string, replenishment_category string, "
    + ", ".join(f"{c} string" for c in forecast_week_columns())
    + ", start_date date, end_date date"
)

PRODUCT_CATALOG = (
    "asin string, product_title string, parent_asin string, isbn_13 string, ean bigint, upc string, "
    "release_date string, list_price string, binding string, author_artist string, sitb_enabled string, "
    "apparel_size string, apparel_size_width string, product_group string, replenishment_code string, "
    "replenishment_category string, model_number string, color string, color_count string, "
    "prep_instructions_required string, brand_code string, brand string, publisher_code string, "
    "manufacturer_code string, parent_manufacturer_code string"
)

LISTING_BARCODES = "asin string, eanupc string"

MATERIAL_BARCODES = (
    "sapclient string, material string, alternative_unit string, material_qty_to_base_qty_nmntr string, "
    "material_qty_to_base_qty_dnmntr string, ean bigint, eanupc bigint, length double, width double, "
    "height double"
)

MATERIAL_MASTER = (
    "material string, material_description string, eanupc string, base_uom string, size_1 string, "
    "size string, unit string, proof string, bottle_per_case double, matl_type string, liq_type_txt string, "
    "prodh1 string, prodh1_description string, prodh2 string, prodh2_description string, prodh3 string, "
    "prodh3_description string, prodh4 string, prodh4_description string, prodh5 string, "
    "prodh5_description string, prodh6 string, prodh6_description string, createdon string, "
    "changedon string, brandquality_description string, zrptbown_txt string"
)

CAMPAIGN_SUMMARY = (
    "status string, campaign_name string, status_2 string, type_advertisement string, type_campaign string, "
    "start_date_campaign string, end_date_campaign string, budget double, impressions bigint, clicks bigint, "
    "click_rate double, cost_of_campaign double, cost_per_click double, marketing_campaign_units bigint, "
    "marketing_campaign_revenue double, cost_of_sales_of_the_advertiser double, dummy_row string, "
    "start_date date"
)

CAMPAIGN_PRODUCTS = (
    "status string, product_title string, status_2 string, sku string, asin string, impressions bigint, "
    "clicks bigint, click_rate double, cost_of_campaign double, cost_per_click double, "
    "marketing_campaign_orders bigint, marketing_campaign_revenue double, "
    "cost_of_sales_of_the_advertiser double, campaign_name string, start_date date, enabled string"
)

CAMPAIGN_KEYWORDS = (
    "status string, keyword string, match_type string, status_2 string, keyword_bid double, "
    "impressions bigint, clicks bigint, click_rate double, cost_of_campaign double, cost_per_click double, "
    "marketing_campaign_orders bigint, marketing_campaign_revenue double, "
    "cost_of_sales_of_the_advertiser double, detail_page_views double, sales_units double, "
    "campaign_name string, start_date date, enabled string"
)

PRICE_OBSERVATIONS = (
    "asin string, title string, data_type string, timestamp timestamp, data_value double, year int, "
    "month int, day int"
)

REVIEW_PAGES = (
    "asin string, author_url string, review_body string, date string, finish_date string, "
    "helpful_vote string, id_review string, product_title string, product_url string, rating string, "
    "status string, review_title string, verified_buy string"
)

SCHEMAS: dict[str, str] = {
    "ordered_report": ORDERED_REPORT,
    "shipped_report": SHIPPED_REPORT,
    "forecast_ordered": FORECAST_ORDERED,
    "product_catalog": PRODUCT_CATALOG,
    "listing_barcodes": LISTING_BARCODES,
    "material_barcodes": MATERIAL_BARCODES,
    "material_master": MATERIAL_MASTER,
    "campaign_summary": CAMPAIGN_SUMMARY,
    "campaign_products": CAMPAIGN_PRODUCTS,
    "campaign_keywords": CAMPAIGN_KEYWORDS,
    "price_observations": PRICE_OBSERVATIONS,
    "review_pages": REVIEW_PAGES,
}


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of a raw export."""
    return StructType.fromDDL(SCHEMAS[name])
