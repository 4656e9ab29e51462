"""Staging of the smaller retail reports: ranked lists, ratings, inventory
health and the shipped-feed forecast."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import measure
from marketlens.operators.calendar import add_calendar
from marketlens.operators.cleaning import clean_report
from marketlens.operators.reshape import RANK_PREFIXES, unpivot_forecast, unpivot_ranked


def stage_ranked_report(raw: DataFrame, ids: Sequence[str], fields: Mapping[str, str], ranks: int) -> DataFrame:
    """One row per id, day and rank of a ``first_*`` ... report, with typed fields.

    ``fields`` maps a per-rank field to its type (``string`` passes text with
    NULL spellings removed).  The rank ordinal goes to ``type``.
    """
    numeric = {f"{p}_{f}": t for p in RANK_PREFIXES[:ranks] for f, t in fields.items() if t != "string"}
    text = [f"{p}_{f}" for p in RANK_PREFIXES[:ranks] for f, t in fields.items() if t == "string"]
    cleaned = clean_report(raw, text, numeric)
    long = unpivot_ranked(cleaned, [*ids, "start_date"], list(fields), ranks)
    return add_calendar(long, "start_date", ("year", "month", "day"))


ALTERNATE_FIELDS = {"purchased_asin": "string", "purchased_title": "string", "purchased_pct": "double"}
SEARCH_FIELDS = {"clicked_asin": "string", "clicked_title": "string", "click_share": "double",
                 "conversion_share": "double"}
COMPARISON_FIELDS = {"compared_asin": "string", "compared_title": "string", "compared_pct": "double"}
BASKET_FIELDS = {"combination_asin": "string", "combination_title": "string", "combination_pct": "double"}


def alternate_purchases_of(raw: DataFrame) -> DataFrame:
    """Top five products bought instead of each listing, one row per rank."""
    return stage_ranked_report(raw, ["asin"], ALTERNATE_FIELDS, 5)


def search_terms_of(raw: DataFrame) -> DataFrame:
    """The three most-clicked listings per search term and day, one row per rank."""
    return stage_ranked_report(raw, ["search_term"], SEARCH_FIELDS, 3)


def item_comparisons_of(raw: DataFrame) -> DataFrame:
    """The five products most often compared with each listing, one row per rank."""
    return stage_ranked_report(raw, ["asin"], COMPARISON_FIELDS, 5)


def market_baskets_of(raw: DataFrame) -> DataFrame:
    """The three products most often bought with each listing, one row per rank."""
    return stage_ranked_report(raw, ["asin"], BASKET_FIELDS, 3)


RATING_MEASURES = {"number_of_customer_reviews": "bigint", "average_customer_review": "double",
                   "five_stars": "double", "four_stars": "double", "three_stars": "double", "two_stars": "double",
                   "one_star": "double"}
INVENTORY_MEASURES = {"sellable_on_hand_units": "bigint", "sellable_on_hand_value": "double",
                      "aged_90_plus_days_sellable_units": "bigint", "aged_90_plus_days_sellable_pct": "double",
                      "unhealthy_units": "bigint", "unhealthy_value": "double"}


def stage_typed(raw: DataFrame, measures: Mapping[str, str], keys=("asin", "start_date")) -> DataFrame:
    """Typed measures per row, NULL-date rows dropped, calendar parts added."""
    cleaned = clean_report(raw, [], measures)
    return add_calendar(cleaned.select(*keys, *measures), "start_date", ("year", "month", "day"))


def rating_summary_of(raw: DataFrame) -> DataFrame:
    """Review counts, average stars and star histogram per listing and day."""
    return stage_typed(raw, RATING_MEASURES)


def inventory_health_of(raw: DataFrame) -> DataFrame:
    """Sellable, aged and unhealthy stock per listing and day."""
    return stage_typed(raw, INVENTORY_MEASURES)


def shipped_forecast_columns() -> list[str]:
    """The 104 weekly forecast columns of the shipped-feed snapshot."""
    return [f"week_{w:02d}_{m}_forecast" for m in ("mean", "p70", "p80", "p90") for w in range(1, 27)]


def shipped_forecast_of(raw: DataFrame) -> DataFrame:
    """104 long rows per shipped forecast snapshot row, values typed."""
    rows = raw.filter(F.col("start_date").isNotNull()).select(
        "asin", "start_date", measure("available_inventory").alias("available_inventory"), *shipped_forecast_columns())
    return unpivot_forecast(rows, ["asin", "start_date", "available_inventory"], shipped_forecast_columns())
