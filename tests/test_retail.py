"""Baselines, merges and year-earlier lookups on built rows."""

import pytest

from marketlens.operators.joins import lookup_year_earlier
from marketlens.plans import insights, retail
from tests.rows import d, export_frame


def test_ordered_baselines_golden(spark):
    raw = export_frame(spark, "ordered_report", [
        {"asin": "BX00000001", "start_date": d("2018-06-23"), "end_date": d("2018-06-23"),
         "ordered_revenue": "€1,020.48", "ordered_units": "3,222", "ordered_units_last_year": "433.33%",
         "ordered_revenue_last_year": "—"},
        {"asin": "BX00000001", "start_date": d("2018-06-23"), "end_date": d("2018-06-23"),
         "ordered_revenue": "€1,020.48", "ordered_units": "3,222", "ordered_units_last_year": "433.33%",
         "ordered_revenue_last_year": "—"},
        {"asin": "BX00000001", "start_date": d("2018-07-01"), "end_date": d("2018-07-01"),
         "ordered_revenue": "€10.00", "ordered_units": "2", "ordered_units_last_year": "100%"},
        {"asin": "BX00000001", "start_date": None, "end_date": d("2018-07-02"), "ordered_units": "5"},
    ])
    rows = {r.start_date: r for r in retail.stage_ordered_sales(raw).collect()}
    assert len(rows) == 2
    june = rows[d("2018-06-23")]
    assert june.ordered_revenue == pytest.approx(1020.48)
    assert (june.ordered_units_last_year, june.ordered_units_inc_last_year) == (604, 2618)
    assert june.ordered_revenue_last_year is None
    july = rows[d("2018-07-01")]
    assert (july.ordered_units_last_year, july.ordered_revenue_last_year) == (0, 0.0)


def test_shipped_baseline_golden_and_duplicate_lines(spark):
    raw = export_frame(spark, "shipped_report", [
        {"asin": "BX00000002", "start_date": d("2018-06-23"), "end_date": d("2018-06-23"),
         "shipped_revenue": "€469.28", "shipped_revenue_last_year": "149.40%", "shipped_units": "3"},
        {"asin": "BX00000003", "start_date": d("2018-06-23"), "end_date": d("2018-06-23"),
         "shipped_revenue": "€10.00", "shipped_units": "1"},
        {"asin": "BX00000003", "start_date": d("2018-06-23"), "end_date": d("2018-06-23"),
         "shipped_revenue": "UNKNOWN", "shipped_units": "2"},
    ])
    cat = export_frame(spark, "product_catalog", [
        {"asin": "BX00000002", "ean": 1, "product_title": "A"}, {"asin": "BX00000002", "ean": 2, "product_title": "B"}])
    rows = {r.asin: r for r in retail.stage_shipped_sales(raw, cat).collect()}
    assert rows["BX00000002"].shipped_revenue_last_year == 188.0
    assert (rows["BX00000002"].ean, rows["BX00000002"].product_title) == (2, "B")
    assert (rows["BX00000003"].shipped_revenue, rows["BX00000003"].shipped_units) == (10.0, 3)
    assert rows["BX00000003"].ean is None


def test_sums_count_rows_that_differ_in_any_column(spark):
    day = {"asin": "BX00000001", "start_date": d("2018-06-23"), "end_date": d("2018-06-23"), "ordered_revenue": "€1.00"}
    rows = [day, day | {"brand": ""}, day | {"brand": "-"}, day | {"brand": "ab", "subcategory": "c"},
            day | {"brand": "a", "subcategory": "bc"}, day | {"subcategory": "-"}, day | {"ean": 1}, day | {"upc": "1"},
            day | {"end_date": d("2018-06-24")}, day | {"ordered_revenue": None}]
    undated = [day | {"start_date": None}]
    other = [day | {"asin": "BX00000002", "ordered_revenue": "UNKNOWN"}]
    top = retail.top_listings_of(export_frame(spark, "ordered_report", rows + rows + undated + other)).collect()
    assert [tuple(r) for r in top] == [(2018, 6, 1, "BX00000001", 9.0)]
    merged = retail.merge_ordered_shipped(export_frame(spark, "ordered_report", rows + rows + undated + other),
                                          export_frame(spark, "shipped_report", []))
    assert sorted((r.asin, r.ordered_revenue) for r in merged.collect()) == [("BX00000001", 9.0), ("BX00000002", None)]


def test_feed_merge_keeps_one_sided_days(spark):
    o = export_frame(spark, "ordered_report", [
        {"asin": "BX00000001", "start_date": d("2019-01-01"), "ordered_revenue": "€5.00", "product_title": "o"}])
    s = export_frame(spark, "shipped_report", [
        {"asin": "BX00000001", "start_date": d("2019-01-02"), "shipped_revenue": "€7.00", "product_title": "s"},
        {"asin": "BX00000001", "start_date": d("2019-01-01"), "shipped_revenue": "€1.00", "product_title": "z"}])
    rows = {r.start_date: r for r in retail.merge_ordered_shipped(o, s).collect()}
    assert (rows[d("2019-01-01")].in_ordered, rows[d("2019-01-01")].in_shipped) == (1, 1)
    assert rows[d("2019-01-01")].product_title == "o"
    assert (rows[d("2019-01-02")].in_ordered, rows[d("2019-01-02")].ordered_revenue) == (0, None)
    assert rows[d("2019-01-02")].product_title == "s"


def test_year_earlier_lookup_edges(spark):
    daily = spark.createDataFrame([
        ("A", d("2016-02-29"), 1.0), ("A", d("2017-02-28"), 2.0), ("A", d("2017-03-01"), 3.0),
        ("A", d("2018-03-01"), 4.0), ("A", d("2017-06-28"), 5.0), ("A", d("2018-06-28"), 6.0),
        ("B", d("2018-03-01"), 7.0)], "asin string, start_date date, v double")
    out = lookup_year_earlier(daily, ["asin"], "start_date", {"v": "v_ly"}, history_start="2017-03-01")
    got = {(r.asin, r.start_date): r.v_ly for r in out.collect()}
    assert out.count() == daily.count()
    assert got[("A", d("2017-02-28"))] is None
    assert got[("A", d("2018-03-01"))] == 3.0
    assert got[("A", d("2018-06-28"))] == 5.0
    assert got[("B", d("2018-03-01"))] is None


def test_latest_twelve_months_with_gaps(spark):
    rows = [{"asin": "BX00000001", "start_date": d(f"{y}-{m:02d}-05")} for y in (2017, 2019) for m in range(1, 13)]
    flags = {(r.year, r.month): r.last_twelve_month
             for r in retail.latest_months_of(export_frame(spark, "ordered_report", rows)).collect()}
    assert sum(1 for v in flags.values() if v == 1) == 12
    assert all(flags[(2019, m)] == 1 for m in range(1, 13)) and flags[(2017, 12)] is None


def test_inventory_never_multiplies_sales(spark, sf001):
    from marketlens.sources.io import load_table

    inv = retail.inventory_report(spark, sf001)
    days = retail.daily_ordered(load_table(spark, sf001, "ordered_report"))
    assert inv.count() == days.count() == inv.select("asin", "start_date").distinct().count()


def test_brand_months_with_gaps_and_older_history(spark):
    days = {"2016-03-31": 1.0, "2018-02-28": 2.0, "2018-03-01": 4.0, "2018-04-10": 8.0, "2018-05-31": 16.0,
            "2020-02-29": 32.0, "2019-03-01": 64.0, "2019-02-28": 128.0, "2021-05-31": None, "2020-05-31": 256.0}
    merged = spark.createDataFrame([("A", d(day), v, v) for day, v in days.items()] + [(None, d("2021-05-01"), 1.0, None)],
                                   "asin string, start_date date, ordered_revenue double, shipped_revenue double")
    brands = spark.createDataFrame([("A", "Brand")], "asin string, prodh4_description string")
    found = insights.brand_month_vs_last_year_of(merged, brands, months=5).drop("shipped_revenue", "shipped_revenue_ly")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("Brand", 2019, 2, 128.0, 2.0), ("Brand", 2019, 3, 64.0, 4.0), ("Brand", 2020, 2, 32.0, None),
        ("Brand", 2020, 5, 256.0, None), ("Brand", 2021, 5, None, 256.0), ("UNASSIGNED BRAND", 2021, 5, 1.0, None)]
    assert insights.brand_month_vs_last_year_of(merged.limit(0), brands).count() == 0
