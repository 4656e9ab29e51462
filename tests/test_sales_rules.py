"""Rules of the sales diagnostic, the ledger and the product timeline on rows built here."""

from datetime import date

from marketlens.operators.aggregates import first_active_week
from marketlens.plans import  timeline


def test_activity_adds_the_weekly_sums_of_both_signals(spark):
    days = spark.createDataFrame(
        [("A", date(2018, 7, 2), 4.0, None), ("A", date(2018, 7, 3), None, 3.0), ("A", date(2018, 1, 8), 2.0, None),
         ("B", date(2018, 2, 5), 5.0, -5.0)], "asin string, start_date date, x double, y double")
    got = {r.asin: r.start_week for r in first_active_week(days, "asin", "start_date", ["x", "y"], 2018).collect()}
    assert got == {"A": 27, "B": 55}


def test_timeline_rows_have_their_tag_and_type_once(spark):
    day = date(2019, 5, 1)
    prices = spark.createDataFrame([("A", "NEW", 9.5, 2019, 5), ("D", "NEW", 1.0, 2019, 5)],
                                   "asin string, data_type string, data_value double, year int, month int")
    stock = spark.createDataFrame([("A", day, 10.0, 2.0, 7.0), ("A", date(2016, 5, 1), 1.0, 1.0, 1.0)],
                                  "asin string, start_date date, ordered_revenue double, ordered_units double, "
                                  "available_inventory double")
    earlier = spark.createDataFrame([("A", day, 8.0, 1.0)], "asin string, start_date date, revenue_year_earlier double, "
                                                            "units_year_earlier double")
    returns = spark.createDataFrame([("A", "Gin", 2019, 3.0, 1.0), ("A", "Gin", 2015, 9.0, 9.0)],
                                    "asin string, product_title string, year int, customer_returns double, "
                                    "free_replacements double")
    ads = spark.createDataFrame([("A", "Gin", 2019, 5, 100)],
                                "asin string, product_title string, year int, month int, impressions long")
    levels = ", ".join(f"prodh{i}_description string" for i in range(1, 7))
    owners = spark.createDataFrame([("A", *["x"] * 6, "OWN"), ("D", *["x"] * 6, "DELETED")],
                                   f"asin string, {levels}, brand_partner string")
    got = timeline.timeline_of(prices, stock, earlier, returns, ads, owners).collect()
    assert sorted((r.type_info, r.data_type or "", r.data_value or 0.0) for r in got) == [
        ("data_year", "CUSTOMER RETURN", 3.0), ("data_year", "FREE REPLACEMENTS", 1.0),
        ("graph", "AVAILABLE INVENTORY", 7.0), ("graph", "NEW", 9.5), ("graph", "ORDERED_REVENUE", 10.0),
        ("graph", "ORDERED_REVENUE_LY", 8.0), ("marketing", "", 0.0)]
