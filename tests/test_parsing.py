"""Measure text, NULL spellings, calendar parts and pack sizes on built rows."""

import pytest

from marketlens.functions.text import measure, sku_key, whole_number
from marketlens.operators.calendar import add_calendar, parse_long_dates
from marketlens.plans.retail import pack_sizes_of
from tests.rows import d, export_frame


@pytest.mark.parametrize("text,value", [
    ("€1,020.48", 1020.48), ("2800€", 2800.0), ("-€5.00", -5.0), ("1,472.41%", 1472.41), ("1,5", 15.0),
    ("—", None), ("UNKNOWN", None), ("", None), ("n/a", None), (None, None), ("9.85%", 9.85),
])
def test_measure_text(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(measure("t").alias("v")).first()["v"]
    assert got == pytest.approx(value) if value is not None else got is None


def test_integer_measures_truncate_toward_zero(spark):
    df = spark.createDataFrame([("3,222",), ("-7.9",), ("12.7",)], "t string")
    assert [r.v for r in df.select(measure("t", "bigint").alias("v")).collect()] == [3222, -7, 12]


def test_keys(spark):
    df = spark.createDataFrame([(" 000000000100000000 ", "0290000000001"), ("12x", "n/a")], "a string, b string")
    rows = df.select(sku_key("a").alias("k"), whole_number("b").alias("n")).collect()
    assert rows[0].k == "100000000" and rows[0].n == 290000000001
    assert rows[1].k == "12x" and rows[1].n is None


def test_retail_week_does_not_wrap(spark):
    df = spark.createDataFrame([(d("2017-01-01"),), (d("2018-06-23"),), (d("2018-06-24"),)], "start_date date")
    out = add_calendar(df, "start_date", ("year", "week", "week_retail", "month_str")).orderBy("start_date").collect()
    assert [(r.year, r.week_retail) for r in out] == [(2017, 53), (2018, 25), (2018, 26)]
    assert out[0].month_str == "January"


def test_german_dates(spark):
    df = spark.createDataFrame([("23. Juni 2018",), ("3. Mai 2018",), ("1. März 2017",), ("5. Mayo 2018",)],
                               "date string")
    out = parse_long_dates(df, "date").collect()
    assert [(r.day, r.month, r.year) for r in out] == [(23, 6, 2018), (3, 5, 2018), (1, 3, 2017), (5, 0, 2018)]
    assert out[0].review_date == d("2018-06-23") and out[3].review_date is None


def test_pack_sizes(spark):
    cat = export_frame(spark, "product_catalog", [
        {"asin": "A1", "product_title": "Gin (6 x 0.75 l)"},
        {"asin": "A2", "product_title": "Rum without bracket"},
        {"asin": "A3", "product_title": "Vodka (Geschenk) (2000 x 1 L)"},
        {"asin": "A4", "product_title": "Whisky ( 6x0,7l )"},
        {"asin": "A5", "product_title": None},
    ])
    got = {r.asin: (r.num_bottles, r.size_ml) for r in pack_sizes_of(cat).collect()}
    assert got == {"A1": (6, 750), "A2": (1, None), "A3": (1, 1000), "A4": (6, 700)}


def test_header_rows_and_review_fields(spark):
    from marketlens.plans.reviews import one_per_review, parse_reviews

    # Made-up review rows for the test, including a header line stored as data.
    pages = export_frame(spark, "review_pages", [
        {"asin": "asin", "id_review": "id_review", "date": "date", "rating": "rating"},
        {"asin": "B1", "id_review": "R1", "date": "3. Mai 2018", "rating": "4,0 von 5 Sternen",
         "helpful_vote": "12 Personen fanden diese Informationen hilfreich", "verified_buy": "Verifizierter Kauf",
         "review_body": "gut"},
        {"asin": "B1", "id_review": "R1", "date": "3. Mai 2018", "rating": "4,0 von 5 Sternen",
         "helpful_vote": "Eine Person fand diese Informationen hilfreich", "verified_buy": "null",
         "review_body": "gut"},
        {"asin": "B1", "id_review": "R2", "date": "9. Foo 2018", "rating": "1,0 von 5 Sternen",
         "helpful_vote": None, "verified_buy": None, "review_body": ""},
    ])
    got = {r.id_review: r for r in one_per_review(parse_reviews(pages)).collect()}
    assert set(got) == {"R1", "R2"}
    assert (got["R1"].likes, got["R1"].verified_buy, got["R1"].rating) == (12, 1, 4)
    assert (got["R2"].likes, got["R2"].verified_buy, got["R2"].review_date) == (0, 0, None)


def test_measures_are_read_without_regular_expressions(spark):
    assert "regexp" not in str(measure("t"))
