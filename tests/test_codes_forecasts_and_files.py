"""Code suggestions, demand forecasts, price profiles and export files on small rows built here."""

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from marketlens.plans import codes, demand, export_files, price_profile
from marketlens.plans.retail import daily_ordered
from marketlens.sources import load_table
from marketlens.sources.schemas import schema_of
from tests.rows import d, export_frame


def one_error(a, b):
    """Every text one typing error away from ``a`` over the characters of both, compared with ``b``."""
    letters = set(a + b)
    made = {a[:i] + a[i + 1:] for i in range(len(a))}
    made |= {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
    made |= {a[:i] + c + a[i + 1:] for i in range(len(a)) for c in letters}
    made |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return b in made - {a}


def test_suggestions_equal_comparing_all_pairs(spark):
    known = [("1234", "sku"), ("1243", "sku"), ("1234", "barcode"), ("A1", "sku"), ("1", "sku"), ("4006381333931", "barcode")]
    asked = ["1324", "123", "12345", "2143", "1A", "a1", "2", "11", "4006381333932", "4006381333913", "ü1", "1234"]
    got = codes.suggest_codes(spark.createDataFrame([("B1", c) for c in asked], "asin string, code string"),
                              spark.createDataFrame(known, "code string, kind string")).collect()
    expected = {(c, kind, k) for c in asked if c != "1234" for k, kind in known if one_error(c, k)}
    assert {(r.code, r.kind, r.suggestion) for r in got} == expected and len(got) == len(expected)


def test_check_digit(spark):
    rows = spark.createDataFrame([("4006381333931",), ("4006381333932",), ("12A",), ("14006381333931",), ("17",), ("1\n",)], "c string")
    assert [r[0] for r in rows.select(codes.check_digit_ok(F.col("c"))).collect()] == [1, 0, None, None, 1, None]


def test_forecast_ignores_later_rows_and_repeats_and_beats_the_mean(spark, sf001, scratch_path):
    report, as_of = load_table(spark, sf001, "ordered_report"), "2019-06-30"
    early = report.filter(F.col("start_date") <= as_of)

    def fit(rows):
        weeks = demand.weekly_units(daily_ordered(rows, ("ordered_units",)), as_of)
        levels = demand.fit_levels(weeks)
        return {(r.asin, r.week): (r.forecast, r.forecast_p90)
                for r in demand.forecast_of(levels, demand.fit_season(weeks, levels), as_of).collect()}

    forecast = fit(report)
    assert fit(early.union(early).orderBy(F.rand(1))) == forecast
    units = {}
    for r in daily_ordered(report, ("ordered_units",)).collect():
        key = r.asin, ((r.start_date - d(as_of)).days + 6) // 7
        units[key] = units.get(key, 0) + (r.ordered_units or 0)
    mean = {a: sum(units.get((a, w), 0) for w in range(-12, 1)) / 13 for a, _ in forecast}
    error = sum(abs(units.get(k, 0) - f) for k, (f, _) in forecast.items())
    assert error <= 0.8 * sum(abs(units.get(k, 0) - mean[k[0]]) for k in forecast)
    assert 0.75 <= sum(units.get(k, 0) <= upper for k, (_, upper) in forecast.items()) / len(forecast) <= 0.99
    stored = demand.demand_forecast(spark, sf001, as_of, scratch_path)
    assert stored.count() == len(forecast) and stored.filter("forecast is null or forecast < 0 or forecast_p90 < forecast").count() == 0


def test_profiles_come_from_stored_months(spark, scratch_path):
    prices = [("B1", "MARKETPLACE", float(10 * m + i), 2018 + m // 12, m % 12 + 1) for m in range(14) for i in range(5)]
    prices += [("B1", "MARKETPLACE", -1.0, 2018, 1), ("B1", "MARKETPLACE", None, 2018, 1), ("B1", "SALES", 9.0, 2018, 1)]
    dense = spark.createDataFrame(prices, "asin string, data_type string, data_value double, year int, month int")
    paid = spark.createDataFrame([("B1", f"C{n % 3}", dt.date(2018, 1 + n, 5)) for n in range(4)] + [("B2", "C1", dt.date(2018, 1, 1))],
                                 "asin string, campaign_name string, start_date date")
    summaries = price_profile.monthly_summaries(dense, paid)
    last = "year = 2019 and month = 2"
    price_profile.store_summaries(summaries.filter(f"not ({last})"), scratch_path)
    files = set(spark.read.parquet(scratch_path).inputFiles())
    price_profile.store_summaries(summaries.filter(last), scratch_path)
    stored = spark.read.schema(summaries.schema).parquet(scratch_path)
    assert files < set(stored.inputFiles())
    got = {(r.year - 2018) * 12 + r.month - 1: r for r in price_profile.profile_of(stored).collect()}
    assert sorted(got) == list(range(14))
    for m, row in got.items():
        window = sorted(10.0 * k + i for k in range(max(0, m - 11), m + 1) for i in range(5))
        assert row.price_rows == len(window)
        assert (row.p50, row.p90) == tuple(window[math.ceil(q * len(window) / 10) - 1] for q in (5, 9))
        assert row.campaigns == len({n % 3 for n in range(max(0, m - 11), min(m, 3) + 1)})


def test_export_files_keep_what_does_not_fit(spark, scratch_path):
    names = schema_of("listing_barcodes").names
    folder, out = os.path.join(scratch_path, "in"), os.path.join(scratch_path, "out")
    os.makedirs(folder)
    good = ['B1;"a;b ""c""\nd"', "B2;", '"B3";\\']
    bad = ["B4", 'B5;"x;y";z']
    with open(os.path.join(folder, "one.csv"), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join([";".join(names), *good, *bad]) + "\n")
    for _ in range(2):  # a rerun replaces
        counts = export_files.load_exports(spark, folder, "listing_barcodes", out)
        assert {(r.file.rsplit("/")[-1], r.reason, r.lines) for r in counts.collect()} == {
            ("one.csv", "accepted", 3), ("one.csv", "too few fields", 1), ("one.csv", "too many fields", 1)}
    rows = {tuple(r) for r in export_files.accepted_rows(spark, out, "listing_barcodes").collect()}
    assert rows == {("B1", 'a;b "c"\nd'), ("B2", None), ("B3", "\\")}
    assert {r.line for r in export_files.refused_lines(spark, out, "listing_barcodes").collect()} == set(bad)


def test_bad_dates_and_numbers_are_told_apart(spark, scratch_path):
    names = schema_of("ordered_report").names
    folder, out = os.path.join(scratch_path, "in"), os.path.join(scratch_path, "out")
    os.makedirs(folder)
    rows = [{"asin": "B1", "start_date": "2018-6-3", "ean": "12"}, {"asin": "B2", "start_date": "2018-13-45"}, {"asin": "B3", "ean": "x"}]
    with open(os.path.join(folder, "f.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([";".join(names), *[";".join(r.get(n, "") for n in names) for r in rows]]) + "\n")
    counts = export_files.load_exports(spark, folder, "ordered_report", out)
    assert {r.reason: r.lines for r in counts.collect()} == {"accepted": 1, "bad date": 1, "bad number": 1}
    expected = export_frame(spark, "ordered_report", [{"asin": "B1", "start_date": d("2018-06-03"), "ean": 12}]).collect()
    assert export_files.accepted_rows(spark, out, "ordered_report").collect() == expected
