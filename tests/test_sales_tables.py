"""Sales reporting, stock run-out, hierarchy suggestions and publishing on rows built here."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from marketlens.plans import geography, publishing, retail, suggestions
from tests.rows import export_frame

# ---------------------------------------------------------------- stock run-out


@pytest.mark.parametrize("model", ["mean", "p70", "p80", "p90"])
def test_runout_equals_a_plain_loop(spark, model):
    rng = random.Random(model)
    day, rows, expected = date(2019, 12, 31), [], {}
    for i in range(60):
        asin, snapshot = f"BX{i:02d}", day - timedelta(rng.randint(0, 3))
        stock, orders, lead = (rng.choice([None, 0, 40, 900]), rng.choice([None, 10]), rng.choice([None, 0, 7, 15.7, 400]))
        demand = [rng.choice([None, 0, 3, 25.5]) for _ in range(26)]
        cells = {f"week_{w:02d}_{model}_forecast": None if d is None else str(d) for w, d in enumerate(demand, 1)}
        full = {"asin": asin, "start_date": snapshot, "available_inventory": "—" if stock is None else f"{stock:,}",
                "open_purchase_order_quantity": None if orders is None else str(orders),
                "overall_vendor_lead_time_in_days": "" if lead is None else str(lead), **cells}
        # The day's other row and those of other days have nothing that counts.
        rows += [full, {"asin": asin, "start_date": snapshot, "available_inventory": "-5"},
                 {**full, "start_date": snapshot - timedelta(1), "available_inventory": "99999"}, {**full, "start_date": None}]
        used, out = 0.0, None
        stock = -5 if stock is None else stock
        for week, units in enumerate(demand, 1):
            used += units or 0
            if out is None and used > stock:
                out = week
        short = None if lead is None else max(sum(d or 0 for d in demand[:min(-int(-lead // 7), 26)]) - stock - (orders or 0), 0)
        expected[asin] = (snapshot, stock, orders, lead, out, short)
    got = {r.asin: tuple(r)[1:] for r in retail.runout_of(export_frame(spark, "forecast_ordered", rows), model).collect()}
    assert got == expected


def test_backfill_covers_new_year_to_the_anniversary(spark):
    days = [date(2017, 12, 31), date(2018, 1, 1), date(2018, 6, 28), date(2018, 6, 29)]
    raw = export_frame(spark, "ordered_report", [{"asin": "A", "start_date": d, "ordered_revenue": "€10.00", "ordered_units": "4",
                                             "ordered_revenue_last_year": "100%", "ordered_units_last_year": "100%"} for d in days])
    got = [(r.start_date, r.ordered_revenue, r.ordered_units) for r in retail.backfill_prior_year(raw).orderBy("start_date").collect()]
    assert got == [(date(2017, 1, 1), 5.0, 2), (date(2017, 6, 28), 5.0, 2)]


# ---------------------------------------------------------------- hierarchy suggestions

NAMES = {"KBY": "Kestrel Bay", "ARD": "Ardvane", "SKR": "Skerra"}


def catalog_rows(count=60):
    """Made-up listings of three brands, with a hierarchy for each."""
    rng, catalog, known = random.Random(5), [], []
    for i in range(count):
        code = rng.choice(list(NAMES))
        title = f"{NAMES[code]} {rng.choice(['Original', 'Spiced', 'Reserve', 'Honey'])} {rng.choice(['Gin', 'Malt'])} (1 x 0.7 l)"
        catalog.append({"asin": f"BX{i:03d}", "product_title": title, "brand": NAMES[code] if i % 3 else None})
        known.append((f"BX{i:03d}", code[:2], code[:2] + "X", None if code == "ARD" else code + "F", code))
    return catalog, known


def suggest(spark, catalog, known, asked):
    words = suggestions.listing_words(export_frame(spark, "product_catalog", catalog))
    model = suggestions.learn_paths(words, spark.createDataFrame(known, "asin string, prodh1 string, prodh2 string, prodh3 string, prodh4 string"))
    listings = spark.createDataFrame([(a,) for a in asked], "asin string")
    return {r.asin: tuple(r)[1:] for r in suggestions.suggest_paths(words, listings, model.persist()).collect()}


def test_suggestions_name_the_brand_whatever_the_spelling(spark):
    catalog, known = catalog_rows()
    asked = [k[0] for k in known[40:]] + ["BX999"]
    catalog.append({"asin": "BX999"})
    got = suggest(spark, catalog, known[:40], asked)
    assert all(got[k[0]] == k[1:] for k in known[40:])
    assert got["BX999"] in {k[1:] for k in known[:40]}  # without text: the commonest hierarchy
    spelt = [{**c, "product_title": f"  {c['product_title'].upper()} "} if c.get("product_title") else c for c in catalog]
    random.Random(1).shuffle(spelt)
    assert suggest(spark, spelt + spelt[:30], known[:40], asked) == got


def test_without_linked_listings_nothing_is_suggested(spark):
    catalog, _ = catalog_rows(3)
    assert suggest(spark, catalog, [], ["BX000"]) == {"BX000": (None,) * 4}


def test_most_held_out_listings_get_their_brand(spark, data_root):
    got = suggestions.hierarchy_suggestions(spark, f"{data_root}/sf0.1").collect()
    learned = {r.prodh4 for r in got}
    known = [r for r in got if r.known_prodh4 in learned]
    assert known and sum(r.known_prodh4 == r.prodh4 for r in known) >= 0.8 * len(known)


# ---------------------------------------------------------------- reporting tables


def dimension(spark, size):
    levels = ", ".join(f"prodh{i}_description string" for i in range(1, 5))
    return spark.createDataFrame([(2000, "GIN", "DRY", "FAMILY", "BRAND", "OWNER", size)],
                                 f"eanupc long, {levels}, brand_partner string, size int")


def test_regional_orders_follow_the_national_ratio(spark):
    place = {"asin": "A", "ean": 2000, "product_title": "Gin (2 x 1 l)", "start_date": date(2019, 5, 1)}
    regional = spark.createDataFrame(
        [("A", 2000, "Gin (2 x 1 l)", date(2019, 5, 1), plz, city, "Nord", "€30.00", "3") for plz, city in
         ((1, "Köln/Tannfurt"), (1, "Köln/Tannfurt"), (2, "KÖLN"), (None, None))],
        "asin string, ean long, product_title string, start_date date, plz long, city string, state string, shipped_revenue string, shipped_units string")
    codes = spark.createDataFrame([(1, 50.0, 6.0), (1, 52.0, 8.0), (1, 50.0, 6.0), (2, 53.0, 9.0)],
                                  "postal_codes long, latitude double, longitude double")
    national = retail.merge_ordered_shipped(
        export_frame(spark, "ordered_report", [{**place, "ordered_revenue": "€180.00", "ordered_units": "6"}]),
        export_frame(spark, "shipped_report", [{**place, "shipped_revenue": "€90.00", "shipped_units": "9"}]))
    got = {r.city_bucket: r for r in geography.estimate_regional_orders(
        geography.stage_geographic_sales(regional, codes), national, dimension(spark, 500)).collect()}
    cologne, rest = got["KÖLN"], got["OTHERS"]
    assert (cologne.shipped_units, cologne.ordered_revenue_estimated, cologne.ordered_units_estimated) == (6, 120.0, 4.0)
    assert (cologne.latitude_city, cologne.longitude_city) == (52.0, 8.0)  # of two postal codes, the first at the mean of its places
    assert (rest.shipped_units, rest.latitude_city, rest.size_ml) == (3, None, 500)
    assert rest.bottles_07_estimated == pytest.approx(2 * 500 * 2 / 700)


def test_monthly_regional_sums_recent_years(spark):
    report = spark.createDataFrame([("A", "KÖLN", 2019, 5, 1.5, 2.0), ("A", "KÖLN", 2019, 5, 2.0, 1.0), ("A", "KÖLN", 2017, 5, 9.0, 9.0)],
                                   "asin string, city_bucket string, year int, month int, ordered_revenue_estimated double, "
                                   "ordered_units_estimated double")
    levels = ", ".join(f"prodh{i}_description string" for i in range(1, 5))
    hierarchy = spark.createDataFrame([("A", "GIN", "DRY", "F", "B", "OWN")], f"asin string, {levels}, brand_partner string")
    assert [tuple(r) for r in geography.monthly_regional(report, hierarchy, "2019-12-31").collect()] == [
        ("A", "KÖLN", 2019, 5, 3.5, 3.0, "GIN", "DRY", "F", "B", "OWN")]


# ---------------------------------------------------------------- publishing


def test_a_set_that_is_not_complete_changes_nothing(spark, scratch_path):
    def days(*asins):
        return spark.createDataFrame([(a, date(2019, 1, 1)) for a in asins], "asin string, start_date date")

    broken = days("X").withColumn("asin", F.raise_error(F.lit("stopped")).cast("string"))
    for held, other in ((["A"], ["B"]), (["C", "D"], [])):
        rows = publishing.publish_set(spark, scratch_path, {"one": ("reporting", days(*held), []), "two": ("reporting", days(*other), [])})
        assert {r.table_name: (r.rows_written, r.listings) for r in rows.collect()} == {
            "one": (len(held), len(held)), "two": (len(other), len(other))}
        with pytest.raises(Exception, match="stopped"):
            publishing.publish_set(spark, scratch_path, {"one": ("reporting", days("E"), []), "two": ("reporting", broken, [])})
        assert [r.asin for r in publishing.read_current(spark, scratch_path, "one").orderBy("asin").collect()] == held
    with pytest.raises(LookupError):
        publishing.read_current(spark, scratch_path, "three")
