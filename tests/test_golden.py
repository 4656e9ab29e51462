"""Golden cases on built rows: sourcing last-year actuals, geocoding, partition independence."""

import pytest

from marketlens.plans import advertising, geography, retail
from tests.rows import d


def test_geocoding_one_row_per_report_row(spark):
    regional = spark.createDataFrame(
        [("BX00000001", 2900000000018, "T", d("2018-06-23"), "28199", "Bremen", "Bremen", f"€{v}", "1")
         for v in ("197.47", "10.00", "11.00", "12.00", "13.00", "14.00")],
        "asin string, ean bigint, product_title string, start_date date, plz string, city string, state string, "
        "shipped_revenue string, shipped_units string")
    postal = spark.createDataFrame([("28199", 53.0618, 8.79), ("28199", 53.0618, 8.79), ("10115", 52.53, 13.38)],
                                   "postal_codes string, latitude double, longitude double")
    out = geography.stage_geographic_sales(regional, postal).collect()
    assert len(out) == 6
    hit = [r for r in out if r.shipped_revenue == pytest.approx(197.47)][0]
    assert (hit.latitude, hit.longitude) == (pytest.approx(53.0618), pytest.approx(8.79))


@pytest.mark.parametrize("job", [advertising.campaign_scenarios, advertising.keyword_efficiency,
                                 retail.top_listings_by_month], ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partition_count(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, job(spark, sf001).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, job(spark, sf001).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
