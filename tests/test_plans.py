"""Plan shape: pushed-down filters, pruned scans, no Cartesian products, no Python in SQL jobs."""

import re

from marketlens.plans import insights, retail


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_filters_and_prunes_columns(spark, sf001):
    text = plan_text(retail.first_active_week(spark, sf001))
    assert "PushedFilters: [IsNotNull(start_date)" in text
    assert "ReadSchema: struct<asin:string" in text and "lbb" not in text.split("ReadSchema")[1].split("\n")[0]


def test_dedupe_and_daily_sum_share_one_shuffle(spark, sf001):
    text = plan_text(retail.ordered_last_year(spark, sf001))
    assert text.count("Exchange hashpartitioning") <= 2


def test_distinct_report_rows_are_found_without_shuffling_every_column(spark, sf001):
    for df in (retail.top_listings_by_month(spark, sf001), retail.feed_merge(spark, sf001)):
        text = plan_text(df)
        assert not re.search(r"HashAggregate\(keys=\[[^]]*brand#", text)


def test_brand_report_drops_older_history_as_it_reads(spark, sf001):
    text = plan_text(insights.brand_month_vs_last_year(spark, sf001))
    scans = [line for line in text.split("\n") if "FileScan" in line and "_revenue#" in line]
    assert len(scans) == 2 and all("GreaterThanOrEqual(start_date," in line for line in scans)
