"""Steps on wide export rows keep all partitions of a shuffle, so that a task's memory does not grow to the size of a merged one."""

import pytest
from pyspark.sql import functions as F

from marketlens import session
from marketlens.operators.aggregates import distinct_rows
from marketlens.operators.joins import lookup_year_earlier, merge_feeds
from marketlens.plans import advertising
from marketlens.plans.retail import collapse_shipped
from tests.rows import d, export_frame

KEYS = ["asin", "start_date"]


def days(spark):
    return spark.range(40).select(F.concat(F.lit("A"), "id").alias("asin"), F.date_add(F.lit(d("2019-03-01")), F.col("id").cast("int")).alias("start_date"),
                                  F.col("id").cast("double").alias("v"))


@pytest.mark.parametrize("step", [
    lambda spark: distinct_rows(days(spark), KEYS),
    lambda spark: lookup_year_earlier(days(spark), ["asin"], "start_date", {"v": "v_ly"}),
    lambda spark: merge_feeds({"a": days(spark)}, KEYS, {"a": ["v"]}),
    lambda spark: collapse_shipped(export_frame(spark, "shipped_report", [
        {"asin": f"A{i}", "start_date": d("2019-03-01"), "shipped_units": "1"} for i in range(40)])),
], ids=["distinct_rows", "lookup_year_earlier", "merge_feeds", "collapse_shipped"])
def test_partitions_are_not_merged(spark, step):
    rows = step(spark)
    assert rows.count() == 40
    assert rows.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_partitions_grow_with_the_tables_read(spark, scratch_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_A_PARTITION", 2)
    days(spark).write.parquet(f"{scratch_path}/with space/days.parquet")
    rows = distinct_rows(spark.read.parquet(f"{scratch_path}/with space/days.parquet"), KEYS)
    assert rows.count() == 40
    assert rows.rdd.getNumPartitions() == 20


def test_export_rows_are_compared_apart_from_paid_and_organic_sales(spark, odd_dir):
    read = advertising.campaign_sales(spark, odd_dir).inputFiles()
    assert any("daily_ordered" in f for f in read) and not any("ordered_report" in f for f in read)
