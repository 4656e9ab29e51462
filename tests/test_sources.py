"""Delimited exports read by position under their declared schema, and layer round trips."""

import os

from pyspark.sql import functions as F

from marketlens.operators.cleaning import copy_columns, fill_blank, keep_listed, keep_period, recode
from marketlens.sources.io import read_or_create, read_report, read_table, write_table
from marketlens.sources.schemas import schema_of


def test_read_report_by_position(spark, scratch_path):
    names = [f.name for f in schema_of("listing_barcodes").fields]
    path = os.path.join(scratch_path, "barcodes.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Listing;Barcode seen\n")
        f.write("BX00000001;2900000000018\n")
        f.write("BX00000002;n/a\n")
    df = read_report(spark, "listing_barcodes", path, sep=";")
    assert df.columns == names
    assert [tuple(r) for r in df.collect()] == [("BX00000001", "2900000000018"), ("BX00000002", "n/a")]


def test_read_report_unpadded_dates(spark, scratch_path):
    fields = schema_of("ordered_report").fields
    path = os.path.join(scratch_path, "ordered.csv")
    row = ["" for _ in fields]
    row[0] = "BX00000001"
    row[8] = "\"€1,020.48\""
    row[-2] = "2018-6-23"
    row[-1] = "2018-6-23"
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(f"h{i}" for i in range(len(fields))) + "\n")
        f.write(",".join(row) + "\n")
    got = read_report(spark, "ordered_report", path, sep=",").first()
    assert str(got.start_date) == "2018-06-23" and got.ordered_revenue == "€1,020.48"


def test_layer_round_trip_and_state_table(spark, scratch_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    write_table(df, scratch_path, "harmonized", "t", partition_by=["k"])
    write_table(df, scratch_path, "harmonized", "t", partition_by=["k"])
    assert read_table(spark, scratch_path, "harmonized", "t").count() == 2
    state = read_or_create(spark, os.path.join(scratch_path, "state"), "id string, score double")
    assert state.count() == 0 and state.columns == ["id", "score"]


def test_small_cleaning_operators(spark):
    df = spark.createDataFrame([("SP", None, "2018-03-01"), ("HSA", "x", "2018-09-01"), ("XX", "y", None)],
                               "kind string, part string, d string").withColumn("d", F.to_date("d"))
    assert [r.kind for r in recode(df, "kind", {"SP": "P", "HSA": "B"}).collect()] == ["P", "B", "XX"]
    assert [r.part for r in fill_blank(df, ["part"]).collect()] == ["", "x", "y"]
    assert keep_listed(df, "kind", ["SP", "XX"]).count() == 2
    allow = spark.createDataFrame([("HSA",)], "code string")
    assert keep_listed(df, "kind", allow).count() == 1
    assert keep_period(df, "d", exclude=("2018-01-01", "2018-07-31")).count() == 1
    assert copy_columns(df, ["kind"]).columns[-1] == "kind_aux"
