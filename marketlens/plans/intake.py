"""Report intake: load the daily retail reports under their declared schemas,
quarantine invalid rows, drop exact repeats and write one typed table each.

Every run replaces its earlier output, so reruns give the same tables and
counts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.io import load_table

REPORTS = ("ordered_report", "shipped_report", "forecast_ordered")
LISTING_ID_LENGTH = 10
COUNT_SCHEMA = "table_name string, rows_read bigint, rows_quarantined bigint, repeats_dropped bigint, rows_written bigint"


def is_valid(date_col: str = "start_date", key: str = "asin") -> Column:
    """A row needs a report day and a listing id of exactly ten characters after trimming."""
    return F.col(date_col).isNotNull() & F.coalesce(F.length(F.trim(F.col(key))) == LISTING_ID_LENGTH, F.lit(False))


def intake_report(df: DataFrame, name: str, out_root: str) -> tuple[str, str]:
    """Write ``name``'s quarantined rows and its distinct valid rows; return both folders."""
    valid = is_valid()
    quarantine_path = os.path.join(out_root, "quarantine", name)
    typed_path = os.path.join(out_root, "typed", name)
    (df.filter(~valid).withColumn("table_name", F.lit(name))
     .write.mode("overwrite").parquet(quarantine_path))
    df.filter(valid).dropDuplicates().write.mode("overwrite").parquet(typed_path)
    return quarantine_path, typed_path


def intake_counts(spark: SparkSession, raw: DataFrame, name: str, typed_path: str) -> DataFrame:
    """Row counts of one report's intake, from its raw rows and its written table."""
    valid = is_valid()
    written = spark.read.parquet(typed_path).agg(F.count(F.lit(1))).scalar()
    read = raw.agg(F.count(F.lit(1)).alias("rows_read"),
                   F.count(F.when(~valid, 1)).alias("rows_quarantined")).withColumn("rows_written", written)
    return read.select(
        F.lit(name).alias("table_name"), "rows_read", "rows_quarantined",
        (F.col("rows_read") - F.col("rows_quarantined") - F.col("rows_written")).alias("repeats_dropped"),
        "rows_written")


def report_intake_of(spark: SparkSession, base: str, out_root: str, reports=REPORTS) -> DataFrame:
    """Run the intake of each report into ``out_root`` and return the counts per table."""
    counts = None
    for name in reports:
        raw = load_table(spark, base, name)
        _, typed = intake_report(raw, name, out_root)
        c = intake_counts(spark, raw, name, typed)
        counts = c if counts is None else counts.unionByName(c)
    return counts


def report_intake(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Intake of the three daily retail reports; counts per table."""
    if out_root is None:
        from marketlens.session import job_dir

        out_root = job_dir(spark, "report_intake", base)
    return report_intake_of(spark, base, out_root)
