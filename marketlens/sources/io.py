"""Readers and writers for raw exports and layer tables.

Raw exports are read under their declared schema.  Layer tables are Parquet
folders (or catalog tables) replaced as a whole on every run, so a rerun never
appends to earlier output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import SCHEMAS, schema_of


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; declared exports get their declared schema."""
    path = os.path.join(base, f"{name}.parquet")
    if name in SCHEMAS:
        # The declared schema spares the footer scan for schema inference; a column
        # missing from a file reads as NULL.
        return spark.read.schema(schema_of(name)).parquet(path)
    return spark.read.parquet(path)


def read_report(spark: SparkSession, name: str, path: str, sep: str = ";") -> DataFrame:
    """Read a delimited export with a header row under the named declared schema.

    Columns are taken by position, so header text may differ from field names.
    Dates may be unpadded (``2018-6-23``).
    """
    return (spark.read.schema(schema_of(name))
            .option("header", True).option("sep", sep)
            .option("dateFormat", "y-M-d").option("mode", "PERMISSIVE")
            .csv(path))


def table_path(root: str, layer: str, name: str) -> str:
    """Folder of a layer table: ``<root>/<layer>/<name>``."""
    return os.path.join(root, layer, name)


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Scan a stored layer table."""
    return spark.read.parquet(table_path(root, layer, name))


def write_table(df: DataFrame, root: str, layer: str, name: str, partition_by=None) -> str:
    """Replace a layer table with ``df``; returns its folder."""
    path = table_path(root, layer, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_or_create(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, creating it empty under ``schema`` when absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def publish(spark: SparkSession, root: str, name: str, source: str, target: str) -> str:
    """Copy a table unchanged from one layer to the next."""
    return write_table(read_table(spark, root, source, name), root, target, name)
