"""Load delimited export files, keeping lines that don't fit their declared schema.

A quoted field may hold separators, quotes and line breaks, so each file is read from start to end by one task, record
by record; many files are read at once.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from marketlens.sources.schemas import schema_of

ACCEPTED = "accepted"
TOO_FEW = "too few fields"
TOO_MANY = "too many fields"
BAD_DATE = "bad date"
BAD_NUMBER = "bad number"
DATE_FORMAT = "y-M-d"


def count_fields(line: Column, sep: str) -> Column:
    """Number of fields of a record; separators between quotes don't count."""
    plain = F.regexp_replace(line, '"[^"]*"', "")
    return F.length(plain) - F.length(F.replace(plain, F.lit(sep), F.lit(""))) + 1


def reason_of(line: Column, schema: StructType, sep: str) -> Column:
    """Why a record was refused; NULL as ``line`` means that it was not."""
    texts = StructType([StructField(f.name, StringType()) for f in schema.fields])
    cells = F.from_csv(line, texts.simpleString()[len("struct<"):-1].replace(":", " "),
                       {"sep": sep, "quote": '"', "escape": '"'})
    dates = [cells[f.name] for f in schema.fields if f.dataType.typeName() == "date"]
    bad_date = F.exists(F.array(*dates), lambda d: d.isNotNull() & (d != "") & F.try_to_date(d, DATE_FORMAT).isNull()) \
        if dates else F.lit(False)
    fields = count_fields(line, sep)
    return (F.when(line.isNull(), ACCEPTED).when(fields < len(schema), TOO_FEW).when(fields > len(schema), TOO_MANY)
            .when(bad_date, BAD_DATE).otherwise(BAD_NUMBER))


def read_exports(spark: SparkSession, folder: str, schema: StructType, sep: str = ";") -> DataFrame:
    """All records of the files below ``folder``, typed, with ``file``, ``reason`` and, where refused, the ``line`` itself.

    Files have a header line.  Quotes within a quoted field are doubled and dates may be unpadded.
    """
    with_line = StructType([*schema.fields, StructField("line", StringType())])
    rows = (spark.read.schema(with_line).option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("lineSep", "\n").option("dateFormat", DATE_FORMAT).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "line").option("columnPruning", False)
            .option("recursiveFileLookup", True).csv(folder))
    return rows.select(*schema.names, F.col("_metadata.file_path").alias("file"),
                       reason_of(F.col("line"), schema, sep).alias("reason"), "line")


def load_exports(spark: SparkSession, folder: str, name: str, out: str, sep: str = ";") -> DataFrame:
    """Load the files of the export ``name`` into ``out``, and return the records per ``file`` and ``reason``.

    Files are parsed once.  A rerun replaces what an earlier one wrote; read the results with
    :func:`accepted_rows` and :func:`refused_lines`.
    """
    path = os.path.join(out, name)
    (read_exports(spark, folder, schema_of(name), sep).withColumn("accepted", F.col("reason") == ACCEPTED)
     .write.mode("overwrite").partitionBy("accepted").parquet(path))
    stored = spark.read.schema("file string, reason string, accepted boolean").parquet(path)
    return stored.groupBy("file", "reason").agg(F.count("*").alias("lines"))


def accepted_rows(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The typed table of accepted records."""
    rows = spark.read.schema(StructType([*schema_of(name).fields, StructField("accepted", StringType())])).parquet(os.path.join(out, name))
    return rows.filter("accepted = 'true'").drop("accepted")


def refused_lines(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Each malformed record as it stood in its file, with file and reason."""
    rows = spark.read.schema("file string, reason string, line string, accepted string").parquet(os.path.join(out, name))
    return rows.filter("accepted = 'false'").drop("accepted")
