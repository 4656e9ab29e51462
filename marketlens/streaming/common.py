"""Shared plumbing of the incremental jobs: sources, batch-idempotent sinks, runs."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.joins import latest_per_key
from marketlens.sources.schemas import schema_of


def stream_export(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """An append-only stream of the ``<name>.parquet`` files arriving in ``folder``.

    Each may be a single file or a table stored as a folder.  They are read under
    the export's declared schema.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{name}.parquet*")


def batch_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/_batch=<id>``.

    The folder of a batch is replaced when the batch is replayed after a stop,
    so a restart never doubles rows.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        out.write.mode("overwrite").parquet(os.path.join(path, f"_batch={batch_id}"))

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch folders written by :func:`batch_writer`, with ``_batch``."""
    try:
        return spark.read.schema(f"{schema}, _batch int").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return spark.createDataFrame([], f"{schema}, _batch int")


def latest_versions(changes: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The row of each key from the latest micro-batch that changed it (an upsert log read)."""
    return latest_per_key(changes, list(keys), ["_batch"], list(cols)).drop("_batch")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
