"""Enrichment of text rows by a caller-supplied scorer, incrementally.

The scorer runs on the executors over Arrow batches (``mapInPandas``), one
pass for all of its outputs.  Results are stored once in an append-only state
table keyed by id, so reruns score only ids that are still pending and no
stage downstream calls the scorer again.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import ship_python_code
from marketlens.sources.io import read_or_create

# A batch scorer takes a Series of texts and returns a DataFrame with one row
# per text, in order, holding the output columns (NULL where scoring failed).
BatchScorer = Callable[[pd.Series], pd.DataFrame]


def enrich_text(df: DataFrame, key: str, text: str, scorer: BatchScorer, schema: str) -> DataFrame:
    """Apply ``scorer`` to ``text`` of each row; keep rows whose outputs are all non-NULL.

    ``schema`` is the DDL of the output columns (the key is added first).
    """
    ship_python_code()
    out_schema = StructType.fromDDL(f"{key} string, {schema}")
    out_cols = [f.name for f in out_schema.fields if f.name != key]

    def score(batches):
        for batch in batches:
            if batch.empty:
                continue
            result = scorer(batch[text]).reset_index(drop=True)
            result.insert(0, key, batch[key].reset_index(drop=True))
            yield result[[key, *out_cols]]

    scored = df.select(key, text).mapInPandas(score, out_schema)
    complete = F.lit(True)
    for c in out_cols:
        complete = complete & F.col(c).isNotNull()
    return scored.filter(complete)


def enrich_incremental(df: DataFrame, state_path: str, key: str, text: str, scorer: BatchScorer,
                       schema: str) -> DataFrame:
    """Score ids not yet in the state table and append them; return the state after the run.

    Rows already stored are never rewritten; failed ids stay pending for the
    next run.  A run stopped before its commit leaves the table as it was, so
    a restart ends as one uninterrupted run would.
    """
    spark = df.sparkSession
    state_schema = f"{key} string, {schema}"
    state = read_or_create(spark, state_path, state_schema)
    pending = df.select(key, text).filter(F.col(key).isNotNull()).dropDuplicates([key]).join(
        state.select(key), key, "left_anti")
    scored = enrich_text(pending, key, text, scorer, schema)
    scored.write.mode("append").parquet(state_path)
    return spark.read.schema(state_schema).parquet(state_path)
