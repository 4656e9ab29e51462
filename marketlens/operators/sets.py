"""Stacking frames of different shapes and grains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_aligned(*dfs: DataFrame) -> DataFrame:
    """Union by column name; columns missing from a frame are NULL; duplicates kept."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Stack frames of different grains under a literal tag column."""
    return union_aligned(*[df.withColumn(tag_col, F.lit(tag)) for tag, df in frames.items()])


def apply_overrides(derived: DataFrame, manual: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Hand-kept rows win: derived rows whose key has a manual row are replaced."""
    keys = [key] if isinstance(key, str) else list(key)
    return union_aligned(derived.join(manual.select(*keys).distinct(), keys, "left_anti"), manual)
