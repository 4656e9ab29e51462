"""Wide-to-long reshaping in a single scan, using generators over struct arrays."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import measure

# Ordinal prefixes of ranked column groups, first to fifth.
RANK_PREFIXES = ("first", "second", "third", "fourth", "fifth")


def unpivot_ranked(df: DataFrame, ids: Sequence[str], fields: Sequence[str], ranks: int,
                   rank_col: str = "type", prefixes: Sequence[str] = RANK_PREFIXES) -> DataFrame:
    """Turn ``first_x`` ... groups into one row per rank; the ordinal goes to ``rank_col``.

    Empty slots are kept.  One generator over an array of structs replaces a
    union of one scan per rank.
    """
    structs = []
    for i in range(ranks):
        p = prefixes[i]
        structs.append(F.struct(F.lit(i + 1).alias(rank_col),
                                *[F.col(f"{p}_{f}").alias(f) for f in fields]))
    return df.select(*ids, F.inline(F.array(*structs)))


_WEEK_COL = re.compile(r"^week_(\d+)_(.+)$")


def split_week_column(name: str) -> tuple[int, str]:
    """``week_07_p80_forecast`` -> ``(7, "p80 forecast")``."""
    m = _WEEK_COL.match(name)
    if not m:
        raise ValueError(f"not a weekly column: {name}")
    return int(m.group(1)), m.group(2).replace("_", " ")


def unpivot_forecast(df: DataFrame, ids: Sequence[str], week_cols: Sequence[str]) -> DataFrame:
    """Melt weekly columns into ``(week_model, model, value_model)`` rows; NULLs kept.

    Column names are split when the plan is built, so each output row carries
    literals rather than a parsed name; the cell text is parsed once, after the
    generator, by a single expression.
    """
    args = []
    for c in week_cols:
        week, model = split_week_column(c)
        args.append(f"{week}, '{model}', CAST(`{c}` AS STRING)")
    melt = f"stack({len(week_cols)}, {', '.join(args)}) AS (week_model, model, value_model)"
    return df.selectExpr(*[f"`{c}`" for c in ids], melt).withColumn("value_model", measure("value_model"))


# Radar axes in drawing order: label, source column, x and y of the vertex.
# The first axis is repeated at the end to close the polygon.
RADAR_AXES = (
    ("Cost", "cost_of_campaign", -127, -174),
    ("Orders", "marketing_campaign_orders", 127, -174),
    ("Impressions", "impressions", 205, 68),
    ("Revenue", "marketing_campaign_revenue", 0, 217),
    ("Clicks", "clicks", -205, 68),
    ("Cost", "cost_of_campaign", -127, -174),
)


def radar_points(df: DataFrame, ids: Sequence[str], axes=RADAR_AXES) -> DataFrame:
    """One row per axis vertex, ``point`` 1..n, value unscaled as ``result``."""
    structs = [F.struct(F.lit(i + 1).alias("point"), F.lit(label).alias("result_type"),
                        F.col(src).cast("double").alias("result"), F.lit(x).alias("x_point"),
                        F.lit(y).alias("y_point"))
               for i, (label, src, x, y) in enumerate(axes)]
    return df.select(*ids, F.inline(F.array(*structs)))


def stack_metrics(df: DataFrame, ids: Sequence[str], metrics: Sequence[tuple[str, str, str | None]],
                  tag: str = "data_type", value: str = "data_value", units: str = "units") -> DataFrame:
    """Turn measures into ``(tag, value, units)`` rows; ``metrics`` is ``(label, value_col, units_col)``."""
    structs = [F.struct(F.lit(label).alias(tag), F.col(v).cast("double").alias(value),
                        (F.col(u).cast("double") if u else F.lit(None).cast("double")).alias(units))
               for label, v, u in metrics]
    return df.select(*ids, F.inline(F.array(*structs)))


def melt(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str, value: str) -> DataFrame:
    """Generic unpivot of same-typed columns into ``(name, value)`` rows."""
    return df.unpivot(list(ids), list(cols), name, value)
