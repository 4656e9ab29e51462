"""Builders of small raw-export frames for tests."""

from __future__ import annotations

import datetime as dt

from marketlens.sources.schemas import schema_of


def export_frame(spark, name: str, rows: list[dict]):
    """A frame of the declared export schema; unspecified cells are NULL."""
    schema = schema_of(name)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)
