"""Declared schemas, readers and writers."""

from marketlens.sources.io import (
    load_table,
    publish,
    read_or_create,
    read_report,
    read_table,
    table_path,
    write_table,
)
from marketlens.sources.schemas import SCHEMAS, forecast_week_columns, schema_of

__all__ = [
    "SCHEMAS",
    "forecast_week_columns",
    "load_table",
    "publish",
    "read_or_create",
    "read_report",
    "read_table",
    "schema_of",
    "table_path",
    "write_table",
]
