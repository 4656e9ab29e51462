"""Send packed numpy records through Spark's shuffle.

Text statistics make many tiny records (a hash and a document id).  A task packs
those of one bucket into one row with a binary column per field; Spark shuffles
the rows by bucket, and the receiving task reads the fields back as arrays.
The number of buckets grows with the corpus, so a bucket keeps its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.flat import flatten

BUCKET_BYTES = 4 << 20
FEWEST_BUCKETS = 512


def bucket_count(docs: DataFrame, column: str = "text") -> int:
    """Buckets for statistics over ``docs``: one for each few megabytes of text."""
    total = docs.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(FEWEST_BUCKETS, total // BUCKET_BYTES)


def bucket_of(key: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of a 64-bit hash, from its upper half, which leaves the lower half to tell keys apart."""
    return ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def packed_schema(fields: list[str]) -> str:
    return "bucket long, " + ", ".join(f"{f} binary" for f in fields)


def pack(bucket: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """One row for each bucket that occurs, with its records in the order given."""
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    bucket = bucket[order]
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    ends = np.append(first, len(bucket))
    columns = [pa.array(bucket[first], pa.int64())]
    for values in fields.values():
        offsets = (ends * values.dtype.itemsize).astype(np.int32)
        columns.append(pa.Array.from_buffers(pa.binary(), len(first), [
            None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values[order]))]))
    return pa.RecordBatch.from_arrays(columns, ["bucket", *fields])


def unpack(table: pa.Table | pa.RecordBatch, field: str, dtype) -> np.ndarray:
    """All records of one field, row after row."""
    return np.ascontiguousarray(flatten(table.column(field))[0]).view(dtype)
