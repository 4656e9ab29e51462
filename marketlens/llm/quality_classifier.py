"""Ordinal regression of graded quality ratings on hashed text.

A cumulative-link model: one value per text, a weighted mean over its hashed words and word
shapes, and ordered thresholds between the grades.  The chance of a grade above k is the
logistic function of the value minus threshold k, so all grades share the weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from marketlens.llm import flat

SLOTS = 1 << 16
_KIND = np.arange(256, dtype=np.uint8)
_KIND[(flat.LOWER >= 97) & (flat.LOWER <= 122)] = 97
_KIND[128:] = 97
_KIND[48:58] = 48
SHAPE_VALUE = flat.mix(_KIND.astype(np.uint64) + np.uint64(5000)) | np.uint64(1)


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of all words and their shapes, the document of each, and every document's weight for one of them."""
    data, offsets = flat.flatten(batch.column("text"))
    starts, _, bounds = flat.find_words(data, offsets)
    doc = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
    slots = np.concatenate([flat.hash_words(data, starts, v) % np.uint64(SLOTS // 2) + np.uint64(k * SLOTS // 2)
                            for k, v in enumerate((flat.VALUE_LOWER, SHAPE_VALUE))]).astype(np.int64)
    return slots, np.concatenate([doc, doc]), 1 / np.sqrt(np.maximum(np.diff(bounds), 1))


def _sparse_rows(batches):
    for batch in flat.slices(batches):
        slots, doc, scale = _features(batch)
        keys, times = np.unique(doc * SLOTS + slots, return_counts=True)
        doc, slots = np.divmod(keys, SLOTS)
        ends = np.append(0, np.cumsum(np.bincount(doc, minlength=batch.num_rows)))
        values = (times * scale[doc]).astype(np.float32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("grade"),
             *(pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((ends * x.itemsize).astype(np.int32)),
                                                                   pa.py_buffer(x)]) for x in (slots.astype(np.uint16), values))],
            ["grade", "slots", "values"])


class GradeModel:
    """Shared weights and ordered thresholds."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def above(self, value: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, a row a text."""
        return 1 / (1 + np.exp(-np.clip(value[:, None] - self.thresholds[None], -30, 30)))


def train_grades(rated: DataFrame, sample_rows: int = 8_000, penalty: float = 2e-4, steps: int = 150) -> GradeModel:
    """Fit on texts with ``text`` and ``grade`` (0, 1, 2 ...; null grades are left out).

    Uses at most ``sample_rows`` rows, chosen by a hash of the text.  Without rows every text gets grade 0.
    """
    rated = rated.select(F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), F.col("grade").cast("int").alias("grade"))
    rows = (rated.filter("grade is not null").orderBy(F.xxhash64("text"), "text", "grade").limit(sample_rows)
            .mapInArrow(_sparse_rows, "grade int, slots binary, values binary").toArrow())
    grade = rows.column("grade").to_numpy()
    levels = int(grade.max()) if len(grade) else 0
    if not levels:
        return GradeModel(np.zeros(SLOTS), np.zeros(levels))
    slots, ends = flat.flatten(rows.column("slots"))
    slots, values = slots.view(np.uint16), flat.flatten(rows.column("values"))[0].view(np.float32)
    doc = np.repeat(np.arange(len(grade)), np.diff(ends) // 2)
    over = grade[:, None] > np.arange(levels)[None]
    share = np.clip(over.mean(axis=0), 1e-3, 1 - 1e-3)
    weights, thresholds = np.zeros(SLOTS), np.maximum.accumulate(np.log((1 - share) / share))
    # Adam on the likelihood of all cumulative splits.
    first, second = np.zeros(SLOTS + levels), np.zeros(SLOTS + levels)
    for step in range(1, steps + 1):
        value = np.bincount(doc, weights=values * weights[slots], minlength=len(grade))
        miss = GradeModel(weights, thresholds).above(value) - over
        pull = np.bincount(slots, weights=values * miss.sum(axis=1)[doc], minlength=SLOTS) / len(grade)
        slope = np.concatenate([pull + penalty * weights, -miss.mean(axis=0)])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
        weights, thresholds = weights - move[:SLOTS], np.maximum.accumulate(thresholds - move[SLOTS:])
    return GradeModel(weights, thresholds)


def grade_texts(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Add ``expected_grade`` and ``above`` (chance of a grade over 0, over 1, ...) to ``docs``.

    Existing columns of these names are replaced; all others stay.  Null and empty texts
    have no words and get the value 0, which the thresholds alone grade.
    """
    docs = docs.drop("expected_grade", "above")
    schema = StructType([*docs.schema.fields, StructField("expected_grade", DoubleType()), StructField("above", ArrayType(DoubleType()))])

    def run(batches):
        for batch in flat.slices(batches):
            slots, doc, scale = _features(batch)
            value = np.bincount(doc, weights=model.weights[slots], minlength=batch.num_rows) * scale
            above = model.above(value)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(above.sum(axis=1)), pa.array(above.tolist(), pa.list_(pa.float64()))],
                                             [*batch.schema.names, "expected_grade", "above"])

    return docs.mapInArrow(run, schema)
