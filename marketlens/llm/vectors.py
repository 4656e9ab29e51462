"""Find near-duplicate embeddings with learned binary codes and multi-index Hamming tables.

Iterative quantisation learns a rotation of the principal components whose signs
lose little; cutting each direction at its median balances the bits.  Several tables
index subsets of the bits.  Vectors that agree on a table's bits meet in one of its
cells and are compared there by the cosine of the original vectors, so codes decide
only who is compared.  The number of tables follows from the chance that two vectors at
the threshold's angle agree on one bit, for the recall asked for.

Equal vectors are compared once for all copies.  Cells larger than a block are
compared block by block in separate tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import flat
from marketlens.operators.graph import connected_components
from marketlens.session import cut_lineage

MOST_BITS = 64


class Quantiser:
    """Balanced binary codes by iterative quantisation."""

    def __init__(self, sample: np.ndarray, rounds: int = 50):
        self.centre = sample.mean(axis=0)
        centred = sample - self.centre
        _, directions = np.linalg.eigh(centred.T @ centred)
        self.directions = directions[:, ::-1][:, :MOST_BITS]
        self.bits = self.directions.shape[1]
        values = centred @ self.directions
        rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(self.bits, self.bits)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(values.T @ np.where(values @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        self.directions = self.directions @ rotation
        self.middle = np.median(centred @ self.directions, axis=0)

    def codes(self, unit: np.ndarray) -> np.ndarray:
        bits = (unit - self.centre) @ self.directions > self.middle
        return (bits.astype(np.uint64) << np.arange(self.bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def table_masks(bits: int, rows: int, cosine: float, recall: float) -> np.ndarray:
    """The bits that each table compares; larger inputs get more bits a table, and so more tables."""
    own = min(bits, max(8, min(20, math.ceil(math.log2(max(rows, 2) / 64)))))
    agree = (1 - math.acos(min(cosine, 1.0)) / math.pi) ** own
    tables = max(1, math.ceil(math.log(1 - recall) / math.log(1 - agree))) if agree < 1 else 1
    chosen = np.random.default_rng(11)
    order = np.concatenate([chosen.permutation(bits) for _ in range(-(-tables * own // bits) + 1)])
    return np.array([sum(1 << int(b) for b in set(order[t * own:(t + 1) * own].tolist())) for t in range(tables)], np.uint64)


def _units(column: pa.Array, width: int) -> np.ndarray:
    """Unit vectors of packed doubles, cut or filled with zeros to ``width``."""
    out = np.zeros((len(column), width))
    for i, x in enumerate(column):
        values = np.frombuffer(x.as_buffer(), np.float64)[:width]
        out[i, :len(values)] = values
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-300)


def _pack_vectors(batches):
    """Vectors as packed doubles of length one; null where nothing can be compared."""
    for batch in batches:
        packed = []
        for values in batch.column("vector").to_pylist():
            x = np.array(values if values and None not in values else [], np.float64)
            largest = np.abs(x).max() if len(x) else 0.0
            ok = np.isfinite(largest) and largest > 0
            x = x / largest if ok else x  # keeps the norm finite
            packed.append((x / np.linalg.norm(x)).tobytes() if ok else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(packed, pa.binary())],
                                         ["vec_id", "label", "vector"])


def _encode(quantiser: Quantiser, masks: np.ndarray):
    """One row for each table that a vector is in, with its cell."""

    def run(batches):
        for batch in batches:
            codes = quantiser.codes(_units(batch.column("vector"), len(quantiser.centre)))
            label = flat.mix(batch.column("group").to_numpy().view(np.uint64))
            for t, mask in enumerate(masks):
                cell = flat.mix(label + flat.mix((codes & mask) + flat.mix(np.array([t]))))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("group"), batch.column("copies"), batch.column("vector"), pa.array(codes.view(np.int64)),
                     pa.array(np.full(len(codes), t, np.int32)), pa.array(cell.view(np.int64))],
                    ["node", "group", "copies", "vector", "code", "place", "cell"])

    return run


def _least_labels(linked: np.ndarray) -> np.ndarray:
    """Least index reachable from each row of a symmetric link matrix."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label[None], len(label)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(masks: np.ndarray, cosine: float):
    """Links found in each cell: how many each vector has, and enough of them to join what is connected."""

    def run(table: pa.Table) -> pa.Table:
        task, node, group, copies, code, place, side = (
            table.column(c).to_numpy() for c in ("task", "node", "group", "copies", "code", "place", "side"))
        vectors = [np.frombuffer(x.as_buffer(), np.float64) for c in table.column("vector").chunks for x in c]
        code = code.view(np.uint64)
        order = np.argsort(task, kind="stable")
        nodes, others, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for rows in np.split(order, np.flatnonzero(np.diff(task[order])) + 1):
            if len(rows) < 2:
                continue
            same = (group[rows][:, None] == group[rows][None]) & (place[rows][:, None] == place[rows][None])
            if same.all():
                unit = np.stack([vectors[r] for r in rows])
            else:  # hashes of two cells met; lengths may differ
                width = max(len(vectors[r]) for r in rows)
                unit = np.stack([np.pad(vectors[r], (0, width - len(vectors[r]))) for r in rows])
            linked = (unit @ unit.T >= cosine) & same
            np.fill_diagonal(linked, False)
            if side[rows].any():  # two blocks of a large cell: only pairs across them
                linked &= side[rows][:, None] != side[rows][None]
            apart = code[rows][:, None] ^ code[rows][None]
            for mask in masks[:place[rows[0]]]:  # met before, in an earlier table
                linked &= (apart & mask) != 0
            if not linked.any():
                continue
            least = _least_labels(linked)
            some = linked.any(axis=1)
            nodes.append(node[rows][some])
            others.append(node[rows][least][some])
            counts.append((linked @ copies[rows])[some])
        return pa.table({"node": np.concatenate(nodes), "other": np.concatenate(others), "n": np.concatenate(counts)})

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, recall: float = 0.99, sample_rows: int = 20_000,
                           block: int = 512) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    ``vectors`` has ``vec_id`` (unique), ``embedding`` and ``label``; other columns
    are ignored.  Returns one row for each input row: ``vec_id``, ``n_links`` (other vectors
    linked directly, copies counted), ``component_id`` (least ``vec_id`` reachable) and
    ``kept`` (it is the component's least).  Vectors that are null, empty or zero, hold null
    or non-finite components, or have no label or ``vec_id`` link with nothing; neither do vectors of
    different lengths.  Every link returned holds exactly; ``recall`` is the expected
    share of pairs at the threshold that are found, and closer pairs are found more often.

    The rotation is learned from at most ``sample_rows`` vectors, chosen by a hash
    of their contents; all vectors are indexed.
    """
    packed = cut_lineage(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                       F.col("embedding").cast("array<double>").alias("vector"))
        .mapInArrow(_pack_vectors, "vec_id long, label string, vector binary"), "vectors")
    usable = packed.filter("vec_id is not null and label is not null and vector is not null")
    # Only vectors of one label and length are compared: both are in the group.
    usable = usable.withColumn("group", F.xxhash64("label", F.octet_length("vector")))
    distinct = cut_lineage(usable.groupBy("group", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                           "distinct_vectors")
    rows = distinct.count()
    alone = packed.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not rows:
        return alone.withColumn("kept", F.lit(True))
    sample = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(sample_rows).toArrow().column(0).combine_chunks()
    width = max(len(x.as_buffer()) for x in sample) // 8
    quantiser = Quantiser(_units(sample, width))
    masks = table_masks(quantiser.bits, rows, cosine, recall)

    cells = distinct.mapInArrow(_encode(quantiser, masks), "node long, group long, copies long, vector binary, code long, place int, cell long")
    large = (distinct.drop("vector").join(cells.select("node", "cell"), "node").groupBy("cell").agg(F.count("*").alias("n"))
             .filter(F.col("n") > block).select("cell", F.ceil(F.col("n") / block).alias("blocks")))
    cells = cells.join(large, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    cells = (cells.withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("task", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")))
             .withColumn("side", F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)))
    buckets = max(512, rows * len(masks) // 20_000)
    found = cut_lineage(cells.withColumn("bucket", F.pmod("task", F.lit(buckets)))
                        .select("bucket", "task", "node", "group", "copies", "vector", "code", "place", "side")
                        .groupBy("bucket").applyInArrow(_compare(masks, cosine), "node long, other long, n long"), "vector_links")
    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = connected_components(distinct.select("node"), found.select(F.col("node").alias("src"), F.col("other").alias("dst")))
    nodes = distinct.join(links, "node", "left").join(groups, "node")
    known = usable.join(nodes, ["group", "vector"]).select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id"))
    rest = packed.filter("vec_id is null or label is null or vector is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return known.unionByName(rest).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
