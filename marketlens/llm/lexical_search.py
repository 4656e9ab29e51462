"""Ranked lexical search over an index stratified by document length.

A document's score depends on its length only through a whole number, its normaliser m.  Documents
with equal m form a stratum; its postings are kept by tf (how often the document holds the term), so
a search works out each impact once for a tf and not for every document.  The highest impacts that a
stratum can give bound its scores: strata that promise most are visited first, and one that cannot
reach an item's results any more is passed over.

Terms are unbroken runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased.  They
are told apart by 52-bit hashes.  Each task indexes and searches its own documents, so nothing but the
best documents of each task is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import flat
from marketlens.operators.windows import top_n_per_group
from marketlens.session import cut_lineage

_BYTE = np.arange(256)
_IN_TERM = (_BYTE >= 128) | ((_BYTE >= 48) & (_BYTE <= 57)) | ((flat.LOWER >= 97) & (flat.LOWER <= 122))
TERM_BYTES = np.where(_IN_TERM, flat.LOWER, 32).astype(np.uint8)

SLICE_BYTES = 2 << 20
#: Documents indexed together, and the most that one stored block of a stratum holds.
SEGMENT_DOCS = 16_384
SEGMENT_POSTINGS = 1 << 20
BLOCK_DOCS = 1024
STRATA = pa.schema([("m", pa.int64()), ("docs", pa.binary()), ("tf", pa.binary()), ("tf_end", pa.binary()),
                    ("term", pa.binary()), ("doc", pa.binary())])


@dataclass
class LexicalIndex:
    """Strata of all documents, the number of documents with a term, and of all their terms with repeats."""

    strata: DataFrame
    n_docs: int
    n_terms: int


@dataclass
class Items:
    """Searched items: distinct terms in order with their weights, and the items that hold each of them."""

    terms: np.ndarray
    weights: np.ndarray
    first: np.ndarray  # where a term's items begin in ``item``, and one end
    item: np.ndarray
    count: int


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of some texts, and for each text the number of terms before it."""
    data, offsets = flat.flatten(texts)
    data = TERM_BYTES[data]
    starts, _, bounds = flat.find_words(data, offsets)
    return flat.hash_words(data, starts) >> np.uint64(12), bounds


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with a term and terms in each slice."""
    for batch in flat.slices(batches, most_bytes=SLICE_BYTES):
        data, offsets = flat.flatten(batch.column("text"))
        counts = np.diff(flat.find_words(TERM_BYTES[data], offsets)[2])
        yield pa.RecordBatch.from_pydict({"docs": [int((counts > 0).sum())], "terms": [int(counts.sum())]})


def stratify(m: np.ndarray, docs: np.ndarray, term: np.ndarray, tf: np.ndarray, doc: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stored blocks of one segment: its documents by normaliser, the postings of each block by tf and term."""
    order = np.argsort(m, kind="stable")
    new_stratum = np.append(True, np.diff(m[order]) != 0)
    place = np.arange(len(m)) - np.maximum.accumulate(np.where(new_stratum, np.arange(len(m)), 0))
    begins = np.flatnonzero(place % BLOCK_DOCS == 0)
    block_of, place_of = np.empty(len(m), np.int64), np.empty(len(m), np.uint32)
    block_of[order] = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(m))))
    place_of[order] = place % BLOCK_DOCS
    block = block_of[doc]
    by_tf = np.lexsort((term, tf, block))
    block, term, tf, doc = block[by_tf], term[by_tf], tf[by_tf].astype(np.uint32), place_of[doc[by_tf]]
    ends = np.searchsorted(block, np.arange(len(begins) + 1))
    rows = []
    for k, (start, stop) in enumerate(zip(begins, np.append(begins[1:], len(m)))):
        low, high = ends[k], ends[k + 1]
        last = np.flatnonzero(np.append(np.diff(tf[low:high]) != 0, True))
        rows.append((int(m[order[start]]), docs[order[start:stop]].tobytes(), tf[low:high][last].tobytes(),
                     (last + 1).astype(np.uint32).tobytes(), term[low:high].tobytes(), doc[low:high].tobytes()))
    for at in range(0, len(rows), 256):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows[at:at + 256]), STRATA)], schema=STRATA)


def build_index(docs: DataFrame) -> LexicalIndex:
    """Index every whole text of ``docs`` (``doc_id`` and ``text``; other columns are ignored).

    Each row is a document of its own, also if its id or text occurs twice.  Texts that are null or hold no
    term, and rows without ``doc_id``, are no part of the collection.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    total = docs.select("text").mapInArrow(count_terms, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    n_docs, n_terms = total[0] or 0, total[1] or 0

    def index(batches):
        held, rows, size = [], 0, 0
        for batch in flat.slices(batches, most_bytes=SLICE_BYTES):
            terms, bounds = hash_terms(batch.column("text"))
            counts = np.diff(bounds)
            full = np.flatnonzero(counts)
            owner = np.repeat(np.arange(len(full)), counts[full]).astype(np.uint64)
            posting, tf = np.unique((owner << np.uint64(52)) | terms, return_counts=True)
            m = 50 + (50 * counts[full] * n_docs) // max(n_terms, 1)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[full]
            held.append((m, ids, posting & np.uint64((1 << 52) - 1), tf, (posting >> np.uint64(52)).astype(np.int64) + rows))
            rows, size = rows + len(full), size + len(posting)
            if rows >= SEGMENT_DOCS or size >= SEGMENT_POSTINGS:
                yield from stratify(*map(np.concatenate, zip(*held)))
                held, rows, size = [], 0, 0
        if rows:
            yield from stratify(*map(np.concatenate, zip(*held)))

    strata = docs.mapInArrow(index, "m long, docs binary, tf binary, tf_end binary, term binary, doc binary")
    return LexicalIndex(cut_lineage(strata, "lexical_index"), n_docs, n_terms)


def find_postings(column: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the postings of some terms in a column of blocks, the number of the term, and where blocks begin."""
    data, offsets = flat.flatten(column)
    held = np.ascontiguousarray(data).view(np.uint64)
    at = np.searchsorted(terms, held)
    found = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == held)
    return found, at[found], offsets // 8


def document_counts(index: LexicalIndex, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the given terms."""
    def count(batches):
        seen = np.zeros(len(terms), np.int64)
        for batch in batches:
            seen += np.bincount(find_postings(batch.column("term"), terms)[1], minlength=len(terms))
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["term", "docs"])

    out = np.zeros(len(terms), np.int64)
    for row in index.strata.select("term").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect():
        out[row.term] = row.docs
    return out


def best_of(item: np.ndarray, doc_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each item, equal ones by ascending document."""
    order = np.lexsort((doc_id, -score, item))
    item = item[order]
    first = np.searchsorted(item, item)
    keep = np.arange(len(item)) - first < k
    return item[keep], doc_id[order][keep], score[order][keep]


def search_blocks(batches: Iterator[pa.RecordBatch], items: Items, k: int) -> Iterator[pa.RecordBatch]:
    """The best documents of each item among the blocks that a task reads."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    floor = np.ones(items.count, np.int64)  # a score must reach it to count
    held_by = np.repeat(np.arange(len(items.terms)), np.diff(items.first))
    for batch in batches:
        at, term, begins = find_postings(batch.column("term"), items.terms)
        cuts = np.searchsorted(at, begins)
        ms = batch.column("m").to_pylist()
        tfs = [np.frombuffer(x, np.uint32).astype(np.int64) for x in batch.column("tf").to_pylist()]
        impacts = [1_000_000_000 * tf // (1000 * tf + 20 * m) for tf, m in zip(tfs, ms)]
        for b in sorted(range(len(ms)), key=lambda b: -impacts[b][-1]):
            low, high = cuts[b], cuts[b + 1]
            if low == high:
                continue
            tf_end = np.frombuffer(batch.column("tf_end")[b].as_py(), np.uint32)
            held = term[low:high]
            value = items.weights[held] * impacts[b][np.searchsorted(tf_end, at[low:high] - begins[b], "right")]
            highest = np.zeros(len(items.terms), np.int64)
            highest[held] = value  # postings are by ascending tf: the last one of a term stays
            bound = np.bincount(items.item, highest[held_by], items.count)
            open_items = bound >= floor
            live = open_items[items.item]
            if not live.any():
                continue
            item = items.item[live]
            first = np.searchsorted(held_by[live], np.arange(len(items.terms) + 1))
            times = np.diff(first)[held]
            posting = np.repeat(np.arange(len(held)), times)
            owner = item[np.arange(len(posting)) - np.repeat(np.cumsum(times) - times, times) + first[held][posting]]
            docs = np.frombuffer(batch.column("docs")[b].as_py(), np.int64)
            doc = np.frombuffer(batch.column("doc")[b].as_py(), np.uint32)[at[low:high] - begins[b]]
            # Sums stay far below 2**53, so doubles hold them exactly.
            score = np.bincount(owner * len(docs) + doc[posting], value[posting], items.count * len(docs)).astype(np.int64)
            good = np.flatnonzero(score >= np.repeat(floor, len(docs)))
            found.append((good // len(docs), docs[good % len(docs)], score[good]))
            if sum(len(x[0]) for x in found) > 2 * k * items.count:
                found = [best_of(*map(np.concatenate, zip(*found)), k)]
                last = np.flatnonzero(np.bincount(found[0][0], minlength=items.count) == k)
                floor[last] = found[0][2][np.searchsorted(found[0][0], last, "right") - 1]
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in best_of(*map(np.concatenate, zip(*found)), k)], ["item", "doc_id", "score"])


def search(index: LexicalIndex, queries: DataFrame, k: int = 50, items_at_once: int = 500) -> DataFrame:
    """The ``k`` highest-scoring documents of each item, all of those with a score if fewer.

    ``queries`` has ``item_id`` and ``text``; rows with the same ``item_id`` make up one item, whose distinct
    terms count once each.  With N documents, df of them holding a term, its weight w is the whole part of
    1000 ln((2N + 2) / (2 df + 1)); a document's score is the sum of w * (10**9 tf div (1000 tf + 20 m)).  Returns
    ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores are ranked by ascending ``doc_id``.
    Items without terms, or whose terms no document holds, have no rows.  The items are searched in blocks of about
    ``items_at_once``, each sent to all tasks; a block that is empty costs nothing.
    """
    def terms_of(batches):
        for batch in batches:
            terms, bounds = hash_terms(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(terms.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), lists], ["item_id", "terms"])

    id_type = queries.schema["item_id"].dataType.simpleString()
    asked = (queries.select("item_id", F.col("text").cast("binary").alias("text"))
             .mapInArrow(terms_of, f"item_id {id_type}, terms array<bigint>")
             .groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).filter("size(terms) > 0"))
    asked = cut_lineage(asked, "searched_items")
    blocks = math.ceil(asked.count() / items_at_once)
    hits = []
    for b in range(blocks):
        some = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()
        if not some:
            continue
        owner = np.repeat(np.arange(len(some)), [len(r.terms) for r in some])
        terms, number = np.unique(np.concatenate([np.array(r.terms, np.uint64) for r in some]), return_inverse=True)
        by_term = np.argsort(number, kind="stable")
        weights = np.array([math.floor(1000 * math.log((2 * index.n_docs + 2) / (2 * df + 1)))
                            for df in document_counts(index, terms).tolist()], np.int64)
        items = Items(terms, weights, np.searchsorted(number[by_term], np.arange(len(terms) + 1)), owner[by_term], len(some))
        best = index.strata.mapInArrow(lambda batches, items=items: search_blocks(batches, items, k), "item long, doc_id long, score long")
        names = queries.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(some)], f"item long, item_id {id_type}")
        ranked = top_n_per_group(best, ["item"], [F.col("score").desc(), F.col("doc_id")], k, "doc_id")
        hits.append(ranked.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    if not hits:
        return queries.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, hits)
