"""Remove long passages that occur more than once, with a logarithmic family of suffix arrays.

Indexing every suffix of a corpus would cost many times its size, so each document
contributes the suffixes at chosen places only.  For matches of ``length`` bytes the
places are minimisers: of all strings of half that length inside a window of
``length`` bytes, the one with the least hash, leftmost if tied.  Equal windows choose
the same string, so a repeated passage meets itself at one of these suffixes.

Suffixes are ordered by the hash of their first half-window; only equality matters for
matches of a fixed length, so any fixed order will do.  Spark deals them to buckets by
that hash.  Each bucket receives one sorted array per batch of documents, merge-scans
it against the levels it holds, and merges levels of similar size, as in a
logarithmic-method index.  Suffixes whose surroundings match whole are settled there; for
those that match in part, every window is then compared by its own hash.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import flat
from marketlens.llm.exchange import bucket_count, bucket_of, pack, packed_schema, unpack
from marketlens.session import cut_lineage

FACTOR = flat.VALUE
INVERSE = pow(int(flat.BASE), -1, 1 << 64)
#: Runs of one suffix key beyond this many are compared by window, so that no task gets them all.
CROWD = 256
#: Neighbouring windows of a crowd that are compared in one place, so that a repeated stretch stays in few pieces.
CROWD_WINDOWS = 32
#: Arriving suffixes are gathered to arrays of this size before they are scanned against the levels.
LEAST_ARRAY = 1 << 16
#: Text that a task hashes at once; every byte takes some hundred bytes of memory meanwhile.
SLICE_BYTES = 1 << 19
#: Suffixes or windows that a task gathers before it sends them.
SENT_AT_ONCE = 1 << 16


class Hashes:
    """Hashes of any substring of a flat text, from prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(FACTOR[data] * flat.powers(int(flat.BASE), len(data)), out=self.sums[1:])
        self.back = flat.powers(INVERSE, len(data) + 1)

    def of(self, start, end) -> np.ndarray:
        return flat.mix((self.sums[end] - self.sums[start]) * self.back[start])

    def all(self, length: int) -> np.ndarray:
        """Hashes of the substrings of one length, at every start."""
        n = len(self.sums) - length
        return flat.mix((self.sums[length:] - self.sums[:n]) * self.back[:n]) if n > 0 else np.zeros(0, np.uint64)


def _window_minima(x: np.ndarray, width: int) -> np.ndarray:
    """Least value of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int):
    """Chosen suffixes and the windows they stand for.

    Returns, per suffix: its hash, a hash of all its windows together, its
    document, the start of its first window in the document, and the number of windows.
    """
    half = length // 2
    hashes = Hashes(data)
    keys = hashes.all(half)
    width = length - half + 1
    if len(keys) < width:
        return [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 3
    bits = np.uint64(max(len(keys).bit_length(), 1))
    best = _window_minima((keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64), width)
    place = (best & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.arange(len(place))
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
    inside = start + length <= offsets[doc + 1]
    start, place, doc = start[inside], place[inside], doc[inside]
    if not len(start):
        return [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)] * 3
    first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (doc[1:] != doc[:-1])))
    count = np.diff(np.append(first, len(start)))
    begin = start[first]
    whole = hashes.of(begin, begin + count - 1 + length) + count.astype(np.uint64)
    return keys[place[first]], whole, doc[first], begin - offsets[doc[first]], count


RUN = np.dtype([("key", "<u8"), ("whole", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("count", "<i2"), ("twice", "?")])


class SuffixLevels:
    """A family of sorted suffix arrays whose sizes grow geometrically.

    ``add`` scans a new array against every level and marks, on both sides, the
    suffixes whose surroundings match whole (``twice``).
    """

    def __init__(self):
        self.levels: list[np.ndarray] = []

    @staticmethod
    def _sorted(runs: np.ndarray) -> np.ndarray:
        runs = runs[np.lexsort((runs["whole"], runs["key"]))]
        same = (runs["whole"][1:] == runs["whole"][:-1]) & (runs["key"][1:] == runs["key"][:-1])
        runs["twice"][1:] |= same
        runs["twice"][:-1] |= same
        return runs

    @staticmethod
    def _scan(a: np.ndarray, b: np.ndarray) -> None:
        for x, y in ((a, b), (b, a)):
            x_id, y_id = x["key"] ^ flat.mix(x["whole"]), np.sort(y["key"] ^ flat.mix(y["whole"]))
            at = np.minimum(np.searchsorted(y_id, x_id), len(y) - 1)
            x["twice"] |= y_id[at] == x_id

    def add(self, runs: np.ndarray) -> None:
        if not len(runs):
            return
        new = self._sorted(runs)
        for level in self.levels:
            self._scan(new, level)
        self.levels.append(new)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self.levels[-2:] = [self._sorted(np.concatenate(self.levels[-2:]))]

    def all(self) -> np.ndarray:
        return self._sorted(np.concatenate(self.levels)) if self.levels else np.zeros(0, RUN)


def _home(key: np.ndarray) -> np.ndarray:
    """Where a suffix goes.  Chosen suffixes have the least hashes of their windows, which alone would crowd the first buckets."""
    return flat.mix(key + np.uint64(1))


def _send_suffixes(length: int, buckets: int):
    """Pack a task's suffixes by bucket, some at a time.  Of those that match whole among them, one goes to the
    bucket of its key; the others are settled and go anywhere."""

    def send(held):
        runs = SuffixLevels._sorted(np.concatenate(held))
        copy = np.append(False, (runs["whole"][1:] == runs["whole"][:-1]) & (runs["key"][1:] == runs["key"][:-1]))
        spread = flat.mix(runs["doc"].astype(np.uint64) + np.uint64(99) * runs["start"].astype(np.uint64))
        return pack(bucket_of(np.where(copy, spread, _home(runs["key"])), buckets), runs=runs, settled=copy)

    def run(batches):
        held, size = [], 0
        for batch in flat.slices(batches, most_bytes=SLICE_BYTES):
            key, whole, doc, start, count = anchors(*flat.flatten(batch.column("text")), length)
            runs = np.zeros(len(key), RUN)
            ids = batch.column("doc").to_numpy()
            for name, values in (("key", key), ("whole", whole), ("doc", ids[doc]), ("start", start), ("count", count)):
                runs[name] = values
            held.append(runs)
            size += len(runs)
            if size >= SENT_AT_ONCE:
                yield send(held)
                held, size = [], 0
        if size:
            yield send(held)

    return run


FOUND = "doc long, start int, count int, key long, state int"


def _match_suffixes(table: pa.Table) -> pa.Table:
    """Index a bucket batch by batch.  State 0: all windows repeat; 1: to be compared; 2: so too, in a crowd."""
    index, done, arrived, size = SuffixLevels(), [], [np.zeros(0, RUN)], 0
    for runs, settled in zip(table.column("runs"), table.column("settled")):
        runs = np.frombuffer(runs.as_buffer(), RUN)
        settled = np.frombuffer(settled.as_buffer(), bool)
        done.append(runs[settled])
        arrived.append(runs[~settled])
        size += len(arrived[-1])
        if size >= LEAST_ARRAY:
            index.add(np.concatenate(arrived))
            arrived, size = [np.zeros(0, RUN)], 0
    index.add(np.concatenate(arrived))
    runs = index.all()
    new_key = np.append(True, runs["key"][1:] != runs["key"][:-1])[:len(runs)]
    new_whole = new_key | np.append(True, runs["whole"][1:] != runs["whole"][:-1])[:len(runs)]
    group = np.cumsum(new_key) - 1
    kinds = np.bincount(group, weights=new_whole) if len(runs) else np.zeros(0)
    kinds = kinds[group]
    settled = runs["twice"]
    compare = new_whole & (kinds > 1)  # one of each kind stands for its copies
    runs = np.concatenate([*done, runs[settled], runs[compare]])
    state = np.zeros(len(runs), np.int32)
    state[len(runs) - int(compare.sum()):] = np.where(kinds[compare] > CROWD, 2, 1)
    return pa.table({"doc": runs["doc"], "start": runs["start"], "count": runs["count"].astype(np.int32),
                     "key": runs["key"].view(np.int64), "state": state})


WINDOW = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("start", "<i4")])


def _send_windows(length: int, buckets: int):
    """For suffixes that match in part: their surroundings, or in a crowd the hash of each window."""
    schema = pa.schema([("bucket", pa.int64()), ("doc", pa.int64()), ("start", pa.int32()), ("text", pa.binary()),
                        ("windows", pa.binary())])

    def send(crowd, homes):
        sent = pack(bucket_of(np.concatenate(homes), buckets), windows=np.concatenate(crowd))
        nothing = sent.num_rows
        return flat.as_table(schema, sent.column("bucket"), pa.nulls(nothing, pa.int64()), pa.nulls(nothing, pa.int32()),
                             pa.nulls(nothing, pa.binary()), sent.column("windows"))

    def run(batches):
        crowd, homes, size = [], [], 0
        for batch in flat.slices(batches, most_bytes=SLICE_BYTES):
            docs, texts, runs = batch.column("doc").to_pylist(), batch.column("text"), batch.column("runs")
            rows = ([], [], [], [])
            for i, doc in enumerate(docs):
                text = texts[i].as_buffer()
                own = runs[i].values.flatten()
                for start, count, key, state in zip(*(x.to_numpy(zero_copy_only=False) for x in own)):
                    around = text[int(start):int(start) + int(count) - 1 + length]
                    if state == 1:
                        for values, x in zip(rows, (int(bucket_of(_home(np.array([key]).view(np.uint64)), buckets)[0]), doc, start,
                                                    around.to_pybytes())):
                            values.append(x)
                    else:
                        hashes = Hashes(np.frombuffer(around, np.uint8))
                        windows = np.zeros(count, WINDOW)
                        windows["hash"] = hashes.all(length)
                        windows["doc"], windows["start"] = doc, start + np.arange(count)
                        crowd.append(windows)
                        size += len(windows)
                        # Equal windows hold the chosen suffix at the same place.
                        suffix = np.array([key]).view(np.uint64)
                        place = np.flatnonzero(hashes.all(length // 2) == suffix)[0] - np.arange(count)
                        homes.append(flat.mix(suffix + (place // CROWD_WINDOWS).astype(np.uint64)))
            yield flat.as_table(schema, *(pa.array(x, t) for x, t in zip(rows, schema.types)), pa.nulls(len(rows[0]), pa.binary()))
            if size >= SENT_AT_ONCE:
                yield send(crowd, homes)
                crowd, homes, size = [], [], 0
        if crowd:
            yield send(crowd, homes)

    return run


def _match_windows(length: int):
    """Windows that occur more than once, as runs of neighbouring starts."""

    def run(table: pa.Table) -> pa.Table:
        held = [unpack(table, "windows", WINDOW)]
        alone = table.filter(pa.compute.is_valid(table.column("doc")))
        for part in flat.slices(alone.to_batches(), most_bytes=SLICE_BYTES, most_rows=1 << 20):
            data, offsets = flat.flatten(part.column("text"))
            hashes = Hashes(data).all(length)
            begin = np.arange(len(hashes))
            row = np.repeat(np.arange(part.num_rows), np.diff(offsets))[:len(hashes)]
            inside = begin + length <= offsets[row + 1]
            row, begin = row[inside], begin[inside]
            windows = np.zeros(len(begin), WINDOW)
            windows["hash"] = hashes[inside]
            windows["doc"] = part.column("doc").to_numpy()[row]
            windows["start"] = part.column("start").to_numpy()[row] + begin - offsets[row]
            held.append(windows)
        windows = np.concatenate(held)
        # The same window may come with two neighbouring suffixes only once: each window has one suffix.
        _, place, times = np.unique(windows["hash"], return_inverse=True, return_counts=True)
        windows = windows[times[place] > 1]
        windows = windows[np.lexsort((windows["start"], windows["doc"]))]
        doc, start = windows["doc"], windows["start"]
        first = np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1))[:len(doc)]
        begins = np.flatnonzero(first)
        return pa.table({"doc": doc[begins], "start": start[begins],
                         "count": np.diff(np.append(begins, len(doc))).astype(np.int32)})

    return run


def _cut(length: int):
    """Remove the found runs from each text."""

    def run(batches):
        for batch in flat.slices(batches):
            kept, removed, spans, digest = [], [], [], []
            texts, runs = batch.column("text"), batch.column("runs")
            for i in range(batch.num_rows):
                text = texts[i].as_buffer() if texts[i].is_valid else b""
                if runs[i].is_valid:
                    start, count = (x.to_numpy(zero_copy_only=False) for x in runs[i].values.flatten())
                    depth = np.zeros(len(text) + 1, np.int32)
                    np.add.at(depth, start, 1)
                    np.add.at(depth, start + count - 1 + length, -1)
                    gone = np.cumsum(depth[:-1]) > 0
                    left = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    spans.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                else:
                    left = bytes(text)
                    spans.append(0)
                kept.append(left if texts[i].is_valid else None)
                removed.append(len(text) - len(left))
                digest.append(hashlib.sha256(left).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(digest)], ["doc", "kept_bytes", "n_removed", "n_spans", "kept_sha256"])

    return run


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Texts are UTF-8
    bytes and matches stay within a document.  All occurrences go, the first
    included; overlapping ones too; all are judged on the input.  Returns one row for each
    input row: ``doc_id``, ``kept_bytes`` (what is left; null for a null text), ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs) and ``kept_sha256``.  Null and empty texts have 0
    bytes, texts shorter than ``length`` stay whole.  ``doc_id`` must be unique where not
    null; rows without one are left as they are and are not compared.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), F.col("text").cast("binary").alias("text"))
    buckets = bucket_count(docs)
    runs = cut_lineage(
        docs.filter("doc is not null").mapInArrow(_send_suffixes(length, buckets), packed_schema(["runs", "settled"]))
        .groupBy("bucket").applyInArrow(_match_suffixes, FOUND), "repeated_suffixes")
    partly = (runs.filter("state > 0").groupBy("doc")
              .agg(F.collect_list(F.struct("start", "count", "key", "state")).alias("runs")))
    windows = (docs.join(partly, "doc").select("doc", "text", "runs")
               .mapInArrow(_send_windows(length, buckets), "bucket long, doc long, start int, text binary, windows binary")
               .groupBy("bucket").applyInArrow(_match_windows(length), "doc long, start int, count int"))
    found = (runs.filter("state = 0").select("doc", "start", "count").unionByName(windows)
             .groupBy("doc").agg(F.collect_list(F.struct("start", "count")).alias("runs")))
    cut = docs.join(found, "doc", "left").select("doc", "text", "runs").mapInArrow(
        _cut(length), "doc long, kept_bytes binary, n_removed long, n_spans long, kept_sha256 string")
    return cut.select(F.col("doc").alias("doc_id"), "kept_bytes",
                      (F.coalesce(F.octet_length("kept_bytes"), F.lit(0)) + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")
