"""Texts of many documents as one flat byte array, so that numpy works on whole slices at once.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  Texts that are null count as empty.  Hashes have 64 bits
and depend on nothing but the bytes, so every task and run computes the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SLICE_ROWS = 4096


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256, dtype=np.uint8)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: A random odd number for each byte value; the second table ignores the case of A-Z.
VALUE = mix(_BYTES.astype(np.uint64) + np.uint64(1000)) | np.uint64(1)
VALUE_LOWER = VALUE[LOWER]
BASE = np.uint64(0x9E3779B97F4A7C15)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1), modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column, and where each row starts and the last one ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.binary())
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most_bytes: int = SLICE_BYTES,
           most_rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds few enough rows and bytes; a longer text stands alone.

    Arrow's memory that is free after a batch goes back to the system, since workers stay alive and share an executor.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = int(np.searchsorted(ends, before + most_bytes, "right"))
            upto = min(max(upto, at + 1), at + most_rows, batch.num_rows)
            yield batch.slice(at, upto - at)
            at = upto
        pa.default_memory_pool().release_unused()


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each document the number of words before it."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    word = ~IS_SPACE[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = word[edges]
    last[edges - 1] = word[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, value: np.ndarray = VALUE, skip: np.ndarray = IS_SPACE) -> np.ndarray:
    """One hash for each piece that begins at a start; bytes in ``skip``, such as the spaces after a word, do not count."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    data = data[starts[0]:]
    begin = starts - starts[0]
    lengths = np.diff(np.append(begin, len(data)))
    place = np.arange(len(data)) - np.repeat(begin, lengths)
    terms = np.where(skip, np.uint64(0), value)[data] * powers(int(BASE), int(lengths.max()))[place]
    return mix(np.add.reduceat(terms, begin))


def hash_shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, the document of each and its first word.

    A document with fewer words has one run, its whole sequence; one without words has none.
    """
    counts = np.diff(bounds)
    doc = np.repeat(np.arange(len(counts)), counts)
    end = np.repeat(bounds[1:], counts)
    place = np.arange(len(words))
    factor = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    total = np.zeros(len(words), np.uint64)
    for k in range(size):
        inside = place + k < end
        total[inside] += words[place[inside] + k] * factor[k]
    keep = (place + size <= end) | ((place == np.repeat(bounds[:-1], counts)) & (end - place < size))
    return mix(total[keep]), doc[keep], place[keep]


def as_table(schema: pa.Schema, *columns) -> pa.RecordBatch:
    """A record batch of numpy or Arrow columns, cast to the schema."""
    return pa.RecordBatch.from_arrays(
        [(c if isinstance(c, pa.Array) else pa.array(c)).cast(f.type) for c, f in zip(columns, schema)], schema=schema)
