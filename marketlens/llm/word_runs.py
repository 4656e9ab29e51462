"""Stretches of a text that repeat the same few words over and over, found on its compressed form.

The words of many texts are compressed together by Re-Pair: the pair of neighbours that occurs most
often becomes one symbol, then the next, until no pair occurs twice.  A repetition then crosses the boundary between the
two halves of some symbol, or one that is left between symbols.  So each boundary is looked at once,
however often its symbol occurs; what it finds is copied to all places of the symbol, and parts of
longer repetitions are merged into them.  Pairs that do not compete for a word are replaced in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import flat

SLICE_BYTES = 2 << 20
LEAST_WORDS = 6
LEAST_TIMES = 4
#: Periods from one of these lengths to the next are looked for by the recurrence of as many words.
STEP = 4


def compress(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Boundaries left by Re-Pair over texts of word numbers.

    Returns for each boundary its place and the first and last word of the symbol (or text) that it lies in,
    taken at the symbol's first occurrence; the number of symbols, which come first; and all occurrences of the
    symbols as (symbol, place), by symbol.
    """
    n = len(words)
    symbol, at, size = words.astype(np.int64), np.arange(n), np.ones(n, np.int64)
    joined = np.ones(n, bool)
    joined[bounds[1:][bounds[1:] > 0] - 1] = False
    rules, occurrences, left, known, names = [], [], [], 0, int(words.max(initial=0)) + 1
    while joined.any():
        pair = np.flatnonzero(joined)
        kinds, kind, times = np.unique(symbol[pair] * names + symbol[pair + 1], return_inverse=True, return_counts=True)
        single = times[kind] < 2
        joined[pair[single]] = False
        left.append(at[pair[single] + 1])
        pair, kind = pair[~single], kind[~single]
        if not len(pair):
            break
        # The pair that occurs more often wins a word that two pairs claim; a hash settles ties alike everywhere.
        rank = np.empty(len(kinds), np.int64)
        rank[np.lexsort((flat.mix(kinds), times))] = np.arange(len(kinds))
        rank = rank[kind]
        touches = np.append(False, np.diff(pair) == 1)
        before = np.where(touches, np.append(-1, rank[:-1]), -1)
        after = np.where(np.append(touches[1:], False), np.append(rank[1:], -1), -1)
        place = np.arange(len(pair))
        run = np.maximum.accumulate(np.where(before != rank, place, 0))
        chosen = (before <= rank) & (after <= rank) & ((place - run) % 2 == 0)
        pair, kind = pair[chosen], kind[chosen]
        _, first, rule = np.unique(kind, return_index=True, return_inverse=True)
        size[pair] += size[pair + 1]
        whole = pair[first]
        rules.append(np.stack([at[whole + 1], at[whole], at[whole] + size[whole]]))
        occurrences.append(np.stack([rule + known, at[pair]]))
        symbol[pair] = names + rule
        joined[pair] = joined[pair + 1]
        known, names = known + len(first), names + len(first)
        stays = np.ones(len(symbol), bool)
        stays[pair + 1] = False
        symbol, at, size, joined = symbol[stays], at[stays], size[stays], joined[stays]
        stays = joined | np.append(False, joined[:-1])
        symbol, at, size, joined = symbol[stays], at[stays], size[stays], joined[stays]
    place = np.concatenate([*left, np.zeros(0, np.int64)])
    text = np.searchsorted(bounds, place, "right")
    rules.append(np.stack([place, bounds[text - 1], bounds[np.minimum(text, len(bounds) - 1)]]))
    used = np.concatenate([*occurrences, np.zeros((2, 0), np.int64)], axis=1)
    return np.concatenate(rules, axis=1), known, *used[:, np.argsort(used[0], kind="stable")]


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading items of two arrays are equal."""
    at, size, end = 0, 64, min(len(a), len(b))
    while at < end:
        differ = np.flatnonzero(a[at:min(at + size, end)] != b[at:min(at + size, end)])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, 2 * size
    return end


def crossing_runs(words: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Repetitions across the given boundaries, cut to their symbols: (boundary, start, end, period) by column.

    One of LEAST_TIMES periods or more has two whole periods on one side of a boundary.  So the words next to it
    recur one period away, which gives the periods to try.
    """
    n = len(words)
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    power = flat.powers(int(flat.BASE), n + 1)
    inverse = flat.powers(pow(int(flat.BASE), -1, 1 << 64), n + 1)
    total = np.append(np.uint64(0), np.cumsum(hashes * power[:n]))
    text_key = flat.mix(text_end)
    found, length, places = [], 1, np.arange(n)
    edge, low, high = edges
    most = (high - low) // LEAST_TIMES
    while (most >= length).any():
        places = places[places + length <= text_end[places]]
        key = (total[places + length] - total[places]) * inverse[places] ^ text_key[places]
        order = np.argsort(key, kind="stable")
        new = np.append(True, np.diff(key[order]) != 0)[:len(order)]
        group = np.cumsum(new) - 1
        recurs = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        places, group = places[order][recurs], group[recurs]
        table, group_of = group * n + places, np.full(n + 1, -1)
        group_of[places] = group
        for side in (1, -1):
            anchor = edge if side == 1 else edge - length
            room = high - edge if side == 1 else edge - low
            longest = np.minimum(np.minimum(most, room // 2), STEP * length - 1)
            open_ = np.flatnonzero((longest >= length) & (group_of[np.clip(anchor, 0, n)] >= 0))
            least = np.full(len(open_), length)
            while len(open_):
                home = group_of[anchor[open_]] * n
                if side == 1:
                    at = np.searchsorted(table, home + anchor[open_] + least)
                else:
                    at = np.searchsorted(table, home + np.maximum(anchor[open_] - least, -1), "right") - 1
                other = table[np.clip(at, 0, len(table) - 1)] - home
                period = side * (other - anchor[open_])
                live = (at >= 0) & (at < len(table)) & (other >= 0) & (other < n) & (period >= least) & (period <= longest[open_])
                open_, period, least = open_[live], period[live], least[live]
                begin = edge[open_] if side == 1 else edge[open_] - 2 * period
                halves = total[begin + period] - total[begin], total[begin + 2 * period] - total[begin + period]
                least = period + 1
                for k in np.flatnonzero(halves[0] * power[period] == halves[1]).tolist():
                    b, q, start, lo, hi = open_[k], int(period[k]), int(begin[k]), int(low[open_[k]]), int(high[open_[k]])
                    end = start + q + agreement(words[start:hi - q], words[start + q:hi])
                    start -= agreement(words[lo:start][::-1], words[lo + q:start + q][::-1])
                    if end - start >= max(LEAST_WORDS, LEAST_TIMES * q) and start < edge[b] < end:
                        found.append((b, start, end, q))
                    # Another period as short as this would share too many words with it to differ.
                    least[k] = max(q + 1, (end - int(edge[b]) if side == 1 else int(edge[b]) - start) - q + 1)
        places = np.sort(places)
        length *= STEP
    return np.array(found, np.int64).reshape(-1, 4).T


def find_runs(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """All maximal repetitions in texts of hashed words: (start, end, period) by column, in order."""
    _, words = np.unique(hashes, return_inverse=True)
    edges, symbols, used, used_at = compress(words, bounds)
    wide = np.flatnonzero(edges[2] - edges[1] >= LEAST_WORDS)
    boundary, start, end, period = crossing_runs(words, hashes, bounds, edges[:, wide])
    boundary = wide[boundary]
    inner = boundary < symbols
    first = np.searchsorted(used, boundary[inner])
    times = np.searchsorted(used, boundary[inner], "right") - first
    copy = np.repeat(np.arange(len(times)), times)
    shift = used_at[np.arange(len(copy)) - np.repeat(np.cumsum(times) - times, times) + first[copy]] - edges[1][boundary[inner]][copy]
    start = np.concatenate([start[~inner], start[inner][copy] + shift])
    end = np.concatenate([end[~inner], end[inner][copy] + shift])
    period = np.concatenate([period[~inner], period[inner][copy]])
    # A repetition also repeats with each multiple of its period: the smallest counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    fresh = np.append(True, (np.diff(start) != 0) | (np.diff(end) != 0))[:len(start)]
    start, end, period = start[fresh], end[fresh], period[fresh]
    # Parts of a longer one with the same period go.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(end + period * (len(hashes) + 1))
    whole = np.append(True, (end + period * (len(hashes) + 1))[1:] > reach[:-1])[:len(start)]
    start, end, period = start[whole], end[whole], period[whole]
    return np.stack([start, end, period])[:, np.lexsort((period, start))]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in flat.slices(batches, most_bytes=SLICE_BYTES):
        data, offsets = flat.flatten(batch.column("text"))
        starts, _, bounds = flat.find_words(data, offsets)
        start, end, period = find_runs(flat.hash_words(data, starts), bounds)
        again = np.zeros(len(starts) + 1, np.int64)
        np.add.at(again, start + period, 1)
        np.add.at(again, end, -1)
        kept = np.cumsum(again[:-1]) == 0
        owner = np.searchsorted(bounds, start, "right") - 1
        run_bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1))
        whole, texts = data.tobytes(), []
        for row in range(batch.num_rows):
            words = whole[offsets[row]:offsets[row + 1]].split()
            if run_bounds[row] < run_bounds[row + 1]:
                words = [words[k] for k in np.flatnonzero(kept[bounds[row]:bounds[row + 1]]).tolist()]
            texts.append(b" ".join(words))
        runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - bounds[owner], end - start, period)], fields=list(RUN))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(run_bounds, pa.int32()), runs),
             pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Repeated stretches of every whole text, and the text with each of them cut to its first period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A run is a stretch of at least six words
    that repeats its first ``period`` words four times or more and cannot be extended; ``period`` is the smallest that
    fits.  Returns one row for each input row: ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from
    0, ``length`` and ``period`` in words; by start, then period) and ``collapsed`` (the words that no run
    repeats, joined by single spaces).  Null, empty and blank texts have no runs and an empty ``collapsed``.
    """
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _read_texts, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
        "runs array<struct<start: long, length: long, period: long>>, collapsed string")
