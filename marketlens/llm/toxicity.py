"""Toxicity by a support vector machine on a subsequence string kernel.

The kernel of two strings counts the subsequences they share, each weighted down for
every character it skips, so ``id-iot`` and ``idioot`` stay close to ``idiot`` and an
insult inside a longer word stays close to the bare one.  Landmarks are the word beginnings that set
toxic texts apart from clean ones; the Nystroem map turns kernel values to landmarks into
features of a linear machine.  It judges sentences: a text is as toxic as its worst one.
In training, a text's label goes to the sentence nearest to the landmarks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm import flat
from marketlens.llm.flat import LOWER

SUBSEQUENCE, DECAY = 3, 0.6
#: Longest stretch of a word that is compared, in bytes: a landmark and room for inserted characters.
REACH = 8
#: Kernel values below this count as nothing.
FLOOR = 0.15
#: Powers of a kernel are kernels; this one keeps faint likenesses to several landmarks from adding up to an insult.
POWER = 2
#: ASCII characters other than letters and digits, which may be strewn into a word.
IS_SIGN = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])
#: Likelihood ratio (chi-square) from which a beginning counts as tied to toxic texts; by luck one in some 100 million gets there.
EVIDENCE = 32
#: Text compared at once, in bytes; the numbers derived from it take some 70 times as much memory.
SLICE_BYTES = 1 << 20
SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Kernels of the beginnings of each row of ``a`` with those of the same row of ``b``: byte matrices filled with zeros.

    The result's entry [i, j] holds, for every row, the kernel of the first i + 1 and the first j + 1 bytes.
    """
    match = [[((a[:, i] == b[:, j]) & (a[:, i] > 0)) * np.float32(DECAY ** 2) for j in range(b.shape[1])] for i in range(a.shape[1])]
    level, zero = match, np.zeros(len(a), np.float32)
    for _ in range(SUBSEQUENCE - 1):
        sums = [[zero] * (b.shape[1] + 1)]
        for i in range(a.shape[1]):
            row = [zero]
            for j in range(b.shape[1]):
                row.append(level[i][j] + DECAY * (sums[i][j + 1] + row[j]) - DECAY ** 2 * sums[i][j])
            sums.append(row)
        level = [[match[i][j] * sums[i][j] for j in range(b.shape[1])] for i in range(a.shape[1])]
    return np.array(level).cumsum(axis=0).cumsum(axis=1)


def _letters(words: np.ndarray) -> np.ndarray:
    """The set of byte values (modulo 64) in each row."""
    bits = np.where(words > 0, np.uint64(1) << (words.astype(np.uint64) & np.uint64(63)), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


def similarities(stretches: np.ndarray, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a stretch and a landmark with a normalised kernel of at least FLOOR: rows, landmarks, the kernel to the power of POWER.

    What counts is the beginning of the stretch that comes nearest to the landmark.
    """
    have, order = _letters(stretches), np.argsort(stretches[:, 0], kind="stable")
    bounds = np.searchsorted(stretches[order, 0], np.arange(257))
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    self_kernel = np.full((REACH, len(stretches)), np.nan, np.float32)
    for k, landmark in enumerate(landmarks):
        needed = _letters(landmark[None])
        # The nearest stretch begins with the landmark's first letter, or its second if the first was changed.
        rows = np.concatenate([order[bounds[c]:bounds[c + 1]] for c in {int(x) for x in landmark[:2]}])
        # One that lacks two or more of a landmark's letters shares too few subsequences.
        rows = rows[np.bitwise_count(have[rows] & needed) + 1 >= np.bitwise_count(needed)]
        if not len(rows):
            continue
        mark = landmark[None, :int((landmark > 0).sum())]
        value = subsequence_kernel(stretches[rows], np.broadcast_to(mark, (len(rows), mark.shape[1])))[:, -1]
        rows, value = rows[value[-1] > 0], value[:, value[-1] > 0]
        new = rows[np.isnan(self_kernel[0, rows])]
        if len(new):
            self_kernel[:, new] = np.diagonal(subsequence_kernel(stretches[new], stretches[new])).T
        own = subsequence_kernel(mark, mark)[-1, -1, 0]
        best = (value / np.sqrt(np.maximum(self_kernel[:, rows], 1e-12) * own)).max(axis=0)
        near = best >= FLOOR
        found.append((rows[near], np.full(int(near.sum()), k), best[near] ** POWER))
    return tuple(np.concatenate(x) for x in zip(*found))


def _words(batch: pa.RecordBatch):
    """Letters of the slice's distinct words and the word of each; each word's place among them, its document and its sentence."""
    data, offsets = flat.flatten(batch.column("text"))
    starts, ends, bounds = flat.find_words(data, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    if not len(starts):
        return np.zeros(0, np.uint8), starts, starts, doc, starts
    _, first, at = np.unique(flat.hash_words(data, starts, flat.VALUE_LOWER), return_index=True, return_inverse=True)
    lengths = (ends - starts)[first]
    owner = np.repeat(np.arange(len(first)), lengths)
    place = np.arange(len(owner)) + np.repeat(starts[first] - np.cumsum(lengths) + lengths, lengths)
    closes = np.isin(data[ends - 1], SENTENCE_ENDS)
    sentence = np.cumsum(np.append(False, closes[:-1]) | np.append(True, doc[1:] != doc[:-1])) - 1
    return LOWER[data[place]], owner, at, doc, sentence


def _stretches(letters: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """From every letter on, up to REACH bytes of its word as one number, the first byte lowest."""
    out, n = np.zeros(len(letters), np.uint64), len(letters)
    letters, owner = np.append(letters, np.zeros(REACH, np.uint8)), np.append(owner, np.full(REACH, -1))
    for k in range(REACH):
        out |= np.where(owner[k:n + k] == owner[:n], letters[k:n + k], 0).astype(np.uint64) << np.uint64(8 * k)
    return out


def _near_sentences(batch: pa.RecordBatch, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kernel values to all landmarks of each sentence that has any, and the document of each."""
    letters, owner, at, doc, sentence = _words(batch)
    # Words with signs in them are compared without these too.
    signs = IS_SIGN[letters]
    plain = ~signs & np.isin(owner, owner[signs])
    stretches = np.append(_stretches(letters, owner), _stretches(letters[plain], owner[plain]))
    owner = np.append(owner, owner[plain])
    keys, which = np.unique(stretches, return_inverse=True)
    rows, mark, value = similarities(keys.astype("<u8").view(np.uint8).reshape(-1, REACH), landmarks)
    if not len(rows):
        return np.zeros((0, len(landmarks))), np.zeros(0, np.int64)
    near, row = np.unique(rows, return_inverse=True)
    table = np.zeros((len(near), len(landmarks)), np.float32)
    table[row, mark] = value
    # From stretches to the words that have them, and on to sentences.
    place = np.full(len(keys), -1)
    place[near] = np.arange(len(near))
    held = np.flatnonzero(place[which] >= 0)
    held = held[np.argsort(owner[held], kind="stable")]
    word, first = np.unique(owner[held], return_index=True)
    table = np.maximum.reduceat(table[place[which[held]]], first, axis=0)
    place = np.full(at.max() + 1, -1)
    place[word] = np.arange(len(word))
    near = np.flatnonzero(place[at] >= 0)
    first = np.append(True, sentence[near][1:] != sentence[near][:-1])
    return np.maximum.reduceat(table[place[at[near]]], np.flatnonzero(first), axis=0), doc[near][first]


def _beginnings(letters: np.ndarray, owner: np.ndarray, words: int):
    """Of each distinct word without its signs: the first five bytes, the first four, and all if it has three; 0 if there are fewer."""
    plain = ~IS_SIGN[letters]
    letters, owner = letters[plain], owner[plain]
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    begin = np.zeros(words, np.uint64)
    begin[owner[first]] = _stretches(letters, owner)[first]
    for size in (4, 5):
        yield np.where(begin >= 1 << 8 * (size - 1), begin & np.uint64((1 << 8 * size) - 1), 0).astype(np.int64)
    yield np.where((begin >= 1 << 16) & (begin < 1 << 24), begin, 0).astype(np.int64)


def _count_beginnings(batches):
    """Word beginnings in each slice, with the toxic and clean texts that have them."""
    for batch in flat.slices(batches, most_bytes=SLICE_BYTES):
        letters, owner, at, doc, _ = _words(batch)
        if not len(at):
            continue
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)
        for keys in _beginnings(letters, owner, at.max() + 1):
            keys, place = np.unique(keys, return_inverse=True)
            which, who = np.divmod(np.unique(place[at] * batch.num_rows + doc), batch.num_rows)
            bad = np.bincount(which, weights=toxic[who] == 1, minlength=len(keys))
            every = np.bincount(which, minlength=len(keys))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(bad.astype(np.int64)), pa.array((every - bad).astype(np.int64))],
                                             ["word", "toxic", "clean"])


def _find_landmarks(sample: DataFrame, toxic: int, clean: int) -> list[bytes]:
    """Word beginnings that are tied to toxic texts beyond chance, the surest first.

    ``sample`` has this many toxic and clean texts.  Near copies of a text are no evidence of their own, so a
    beginning counts in as many toxic texts as there are different sentences around it.  Sentences with a
    surer landmark do not count, so harmless words beside an insult are not taken for one.
    """
    share = toxic / (toxic + clean)
    every = F.col("toxic") + F.col("clean")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / (every * share))
                    + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (every * (1 - share)))).otherwise(0.0))
    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (clean / toxic)
    counts = (sample.mapInArrow(_count_beginnings, "word long, toxic long, clean long").filter("word != 0").groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter("toxic > 0").filter(ratio > 4)
              .withColumn("evidence", evidence).filter(F.col("evidence") >= EVIDENCE).toArrow())
    likely = np.sort(counts["word"].to_numpy())
    if not len(likely):
        return []

    def around(batches):
        for batch in flat.slices(batches, most_bytes=SLICE_BYTES):
            letters, owner, at, _, sentence = _words(batch)
            if not len(at):
                continue
            data, offsets = flat.flatten(batch.column("text"))
            words = flat.hash_words(data, flat.find_words(data, offsets)[0], flat.VALUE_LOWER)
            first = np.flatnonzero(np.diff(sentence, prepend=-1))
            whole = np.add.reduceat(words, first).view(np.int64)
            for keys in _beginnings(letters, owner, at.max() + 1):
                here = np.flatnonzero(np.isin(keys, likely)[at])
                yield pa.RecordBatch.from_arrays([pa.array(keys[at[here]]), pa.array(whole[sentence[here]])], ["word", "sentence"])

    found = sample.filter("toxic = 1").mapInArrow(around, "word long, sentence long").distinct().toArrow()
    sentences: dict[int, set[int]] = {}
    for word, sentence in zip(found["word"].to_pylist(), found["sentence"].to_pylist()):
        sentences.setdefault(word, set()).add(sentence)
    chosen: list[bytes] = []
    explained: set[int] = set()
    for row in sorted(counts.to_pylist(), key=lambda r: (r["evidence"], r["word"]), reverse=True):
        bad, good = min(row["toxic"], len(sentences[row["word"]] - explained)), row["clean"]
        if bad <= share * (bad + good):
            continue
        value = 2 * (bad * np.log(bad / ((bad + good) * share)) + (good * np.log(good / ((bad + good) * (1 - share))) if good else 0))
        if value >= EVIDENCE:
            chosen.append(row["word"].to_bytes(8, "little").rstrip(b"\0"))
            explained |= sentences[row["word"]]
    return chosen


class StringKernelMachine:
    """Linear machine on Nystroem features, with its outputs turned into probabilities."""

    def __init__(self, landmarks: np.ndarray):
        self.landmarks = landmarks
        rows, which, value = similarities(landmarks, landmarks)
        gram = np.eye(len(landmarks))
        gram[rows, which] = value
        values, vectors = np.linalg.eigh((gram + gram.T) / 2)
        self.map = vectors / np.sqrt(np.maximum(values, 1e-2)) @ vectors.T
        self.weights, self.bias, self.slope, self.shift = np.zeros(len(landmarks)), 0.0, 1.0, 0.0

    def outputs(self, kernels: np.ndarray) -> np.ndarray:
        return kernels @ self.map @ self.weights + self.bias

    def probability(self, outputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * outputs + self.shift, -30, 30)))

    def fit(self, kernels: np.ndarray, toxic: np.ndarray, penalty: float = 1e-3, steps: int = 60) -> None:
        """Newton steps on the squared hinge loss, then logistic calibration of the outputs."""
        x = np.column_stack([kernels @ self.map, np.ones(len(kernels))])
        y = np.where(toxic, 1.0, -1.0)
        ridge = np.full(x.shape[1], penalty * len(x))
        ridge[-1] = 1e-6
        solution = np.zeros(x.shape[1])
        for _ in range(steps):
            active = y * (x @ solution) < 1
            new = np.linalg.solve(x[active].T @ x[active] + np.diag(ridge), x[active].T @ y[active])
            done, solution = np.allclose(new, solution, atol=1e-9), (new + solution) / 2 if _ > 30 else new
            if done:
                break
        self.weights, self.bias = solution[:-1], solution[-1]
        out = np.column_stack([x @ solution, np.ones(len(x))])
        target, line = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2)), np.array([1.0, 0.0])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(out @ line, -30, 30)))
            slope = out.T @ (p - target) + 1e-3 * line
            line = line - np.linalg.solve(out.T @ (out * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), slope)
        self.slope, self.shift = line


def train_toxicity(labelled: DataFrame, sample_rows: int = 10_000) -> StringKernelMachine | None:
    """Learn from texts with ``text`` and ``toxic`` (1 or 0; rows with other labels are left out).

    Fits on at most ``sample_rows`` distinct texts of each label, chosen by a hash of the text.  With one
    label only there is nothing to learn, and the result is None.
    """
    labelled = labelled.select(F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
    parts = [labelled.filter(F.col("toxic") == k).groupBy("text").agg(F.first("toxic").alias("toxic"))
             .orderBy(F.xxhash64("text"), "text").limit(sample_rows) for k in (1, 0)]
    sample = parts[0].unionByName(parts[1]).repartition(32).persist()
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        sample.unpersist()
        return None
    chosen = _find_landmarks(sample, sizes[1], sizes[0])
    if not chosen:
        sample.unpersist()
        return None
    machine = StringKernelMachine(np.frombuffer(b"".join(x.ljust(REACH, b"\0") for x in chosen), np.uint8).reshape(-1, REACH))
    landmarks = machine.landmarks

    def witnesses(batches):
        for batch in flat.slices(batches, most_bytes=SLICE_BYTES):
            kernels, doc = _near_sentences(batch, landmarks)
            out = np.zeros((batch.num_rows, len(landmarks)), np.float32)
            order = np.lexsort((kernels.sum(axis=1), kernels.max(axis=1, initial=0)))
            out[doc[order]] = kernels[order]  # the nearest sentence is written last
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([x.tobytes() for x in out], pa.binary())],
                                             ["toxic", "kernels"])

    rows = sample.mapInArrow(witnesses, "toxic int, kernels binary").toArrow()
    sample.unpersist()
    kernels = flat.flatten(rows.column("kernels"))[0].view(np.float32).reshape(-1, len(landmarks)).astype(float)
    machine.fit(kernels, rows.column("toxic").to_numpy() == 1)
    return machine


def score_toxicity(docs: DataFrame, machine: StringKernelMachine | None) -> DataFrame:
    """Add ``score`` (probability that a text is toxic) and ``predicted`` (1 from 0.5 on) to ``docs``.

    Existing columns of these names are replaced; all others stay.  Null and empty texts, and
    all texts if there is no machine, get the score of a text without any likeness to a landmark.
    """
    docs = docs.drop("score", "predicted")
    if machine is None:
        return docs.withColumn("score", F.lit(0.0)).withColumn("predicted", F.lit(0))
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])

    def run(batches):
        for batch in flat.slices(batches, most_bytes=SLICE_BYTES):
            kernels, doc = _near_sentences(batch, machine.landmarks)
            worst = np.full(batch.num_rows, machine.bias)
            np.maximum.at(worst, doc, machine.outputs(kernels))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(machine.probability(worst))], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
