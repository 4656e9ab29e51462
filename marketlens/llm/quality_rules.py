"""Quality rules combined by weak supervision.

Each rule looks at one statistic of a text and votes good, bad or not at all.  Nobody knows
the right answers, but rules that agree with the others more often than chance would have
it are the accurate ones: expectation-maximisation estimates how often every rule is right on good and
on bad texts from the votes alone.  A text is kept if the votes, weighted by accuracy,
make good quality likelier than not.  Only the counts of vote patterns reach the driver, at
most three to the number of rules.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import flat
from marketlens.session import cut_lineage

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
NEWLINE = np.arange(256) == 10
WINDOW_WORDS = 5
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_symbol_words", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Rules on one kind of fault come in pairs, since estimating accuracies takes rules that can agree.
#: A ratio, the most that speaks for a text (none: the rule never does), and the least that speaks against it.
RULES = {
    "symbols": ("n_symbols / n_words", None, 0.1),
    "marked_words": ("n_symbol_words / n_words", None, 0.05),
    "repeated_lines": ("n_dup_lines / n_lines", None, 0.3),
    "repeated_words": ("n_repeat_words / n_words", None, 0.15),
    "long_words": ("word_chars / n_words", 10.0, 15.0),
    "short_words": ("n_words / word_chars", 0.34, 0.5),
    "few_words": ("10 / n_words", 0.5, 1.0),
}


def text_statistics(batches):
    """Counts over each whole text; see ``judge_quality``."""
    for batch in flat.slices(batches):
        rows = batch.num_rows
        data, offsets = flat.flatten(batch.column("text"))
        starts, _, bounds = flat.find_words(data, offsets)
        owner = np.repeat(np.arange(rows), np.diff(offsets))
        counts = np.diff(bounds)

        def per_text(chosen):
            return np.bincount(owner[chosen], minlength=rows)

        chars = per_text(~flat.IS_SPACE[data] & ((data & 0xC0) != 0x80))
        marked = np.unique(np.searchsorted(starts, np.flatnonzero(SYMBOLS[data]), "right") - 1)
        # Lines start at a text's start and after each newline; those without a word do not count.
        begins = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
        begins = begins[begins < len(data)]
        has_word = np.diff(np.searchsorted(starts, np.append(begins, len(data)))) > 0
        lines, line_doc = flat.hash_words(data, begins, skip=NEWLINE)[has_word], owner[begins][has_word]
        distinct = np.unique(np.stack([line_doc.astype(np.uint64), lines]), axis=1)[0].astype(np.int64)
        n_lines = np.bincount(line_doc, minlength=rows)
        windows, doc, first = flat.hash_shingles(flat.hash_words(data, starts), bounds, WINDOW_WORDS)
        full = counts[doc] >= WINDOW_WORDS
        _, at, times = np.unique((doc[full].astype(np.uint64) << np.uint64(52)) | (windows[full] >> np.uint64(12)),
                                 return_inverse=True, return_counts=True)
        twice = first[full][times[at] > 1]
        depth = np.zeros(len(starts) + 1, np.int64)
        np.add.at(depth, twice, 1)
        np.add.at(depth, twice + WINDOW_WORDS, -1)
        repeated = np.bincount(np.repeat(np.arange(rows), counts)[np.cumsum(depth[:-1]) > 0], minlength=rows)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in (
                counts, chars, per_text(SYMBOLS[data]),
                np.bincount(np.repeat(np.arange(rows), counts)[marked], minlength=rows), n_lines, n_lines - np.bincount(distinct, minlength=rows), repeated))],
            ["doc_id", *STATISTICS])


def estimate_accuracies(votes: np.ndarray, texts: np.ndarray, good_share: float, rounds: int = 500) -> tuple[float, np.ndarray]:
    """How good and bad texts vote, from vote patterns (1, -1 or 0) and how many texts have each.

    ``good_share`` is the share of good texts to expect; votes alone cannot tell a rare fault from a rare merit.
    Returns the log odds of a good text before any vote, and for each rule what a vote of -1, 0 and
    1 adds to them; not to vote adds nothing, as a text rarely has more than one fault.  The start takes texts without a vote against them as good, which fixes the classes; a
    vote against a text never speaks for it.
    """
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    prior = np.array([0.02, 0.08, 0.9]), np.array([0.3, 0.2, 0.5])  # good, bad; as heavy as a few texts
    chance = np.where((votes < 0).any(axis=1), 0.1, 0.95)
    odds, adds = math.log(good_share / (1 - good_share)), np.zeros((votes.shape[1], 3))
    for _ in range(rounds):
        good, bad = texts * chance, texts * (1 - chance)
        rates = [(np.einsum("p,prv->rv", w, cast) + 5 * p) / (w.sum() + 5) for w, p in zip((good, bad), prior)]
        new = np.log(rates[0] / rates[1])
        new[:, 1] = 0
        new[:, 0], new[:, 2] = np.minimum(new[:, 0], 0), np.maximum(new[:, 2], 0)
        chance = 1 / (1 + np.exp(-np.clip(odds + np.einsum("prv,rv->p", cast, new), -30, 30)))
        if np.abs(new - adds).max() < 1e-9:
            break
        adds = new
    return odds, adds


def judge_quality(docs: DataFrame, good_share: float = 0.85) -> DataFrame:
    """Statistics, rule votes and the probability of good quality for every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row for each input
    row: ``doc_id``; ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` and
    ``n_symbol_words`` that hold one; ``n_lines`` with a
    word and ``n_dup_lines`` equal to an earlier one; ``n_repeat_words`` (words in
    five-word windows that the text holds twice or more); ``votes`` by rule; ``good`` (the posterior
    probability).  ``good_share`` is the share of good texts to expect.  Null, empty and blank texts have zeros, and only the rule on few words judges them.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    texts = docs.mapInArrow(text_statistics, "doc_id long, " + ", ".join(f"{s} long" for s in STATISTICS))
    votes = []
    for name, (ratio, fine, bad) in RULES.items():
        over, under = ratio.split(" / ")
        value = f"{over} / nullif({under}, 0)" if name != "few_words" else f"{over} / greatest({under}, 1)"
        votes.append(F.expr(f"case when {value} >= {bad} then -1 when {value} <= {fine or -1} then 1 else 0 end").alias(name))
    texts = cut_lineage(texts.withColumn("votes", F.struct(*votes)), "text_statistics")
    patterns = texts.groupBy("votes").agg(F.count("*").alias("texts")).collect()
    seen = np.array([list(p["votes"]) for p in patterns], float).reshape(-1, len(RULES))
    start, adds = estimate_accuracies(seen, np.array([p["texts"] for p in patterns], float), good_share)
    odds = F.lit(start)
    for name, (against, _, favour) in zip(RULES, adds.tolist()):
        vote = F.col("votes")[name]
        odds = odds + F.when(vote < 0, against).when(vote > 0, favour).otherwise(0.0)
    return texts.withColumn("good", 1 / (1 + F.exp(-odds)))
