"""Score texts with an n-gram model learned from the same corpus, as a weighted backoff automaton.

The automaton has a state for the empty history and one for every word.  Reading a
word follows its arc from the present state if the pair was seen, else the failure
arc to the empty state first; the weights of the arcs passed add up to the text's log
probability.  With history h, word w and counts c, a seen pair's arc weighs
log10((c(h w) + strength * p(w)) / (c(h) + strength)), the failure arc of h
log10(strength / (c(h) + strength)), and the arc of w from the empty state log10(p(w)),
so all continuations of a history sum to one.

No task holds the whole automaton, which grows with the corpus.  Documents are dealt to
blocks; a block asks for the counts of its own words and pairs, gets them in its own
order, builds the part of the automaton that it can reach and runs its texts through it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import flat
from marketlens.llm.exchange import bucket_of, pack, unpack
from marketlens.session import cut_lineage

BLOCK_BYTES, BUCKET_BYTES = 4 << 20, 32 << 20
END = flat.mix(np.array([2027], np.uint64))[0]


def _tokens(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens and of each token with the one before it; each token's document; text starts.

    Every text ends in one end token.  Its first token has no pair.
    """
    data, offsets = flat.flatten(texts)
    starts, _, bounds = flat.find_words(data, offsets)
    ends = bounds[1:] + np.arange(len(bounds) - 1)
    tokens = np.zeros(len(starts) + len(bounds) - 1, np.uint64)
    is_end = np.zeros(len(tokens), bool)
    is_end[ends] = True
    tokens[is_end] = END
    tokens[~is_end] = flat.hash_words(data, starts, flat.VALUE_LOWER)
    first = np.zeros(len(tokens), bool)
    first[np.append(0, ends[:-1] + 1)[:len(ends)]] = True
    pairs = tokens.copy()
    pairs[1:] = flat.mix(tokens[:-1] * flat.BASE + tokens[1:])
    doc = np.cumsum(first) - 1
    return tokens, pairs, doc, first


def _block_keys(texts):
    """Sorted distinct words and pairs of a block, and where each token's are among them."""
    tokens, pairs, doc, first = _tokens(texts)
    words, word_at = np.unique(tokens, return_inverse=True)
    # Pair hashes keep 40 bits in a bucket, which with the bucket itself tells a corpus's pairs apart.
    seen, pair_at = np.unique(pairs[~first], return_inverse=True)
    return words, word_at, seen, pair_at, doc, first


def _texts(table: pa.Table) -> pa.Table:
    """A block's rows in a fixed order, so that a second pass finds the same keys."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _ask(buckets: int):
    """Training counts of a block's words and pairs, packed by bucket, zero where only held-out texts have them."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = _texts(table)
        words, word_at, pairs, pair_at, doc, first = _block_keys(table.column("text"))
        learn = ~table.column("held_out").to_numpy()[doc]
        word_n = np.bincount(word_at, weights=learn, minlength=len(words)).astype(np.uint32)
        pair_n = np.bincount(pair_at, weights=learn[~first], minlength=len(pairs)).astype(np.uint32)
        a = pa.Table.from_batches([pack(bucket_of(words, buckets), word=words, word_n=word_n)])
        b = pa.Table.from_batches([pack(bucket_of(pairs, buckets), low=pairs.astype(np.uint32),
                                        high=(pairs >> np.uint64(32)).astype(np.uint8), pair_n=pair_n)])
        both = a.join(b, "bucket", join_type="full outer")
        return both.append_column("block", pa.array(np.full(both.num_rows, key[0].as_py()), pa.int64())).select(
            ["bucket", "block", "word", "word_n", "low", "high", "pair_n"])

    return run


ASKED = "bucket long, block long, word binary, word_n binary, low binary, high binary, pair_n binary"
TOLD = "block long, bucket long, word_n binary, pair_n binary, vocabulary long, tokens long"


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, at = np.unique(keys, return_inverse=True)
    total = np.bincount(at, weights=counts)
    return total, total[at].astype(np.uint32)


def _tell(table: pa.Table) -> pa.Table:
    """Sum a bucket's counts over all blocks and answer each block in its own order."""
    word_total, word_n = _totals(unpack(table, "word", np.uint64), unpack(table, "word_n", np.uint32))
    pairs = unpack(table, "low", np.uint32).astype(np.uint64) | (unpack(table, "high", np.uint8).astype(np.uint64) << np.uint64(32))
    _, pair_n = _totals(pairs, unpack(table, "pair_n", np.uint32))

    def answer(field: str, counts: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), table.num_rows, [
            None, pa.py_buffer(flat.flatten(table.column(field))[1].astype(np.int32)), pa.py_buffer(counts)])

    once = np.zeros(table.num_rows, np.int64)
    vocabulary, tokens = once.copy(), once
    if table.num_rows:
        vocabulary[0], tokens[0] = np.count_nonzero(word_total), word_total.sum()
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "word_n": answer("word_n", word_n),
                     "pair_n": answer("pair_n", pair_n), "vocabulary": vocabulary, "tokens": tokens})


def _traverse(vocabulary: int, trained: int, strength: float):
    """Build the block's automaton and run its texts through it."""

    def run(docs: pa.Table, told: pa.Table) -> pa.Table:
        docs, told = _texts(docs), told.sort_by("bucket")
        words, word_at, pairs, pair_at, doc, first = _block_keys(docs.column("text"))
        word_n = unpack(told, "word_n", np.uint32).astype(float)
        pair_n = unpack(told, "pair_n", np.uint32).astype(float)
        chance = (word_n + 1) / (trained + vocabulary + 1)
        from_empty = np.log10(chance)
        failure = np.log10(strength / (word_n + strength))
        # The state on reading a token is its predecessor's, or the empty one at a text's start.
        state = np.append(0, word_at[:-1])
        weight = from_empty[word_at]
        known_pair = np.zeros(len(word_at))
        known_pair[~first] = pair_n[pair_at]
        arc = np.log10((known_pair + strength * chance[word_at]) / (word_n[state] + strength))
        weight = np.where(first, weight, np.where(known_pair > 0, arc, failure[state] + weight))
        rows = docs.num_rows
        return pa.table({
            "doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"),
            "n_tokens": np.bincount(doc, minlength=rows).astype(np.int64),
            "n_known": np.bincount(doc, weights=word_n[word_at] > 0, minlength=rows).astype(np.int64),
            "train_tokens": np.full(rows, trained, np.int64),
            "base_score": np.bincount(doc, weights=from_empty[word_at], minlength=rows),
            "score": np.bincount(doc, weights=weight, minlength=rows)})

    return run


def score_texts(docs: DataFrame, held_out: Column, strength: float = 100.0) -> DataFrame:
    """Log probability of every text under a model of the texts that are not held out.

    ``docs`` has ``doc_id`` and ``text``; ``held_out`` is a condition on its columns
    (null counts as false).  Tokens are words, lower-cased in A-Z, and one end token a
    text; null and empty texts are the end token alone.  Returns one row for each
    input row: ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (add-one word model) and ``score`` (the automaton), both as
    log10.  ``strength`` is the weight of the word model against a history's own counts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = max(128, size // BLOCK_BYTES), max(256, size // BUCKET_BYTES)
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)))
    told = cut_lineage(docs.groupBy("block").applyInArrow(_ask(buckets), ASKED)
                       .groupBy("bucket").applyInArrow(_tell, TOLD), "word_counts")
    vocabulary, trained = told.agg(F.coalesce(F.sum("vocabulary"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    return docs.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(
        _traverse(vocabulary, trained, strength),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
