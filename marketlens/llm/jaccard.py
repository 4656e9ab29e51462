"""Similarity join on word shingles: which documents share most of their word sequences.

Candidates come from token-combination prefixes.  A document may differ from a
partner in at most a quarter of its shingles (for a similarity of 0.75), so a
slightly longer prefix of its shingles, taken in one global order, must meet the
partner's prefix.  Rare shingles come first in that order and are indexed alone.
Frequent ones would give long lists, so they are dealt into small groups and
indexed as pairs within a group; the prefix is extended to make up for the
combinations that one differing shingle destroys.  Small bitmaps rule out most
chance candidates; the others are verified on their whole shingle sets.

Equal sets are one node, and a group of near copies first links to the text that its
lists have in common, so large groups cost one comparison a member.  Members that
this leaves in another component are compared with the rest of their group in blocks,
and only links leave a block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm import flat
from marketlens.llm.exchange import bucket_count, bucket_of, pack, packed_schema, unpack
from marketlens.operators.graph import connected_components
from marketlens.session import cut_lineage

#: Hashes of shingles keep so many bits; the bits above hold the document's place in its slice.
BITS = 52
LOW = np.uint64((1 << BITS) - 1)
#: Sizes of two similar sets are at most one level apart (the base exceeds 1 / 0.75).
LEVEL = 1.34
#: Sets below this size index all their shingles alone.
SMALL_SET = 18
#: Steps in which set sizes are told apart between one size and the largest similar one.
SIZE_STEPS = 4
#: Marks by which documents are told apart before their texts are shuffled; at most so many are sent to every task.
MARKS = 1 << 21


def _sets(batch: pa.RecordBatch, size: int) -> np.ndarray:
    """Distinct shingles of each document, as one sorted array with the document in the upper bits."""
    data, offsets = flat.flatten(batch.column("text"))
    starts, _, bounds = flat.find_words(data, offsets)
    shingles, doc, _ = flat.hash_shingles(flat.hash_words(data, starts, flat.VALUE_LOWER), bounds, size)
    packed = np.sort((doc.astype(np.uint64) << np.uint64(BITS)) | (shingles & LOW))
    return packed[np.append(True, packed[1:] != packed[:-1])] if len(packed) else packed


def _set_keys(packed: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and fingerprint of each document's set; documents without words get 0 and 0."""
    counts = np.bincount((packed >> np.uint64(BITS)).astype(np.int64), minlength=rows)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(flat.mix(packed & LOW), dtype=np.uint64)])
    ends = np.cumsum(counts)
    keys = flat.mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64))
    return counts, np.where(counts > 0, keys, np.uint64(0))


def _bitmaps(packed: np.ndarray, counts: np.ndarray) -> pa.Array:
    """For each set a bitmap of at least four bits a shingle, which marks where its shingles fall.

    Lengths are powers of two, so a longer bitmap folds onto a shorter one.
    """
    sizes = np.where(counts > 0, 2 ** np.ceil(np.log2(np.maximum(counts, 2) * 4)).astype(np.int64), 0)
    ends = np.append(0, np.cumsum(sizes))
    doc = (packed >> np.uint64(BITS)).astype(np.int64)
    bits = np.zeros(ends[-1], np.uint8)
    bits[ends[doc] + (packed & (sizes[doc].astype(np.uint64) - np.uint64(1))).astype(np.int64)] = 1
    return pa.Array.from_buffers(pa.binary(), len(counts), [
        None, pa.py_buffer((ends // 8).astype(np.int32)), pa.py_buffer(np.packbits(bits))])


def _may_be_similar(similarity: float):
    """Drop pairs whose bitmaps prove too many shingles of one set missing from the other."""

    def run(batches):
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            a, b, a_size, b_size = (batch.column(c) for c in ("a_bits", "b_bits", "a_size", "b_size"))
            for i, (m, n) in enumerate(zip(a_size.to_pylist(), b_size.to_pylist())):
                x, y = np.frombuffer(a[i].as_buffer(), np.uint8), np.frombuffer(b[i].as_buffer(), np.uint8)
                width = min(len(x), len(y))
                x, y = (np.bitwise_or.reduce(z.reshape(-1, width), axis=0) for z in (x, y))
                only_a, only_b = int(np.bitwise_count(x & ~y).sum()), int(np.bitwise_count(y & ~x).sum())
                shared = min(m - only_a, n - only_b)
                keep[i] = shared >= similarity * (m + n - shared) - 1e-9
            yield batch.select(["hub", "node"]).filter(pa.array(keep))

    return run


def _profile(size: int):
    """Per document its set's size, fingerprint and bitmap; per slice the shingles that several documents share."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("bits", pa.binary()),
                        ("shared", pa.int64())])

    def run(batches):
        for batch in flat.slices(batches):
            packed = _sets(batch, size)
            counts, keys = _set_keys(packed, batch.num_rows)
            nothing = pa.nulls(batch.num_rows, pa.int64())
            yield flat.as_table(schema, batch.column("doc_id"), counts, keys.view(np.int64), _bitmaps(packed, counts), nothing)
            found, times = np.unique(packed & LOW, return_counts=True)
            found, times = found[times > 1], times[times > 1]
            nothing = pa.nulls(len(found), pa.int64())
            yield flat.as_table(schema, nothing, times, nothing, pa.nulls(len(found), pa.binary()), found.astype(np.int64))

    return run


def _rank_in_runs(run: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... within each run of equal neighbours."""
    place = np.arange(len(run))
    return place - np.maximum.accumulate(np.where(np.append(True, run[1:] != run[:-1]), place, 0)) if len(run) else place


def signatures(packed: np.ndarray, counts: np.ndarray, frequent: np.ndarray,
               similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of each document's prefix: hashes and the documents they belong to."""
    doc, token = (packed >> np.uint64(BITS)).astype(np.int64), packed & LOW
    need = counts - np.ceil(similarity * counts - 1e-9).astype(np.int64) + 1
    often = np.zeros(len(token), bool)
    if len(frequent):
        at = np.searchsorted(frequent, token)
        often = frequent[np.minimum(at, len(frequent) - 1)] == token
    alone_doc, alone = doc[~often], token[~often]
    take = _rank_in_runs(alone_doc) < need[alone_doc]
    keys, docs = [flat.mix(alone[take])], [alone_doc[take]]
    short = need - np.bincount(alone_doc, minlength=len(counts))
    common = often & (short[doc] > 0)
    doc, token = doc[common], token[common]
    own = np.floor(np.log(np.maximum(counts, 1)) / np.log(LEVEL)).astype(np.int64)
    for up in (0, 1):  # a partner's set may be one level larger; both index at the larger one's level
        level = own[doc] + up
        smallest = LEVEL ** level
        groups = np.where(smallest < SMALL_SET, 0, smallest / 2).astype(np.uint64)
        single = groups == 0
        group = np.where(single, np.uint64(0), flat.mix(token + np.uint64(7)) % np.maximum(groups, np.uint64(1)))
        order = np.lexsort((token, group, doc))
        d, g, t, s, v = doc[order], group[order], token[order], single[order], flat.mix(level[order].astype(np.uint64))
        rank = _rank_in_runs(d)
        take = s & (rank < short[d])
        keys.append(flat.mix(t[take] ^ v[take]))
        docs.append(d[take])
        d, g, t, v = d[~s], g[~s], t[~s], v[~s]
        if not len(d):
            continue
        # One differing shingle destroys at most one entry more than it leaves, so a group of n counts n - 1.
        new = np.append(True, (d[1:] != d[:-1]) | (g[1:] != g[:-1]))
        gains = np.cumsum(~new)
        doc_start = np.flatnonzero(np.append(True, d[1:] != d[:-1]))
        before_doc = np.repeat(gains[doc_start], np.diff(np.append(doc_start, len(d))))
        group_start = np.flatnonzero(new)
        before_group = np.repeat(gains[group_start], np.diff(np.append(group_start, len(d))))
        take = before_group - before_doc < short[d]
        d, g, t, v = d[take], g[take], t[take], v[take]
        gap = 1
        while len(d) > gap:
            pair = (d[gap:] == d[:-gap]) & (g[gap:] == g[:-gap])
            if not pair.any():
                break
            keys.append(flat.mix(t[:-gap][pair] + flat.mix(t[gap:][pair] ^ v[gap:][pair])))
            docs.append(d[gap:][pair])
            gap += 1
    return np.concatenate(keys), np.concatenate(docs)


def _index(size: int, similarity: float, frequent: np.ndarray, buckets: int, most: int = 2_000_000):
    """Pack every document's index entries by bucket; equal sets in a task are indexed once."""

    def send(held):
        keys, nodes, steps = (np.concatenate(x) for x in zip(*held))
        return pack(bucket_of(keys, buckets), entry=keys.astype(np.uint32), node=nodes, step=steps)

    def run(batches):
        seen, held, n = np.zeros(0, np.uint64), [], 0
        for batch in flat.slices(batches):
            packed = _sets(batch, size)
            counts, nodes = _set_keys(packed, batch.num_rows)
            first = np.zeros(len(nodes), bool)
            first[np.unique(nodes, return_index=True)[1]] = True
            first &= ~np.isin(nodes, seen) & (counts > 0)
            seen = np.concatenate([seen, nodes[first]])
            steps = np.minimum(np.log(np.maximum(counts, 1)) / math.log(1 / similarity) * SIZE_STEPS, 255).astype(np.uint8)
            packed = packed[first[(packed >> np.uint64(BITS)).astype(np.int64)]]
            keys, docs = signatures(packed, np.where(first, counts, 0), frequent, similarity)
            held.append((keys, nodes[docs], steps[docs]))
            n += len(keys)
            if n > most:
                yield send(held)
                held, n = [], 0
        if n:
            yield send(held)

    return run


def _lists(table: pa.Table) -> pa.Table:
    """Lists of the index with two nodes or more, each once: its key, size and members.

    A list is cut where its members' set sizes leave a gap that no similar pair can span.
    """
    entry, node, step = unpack(table, "entry", np.uint32), unpack(table, "node", np.uint64), unpack(table, "step", np.uint8)
    order = np.lexsort((node, step, entry))
    entry, node, step = entry[order], node[order], step[order].astype(np.int64)
    keep = np.append(True, (entry[1:] != entry[:-1]) | (node[1:] != node[:-1]))
    entry, node, step = entry[keep], node[keep], step[keep]
    start = np.flatnonzero(np.append(True, (entry[1:] != entry[:-1]) | (np.diff(step) > SIZE_STEPS + 1)))
    sizes = np.diff(np.append(start, len(entry)))
    members = flat.mix(np.add.reduceat(flat.mix(node), start) + sizes.astype(np.uint64))
    _, once = np.unique(members, return_index=True)
    kept = np.zeros(len(start), bool)
    kept[once] = True
    rows = np.repeat(kept & (sizes > 1), sizes)
    columns = [np.repeat(members, sizes)[rows].view(np.int64), np.repeat(sizes, sizes)[rows], node[rows].view(np.int64)]
    return pa.table(dict(zip(("list", "members", "node"), columns)))


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join ``docs`` with ``wanted`` on ``doc_id``, without shuffling the texts of most other documents.

    The wanted ids' hashes fall on a bounded number of marks, which are looked up before the shuffle;
    the join then drops the documents that only share a mark.
    """
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).alias("mark")
    marked = docs.select("*", mark).join(F.broadcast(wanted.select(mark).distinct()), "mark", "left_semi")
    return marked.drop("mark").join(wanted, "doc_id")


def _node_sets(size: int):
    """The whole shingle set of each node, as packed 64-bit values."""
    schema = pa.schema([("node", pa.int64()), ("shingles", pa.binary())])

    def run(batches):
        for batch in flat.slices(batches):
            packed = _sets(batch, size)
            counts, nodes = _set_keys(packed, batch.num_rows)
            offsets = np.append(0, np.cumsum(counts) * 8).astype(np.int32)
            sets = pa.Array.from_buffers(pa.binary(), batch.num_rows,
                                         [None, pa.py_buffer(offsets), pa.py_buffer(packed & LOW)])
            own = nodes.view(np.int64) == batch.column("node").to_numpy()  # another text may have the same doc_id
            yield pa.RecordBatch.from_arrays([batch.column("node"), sets], schema=schema).filter(pa.array(own))

    return run


def _verify(similarity: float):
    """Keep the pairs whose sets are similar enough."""
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64())])

    def run(batches):
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            a, b = batch.column("a_set"), batch.column("b_set")
            for i in range(batch.num_rows):
                x, y = np.frombuffer(a[i].as_buffer(), np.uint64), np.frombuffer(b[i].as_buffer(), np.uint64)
                if min(len(x), len(y)) < similarity * max(len(x), len(y)) - 1e-9:
                    continue
                both = np.sort(np.concatenate([x, y]))
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep[i] = shared >= similarity * (len(both) - shared) - 1e-9
            yield pa.RecordBatch.from_arrays([batch.column("src"), batch.column("dst")], schema=schema).filter(pa.array(keep))

    return run


def _blocks(members: DataFrame, details: DataFrame, buckets: int, block: int = 128) -> DataFrame:
    """Deal the comparisons that a cluster still needs into blocks of ``block`` by ``block`` members, with their details."""
    parts = members.groupBy("hub", "component").agg(F.count("*").alias("n"))
    parts = (parts.groupBy("hub").agg(F.sum("n").alias("all"), F.max("n").alias("most"),
                                      F.max_by("component", F.struct("n", "component")).alias("largest"))
             .filter("most < all").select("hub", "largest", F.ceil(F.col("all") / block).alias("there_blocks"),
                                          F.ceil((F.col("all") - F.col("most")) / block).alias("here_blocks")))
    members = members.join(parts, "hub")

    def dealt(rows: DataFrame, here: bool) -> DataFrame:
        own, other = ("here_blocks", "there_blocks") if here else ("there_blocks", "here_blocks")
        mine, theirs = F.pmod(F.xxhash64("node"), own), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        rows = rows.withColumn("theirs", theirs).withColumn("mine", mine)
        pair = ("mine", "theirs") if here else ("theirs", "mine")
        return rows.select(F.xxhash64("hub", *pair).alias("task"), F.lit(here).alias("here"), "hub", "node", "component")

    rows = dealt(members.filter("component != largest"), True).unionByName(dealt(members, False))
    return rows.join(details, "node").withColumn("bucket", F.pmod("task", F.lit(buckets)))


def _possible(similarity: float):
    """Members of each block that, by the bitmaps, may be similar to one on the other side."""

    def run(table: pa.Table) -> pa.Table:
        task, here, node, hub, size = (table.column(c).to_numpy() for c in ("task", "here", "node", "hub", "size"))
        data, offsets = flat.flatten(table.column("bits"))
        order = np.argsort(task, kind="stable")
        found = [np.zeros(0, np.int64)]
        for rows in np.split(order, np.flatnonzero(np.diff(task[order])) + 1):
            width = int((offsets[rows + 1] - offsets[rows]).min())
            bits = np.stack([np.unpackbits(np.bitwise_or.reduce(data[offsets[r]:offsets[r + 1]].reshape(-1, width), axis=0))
                             for r in rows]).astype(np.float32)
            a, b = rows[here[rows]], rows[~here[rows]]
            x, y = bits[here[rows]], bits[~here[rows]]
            both = x @ y.T
            most = np.minimum(size[a][:, None] - x.sum(axis=1)[:, None] + both, size[b][None] - y.sum(axis=1)[None] + both)
            near = (most >= similarity * (size[a][:, None] + size[b][None] - most) - 1e-3) & (node[a][:, None] != node[b][None])
            found += [a[near.any(axis=1)], b[near.any(axis=0)]]
        rows = np.unique(np.concatenate(found))
        return pa.table({"hub": hub[rows], "node": node[rows]})

    return run


def _compare(similarity: float):
    """Links between the two sides of each block, one for each two components that meet."""

    def links_of(here, there, node, component, tokens, sizes):
        if not here.any() or not there.any():
            return []
        _, place, times = np.unique(tokens, return_inverse=True, return_counts=True)
        shared = np.cumsum(times > 1) - 1  # only shingles that two sets hold can add to an intersection
        row = np.repeat(np.arange(len(sizes)), sizes)
        used = times[place] > 1
        held = np.zeros((len(sizes), int(shared[-1]) + 1), np.float32)
        held[row[used], shared[place[used]]] = 1
        both = held[here] @ held[there].T
        union = sizes[here][:, None] + sizes[there][None] - both
        a, b = np.nonzero((both >= similarity * union - 1e-3) & (component[here][:, None] != component[there][None]))
        return [(node[here][a], node[there][b], component[here][a], component[there][b])] if len(a) else []

    def run(table: pa.Table) -> pa.Table:
        task, here, node, component = (table.column(c).to_numpy() for c in ("task", "here", "node", "component"))
        data, offsets = flat.flatten(table.column("shingles"))
        tokens, offsets = data.view(np.uint64), offsets // 8
        order = np.argsort(task, kind="stable")
        found = []
        for rows in np.split(order, np.flatnonzero(np.diff(task[order])) + 1):
            sizes = offsets[rows + 1] - offsets[rows]
            held = np.concatenate([tokens[offsets[r]:offsets[r + 1]] for r in rows])
            found += links_of(here[rows], ~here[rows], node[rows], component[rows], held, sizes)
        if not found:
            return pa.table({"src": pa.array([], pa.int64()), "dst": pa.array([], pa.int64())})
        src, dst, a, b = (np.concatenate(x) for x in zip(*found))
        once = np.unique(flat.mix(np.minimum(a, b).view(np.uint64)) ^ np.maximum(a, b).view(np.uint64), return_index=True)[1]
        return pa.table({"src": src[once], "dst": dst[once]})

    return run


def jaccard_components(docs: DataFrame, similarity: float = 0.75, shingle_words: int = 5,
                       most_frequent: int = 1_000_000) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``similarity`` on word shingles.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row for each row of ``docs``: ``doc_id, n_shingles, component_id``, the last
    being the least ``doc_id`` reachable by links.  Case of A-Z does not count.  A
    text with fewer words than a shingle is one shingle; null, empty and blank
    texts have none and link with nothing.  Equal texts, repeated rows among them,
    share a component.  A row without ``doc_id`` takes part in linking, and its component's
    least known id stands for it.

    ``most_frequent`` bounds the table of shingles that are indexed in
    combination (8 bytes each, sent to every task).  It affects speed only.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    buckets = bucket_count(docs)
    profile = cut_lineage(docs.mapInArrow(_profile(shingle_words), "doc_id long, n_shingles long, node long, bits binary, shared long"),
                          "jaccard_profile")
    sets = profile.filter("node is not null").select("doc_id", "n_shingles", "node")
    top = (profile.filter("shared is not null").groupBy("shared").agg(F.sum("n_shingles").alias("n"))
           .orderBy(F.desc("n"), "shared").limit(most_frequent).select("shared").toArrow())
    frequent = np.sort(top.column(0).to_numpy().astype(np.uint64))

    # Texts that cannot be told apart by their sets are one node; nodes without shingles stay out.
    lists = cut_lineage(
        docs.select("text").mapInArrow(_index(shingle_words, similarity, frequent, buckets), packed_schema(["entry", "node", "step"]))
        .groupBy("bucket").applyInArrow(_lists, "list long, members long, node long").distinct(), "jaccard_lists")
    # Lists are gathered under the member that the most lists name: in a group of near copies, the text that the
    # others were made from.  Each cluster first links its members to that hub, one comparison a member.
    involved = lists.select("node").distinct()
    degree = lists.groupBy("node").agg(F.struct(F.count("*").alias("lists"), "node").alias("degree"))
    hubs = lists.join(degree, "node").groupBy("list").agg(F.max("degree").getField("node").alias("hub"))
    clusters = cut_lineage(lists.join(hubs, "list").select("hub", "node").distinct(), "jaccard_clusters")
    marks = (profile.filter("n_shingles > 0 and node is not null").join(involved, "node", "left_semi")
             .groupBy("node").agg(F.first("n_shingles").alias("b_size"), F.first("bits").alias("b_bits")))
    pairs = cut_lineage(
        clusters.filter("node != hub").join(marks, "node")
        .join(marks.selectExpr("node as hub", "b_size as a_size", "b_bits as a_bits"), "hub")
        .mapInArrow(_may_be_similar(similarity), "hub long, node long"), "jaccard_pairs")

    # Other members of a cluster may be similar to each other.
    apart = clusters.filter("node != hub").withColumn("component", F.col("node"))
    others = cut_lineage(_blocks(apart, marks.selectExpr("node", "b_size as size", "b_bits as bits"), buckets)
                         .groupBy("bucket").applyInArrow(_possible(similarity), "hub long, node long").distinct(), "jaccard_others")

    # Whole sets are read only for what the bitmaps leave.
    needed = pairs.select("node").union(pairs.select("hub")).union(others.select("node")).distinct()
    reps = sets.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    texts = texts_of(docs, cut_lineage(reps.join(needed, "node", "left_semi"), "jaccard_needed"))
    shingles = cut_lineage(texts.select("node", "text").mapInArrow(_node_sets(shingle_words), "node long, shingles binary"),
                           "jaccard_sets")
    a = shingles.select(F.col("node").alias("hub"), F.col("shingles").alias("a_set"))
    links = cut_lineage(pairs.join(a, "hub").join(shingles.withColumnRenamed("shingles", "b_set"), "node")
                        .select(F.col("hub").alias("src"), F.col("node").alias("dst"), "a_set", "b_set")
                        .mapInArrow(_verify(similarity), "src long, dst long"), "jaccard_links")
    groups = connected_components(involved, links)
    # Members outside a cluster's largest component then meet the rest of it, block by block.
    more = cut_lineage(_blocks(others.join(groups, "node"), shingles, buckets)
                       .groupBy("bucket").applyInArrow(_compare(similarity), "src long, dst long"), "jaccard_links")
    if more.head(1):
        groups = connected_components(involved, links.unionByName(more))

    found = (sets.filter("n_shingles > 0").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = found.join(least, "component").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
