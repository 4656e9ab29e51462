"""Interleave sources so that every stretch of the corpus keeps their target weights.

Proportionate-fair scheduling: a source of weight w (weights sum to 1) must have its
j-th block in the window from floor((j - 1) / w) to ceil(j / w).  Serving, in every slot, the
released block with the earliest deadline keeps each source within less than one block of
its share.  A single SQL aggregate works out one cycle of the schedule, which is about as long
as the corpus has blocks; where sources last longer, the cycle repeats.  Sources too light for
blocks of their own, of which there may be any number, share one place in the schedule and are
spread over its blocks by weight.  Everything else is joins and aggregates on the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


def cycle_schedule(weights: DataFrame, slots: int) -> DataFrame:
    """Earliest-deadline-first order of one cycle: ``source``, ``turn`` (which of its blocks, from 0), ``slot``, ``share``.

    ``weights`` has ``source`` and ``weight``, one row each, none with less than the total weight divided by
    ``slots``.  ``share`` is the number of slots that the source has in the cycle, one at least.
    """
    sources = weights.agg(F.array_sort(F.collect_list(F.struct("source", F.col("weight").cast("double").alias("weight")))).alias("all"))
    # Weights as shares of one slot.
    sources = (sources.withColumn("total", F.aggregate("all", F.lit(0.0), lambda a, x: a + x["weight"]))
               .withColumn("all", F.transform("all", lambda x: F.struct(x["source"].alias("source"), (x["weight"] / F.col("total")).alias("weight")))))
    # Released blocks come first, then the earliest deadline, then the source's place.
    pick = ("array_min(transform(all, (s, i) -> struct(floor(a.done[i] / s.weight + 1e-9) > t as early, "
            "ceil((a.done[i] + 1) / s.weight - 1e-9) as deadline, i as i))).i")
    step = (f"(a, t) -> transform(array({pick}), p -> struct("
            "transform(a.done, (d, i) -> if(i = p, d + 1, d)) as done, concat(a.plan, array(p)) as plan))[0]")
    start = "struct(transform(all, s -> 0) as done, cast(array() as array<int>) as plan)"
    plan = (sources.filter("size(all) > 0").withColumn("cycle", F.expr(f"aggregate(sequence(0, {slots - 1}), {start}, {step})"))
            .selectExpr("all", "cycle.done as done", "posexplode(cycle.plan) as (slot, i)"))
    return plan.selectExpr("all[i].source as source", "row_number() over (partition by i order by slot) - 1 as turn",
                           "cast(slot as long) as slot", "cast(done[i] as long) as share")


def balanced_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weights that even out sources: the size in documents to a power (1 keeps the sizes, 0 makes all equal)."""
    return (docs.groupBy(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"))
            .agg(F.pow(F.count("*").cast("double"), F.lit(power)).alias("weight")))


def mix_sources(docs: DataFrame, weights: DataFrame, slots: int = 5000, part: int = 50_000) -> DataFrame:
    """Give every document its place in a mix of sources with target weights.

    ``docs`` has ``doc_id`` and ``source``; ``weights`` has ``source`` and a positive ``weight``, one row for
    each source; sources without one get the least weight given, and none counts as less than one row of the
    corpus.  A block is the corpus's rows divided by ``slots``.  Returns ``docs``
    with ``slot`` (the block's turn in the mix) and ``position`` (long, from 0 without gaps; order by it to read the mix);
    existing columns of these names are replaced.  No row is dropped or repeated: once a source is
    used up its slots stay empty, and the others keep their proportions.  A null source counts as a
    source named by the empty text.  Equal rows get neighbouring places in an arbitrary order.

    Sources with less than ten slots' weight share slots.  Each keeps its own pace there, from a start
    that a hash of its name sets, and so stays within a block and a document of its weight.
    Documents of a source are numbered in parts of about ``part`` rows, so a source that holds
    much of the corpus is spread over many tasks.
    """
    docs = docs.drop("slot", "position").withColumn("_source", F.coalesce(F.col("source").cast("string"), F.lit("")))
    sizes = docs.groupBy("_source").agg(F.count("*").alias("n"))
    weights = weights.select(F.coalesce(F.col("source").cast("string"), F.lit("")).alias("_source"), "weight").filter("weight > 0")
    least = weights.agg(F.min("weight").alias("least"))
    known = cut_lineage(sizes.join(weights, "_source", "left").crossJoin(F.broadcast(least))  # one row
                        .select("_source", "n", F.coalesce("weight", "least", F.lit(1.0)).cast("double").alias("weight")), "mix_weights")
    rows, total = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.sum("weight")).head()
    known = known.withColumn("weight", F.greatest(F.col("weight") / F.lit(total), F.lit(1.0 / max(1, rows))))
    light = F.col("weight") < 10.0 / slots
    total, sharing = known.agg(F.sum("weight"), F.count_if(light)).head()
    # The names of sources with slots of their own get a sign in front, so none is the empty text.
    known = known.select("_source", (F.col("weight") / F.lit(total)).alias("_weight"),
                         F.when(light, "").otherwise(F.concat(F.lit("="), "_source")).alias("_queue"))
    queues = known.groupBy(F.col("_queue").alias("source")).agg(F.greatest(F.sum("_weight"), F.lit(2.0 / slots)).alias("weight"))
    plan = cut_lineage(cycle_schedule(queues, slots), "mix_cycle")

    block = max(1, -(-rows // slots))
    parts = max(64, rows // part)
    docs = docs.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    counts = docs.groupBy("_source", "_part").agg(F.count("*").alias("_n"))
    # Parts of a source follow each other; a running sum over parts gives the number of rows before each.
    before = (counts.groupBy("_source").agg(F.array_sort(F.collect_list(F.struct("_part", "_n"))).alias("all"))
              .join(known, "_source")
              .selectExpr("_source", "_queue", "_weight", "inline(aggregate(all, struct(0L as sum, cast(array() as array<struct<_part: bigint, _before: bigint>>) as out), "
                          "(a, x) -> struct(a.sum + x._n as sum, concat(a.out, array(struct(x._part as _part, a.sum as _before))) as out)).out)"))
    numbered = (docs.selectExpr("*", "row_number() over (partition by _source, _part order by xxhash64(doc_id), doc_id) - 1 as _row")
                .join(before, ["_source", "_part"]).withColumn("_rank", F.col("_before") + F.col("_row")))
    shares = plan.select(F.col("source").alias("_queue"), F.col("share").alias("_share")).distinct()
    # Rows of its queue that go before a document: in shared slots as many as are due by its time.
    start = F.pmod(F.xxhash64("_source"), F.lit(1 << 20)) / F.lit(1 << 20)
    due = F.when(F.col("_queue") == "", (F.col("_rank") + start) / F.col("_weight") * F.col("_share") / slots).otherwise(F.col("_rank"))
    turns = (numbered.join(F.broadcast(shares), "_queue")  # fewer than ``slots`` rows
             .withColumn("_due", due).withColumn("_block", F.floor(F.col("_due") / block))
             .withColumn("_cycle", F.floor(F.col("_block") / F.col("_share"))).withColumn("_turn", F.col("_block") % F.col("_share")))
    mixed = (turns.join(F.broadcast(plan.select(F.col("source").alias("_queue"), F.col("turn").alias("_turn"), F.col("slot").alias("_slot"))),
                        ["_queue", "_turn"])  # ``slots`` rows
             .withColumn("slot", F.col("_cycle") * slots + F.col("_slot")))
    # A shared slot holds a block's rows by weight, and at most one more of each source.
    place = F.expr("row_number() over (partition by slot order by _due, _source, doc_id) - 1") if sharing else F.col("_rank") % block
    mixed = mixed.withColumn("_place", place)
    # A slot begins after all rows of the slots before it, which are added up within cycles and over them.
    sizes = mixed.groupBy("_cycle", "slot").agg(F.count("*").alias("_n"))
    cycles = sizes.groupBy("_cycle").agg(F.sum("_n").alias("_n")).selectExpr(
        "_cycle", "coalesce(sum(_n) over (order by _cycle rows between unbounded preceding and 1 preceding), 0) as _earlier")
    begins = sizes.selectExpr(
        "_cycle", "slot", "coalesce(sum(_n) over (partition by _cycle order by slot rows between unbounded preceding and 1 preceding), 0) as _begin"
    ).join(cycles, "_cycle").selectExpr("slot", "_earlier + _begin as _begin")
    return (mixed.join(begins, "slot").withColumn("position", F.col("_begin") + F.col("_place"))
            .select(*docs.drop("_source", "_part").columns, "slot", "position"))
