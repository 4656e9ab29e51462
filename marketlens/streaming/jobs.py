"""Incremental versions of the batch jobs on Structured Streaming.

Each job reads an export folder as an append-only stream, keeps its state in a
checkpoint folder and writes micro-batches idempotently (a replayed batch
replaces its own output), so it resumes after a stop without double counting.
Once the whole input has arrived, each result equals its batch counterpart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.joins import latest_per_key
from marketlens.plans import prices
from marketlens.plans.reviews import parse_reviews
from marketlens.session import scratch_dir
from marketlens.sources.schemas import schema_of
from marketlens.streaming.common import batch_writer, latest_versions, read_batches, run_to_end, stream_export


def _paths(spark: SparkSession, job: str, root: str | None) -> str:
    return root or scratch_dir(spark, job)


# ---------------------------------------------------------------- daily prices

DAILY_KEYS = ["asin", "data_type", "title", "year", "month", "day"]
DAILY_SCHEMA = ("asin string, data_type string, title string, year int, month int, day int, "
                "timestamp timestamp, data_value double")


def daily_prices_stream(spark: SparkSession, folder: str, root: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Keep daily price values current as observations stream in.

    Every micro-batch writes its own maxima; the current result is the maximum
    over all batches.  So rows may arrive in any order and no state is kept.
    """
    root = _paths(spark, "stream_daily_prices", root)
    obs = prices._read_types(stream_export(spark, folder, "price_observations", max_files)).filter(
        F.col("data_type") != prices.DEAL)

    def latest(rows: DataFrame) -> DataFrame:
        return (rows.groupBy(*DAILY_KEYS)
                .agg(F.max("timestamp").alias("timestamp"), F.max("data_value").alias("data_value"))
                .select(*DAILY_KEYS, "timestamp", "data_value"))

    query = (obs.writeStream
             .foreachBatch(batch_writer(os.path.join(root, "changes"), lambda batch, _: latest(batch)))
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    run_to_end(query)
    return latest(read_batches(spark, os.path.join(root, "changes"), DAILY_SCHEMA))


def stream_daily_prices(spark: SparkSession, base: str) -> DataFrame:
    """Streaming daily prices over the export folder ``base``."""
    return daily_prices_stream(spark, base)


# ---------------------------------------------------------------- deal durations

DEAL_SCHEMA = ("asin string, title string, data_type string, timestamp timestamp, data_value double, "
               "year int, month int, day int")
DURATION_SCHEMA = ("asin string, title string, timestamp timestamp, data_value double, duration_seconds bigint, "
                   "hours int, minutes int, seconds int, duration string, year int, month int, day int")
LOAD_DAY = ["year", "month", "day"]


def deal_durations_stream(spark: SparkSession, folder: str, root: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Lightning-deal durations, updated as deal events stream in.

    Each micro-batch stores its new events, then recomputes durations only
    where they can have changed: for every listing it touched, from the stored
    event just before its earliest new event onwards (a new event can only
    close its predecessor).  The result keeps, per event, the version from the
    latest batch that recomputed it.
    """
    root = _paths(spark, "stream_deal_durations", root)
    events_path = os.path.join(root, "events")
    durations_path = os.path.join(root, "durations")
    deals = prices._read_types(stream_export(spark, folder, "price_observations", max_files)).filter(
        F.col("data_type") == prices.DEAL)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        batch.distinct().write.mode("overwrite").parquet(os.path.join(events_path, f"_batch={batch_id}"))
        stored = read_batches(spark_, events_path, DEAL_SCHEMA).drop("_batch")
        first_new = batch.groupBy("asin").agg(F.min("timestamp").alias("_first_new"))
        before = (stored.join(first_new, "asin").filter(F.col("timestamp") < F.col("_first_new"))
                  .groupBy("asin").agg(F.max("timestamp").alias("_from")))
        starts = first_new.join(before, "asin", "left").select(
            "asin", F.coalesce("_from", "_first_new").alias("_from"))
        window = stored.join(starts, "asin").filter(F.col("timestamp") >= F.col("_from")).drop("_from")
        prices.deal_durations_of(window, LOAD_DAY).write.mode("overwrite").parquet(
            os.path.join(durations_path, f"_batch={batch_id}"))

    query = (deals.writeStream.foreachBatch(process)
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    run_to_end(query)
    durations = read_batches(spark, durations_path, DURATION_SCHEMA)
    event = ["asin", "title", "timestamp", "data_value"]
    return latest_versions(durations, event + LOAD_DAY, ["duration_seconds", "hours", "minutes", "seconds", "duration"]).select(
        *event, "duration_seconds", "hours", "minutes", "seconds", "duration")


def stream_deal_durations(spark: SparkSession, base: str) -> DataFrame:
    """Streaming deal durations over the export folder ``base``."""
    return deal_durations_stream(spark, base)


# ---------------------------------------------------------------- report dedupe


def report_dedupe_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Accept each distinct ordered-report row once; quarantine rows without a report day.

    Accepted rows are deduplicated against everything accepted before, however
    far apart copies arrive, in the stream's keyed state.
    """
    root = _paths(spark, "stream_report_dedupe", root)
    rows = stream_export(spark, folder, "ordered_report")
    quarantine = (rows.filter(F.col("start_date").isNull()).writeStream.format("parquet")
                  .option("path", os.path.join(root, "quarantine"))
                  .option("checkpointLocation", os.path.join(root, "checkpoint_quarantine"))
                  .trigger(availableNow=True).start())
    accepted = (rows.filter(F.col("start_date").isNotNull()).dropDuplicates().writeStream.format("parquet")
                .option("path", os.path.join(root, "accepted"))
                .option("checkpointLocation", os.path.join(root, "checkpoint_accepted"))
                .trigger(availableNow=True).start())
    run_to_end(quarantine)
    run_to_end(accepted)
    return spark.read.schema(schema_of("ordered_report")).parquet(os.path.join(root, "accepted"))


def stream_report_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """Streaming intake of the ordered report over the export folder ``base``."""
    return report_dedupe_stream(spark, base)


# ---------------------------------------------------------------- campaign spend

SPEND_KEYS = ["campaign_name", "year", "month"]
SPEND_SCHEMA = "campaign_name string, year int, month int, spend double, revenue double, orders bigint, days bigint"


def campaign_spend_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Running spend, revenue and orders per campaign and month as daily rows arrive.

    A campaign-day is counted once however often it arrives.  Every
    micro-batch writes the months it changed; the result reads the latest
    version of each month (an upsert log).
    """
    root = _paths(spark, "stream_campaign_spend", root)
    rows = stream_export(spark, folder, "campaign_summary").dropDuplicates(["campaign_name", "start_date"])
    d = F.col("start_date")
    agg = (rows.groupBy("campaign_name", F.year(d).alias("year"), F.month(d).alias("month"))
           .agg(F.sum("cost_of_campaign").alias("spend"), F.sum("marketing_campaign_revenue").alias("revenue"),
                F.sum("marketing_campaign_units").alias("orders"), F.count(F.lit(1)).alias("days")))
    query = (agg.writeStream.outputMode("update")
             .foreachBatch(batch_writer(os.path.join(root, "changes")))
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
    run_to_end(query)
    changes = read_batches(spark, os.path.join(root, "changes"), SPEND_SCHEMA)
    return latest_versions(changes, SPEND_KEYS, ["spend", "revenue", "orders", "days"]).select(
        *SPEND_KEYS, "spend", "revenue", "orders", "days")


def stream_campaign_spend(spark: SparkSession, base: str) -> DataFrame:
    """Streaming campaign spend over the export folder ``base``."""
    return campaign_spend_stream(spark, base)


# ---------------------------------------------------------------- review intake

REVIEW_SCHEMA = ("id_review string, likes int, review_body string, asin string, review_date date, rating int, "
                 "verified_buy int")


def review_intake_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One parsed row per review as scraped pages arrive; new ids are queued once.

    Each id keeps the copy with most likes (then greatest body), the same
    choice as the batch review report.  A second query over the same stream
    drops ids it has seen before (keyed state) and appends the rest to the
    enrichment queue, exactly once per id.
    """
    root = _paths(spark, "stream_review_intake", root)
    changes_path = os.path.join(root, "changes")
    parsed = parse_reviews(stream_export(spark, folder, "review_pages"))
    best = (parsed.groupBy("id_review")
            .agg(F.max(F.struct("likes", "review_body", "asin", "review_date", "rating", "verified_buy"))
                 .alias("_b"))
            .select("id_review", "_b.*"))
    rows = (best.writeStream.outputMode("update").foreachBatch(batch_writer(changes_path))
            .option("checkpointLocation", os.path.join(root, "checkpoint"))
            .trigger(availableNow=True).start())
    queue = (parsed.select("id_review").dropDuplicates(["id_review"]).writeStream.format("parquet")
             .option("path", os.path.join(root, "queue"))
             .option("checkpointLocation", os.path.join(root, "checkpoint_queue"))
             .trigger(availableNow=True).start())
    run_to_end(rows)
    run_to_end(queue)
    changes = read_batches(spark, changes_path, REVIEW_SCHEMA)
    cols = ["asin", "review_date", "rating", "verified_buy"]
    latest = latest_per_key(changes, ["id_review"], ["likes", "review_body", *cols], cols)
    return latest.select("id_review", "asin", "review_date", "rating", "likes", "verified_buy")


def stream_review_intake(spark: SparkSession, base: str) -> DataFrame:
    """Streaming review intake over the export folder ``base``."""
    return review_intake_stream(spark, base)

