"""Enrichment state laws, streaming-versus-batch equality and intake counts."""

import os

import pandas as pd

from marketlens.operators.enrich import enrich_incremental
from marketlens.plans import intake, reviews
from marketlens.streaming import jobs as streaming
from tests.compare import assert_same


def flaky_scorer(fail_ids_with: str):
    def score(text: pd.Series) -> pd.DataFrame:
        fail = text.str.contains(fail_ids_with, regex=False)
        out = pd.DataFrame({"score": text.str.len().astype(float), "magnitude": 1.0, "translation": text.str.upper()})
        out.loc[fail.values, "score"] = None
        return out
    return score


def test_enrichment_only_scores_pending_ids(spark, scratch_path):
    df = spark.createDataFrame([(f"r{i}", f"text {i}" + (" bad" if i % 4 == 0 else "")) for i in range(40)],
                               "id_review string, review_body string")
    state = os.path.join(scratch_path, "state")
    first = enrich_incremental(df, state, "id_review", "review_body", flaky_scorer("bad"), reviews.SCORE_SCHEMA)
    before = {r.id_review: tuple(r) for r in first.collect()}
    assert len(before) == 30
    again = enrich_incremental(df, state, "id_review", "review_body", flaky_scorer("bad"), reviews.SCORE_SCHEMA)
    assert again.count() == 30
    healed = enrich_incremental(df, state, "id_review", "review_body", flaky_scorer("never"), reviews.SCORE_SCHEMA)
    rows = healed.collect()
    assert len(rows) == 40 == len({r.id_review for r in rows})
    assert all(before[r.id_review] == tuple(r) for r in rows if r.id_review in before)


def test_stream_resumes_without_double_counting(spark, odd_dir, scratch_path):
    first = streaming.campaign_spend_stream(spark, odd_dir, scratch_path).toPandas()
    second = streaming.campaign_spend_stream(spark, odd_dir, scratch_path)
    assert_same(second, first)


def test_report_intake_laws(spark, odd_dir, scratch_path):
    counts = intake.report_intake(spark, odd_dir, scratch_path).collect()
    again = intake.report_intake(spark, odd_dir, scratch_path).collect()
    assert sorted(map(tuple, counts)) == sorted(map(tuple, again))
    for r in counts:
        assert r.rows_read == r.rows_quarantined + r.repeats_dropped + r.rows_written
        typed = spark.read.parquet(os.path.join(scratch_path, "typed", r.table_name))
        assert typed.count() == typed.distinct().count() == r.rows_written


def test_review_queue_holds_each_id_once(spark, odd_dir, scratch_path):
    first = streaming.review_intake_stream(spark, odd_dir, scratch_path).toPandas()
    again = streaming.review_intake_stream(spark, odd_dir, scratch_path)
    assert_same(again, first)
    queue = spark.read.parquet(os.path.join(scratch_path, "queue"))
    assert queue.count() == queue.distinct().count() == reviews.review_report(spark, odd_dir).count()


def test_enrichment_job_resumes_its_state(spark, odd_dir):
    first = reviews.review_enrichment(spark, odd_dir).collect()
    second = reviews.review_enrichment(spark, odd_dir).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    assert len({r.id_review for r in second}) == len(second)


def test_spark_sentiment_matches_batch_scorer(spark, sf001):
    report = reviews.review_report(spark, sf001)
    spark_rows = {r.id_review: r for r in reviews.sentiment_of(report).collect()}
    pdf = report.select("id_review", "review_body").toPandas()
    expected = reviews.lexicon_scorer(pdf["review_body"])
    assert len(spark_rows) == len(pdf)
    for rid, (score, magnitude, translation) in zip(pdf["id_review"], expected.itertuples(index=False)):
        got = spark_rows[rid]
        if translation is None:
            assert got.translation is None and got.score is None
        else:
            assert got.translation == translation
            assert abs(got.score - score) < 1e-9 and abs(got.magnitude - magnitude) < 1e-9
