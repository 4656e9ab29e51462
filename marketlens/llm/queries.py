"""The corpus operators applied to whole tables of a folder.  Each takes the session and the folder with the tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    archives, jaccard, language_model, lexical_search, main_text, mixing, pieces, quality_classifier, quality_rules, suffixes, toxicity,
    vectors, word_runs,
)
from marketlens.session import scratch_dir
from marketlens.sources import load_table

PIECE_MODEL = "piece_bpe_32k.model"
#: DuckDB SQL for what ``ranked_documents`` returns.
RANKED_SEARCH_SQL = Path(__file__).with_name("ranked_search.sql").read_text(encoding="utf-8")


def piece_model() -> pieces.PieceModel:
    """The public SentencePiece model in the folder that TOKENIZER_DIR names."""
    return pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def hash_is(divisor: int, remainder: int):
    """Whether the CRC-32 of doc_id, written as text, leaves this remainder: a fixed split into folds."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor == remainder


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every text, and whether decoding them gives the text back."""
    model = piece_model()
    coded = pieces.decode_pieces(pieces.encode_texts(load_table(spark, folder, "documents").select("doc_id", "text"), model), model)
    return coded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                        F.col("decoded").eqNullSafe(F.col("text").cast("binary")).alias("restored"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document's shingle set and the group of near copies it belongs to."""
    return jaccard.jaccard_components(load_table(spark, folder, "documents"))


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, the hard limits on length and repetition, and the verdict of the weighted rules."""
    judged = quality_rules.judge_quality(load_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("good") >= 0.5)).alias("kept"), "good")


def graded_quality(spark: SparkSession, folder: str, sample_rows: int = 8_000) -> DataFrame:
    """Expected grade of every text: 0 poor, 1 well written but toxic, 2 good; kept if poor is the less likely.

    The model learns from at most ``sample_rows`` labels, chosen by a hash before any text is read.
    """
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    rated = load_table(spark, folder, "labels").filter(~hash_is(5, 0)).select("doc_id", grade.alias("grade"))
    rated = rated.filter("grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample_rows)
    model = quality_classifier.train_grades(docs.join(F.broadcast(rated), "doc_id"), sample_rows)
    graded = quality_classifier.grade_texts(docs, model)
    poor_unlikely = F.coalesce(F.try_element_at("above", F.lit(1)) >= 0.5, F.lit(True))
    return graded.select("doc_id", hash_is(5, 0).alias("held_out"), "expected_grade",
                         F.try_element_at("above", F.lit(2)).alias("p_good"), poor_unlikely.alias("kept"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every text under a model of six sevenths of them."""
    return language_model.score_texts(load_table(spark, folder, "documents"), hash_is(7, 2))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in a mix in which small sources weigh more than their size."""
    docs = load_table(spark, folder, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.balanced_weights(docs))


def labelled_texts(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> DataFrame:
    """``text`` and ``toxic`` of at most ``sample_rows`` labels of each kind, chosen by a hash before any text is read.

    A fifth of the documents is held out.
    """
    known = labels.filter(~hash_is(5, 0)).select("doc_id", "toxic")
    toxic, clean = (known.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for k in (1, 0))
    return docs.select("doc_id", "text").join(F.broadcast(toxic.unionByName(clean)), "doc_id").select("text", "toxic")


def toxicity_machine(spark: SparkSession, folder: str) -> toxicity.StringKernelMachine | None:
    """The toxicity machine learned from a sample of the labelled documents."""
    return toxicity.train_toxicity(labelled_texts(load_table(spark, folder, "documents"), load_table(spark, folder, "labels")))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each text is toxic."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(docs, toxicity_machine(spark, folder)).select(
        "doc_id", hash_is(5, 0).alias("held_out"), "score", "predicted")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among the embeddings of each label."""
    return vectors.near_duplicate_vectors(load_table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through web archives."""
    written = archives.write_archives(load_table(spark, folder, "pages"), scratch_dir(spark, "archives"))
    return archives.read_archives(written).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def unrepeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every text without passages of 200 bytes that occur twice or more."""
    return suffixes.remove_repeats(load_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for every benchmark item, to see which items the corpus may give away."""
    index = lexical_search.build_index(load_table(spark, folder, "documents"))
    return lexical_search.search(index, load_table(spark, folder, "benchmark"), k=50)


def digest_runs(docs: DataFrame) -> DataFrame:
    """Number of repeated word runs of each document, its longest one, and digests of all runs and of the text without them."""
    found = word_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    length, start, period = longest["length"], -longest["before"], -longest["shorter"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = load_table(spark, folder, "pages").select("page_id", "url", main_text.main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
