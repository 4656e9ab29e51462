"""From raw documents to a mixed, tokenised training corpus.

Each stage takes the session, the documents that the stage before it kept, and the folder with the
source tables.  ``run`` writes what a stage returns and hands the stored table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import jaccard, mixing, pieces, queries, suffixes, toxicity
from marketlens.session import cut_lineage
from marketlens.sources import load_table


#: Characters in UTF-8, of one to four bytes.
UTF8 = r"[\x00-\x7F]++|[\xC2-\xDF][\x80-\xBF]|[\xE0-\xEF][\x80-\xBF]{2}|[\xF0-\xF4][\x80-\xBF]{3}"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the string-kernel machine finds toxic."""
    machine = toxicity.train_toxicity(queries.labelled_texts(docs, load_table(spark, folder, "labels")))
    return toxicity.score_toxicity(docs, machine).filter("predicted = 0").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least doc_id of each group of near copies; rows without doc_id stay."""
    groups = cut_lineage(jaccard.jaccard_components(docs.filter("doc_id is not null")), "near_copies")
    firsts = groups.filter("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    kept = docs.join(firsts.select("doc_id"), "doc_id", "left_semi")
    if firsts.filter("rows > 1").head(1):  # one id on several rows
        kept = kept.dropDuplicates(["doc_id"])
    return kept.select(docs.columns).unionByName(docs.filter("doc_id is null"))


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur twice; characters that a cut splits go whole."""
    left = suffixes.remove_repeats(docs.filter("doc_id is not null"))
    # Taken as one character a byte, what is left keeps its whole UTF-8 characters and loses the halves.
    whole = F.regexp_replace(F.decode("kept_bytes", "ISO-8859-1"), f"(?s)({UTF8})|.", "$1")
    text = F.when(F.col("n_removed") == 0, F.col("kept_bytes").cast("string")).otherwise(F.encode(whole, "ISO-8859-1").cast("string"))
    cut = docs.drop("text", "n_chars").join(left.select("doc_id", text.alias("text")), "doc_id")
    return (cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
            .unionByName(docs.filter("doc_id is null")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Order documents so that every stretch has the sources' target weights.

    Stored tables are not read in the order they were written, so ``position`` stays with each document.
    """
    return mixing.mix_sources(docs, mixing.balanced_weights(docs)).orderBy("position").drop("slot")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, checked by decoding them; order by ``position`` to read the mix."""
    model = queries.piece_model()
    coded = pieces.decode_pieces(pieces.encode_texts(docs.select("doc_id", "source", "lang", "text", "position"), model), model)
    return coded.select("doc_id", "source", "lang", "position", "pieces", F.size("pieces").cast("long").alias("n_pieces"),
                        F.col("decoded").eqNullSafe(F.col("text").cast("binary")).alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeats),
    ("source_mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the ``documents`` table of ``folder``."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), f"corpus_{name}")
    return docs
