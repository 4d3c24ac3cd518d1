"""The operators applied to the tables of a data folder: functions of (spark, sf_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import (conversations, language, mixture, near_vectors, neighbours, pieces, quality,
                         repeated_lines, repeated_spans, toxicity, weighted_minhash)
from keyline.llm.words import SPACE_PATTERN, SPACES


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from each document because their 35-word window occurs elsewhere too."""
    cut = repeated_spans.cut_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    words = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.regexp_replace(words, SPACE_PATTERN, " "), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near copies of each document, and whether it is the one to keep."""
    classes = weighted_minhash.near_duplicate_classes(_table(spark, sf_dir, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2, 1 in turn, takes from each document, and where first."""
    return (mixture.takes(_table(spark, sf_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "position"))


def _remainder(divisor: int) -> F.Column:
    """Splits documents into folds by their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four folds in five."""
    scores = toxicity.toxicity_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"),
                                      _remainder(5) > 0)
    return scores.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document's text, learned from three folds in four."""
    found = language.predict_languages(_table(spark, sf_dir, "documents"), _remainder(4).isin(0, 1, 3))
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of each document and whether it is good enough to keep."""
    scores = quality.quality_scores(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return scores.select("doc_id", "quality_score", "quality_keep")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of each document's text, and whether decoding them gives the text back."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode(docs, piece_model())
    decoded = pieces.decode(encoded, piece_model(), into="decoded")
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                          F.col("decoded").eqNullSafe(F.translate("text", pieces.SPACE, " ")).alias("restored"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return near_vectors.near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_vectors(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def rendered_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Complete conversations as training text, without their logged snapshots."""
    turns = _table(spark, sf_dir, "conversations")
    return conversations.render(turns, conversations.complete_conversations(turns))


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines dropped from each document because at least three documents have them and it isn't the last."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text", (F.size(F.split("text", "\n"))).alias("n_lines"))
    return repeated_lines.drop_lines(docs, repeated_lines.keep_maps(docs)).select(
        "doc_id", F.when(F.col("n_lines") > 0, F.col("n_lines")).otherwise(1).cast("long").alias("n_lines"), "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
