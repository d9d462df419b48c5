"""One job per operator over a folder of tables: ``documents``, ``labels`` and others.

Each function takes a session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (byte_bpe, kneser_ney, language_id, mixing, packing, quality_classifier, quality_rules,
                         simhash, toxicity)
from tessera.llm.sampling import remainder
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_FILES = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
TOXICITY_CHAIN = ["low_quality", "toxic"]
MIX_WEIGHTS = {"form": {"note": 1, "article": 3, "long": 2}, "lang": {"en": 4, "de": 2, "fr": 2, "es": 2}}


def held_out(divisor: int, rest: int):
    """Whether a document is kept from training, by the hash of its id."""
    return F.coalesce(remainder("doc_id", divisor) == rest, F.lit(False))


def toxicity_chain(documents: DataFrame, labels: DataFrame) -> toxicity.Chain:
    """A chain that first predicts low quality, then toxicity."""
    return toxicity.train(documents, labels.withColumn("low_quality", 1 - F.col("quality")), TOXICITY_CHAIN)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities and verdict of toxicity for every document."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = toxicity.score(documents, toxicity_chain(documents, labels))
    return scored.select("doc_id", F.col("toxicity.is_toxic").alias("toxic"), F.col("toxicity.toxic").alias("score"),
                         F.col("toxicity.low_quality").alias("low_quality_score"))


def mix_levels() -> dict:
    """The mixture's tree: kind of text by length, then language, then source."""
    size = F.length(F.coalesce("text", F.lit("")))
    form = F.when(size < 1000, "note").when(size < 10_000, "article").otherwise("long")
    return {"form": form, "lang": F.col("lang"), "source": F.col("source")}


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that a mixture of half the corpus' tokens takes, with their copies."""
    documents = read_table(spark, folder, "documents")
    return mixing.select_mix(documents, mix_levels(), MIX_WEIGHTS).select("doc_id", "lang", "source", "copies")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and verdict of the quality rules for every document."""
    path = new_work_dir(spark, "quality-counts")
    quality_rules.measure(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text").write.parquet(path)
    measured = spark.read.parquet(path)
    cutoffs = quality_rules.learn_cutoffs(measured, read_table(spark, folder, "labels"))
    return quality_rules.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out(3, 1))
    model = language_id.train(documents.where("not held_out"))
    return language_id.identify(documents, model).select("doc_id", "held_out", "lang_pred", "score")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out(7, 2))
    model = kneser_ney.train(documents.where("not held_out"))
    return kneser_ney.score(documents, model).select(
        "doc_id", "held_out", "lm.n_tokens", "lm.n_known", F.lit(model.total).cast("bigint").alias("train_tokens"),
        "lm.base_score", "lm.score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of near-duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def rank_file(name: str = RANK_FILE) -> bytes:
    """A vocabulary in the folder of tokenizers that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digests of the token ids of every document, and of the text they decode to."""
    encoded = byte_bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"), rank_file(), decoded=True)
    return encoded.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        byte_bpe.digest(F.col("token_ids")).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labels."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality_classifier.train(documents, labels.where(~held_out(5, 0)))
    return quality_classifier.score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), *map(rank_file, PACKING_FILES))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
