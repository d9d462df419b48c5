"""The corpus pipeline: from raw documents to token ids in five stages.

Each stage takes a session, the documents that the stage before it kept, and the
folder of the other tables. Its result is written and read again, so that a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, mixing, quality_rules, simhash, toxicity
from tessera.llm.queries import MIX_WEIGHTS, mix_levels, rank_file, toxicity_chain
from tessera.session import new_work_dir
from tessera.sources.tables import read_table


def carried(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns for an operator to work on; the others come along as one, whatever they are called."""
    names = ["doc_id", "text", *columns]
    others = [F.lit(None).alias("none"), *[F.col(f"`{c}`") for c in docs.columns if c not in names]]
    return docs.select(F.struct(*others).alias("row"), *names)


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that :func:`carried` made from them."""
    inside = {field.name for field in rows.schema["row"].dataType}
    return rows.select(*[F.col("row").getField(c).alias(c) if c in inside else F.col(c) for c in docs.columns])


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    path = new_work_dir(spark, "quality-counts")
    quality_rules.measure(carried(docs)).write.parquet(path)
    measured = spark.read.parquet(path)
    cutoffs = quality_rules.learn_cutoffs(measured, read_table(spark, sf_dir, "labels"))
    return restored(quality_rules.judge(measured, cutoffs).where("kept"), docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    chain = toxicity_chain(docs, read_table(spark, sf_dir, "labels"))
    return restored(toxicity.score(carried(docs), chain).where("not toxicity.is_toxic"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take half of the tokens by target weights, no document more than once."""
    return restored(mixing.select_mix(carried(docs, "lang", "source"), mix_levels(), MIX_WEIGHTS, epochs=1), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts; ``restored`` says that the ids decode to the same text."""
    encoded = byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), rank_file(), decoded=True)
    return encoded.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"),
                          (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("restored"))


STAGES = [
    ("quality rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near-duplicates", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
