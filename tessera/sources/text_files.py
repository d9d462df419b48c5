"""Reading single-byte record files as numbered lines.

The text source hands over each line's raw bytes; they are decoded as
Windows-1252. Line numbers restart at 1 in every file and do not depend on
how files are split into tasks: within a split, rows keep file order and
carry consecutive ``monotonically_increasing_id`` values; each split's first
id and line count form a small table whose prefix sums per file give the
split's first line number. No shuffle of the lines is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.codec import decode_cp1252
from tessera.operators.joins import join_small

SPLIT_ROW_LIMIT = 1_000_000


def scan_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """file_name (base name), line_no (from 1 per file), line (decoded,
    without line end; an empty line gives an empty string)."""
    reader = spark.read.format("text")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    raw = reader.load(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").cast("binary").alias("_raw"))
    splits = raw.groupBy("_path", "_block").agg(F.min("_mid").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    # One row per file split; broadcast while provably small (a million
    # splits is about 128 TB of input at the default split size).
    joined = join_small(raw, offsets, on=["_path", "_block"], limit=SPLIT_ROW_LIMIT)
    line_no = (F.col("_base") + (F.col("_mid") - F.col("_first")) + 1).cast("long")
    text = decode_cp1252(F.col("_raw"))
    # A CRLF file read with the default separator handling keeps no CR;
    # with an explicit "\n" separator a trailing CR is dropped here.
    text = F.when(F.lit(line_sep == "\n"), F.regexp_replace(text, "\r$", "")).otherwise(text)
    return joined.select("file_name", line_no.alias("line_no"), text.alias("line"))
