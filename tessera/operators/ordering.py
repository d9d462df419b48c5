"""Numbering and running totals in record order without one big partition.

Rows are cut into buckets of consecutive records (same group and arrival,
``line_no div bucket_size``). Counts and sums per bucket form a small table
whose exclusive prefix sums give each bucket's starting offset; a window
inside each bucket adds the local position. No task ever holds more than one
bucket of a group, however large the group is, and the result does not
depend on how the rows are split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SIZE = 65_536


def number_in_order(df: DataFrame, group_cols: list[str], order_cols: list[str],
                    amount_col: str | None = None, bucket_size: int = BUCKET_SIZE,
                    seq_name: str = "seq", total_name: str = "total") -> DataFrame:
    """Add ``seq`` (1, 2, ... per group in ``order_cols`` order) and, with
    ``amount_col``, ``total`` (sum of amounts up to and including the row).

    The last order column must be an integer that is unique within the group
    and the preceding order columns (such as ``line_no`` within an arrival).
    """
    *outer, last = order_cols
    bucket_keys = group_cols + outer + ["_bucket"]
    b = df.withColumn("_bucket", F.floor(F.col(last) / F.lit(bucket_size)))
    aggs = [F.count(F.lit(1)).alias("_n")]
    if amount_col:
        aggs.append(F.sum(amount_col).alias("_s"))
    stats = b.groupBy(*bucket_keys).agg(*aggs)
    before = (Window.partitionBy(*group_cols).orderBy(*[F.col(c) for c in outer + ["_bucket"]])
              .rowsBetween(Window.unboundedPreceding, -1))
    offs = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0")]
    if amount_col:
        offs.append(F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s0"))
    offsets = stats.select(*bucket_keys, *offs)
    joined = b.join(offsets, on=bucket_keys, how="inner")
    inside = Window.partitionBy(*bucket_keys).orderBy(F.col(last))
    cols = [(F.col("_n0") + F.row_number().over(inside)).cast("long").alias(seq_name)]
    if amount_col:
        running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cols.append((F.col("_s0") + F.sum(amount_col).over(running)).cast("long").alias(total_name))
    out = joined.select("*", *cols)
    return out.drop("_bucket", "_n0", "_s0")


def dense_ids(df: DataFrame, key_cols: list[str], name: str, first_id: int = 1,
              buckets: int = 1024) -> DataFrame:
    """Give each distinct row of ``df`` an id ``first_id, first_id + 1, ...``.

    Rows are spread over ``buckets`` hash buckets; bucket sizes form a small
    table whose prefix sums give each bucket's first id, and a window inside
    each bucket adds the local rank. No step gathers all rows in one task.
    """
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)))
    stats = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"))
    inside = Window.partitionBy("_bucket").orderBy(*[F.col(c) for c in key_cols])
    out = b.join(F.broadcast(offsets), "_bucket").select(
        "*", (F.lit(first_id) + F.col("_n0") + F.row_number().over(inside) - 1).cast("long").alias(name))
    return out.drop("_bucket", "_n0")


def number_all(df: DataFrame, order_cols: list[str], amount_col: str) -> DataFrame:
    """Add ``seq`` (1, 2, ... over all rows, in any order that tells rows apart) and the running ``total``.

    Rows are dealt out by ranges of the order columns. Each range's count and sum, one row
    per task, give the next ranges their start. The numbered rows are stored, so a retry
    can't deal them out differently.
    """
    ranged = (df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_at", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_at", 33))
              .checkpoint())
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"), F.sum(amount_col).alias("_s"))
    starts = starts.select("_range", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"),
                           F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s0"))
    inside = Window.partitionBy("_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(F.broadcast(starts), "_range").select(
        *df.columns, (F.col("_n0") + F.col("_at") - F.col("_first") + 1).cast("long").alias("seq"),
        (F.col("_s0") + F.sum(amount_col).over(inside)).cast("long").alias("total"))
