"""Reading the stored tables that tessera works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Timestamps are handled as session-time TIMESTAMP values throughout.
_TIMESTAMP_COLUMNS = {"received_at", "requested_at", "written_at"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    casts = [F.col(c).cast("timestamp").alias(c) if c in _TIMESTAMP_COLUMNS else F.col(c)
             for c in df.columns]
    return df.select(*casts)


def distinct_lines(payment_lines: DataFrame) -> DataFrame:
    """Physical record lines with exact repeats removed.

    A file that was read twice in one arrival yields identical rows; they
    count once. The key includes ``line_no``, so a hot file still spreads
    over many shuffle partitions.
    """
    return payment_lines.select("file_name", "received_at", "line_no", "line").dropDuplicates()
