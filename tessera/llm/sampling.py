"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: str, divisor: int) -> Column:
    """The crc32 of a key's text modulo ``divisor``; null for a null key."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def hash_share(key: str, seed: int) -> Column:
    """A number from 0 to 1 that is spread evenly over keys and fixed for each."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key).cast("string")), F.lit(1 << 30)) / (1 << 30)


def sample_by_class(rows: DataFrame, key: str, label: str, per_class: int, seed: int = 1) -> DataFrame:
    """About ``per_class`` rows of each label value, or all where there are fewer.

    Which rows are taken depends on their keys alone. Only the counts of the
    classes come to the driver.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, count in counts:
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_class / count)).otherwise(share)
    return rows.where(hash_share(key, seed) < share)


def sample_labelled(documents: DataFrame, labels: DataFrame, key: str, size: int, seed: int = 1) -> DataFrame:
    """Up to ``size`` rows of ``labels`` with the texts of their documents.

    The rows with the smallest key hashes are taken, so the sample is the same
    whatever the partitions. Labels of repeated keys count once. At most
    ``size`` label rows are broadcast to the scan of the documents.
    """
    chosen = (labels.dropDuplicates([key]).where(F.col(key).isNotNull())
              .orderBy(hash_share(key, seed), key).limit(size))
    return documents.select(key, "text").join(F.broadcast(chosen), key)
