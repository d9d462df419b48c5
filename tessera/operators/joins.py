"""Joins against dimension-like tables with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcast a side only when it provably has at most this many rows.
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows; reads at most limit + 1."""
    return df.limit(limit + 1).count() <= limit


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               limit: int = BROADCAST_ROW_LIMIT, known_small: bool | None = None) -> DataFrame:
    """Join ``big`` to a side expected to be small.

    The small side is broadcast only after its row count is checked (or when
    the caller passes the result of such a check as ``known_small``); beyond
    the limit the join falls back to a shuffle join, where adaptive execution
    splits skewed keys (a hot file or carrier) across tasks.
    """
    small_enough = fits_broadcast(small, limit) if known_small is None else known_small
    if small_enough:
        small = F.broadcast(small)
    return big.join(small, on=on, how=how)
