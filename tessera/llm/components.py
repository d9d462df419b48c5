"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node.

    ``links`` has numbers ``a`` and ``b``. In turn, each node passes its smallest
    neighbour to its larger neighbours and to its smaller ones, which turns every
    component into a star in a number of passes that grows with the logarithm of its
    size. Each pass is written to the shared checkpoint folder, so lost executors
    repeat one pass at most. Nodes without a link to another are not returned.
    """
    work_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = edges.checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Repeats stay until the end of the pass: there are no more of them than there were links.
        edges = edges.where("a != b")
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = (edges.join(smallest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a"))
                                                  .otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
                 .distinct().checkpoint())
        # A star forest stays as it is; equal sums of hashes over equal counts mean equal links.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .union(edges.select(F.col("b"), F.col("b")).distinct()))
        state = now
