"""Near-duplicates by SimHash fingerprints and pivot distance tables.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints that differ
in few bits are linked, and linked documents form components. Equal fingerprints
are merged first, so thousands of copies cost as much as one.

Fingerprints within two bits of each other agree in at least two of their four
quarters, so only those that share a pair of quarters are compared. Each carries its
distances to a table of reference fingerprints (pivots). By the triangle inequality
the distance of two fingerprints is at least the largest difference between their
rows of that table, which discards most pairs; the rest is verified bit by bit.

Where very many different fingerprints share two quarters, pairs would grow with the
square of their number. There, each fingerprint names itself and its 64 neighbours at
one bit: two fingerprints are within two bits exactly if they name a common value.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.spans import text_udf
from tessera.session import work_root

SEED = 42
BITS = 64
MAX_BITS = 2
PIVOTS = 16
CROWD = 32


def signed(value: int) -> int:
    """A 64-bit pattern as the signed number that Spark stores."""
    return value - (1 << 64) if value >= 1 << 63 else value


PIVOT_TABLE = [signed(int(x)) for x in np.random.default_rng(64).integers(0, 2**64, PIVOTS, dtype=np.uint64)]
QUARTERS = [0xFFFF << (16 * i) for i in range(4)]


def simhash(text: bytes, words_per_shingle: int) -> int:
    """Fingerprint of a text: a bit is 1 if more than half of the shingle hashes have it.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle; one
    without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    size = min(words_per_shingle, len(words))
    hash_of = xxhash.xxh64_intdigest
    hashes = np.array([hash_of(joined[a:b], SEED) for a, b in
                       zip(begins[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())], np.uint64)
    counts = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """The fingerprint of a whole text as a signed 64-bit number; null counts as empty."""
    def apply(texts: list[bytes]) -> pa.Array:
        return pa.array([signed(simhash(t, words_per_shingle)) for t in texts], pa.int64())
    return text_udf(apply, "bigint")(text)


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fp`` within two bits of each other.

    Pairs may be linked through a third fingerprint, but only if each step is within
    two bits of a common value as described above; components are exact.
    """
    shared = [F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(signed(x | y))).alias("bits"))
              for i, (x, y) in enumerate(combinations(QUARTERS, 2))]
    cells = fingerprints.select("fp", F.explode(F.array(*shared)).alias("cell")).select("fp", "cell.*")
    sizes = cells.groupBy("part", "bits").agg(F.count("*").alias("size")).where("size > 1")
    cells = cells.join(sizes, ["part", "bits"]).checkpoint()

    distances = F.array(*[F.bit_count(F.col("fp").bitwiseXOR(F.lit(p))).cast("tinyint") for p in PIVOT_TABLE])
    groups = (cells.where(F.col("size") <= CROWD).withColumn("distances", distances)
              .groupBy("part", "bits").agg(F.collect_list(F.struct("fp", "distances")).alias("members")))
    pairs = (groups.select(F.explode("members").alias("x"), "members")
             .select("x", F.explode("members").alias("y")).where("x.fp < y.fp"))
    gaps = [F.abs(F.col("x.distances")[i] - F.col("y.distances")[i]) for i in range(PIVOTS)]
    far = reduce(lambda one, gap: one | (gap > MAX_BITS), gaps[1:], gaps[0] > MAX_BITS)
    near = (pairs.where(~far).where(F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= MAX_BITS)
            .select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b")))

    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(signed(1 << i)) for i in range(BITS)])
    named = (cells.where(F.col("size") > CROWD).select("fp").distinct()
             .select("fp", F.explode(flips).alias("flip"))
             .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value")))
    smallest = named.groupBy("value").agg(F.min("fp").alias("low"), F.count("*").alias("size")).where("size > 1")
    crowded = named.join(smallest, "value").where("fp != low").select(F.col("low").alias("a"), F.col("fp").alias("b"))
    return near.union(crowded)


def near_duplicates(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document row.

    ``component_id`` is the smallest ``doc_id`` that can be reached over fingerprints
    which differ in at most two bits, the document's own included. Texts without words share one
    fingerprint and are linked like any others. Null ids get a component but are
    nobody's smallest id; a component of null ids alone is null. Repeated rows stay.
    """
    work_root(documents.sparkSession)
    marked = documents.select("doc_id", fingerprint(F.col("text"), words_per_shingle).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct.select("fp")))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id")


def keep_one(documents: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """The document with the smallest id of each component, with all its columns.

    Rows with a null id stay: nothing tells them apart. Of rows that repeat a kept id
    one stays.
    """
    kept = (near_duplicates(documents, words_per_shingle).where("doc_id = component_id")
            .groupBy(F.col("doc_id").alias("__kept")).agg((F.count("*") > 1).alias("__repeated")).checkpoint())

    def named(rows: DataFrame) -> DataFrame:
        return documents.join(rows, F.col("doc_id") == F.col("__kept"), "left_semi")
    # Only rows whose id repeats have to meet; the others, usually all, are kept as they are.
    found = named(kept.where("not __repeated")).unionByName(documents.where("doc_id is null"))
    repeated = kept.where("__repeated")
    return found.unionByName(named(repeated).dropDuplicates(["doc_id"])) if repeated.take(1) else found
