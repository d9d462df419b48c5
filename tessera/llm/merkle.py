"""A Merkle manifest of a dataset: digests that prove which rows it holds.

The rows of each partition of the dataset (a language, say) are the leaves of a tree of
their own, in the order of a key; the roots of these trees are the leaves of one more
tree, whose root stands for the whole dataset. Two neighbouring nodes become the digest
of their joined digests; the last node of an odd level is digested alone.

Trees are stored in blocks of up to 2^HEIGHT leaves. A block lies in van Emde Boas order:
its subtree is cut at half its height, and the upper part is followed by the lower ones,
each laid out in the same way, so that a walk to the root touches few cache lines or
pages whatever their size. Roots of blocks are the leaves of the blocks above them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tessera.operators.joins import join_small
from tessera.session import new_work_dir, work_root

HEIGHT = 10
# Blocks are long rows, so few of them share a row group.
ROW_GROUP_BYTES = 16 << 20
DIGEST = np.dtype("S64")
STEPS = "array<struct<left:string,right:string>>"


@dataclass
class Manifest:
    """Stored blocks of all trees: ``parts`` from leaves to roots, ``top`` for the tree over them."""

    parts: list[DataFrame]
    top: list[DataFrame]


def leaf(*values: Column) -> Column:
    """The digest of a row: each value as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    named = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*named).cast("binary"), 256)


def address(level: int, places: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes at ``places`` of a ``level`` (0: the root) lie in a block of so many levels."""
    found = np.zeros(len(places), np.int64)
    while levels > 1:
        upper = levels // 2
        if level < upper:
            levels = upper
            continue
        level, levels = level - upper, levels - upper
        found += (1 << upper) - 1 + (places >> level) * ((1 << levels) - 1)
        places = places & ((1 << level) - 1)
    return found


def lay_out(leaves: np.ndarray, height: int) -> np.ndarray:
    """All nodes of a block over hexadecimal digests; nodes without a leaf below them are empty."""
    nodes = np.zeros((2 << height) - 1, DIGEST)
    nodes[address(height, np.arange(len(leaves)), height + 1)] = leaves
    for level in range(height - 1, -1, -1):
        if len(leaves) % 2:
            leaves = np.append(leaves, np.zeros(1, DIGEST))
        joined = np.char.add(leaves[::2], leaves[1::2]).tolist()
        leaves = np.array([sha256(pair).hexdigest() for pair in joined], DIGEST)
        nodes[address(level, np.arange(len(leaves)), height + 1)] = leaves
    return nodes


def steps_up(nodes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What stands left and right of the path from each leaf of a block to its root, a row per leaf."""
    height = len(nodes).bit_length() - 1
    left, right = np.zeros((2, size, height), DIGEST)
    for step in range(height):
        places = np.arange(size) >> step
        beside = nodes[address(height - step, places ^ 1, height + 1)]
        left[:, step] = np.where(places & 1, beside, b"")
        right[:, step] = np.where(places & 1, b"", beside)
    return left, right


def placed(rows: DataFrame, tree: str, order: list[str]) -> DataFrame:
    """Add ``place``, each row's number from 0 within its ``tree`` in the given order.

    Rows are dealt out by ranges of tree and order, so a large tree spreads over tasks.
    Only the number of rows of each tree in each range is gathered.
    """
    work_root(rows.sparkSession)
    ranged = (rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
              .withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33))
              .checkpoint())
    runs = ranged.groupBy(tree, "range").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    before = Window.partitionBy(tree).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("size").over(before), F.lit(0)) - F.col("first")
    return (join_small(ranged, runs.select(tree, "range", shift.alias("shift")), [tree, "range"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift"))


def grow(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Store the blocks of trees, from their leaves up to one block each.

    ``nodes`` has ``tree``, ``place``, ``digest`` and ``row``, which the blocks keep.
    """
    spark, stored = nodes.sparkSession, []
    while True:
        schema = StructType.fromDDL("tree bigint, block bigint, digest string, nodes binary")
        schema = schema.add("rows", ArrayType(nodes.schema["row"].dataType))

        def build(key: tuple, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("place").combine_chunks()
            # Only a tree of one block can be lower than the others.
            height = HEIGHT if key[1].as_py() else (len(rows) - 1).bit_length()
            laid = lay_out(np.array(rows["digest"].to_pylist(), DIGEST), height)
            kept = pa.concat_arrays(rows["row"].chunks)
            return pa.table({
                "tree": pa.array([key[0].as_py()], pa.int64()), "block": pa.array([key[1].as_py()], pa.int64()),
                "digest": [laid[0].decode()], "nodes": pa.array([laid.tobytes()], pa.binary()),
                "rows": pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), kept)})

        path = f"{folder}/{len(stored)}"
        blocks = nodes.withColumn("block", F.shiftright("place", HEIGHT)).groupBy("tree", "block")
        blocks.applyInArrow(build, schema).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
        stored.append(spark.read.schema(schema).parquet(path))
        if not stored[-1].where("block > 0").take(1):
            return stored
        nodes = stored[-1].select("tree", F.col("block").alias("place"), "digest", F.lit(None).cast("int").alias("row"))


def build(leaves: DataFrame, tree: str, order: str) -> Manifest:
    """Store the manifest of rows that have a digest ``leaf``, a ``tree`` and a key to ``order`` them by.

    Trees follow each other by their names, null first. Rows with the same key are ordered by
    their digests, so repeated rows don't make the result uncertain. All columns are kept for
    :func:`prove`, whatever they are called. Leave long texts out: their digests stand for them.
    """
    spark, folder = leaves.sparkSession, new_work_dir(leaves.sparkSession, "manifest")
    leaves.select(F.col(f"`{tree}`").alias("name"), F.col(f"`{order}`").alias("key"), F.col("leaf").alias("digest"),
                  F.struct("*").alias("row")).write.parquet(f"{folder}/leaves")
    rows = spark.read.parquet(f"{folder}/leaves")
    names = placed(rows.select("name").distinct().withColumn("all", F.lit(0)), "all", ["name"])
    names = names.select(F.struct("name").alias("named"), F.col("place").alias("tree")).checkpoint()
    # Unlike a null, a struct that holds one equals another.
    numbered = join_small(rows.withColumn("named", F.struct("name")), names, "named")
    parts = grow(placed(numbered.select("tree", "key", "digest", "row"), "tree", ["key", "digest"]), f"{folder}/parts")
    roots = parts[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), "digest",
                             F.lit(None).cast("int").alias("row"))
    return Manifest(parts, grow(roots, f"{folder}/top"))


def descend(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every leaf of the blocks with its steps up to the root of the whole dataset.

    ``above`` has the steps of each block's own root, and passes ``subroot`` down.
    """
    schema = StructType.fromDDL(f"tree bigint, place bigint, digest string, proof {STEPS}, subroot string")
    schema = schema.add("row", blocks.schema["rows"].dataType.elementType)

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                kept = batch["rows"].slice(i, 1).flatten()
                size, nodes = len(kept), np.frombuffer(batch["nodes"][i].as_py(), DIGEST)
                levels = len(nodes).bit_length()
                upper = batch["proof"][i].as_py()
                sides = []
                for own, side in zip(steps_up(nodes, size), ("left", "right")):
                    rest = np.array([step[side] for step in upper], DIGEST)
                    whole = np.concatenate([own, np.broadcast_to(rest, (size, len(rest)))], axis=1)
                    sides.append(pa.array(whole.ravel().tolist(), pa.binary()).cast(pa.string()))
                ends = np.arange(size + 1, dtype=np.int32) * (levels - 1 + len(upper))
                proof = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(sides, ["left", "right"]))
                leaves = nodes[address(levels - 1, np.arange(size), levels)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(size, batch["tree"][i].as_py())),
                    pa.array((batch["block"][i].as_py() << HEIGHT) + np.arange(size)),
                    pa.array(leaves.tolist(), pa.binary()).cast(pa.string()), proof,
                    pa.array([batch["subroot"][i].as_py()] * size, pa.string()), kept], schema.names)

    above = above.select("tree", F.col("place").alias("block"), "proof", "subroot")
    return blocks.drop("digest").join(above, ["tree", "block"]).mapInArrow(expand, schema)


def prove(manifest: Manifest) -> DataFrame:
    """The rows of a manifest as ``row``, with ``leaf``, ``proof``, ``subroot`` of their tree, and ``root``.

    ``proof`` has a step for each level from the leaf to the root of the dataset: the digest on
    the left or on the right, or neither where a node had no neighbour. See :func:`fold`.
    An empty dataset has no rows and no root.
    """
    top = manifest.top[-1].select("tree", F.col("block").alias("place"), F.array().cast(STEPS).alias("proof"),
                                  F.lit(None).cast("string").alias("subroot"))
    root = manifest.top[-1].select("digest").first()
    trees = reduce(lambda above, blocks: descend(blocks, above), reversed(manifest.top), top)
    trees = trees.select(F.col("place").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof",
                         F.col("digest").alias("subroot"))
    leaves = reduce(lambda above, blocks: descend(blocks, above), reversed(manifest.parts), trees)
    return leaves.select("row", F.col("digest").alias("leaf"), "subroot", F.lit(root and root.digest).alias("root"), "proof")


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof: the dataset's own, unless the row was changed."""
    return F.aggregate(proof, digest, lambda now, step: F.sha2(
        F.concat(step["left"], now, step["right"]).cast("binary"), 256))
