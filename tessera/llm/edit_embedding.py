"""Document fingerprints by a randomised edit embedding.

A walk reads a text from left to right and writes one character per step. Whether
it then moves on or writes the same character again is a coin toss that depends on
the step and the character alone, and all walks share the coins. Two texts at a
small edit distance therefore soon write the same characters at the same steps, so
edit distance becomes Hamming distance. A walk runs through its whole text without a
break, so it finds its way back after an insertion once, not again and again. The
walks of a batch of texts run side by side.

The fingerprint keeps the characters written at fixed steps: the first ones, then
as many from each range of steps that is twice as long as the one before, up to the
end of the text. It grows with the logarithm of the text's length, and texts of any
two lengths compare. Near texts of a corpus are found by buckets that stand for a few
samples each, and then verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.spans import mix, slices
from tessera.session import shuffles_removed, work_root

STRIDE = 1024
SAMPLES = 32
RANGES = 34
FEW = 24
BANDS = 16
BAND_SAMPLES = 8
PART_SAMPLES = 4
CROWD = 16
# Nodes of a crowded bucket that are compared with as many others at a time.
BLOCK = 16 * CROWD
# Bytes of text whose walks run side by side.
SLICE = 1 << 23

_random = np.random.default_rng(77)
# The steps sampled, in order: 0 to SAMPLES - 1, then SAMPLES from each doubled range.
SAMPLED = np.concatenate([np.arange(SAMPLES)] + [
    np.sort(SAMPLES * 2**k + (_random.random(SAMPLES) * SAMPLES * 2**k).astype(np.int64)) for k in range(RANGES)])
# How many steps each sample stands for.
WEIGHTS = np.repeat(np.array([1.0] + [2.0**k for k in range(RANGES)]), SAMPLES)
# The samples of each band: some from one range, then some from the next one.
BAND_PLACES = np.array([np.concatenate([_random.permutation(SAMPLES)[:BAND_SAMPLES],
                                        SAMPLES + _random.permutation(SAMPLES)[:PART_SAMPLES]]) for _ in range(BANDS)])
FACTORS = _random.integers(1, 1 << 63, BAND_SAMPLES + PART_SAMPLES, dtype=np.uint64) | np.uint64(1)
# The class of each character, from 1 to 255; class 0 is the end of a text.
CLASSES = (1 + ((np.arange(0x110000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40))
           % np.uint64(255)).astype(np.uint8)


def coins(stride: int) -> np.ndarray:
    """Whether to move on after each of ``STRIDE`` steps, for each character class; never at the end."""
    tossed = np.frombuffer(np.random.default_rng([77, stride]).bytes(STRIDE * 32), np.uint8)
    tossed = np.unpackbits(tossed).reshape(STRIDE, 256)
    tossed[:, 0] = 0
    return tossed


def walk(classes: np.ndarray, at: np.ndarray, tossed: np.ndarray) -> np.ndarray:
    """What walks write from the places ``at`` on, which move along: a row per step, a column per walk."""
    written = np.empty((len(tossed), len(at)), np.uint8)
    if len(at) > FEW:
        for now, row in zip(written, tossed.astype(np.int64)):
            classes.take(at, out=now, mode="clip")
            at += row.take(now)
        return written
    # An array operation costs more than a few plain steps.
    rows = [row.tobytes() for row in tossed]
    for i, place in enumerate(at.tolist()):
        text, here, line = classes[place:place + len(rows)].tobytes(), 0, bytearray()
        for row in rows:
            symbol = text[here]
            line.append(symbol)
            here += row[symbol]
        written[:, i] = line
        at[i] += here
    return written


def fingerprints(texts: list[str]) -> list[str]:
    """Fingerprints in hexadecimal, two digits per sample; an empty text has an empty one."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes + 1) - 1
    classes = np.zeros(int(sizes.sum()) + len(texts), np.uint8)
    for text, end in zip(texts, ends.tolist()):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        classes[end - len(text):end] = CLASSES[codes]
    found = np.zeros((len(SAMPLED), len(texts)), np.uint8)
    walking, at, stride = np.arange(len(texts)), ends - sizes, 0
    while len(walking):
        low, high = np.searchsorted(SAMPLED, [stride * STRIDE, (stride + 1) * STRIDE])
        written = walk(classes, at, coins(stride))
        found[low:high, walking] = written[SAMPLED[low:high] - stride * STRIDE]
        inside = classes[at] > 0
        walking, at, stride = walking[inside], at[inside], stride + 1
    # Nothing but ends follows the end of a text.
    return [mark[:n].tobytes().hex() for mark, n in zip(found.T, np.count_nonzero(found, axis=0).tolist())]


def likeness(one: str, other: str) -> float:
    """The estimated share of steps at which two walks wrote the same, from 0 to 1.

    Steps after the end of both texts don't count. Two empty texts are alike (1).
    """
    a, b = (np.frombuffer(bytes.fromhex(x), np.uint8) for x in (one, other))
    both, size = min(len(a), len(b)), max(len(a), len(b))
    return float(WEIGHTS[:both][a[:both] == b[:both]].sum() / WEIGHTS[:size].sum()) if size else 1.0


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text; null counts as empty."""
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([mark for some in slices(texts, SLICE) for mark in fingerprints(some)], pa.string())
    return F.arrow_udf(apply, returnType="string")(text)


def compare(one: Column, other: Column) -> Column:
    """The likeness of two fingerprints; null counts as empty."""
    def apply(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.fill_null("").to_pylist(), b.fill_null("").to_pylist())
        return pa.array([likeness(x, y) for x, y in pairs], pa.float64())
    return F.arrow_udf(apply, returnType="double")(one, other)


def bands(mark: Column) -> Column:
    """Buckets of a fingerprint: texts that share one are candidates for being near.

    Each bucket stands for some samples, all from the longest range of steps that lies
    within the text, or from the one before it. Both ranges give the same places, so
    texts in neighbouring length classes share a range and can meet there. ``part``
    stands for samples from the range that follows, which tell apart what a bucket
    holds. A text that ends within the first range has only bands that lie at least
    half inside it.
    """
    def apply(marks: pa.Array) -> pa.Array:
        marks = marks.fill_null("").to_pylist()
        size = np.fromiter(map(len, marks), np.int64, len(marks)) // 2
        end = np.cumsum(size)
        samples = np.frombuffer(bytes.fromhex("".join(marks)) + b"\0", np.uint8)
        found = []
        for last in (size // SAMPLES - 1, size // SAMPLES - 2):
            begin = np.where(size < SAMPLES, last + 1, last)[:, None, None] * SAMPLES
            at = begin + BAND_PLACES
            inside = (at >= 0) & (at < size[:, None, None])
            values = np.where(inside, samples[np.where(inside, at + (end - size)[:, None, None], 0)], 0) * FACTORS
            name = (begin[:, :, 0] + np.arange(BANDS) * (SAMPLES * RANGES)).astype(np.uint64) * FACTORS[-1]
            enough = 2 * np.count_nonzero(inside[:, :, :BAND_SAMPLES], axis=2) >= BAND_SAMPLES
            found.append((enough & (begin[:, :, 0] >= 0), mix(values[:, :, :BAND_SAMPLES].sum(axis=2) + name),
                          mix(values[:, :, BAND_SAMPLES:].sum(axis=2))))
        kept, buckets, parts = (np.concatenate(x, axis=1) for x in zip(*found))
        rows = pa.StructArray.from_arrays([pa.array(x[kept].view(np.int64)) for x in (buckets, parts)], ["bucket", "part"])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept.sum(axis=1))]), pa.int32()), rows)
    return F.arrow_udf(apply, returnType="array<struct<bucket:bigint,part:bigint>>")(mark)


def verified(pairs: DataFrame, marks: DataFrame, least: float) -> DataFrame:
    """The pairs ``a``, ``b`` of ``node`` whose fingerprints have a likeness of ``least`` or more."""
    return (pairs.join(marks.toDF("a", "one"), "a").join(marks.toDF("b", "other"), "b")
            .where(compare(F.col("one"), F.col("other")) >= least).select("a", "b"))


def links_between(one: Column, other: Column, least: float) -> Column:
    """Links between two lists of ``node``, ``root`` and binary ``mark``: as few as join all near ones."""
    def matrix(marks: list[bytes], length: int) -> np.ndarray:
        return np.frombuffer(b"".join(m.ljust(length, b"\0") for m in marks), np.uint8).reshape(-1, length)

    def top(joined: dict[int, int], root: int) -> int:
        while root in joined:
            root = joined[root]
        return root

    def link(left: list[dict], right: list[dict]) -> list[dict]:
        length = max(len(m["mark"]) for m in left + right)
        a, b = (matrix([m["mark"] for m in side], length) for side in (left, right))
        sums = np.concatenate([[0.0], np.cumsum(WEIGHTS[:length])])
        roots, sizes, found = np.array([m["root"] for m in right]), np.count_nonzero(b, axis=1), []
        joined: dict[int, int] = {}
        for member, row in zip(left, a):
            # Fingerprints hold no zeros; those that fill up the shorter ones count for nothing.
            same = ((b == row) & (row > 0)) @ WEIGHTS[:length]
            near = same >= least * sums[np.maximum(sizes, np.count_nonzero(row))]
            for i in np.flatnonzero(near & (roots != member["root"])).tolist():
                one, other = top(joined, member["root"]), top(joined, right[i]["root"])
                if one != other:
                    joined[one] = other
                    found.append({"a": member["node"], "b": right[i]["node"]})
        return found

    def apply(ones: pa.Array, others: pa.Array) -> pa.Array:
        links = [link(a.as_py(), b.as_py()) for a, b in zip(ones, others)]
        return pa.array(links, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))
    return F.arrow_udf(apply, returnType="array<struct<a:bigint,b:bigint>>")(one, other)


def in_buckets(marks: DataFrame) -> DataFrame:
    """``bucket`` and ``node`` where buckets have several nodes, with their ``size`` and ``first`` node."""
    cells = marks.select("node", F.inline(bands(F.col("fingerprint")))).select("bucket", "node")
    sizes = cells.groupBy("bucket").agg(F.count("*").alias("size"), F.min("node").alias("first")).where("size > 1")
    return cells.join(sizes, "bucket")


def first_pairs(shared: DataFrame) -> DataFrame:
    return shared.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()


def candidates(marks: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of each ``node`` with the smallest one of each bucket that it is in."""
    return first_pairs(in_buckets(marks))


def near_links(marks: DataFrame, least: float) -> DataFrame:
    """Links ``a``, ``b`` that join all ``node`` which near fingerprints in shared buckets join.

    First each node meets the smallest one of its buckets, which joins most of a group of near
    texts by few links. Where a bucket still holds nodes of several groups, all its nodes
    of different groups are compared, in blocks of about ``BLOCK``. So no pair that shares
    a bucket is left out unless its nodes are joined already.
    """
    shared = in_buckets(marks).checkpoint()
    links = verified(first_pairs(shared), marks, least).checkpoint()
    # Two nodes have met by now.
    rooted = shared.where("size > 2").join(connected_components(links), "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("root"),
        F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK)).alias("block"))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    blocks = (rooted.join(mixed.select("bucket"), "bucket").join(marks, "node").groupBy("bucket", "block")
              .agg(F.collect_list(F.struct("node", "root", F.unhex("fingerprint").alias("mark"))).alias("members"),
                   F.min("root").alias("low"), F.max("root").alias("high")))
    others = blocks.toDF("bucket", "other_block", "others", "other_low", "other_high")
    differ = "block <= other_block AND least(low, other_low) < greatest(high, other_high)"
    rest = blocks.join(others, "bucket").where(differ).select(
        F.inline(links_between(F.col("members"), F.col("others"), least)))
    return links.union(rest)


def near_groups(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """Add ``near_id``, the smallest ``doc_id`` among the texts near each document's.

    Texts are near if their fingerprints have a likeness of ``least`` or more, or if a
    chain of such texts joins them. ``documents`` has ``doc_id`` and ``fingerprint``.
    Texts meet in shared buckets of any size; equal fingerprints count once.
    """
    work_root(documents.sparkSession)
    named = documents.withColumn("node", F.xxhash64("fingerprint"))
    distinct = named.groupBy("node").agg(F.first("fingerprint").alias("fingerprint"), F.min("doc_id").alias("first_id"))
    marks = distinct.select("node", "fingerprint")
    # All steps up to the roots store what they find.
    with shuffles_removed(documents.sparkSession):
        roots = connected_components(near_links(marks, least))
    rooted = (distinct.select("node", "first_id").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("near_id"))
    return named.join(rooted.join(smallest, "root").select("node", "near_id"), "node").drop("node")
