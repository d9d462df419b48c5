"""Groups of spelling variants: words that differ by one character from a far more frequent one.

Comparing all words with each other is out of the question, and so is shuffling every
possible edit of every word. Instead, each word's edits are made in memory and looked up
in Bloom filters of the vocabulary, one per word length. Only edits that a filter lets
through are joined with the vocabulary, which removes the few that it let through wrongly.

A filter consists of blocks of 64 bits; a word sets a few bits of one block. Filters are
broadcast in portions of a fixed size. A larger vocabulary takes more passes, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.spans import mix
from tessera.session import new_work_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORDS_PER_BLOCK = 2
BITS_PER_WORD = 5
# 32 MB of filter blocks are broadcast at a time.
PORTION = 1 << 22
CELLS = 1 << 18

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def words(text: Column, pattern: str = LETTERS) -> Column:
    """All words of a text in order, repeats included, with A-Z in lower case; none for null."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(pattern), F.lit(0))


def vocabulary(rows: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Each ``word`` of enough characters that occurs often enough, with its count ``n``."""
    return (rows.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Words:
    """Words of one length as a matrix of characters, with the rolling hash of each beginning."""

    def __init__(self, words: list[str]):
        self.words = words
        joined = "".join(words).encode("utf-32-le", "surrogatepass")
        self.codes = np.frombuffer(joined, np.uint32).reshape(len(words), -1)
        self.length = self.codes.shape[1]
        self.powers = powers(BASE, self.length + 1)
        parts = mix(self.codes.astype(np.uint64)) * self.powers[:-1]
        self.sums = np.concatenate([np.zeros((len(words), 1), np.uint64), np.cumsum(parts, axis=1)], axis=1)

    def hashes(self) -> np.ndarray:
        return mix(self.sums[:, -1])

    def shorter(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words without their i-th character, and which of them are new."""
        rest = (self.sums[:, -1:] - self.sums[:, 1:]) * np.uint64(INVERSE)
        # Either of two equal neighbours leaves the same word.
        fresh = np.diff(self.codes.astype(np.int64), axis=1, prepend=-1) != 0
        return mix(self.sums[:, :-1] + rest), fresh

    def replaced(self, letter: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words with ``letter`` as their i-th character, and where it is a later one."""
        change = (mix(np.array([letter], np.uint64)) - mix(self.codes.astype(np.uint64))) * self.powers[:-1]
        return mix(self.sums[:, -1:] + change), self.codes < letter


def by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, np.ndarray]]:
    """Words of equal length and their counts, few enough at a time for small matrices."""
    for batch in batches:
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        texts, counts = batch["word"].to_pylist(), batch["n"].to_numpy()
        for length in np.unique(lengths).tolist():
            rows, step = np.flatnonzero(lengths == length), max(CELLS // max(length, 1), 1)
            for i in range(0, len(rows), step):
                some = rows[i:i + step]
                yield Words([texts[r] for r in some]), counts[some]


class Shards:
    """Where the filter of each word length begins among the blocks of all, and how many it has."""

    def __init__(self, counts: dict[int, int]):
        sizes = {length: -(-count // WORDS_PER_BLOCK) for length, count in sorted(counts.items()) if length}
        ends = np.cumsum([0, *sizes.values()]).tolist()
        self.spans = {length: (begin, size) for (length, size), begin in zip(sizes.items(), ends)}
        self.blocks = ends[-1]

    def places(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash and the bits that it sets there; block -1 if no word has this length."""
        begin, size = self.spans.get(length, (-1, 0))
        # The upper half of the hash chooses the block, the lower one the bits.
        block = begin + ((hashes >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        bits = np.zeros_like(hashes)
        for i in range(BITS_PER_WORD):
            bits |= np.uint64(1) << (hashes >> np.uint64(6 * i) & np.uint64(63))
        return block, bits


def filter_blocks(vocabulary: DataFrame, shards: Shards, begin: int, end: int) -> np.ndarray:
    """The blocks from ``begin`` to ``end`` of the filters; tasks set bits, Spark merges them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, _ in by_length(batches):
            block, bits = shards.places(some.length, some.hashes())
            here = (block >= begin) & (block < end)
            yield pa.RecordBatch.from_arrays([pa.array(block[here]), pa.array(bits[here].view(np.int64))], ["block", "bits"])

    found = (vocabulary.mapInArrow(run, "block bigint, bits bigint").groupBy("block")
             .agg(F.expr("bit_or(bits)").alias("bits")).toArrow())
    blocks = np.zeros(end - begin, np.uint64)
    blocks[found["block"].to_numpy() - begin] = found["bits"].to_numpy().view(np.uint64)
    return blocks


def likely_edits(vocabulary: DataFrame, shards: Shards, letters: list[int], begin: int) -> DataFrame:
    """Edits of words that the filters' blocks from ``begin`` on let through: ``word``, ``n`` and ``other``.

    Of two words that differ by one character, one is the longer or has the later letter.
    Only one of them is edited, so that each pair is found once.
    """
    end = min(begin + PORTION, shards.blocks)
    filters = vocabulary.sparkSession.sparkContext.broadcast(filter_blocks(vocabulary, shards, begin, end))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = filters.value
        for some, counts in by_length(batches):
            def passed(length: int, hashes: np.ndarray, wanted: np.ndarray) -> tuple[list[int], list[int]]:
                block, bits = shards.places(length, hashes)
                here = wanted & (block >= begin) & (block < end)
                row, at = np.nonzero(here)
                block, bits = block[here] - begin, bits[here]
                hit = blocks[block] & bits == bits
                return row[hit].tolist(), at[hit].tolist()

            found = [(r, some.words[r][:i] + some.words[r][i + 1:])
                     for r, i in zip(*passed(some.length - 1, *some.shorter()))]
            for letter in letters:
                found += [(r, some.words[r][:i] + chr(letter) + some.words[r][i + 1:])
                          for r, i in zip(*passed(some.length, *some.replaced(letter)))]
            rows = [r for r, _ in found]
            yield pa.RecordBatch.from_arrays([pa.array([some.words[r] for r in rows], pa.string()), pa.array(counts[rows]),
                                              pa.array([other for _, other in found], pa.string())], ["word", "n", "other"])

    return vocabulary.mapInArrow(run, "word string, n bigint, other string")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character, in both directions.

    ``vocabulary`` has each ``word`` once, with its count ``n``. Returns ``word``, ``n``, ``near`` and ``near_n``.
    """
    lengths = vocabulary.groupBy(F.length("word").alias("length")).count().collect()
    shards = Shards({r["length"]: r["count"] for r in lengths})
    # There are no more letters than Unicode has characters.
    letters = sorted(ord(r[0]) for r in vocabulary.select(F.explode(F.split("word", ""))).distinct().collect() if r[0])
    edits = [likely_edits(vocabulary, shards, letters, begin) for begin in range(0, max(shards.blocks, 1), PORTION)]
    pairs = reduce(DataFrame.union, edits).join(vocabulary.toDF("other", "other_n"), "other")
    one, other = F.struct("word", "n", F.col("other").alias("near"), F.col("other_n").alias("near_n")), F.struct(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(one, other)))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its ``form`` and that one's form lead to.

    Each form is more frequent than its word, so the chains end. Every pass doubles the
    length of the steps.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.toDF("root", "next")
        joined = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                            F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = joined.drop("moved")
        if not joined.where("moved").take(1):
            return roots


def variants(rows: DataFrame, least_length: int = 6, least_count: int = 5, ratio: float = 5) -> DataFrame:
    """The vocabulary of ``rows`` with each word's usual spelling.

    ``rows`` has a ``word`` per occurrence; null words and other columns are ignored. Words of
    fewer than ``least_length`` characters or ``least_count`` occurrences are left out. Returns
    ``word``, its count ``n``, the number ``n_near`` of words that differ from it by one character,
    ``form``, the most frequent of those if it occurs at least ``ratio`` times as often (the first
    in code-point order if several do equally; otherwise null), its count ``form_n``, and ``root``,
    the end of the chain of forms (the word itself if it has none). No rows give no words.
    """
    path = new_work_dir(rows.sparkSession, "spelling")
    vocabulary(rows, least_length, least_count).write.parquet(path)
    known = rows.sparkSession.read.parquet(path)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(known).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    found = known.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = follow(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
