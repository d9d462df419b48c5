"""Text scoring with an interpolated modified Kneser-Ney bigram model.

Spark counts word pairs. Each task first counts its own texts in numpy and sends
one sorted block of hashes per shard; a second shuffle turns the pairs of a word
into its number of contexts. Shards hold sorted hash arrays in a shared folder.
Workers map these files into memory and search them for a batch of texts at once,
so no process ever loads the model, however large the corpus.

A text's tokens are its words with A-Z lower-cased, then one end. The first token's
context is the beginning of a text.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.spans import as_bytes, blocks, mix, text_udf
from tessera.session import local_path, new_work_dir

END, BEGIN = np.uint64(1), np.uint64(2)
CHUNK_TOKENS = 3_000_000
LOOKUP_TOKENS = 1_000_000
BLOCK_SCHEMA = "shard int, keys binary, runs binary, others binary, counts binary"


def tokens(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield contexts, tokens and the number of tokens per text, for a block of texts at a time."""
    for block in blocks(texts, lower=True):
        begin, end = block.words()
        sizes = np.bincount(block.rows(begin), minlength=len(block)) + 1
        ends = np.cumsum(sizes)
        found = np.full(ends[-1], END)
        is_word = np.ones(ends[-1], bool)
        is_word[ends - 1] = False
        found[is_word] = block.hash_spans(begin, end)
        before = np.concatenate([[BEGIN], found[:-1]])
        before[ends[:-1]] = BEGIN
        yield before, found, sizes


def numbers(parts, kind) -> np.ndarray:
    return np.frombuffer(b"".join(parts), kind)


def packed(shard: int, keys: np.ndarray, others: np.ndarray, counts: np.ndarray) -> dict:
    """One row for a shard. Equal neighbours in ``keys`` are stored once with their number."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    runs = np.diff(np.append(starts, len(keys)))
    return {"shard": shard, "keys": keys[starts].tobytes(), "runs": runs.astype(np.uint32).tobytes(),
            "others": others.tobytes(), "counts": counts.astype(np.uint32).tobytes()}


def pair_counts(before: np.ndarray, after: np.ndarray, shards: int) -> pa.RecordBatch:
    """Distinct pairs with their counts, a row per shard of the first word."""
    words, at = np.unique(np.concatenate([before, after]), return_inverse=True)
    pairs, counts = np.unique(at[:len(before)] << 32 | at[len(before):], return_counts=True)
    keys, others = words[pairs >> 32], words[pairs & 0xFFFFFFFF]
    shard = (keys % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    rows = [packed(s, *(x[order[a:b]] for x in (keys, others, counts)))
            for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.RecordBatch.from_pylist(rows, ROW)


ROW = pa.schema([("shard", pa.int32())] + [(n, pa.binary()) for n in ("keys", "runs", "others", "counts")])


def save(folder: str, name: str, **arrays: np.ndarray) -> None:
    """Write arrays to files that appear whole or not at all, so a repeated task does no harm."""
    for part, values in arrays.items():
        target = os.path.join(folder, f"{name}-{part}.npy")
        draft = f"{target}.{uuid.uuid4().hex}"
        with open(draft, "wb") as file:
            np.save(file, values)
        os.replace(draft, target)


def count_classes(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def discounts(classes: list[int]) -> np.ndarray:
    """What to take from counts of 0, 1, 2 and more; fixed values where the corpus is too small to tell."""
    n1, n2, n3, n4 = classes
    if min(classes) == 0:
        return np.array([0, 0.5, 1.0, 1.5])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0, [0, 0.99, 1.99, 2.99])


@dataclass
class Model:
    """Where the shards lie, and the sums over the corpus that probabilities need."""

    folder: str
    shards: int
    pair_shards: list[int]
    word_shards: list[int]
    total: int = 0
    distinct: int = 0
    pairs: int = 0
    pair_classes: list[int] = field(default_factory=lambda: [0] * 4)
    word_classes: list[int] = field(default_factory=lambda: [0] * 4)
    word_types: list[int] = field(default_factory=lambda: [0] * 3)


def pair_key(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0xD6E8FEB86659FD93) ^ after)


def train(documents: DataFrame, folder: str | None = None, shards: int | None = None) -> Model:
    """Count all texts of ``documents`` and write the model to ``folder``.

    ``folder`` must be one that the driver and all workers see as a path; by default
    it is a new one in the shared checkpoint folder. ``shards`` defaults to the number
    of shuffle partitions, which should grow with the corpus as for any shuffle. Null
    texts count as empty. The driver gets a few sums per shard.
    """
    spark = documents.sparkSession
    folder = local_path(folder or new_work_dir(spark, "language-model"))
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    os.makedirs(folder, exist_ok=True)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for before, after, _ in tokens(as_bytes(batch.column(0))):
                held.append((before, after))
                size += len(after)
                if size >= CHUNK_TOKENS:
                    yield pair_counts(*map(np.concatenate, zip(*held)), shards)
                    held, size = [], 0
        if held:
            yield pair_counts(*map(np.concatenate, zip(*held)), shards)

    def merge_pairs(table: pa.Table) -> pa.Table:
        """Write the pairs of one shard; return the contexts and counts of their second words."""
        rows = table.to_pydict()
        shard = rows["shard"][0]
        before = np.repeat(numbers(rows["keys"], np.uint64), numbers(rows["runs"], np.uint32))
        after, counts = numbers(rows["others"], np.uint64), numbers(rows["counts"], np.uint32).astype(np.int64)
        del rows
        order = np.lexsort((after, before))
        before, after, counts = before[order], after[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], (before[1:] != before[:-1]) | (after[1:] != after[:-1])]))
        before, after, counts = before[first], after[first], np.add.reduceat(counts, first)
        start = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        times = [np.add.reduceat((counts == k) if k < 3 else (counts >= 3), start, dtype=np.uint32) for k in (1, 2, 3)]
        save(folder, f"context-{shard}", keys=before[start], totals=np.add.reduceat(counts, start),
             types=np.column_stack(times))
        keys = pair_key(before, after)
        order = np.argsort(keys)
        more = order[counts[order] >= 3]
        save(folder, f"pair-{shard}", once=keys[order[counts[order] == 1]], twice=keys[order[counts[order] == 2]],
             more=keys[more], counts=counts[more].astype(np.min_scalar_type(counts.max())))
        words, at = np.unique(after, return_inverse=True)
        contexts, total = np.bincount(at), np.bincount(at, counts).astype(np.int64)
        target = (words % np.uint64(shards)).astype(np.int64)
        found = []
        for s in np.unique(target):
            here = target == s
            found.append({"shard": int(s), "words": words[here].tobytes(), "totals": total[here].tobytes(),
                          "contexts": contexts[here].astype(np.uint32).tobytes(), "source": None, "classes": None})
        found[0] |= {"source": shard, "classes": count_classes(counts)}
        return pa.Table.from_pylist(found, WORD_ROW)

    def merge_words(table: pa.Table) -> pa.Table:
        """Write the words of one shard with their counts and numbers of contexts."""
        rows = table.to_pydict()
        words, at = np.unique(numbers(rows["words"], np.uint64), return_inverse=True)
        contexts = np.bincount(at, numbers(rows["contexts"], np.uint32)).astype(np.int64)
        total = np.bincount(at, numbers(rows["totals"], np.int64)).astype(np.int64)
        shard = rows["shard"][0]
        save(folder, f"word-{shard}", keys=words, totals=total, contexts=contexts)
        types = [int((contexts == 1).sum()), int((contexts == 2).sum()), int((contexts >= 3).sum())]
        return pa.Table.from_pylist([{
            "shard": shard, "sources": [s for s in rows["source"] if s is not None],
            "classes": np.sum([c for c in rows["classes"] if c] or [[0] * 4], axis=0).tolist(),
            "sums": [int(total.sum()), len(words), int(contexts.sum()), *count_classes(contexts), *types]}], SUM_ROW)

    sums = (documents.select("text").mapInArrow(count, BLOCK_SCHEMA)
            .groupBy("shard").applyInArrow(
                merge_pairs, "shard int, words binary, totals binary, contexts binary, source int, classes array<bigint>")
            .groupBy("shard").applyInArrow(
                merge_words, "shard int, sources array<int>, classes array<bigint>, sums array<bigint>").collect())
    model = Model(folder, shards, sorted(s for r in sums for s in r.sources), sorted(r.shard for r in sums))
    if sums:
        totals = np.sum([r.sums for r in sums], axis=0).tolist()
        model.total, model.distinct, model.pairs = totals[:3]
        model.word_classes, model.word_types = totals[3:7], totals[7:]
        model.pair_classes = np.sum([r.classes for r in sums], axis=0).tolist()
    return model


WORD_ROW = pa.schema([("shard", pa.int32()), ("words", pa.binary()), ("totals", pa.binary()),
                      ("contexts", pa.binary()), ("source", pa.int32()), ("classes", pa.list_(pa.int64()))])
SUM_ROW = pa.schema([("shard", pa.int32()), ("sources", pa.list_(pa.int32())), ("classes", pa.list_(pa.int64())),
                     ("sums", pa.list_(pa.int64()))])


@lru_cache(maxsize=None)
def mapped(folder: str, name: str) -> np.ndarray:
    return np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r")


def places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the sorted ``wanted`` values are in the sorted ``keys``, and where."""
    at = np.searchsorted(keys, wanted)
    found = np.flatnonzero(at < len(keys))
    found = found[keys[at[found]] == wanted[found]]
    return found, at[found]


def by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    shard = (keys % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    for s in range(shards):
        yield s, order[cuts[s]:cuts[s + 1]]


def log_probabilities(model: Model, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 probability of each token after its context, and each token's count in the corpus."""
    words, at = np.unique(after, return_inverse=True)
    count, contexts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    for shard, rows in by_shard(words, model.shards):
        if shard in model.word_shards and len(rows):
            found, place = places(mapped(model.folder, f"word-{shard}-keys"), words[rows])
            count[rows[found]] = mapped(model.folder, f"word-{shard}-totals")[place]
            contexts[rows[found]] = mapped(model.folder, f"word-{shard}-contexts")[place]
    less = discounts(model.word_classes)
    pairs = max(model.pairs, 1)
    spread = less[1:] @ model.word_types / pairs if model.pairs else 1.0
    alone = ((contexts - less[np.minimum(contexts, 3)]) / pairs + spread / (model.distinct + 1))[at]

    less = discounts(model.pair_classes)
    chance = alone.copy()
    for shard, rows in by_shard(before, model.shards):
        if shard not in model.pair_shards or not len(rows):
            continue
        heads, at_head = np.unique(before[rows], return_inverse=True)
        found, place = places(mapped(model.folder, f"context-{shard}-keys"), heads)
        total, rest = np.zeros(len(heads)), np.ones(len(heads))
        total[found] = mapped(model.folder, f"context-{shard}-totals")[place]
        rest[found] = mapped(model.folder, f"context-{shard}-types")[place] @ less[1:] / total[found]
        keys, at_key = np.unique(pair_key(before[rows], after[rows]), return_inverse=True)
        times = np.zeros(len(keys), np.int64)
        for name, fixed in (("once", 1), ("twice", 2), ("more", 0)):
            found, place = places(mapped(model.folder, f"pair-{shard}-{name}"), keys)
            times[found] = fixed or mapped(model.folder, f"pair-{shard}-counts")[place]
        seen = (times - less[np.minimum(times, 3)])[at_key]
        chance[rows] = seen / np.maximum(total, 1)[at_head] + rest[at_head] * alone[rows]
    return np.log10(chance), count[at]


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``lm``, a struct for each whole text; null counts as empty and is one end token.

    ``n_tokens`` and ``n_known`` count its tokens and those in the corpus, ``score``
    is the log10 probability, and ``base_score`` the one of single tokens with one
    added to every count. Perplexity is ``10 ** (-score / n_tokens)``. All columns are
    kept; an existing column ``lm`` is replaced.
    """
    def apply(texts: list[bytes]) -> pa.Array:
        out, held, waiting = [np.zeros((0, 4))], [], 0

        def look_up() -> None:
            before, after, sizes = map(np.concatenate, zip(*held))
            chance, count = log_probabilities(model, before, after)
            single = np.log10((count + 1) / (model.total + model.distinct + 1))
            start = np.cumsum(sizes) - sizes
            out.append(np.column_stack([sizes, *(np.add.reduceat(x, start) for x in
                                                 ((count > 0).astype(np.int64), single, chance))]))

        for part in tokens(texts):
            held.append(part)
            waiting += len(part[0])
            if waiting >= LOOKUP_TOKENS:
                look_up()
                held, waiting = [], 0
        if held:
            look_up()
        size, known, single, chance = np.concatenate(out).T
        return pa.StructArray.from_arrays([pa.array(size.astype(np.int64)), pa.array(known.astype(np.int64)),
                                           pa.array(single), pa.array(chance)],
                                          ["n_tokens", "n_known", "base_score", "score"])

    kind = "struct<n_tokens bigint, n_known bigint, base_score double, score double>"
    return documents.withColumn("lm", text_udf(apply, kind)(F.col("text")))
