"""Byte-level BPE encoding and decoding with the ranks of an existing vocabulary.

A text is split by a pattern and each piece encoded separately. New pieces are
sorted by length into padded matrices of byte tokens; in every round each row
merges its leftmost pair of lowest rank. Pairs are looked up in a hash table, rows
close up after a merge, and finished rows leave the matrix. Pieces met before come
from a cache, which is emptied when it is full.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from tessera.llm.spans import slices

# How the vocabulary's authors split texts: contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_PAIR = np.int32(2**31 - 1)
CACHED_PIECES = 200_000
LONG_PIECE = 256
MATRIX_CELLS = 1 << 20


class PairTable:
    """A hash table from pairs of token ids to the id of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        self.bits = max(int(4 * len(keys)).bit_length(), 4)
        self.keys = np.full(1 << self.bits, 2**64 - 1, np.uint64)
        self.merged = np.full(1 << self.bits, NO_PAIR, np.int32)
        self.steps = 0
        waiting = np.arange(len(keys))
        while len(waiting):
            slot = self._slots(keys[waiting], self.steps)
            free = np.flatnonzero(self.merged[slot] == NO_PAIR)
            first = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[first]] = keys[waiting[first]]
            self.merged[slot[first]] = merged[waiting[first]]
            waiting = np.delete(waiting, first)
            self.steps += 1

    def _slots(self, keys: np.ndarray, step: int) -> np.ndarray:
        home = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)
        return (home.astype(np.int64) + step) & ((1 << self.bits) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids, or ``NO_PAIR``; negative ids stand for padding."""
        keys = left.astype(np.uint32).astype(np.uint64) << np.uint64(32) | right.astype(np.uint32).astype(np.uint64)
        out = np.full(keys.shape, NO_PAIR)
        open_ = np.flatnonzero((left >= 0) & (right >= 0))
        for step in range(self.steps):
            slot = self._slots(keys.flat[open_], step)
            hit = self.keys[slot] == keys.flat[open_]
            out.flat[open_[hit]] = self.merged[slot[hit]]
            open_ = open_[~hit & (self.merged[slot] != NO_PAIR)]
            if not len(open_):
                break
        return out


class Numbers(dict):
    """Numbers keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Tokenizer:
    """Encodes and decodes with a vocabulary given as the bytes of a rank file.

    Each line of the file holds a token in base64 and its rank, which is its id.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {token: rank for rank, token in token_bytes(rank_file).items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.split = regex.compile(pattern).findall
        pairs = ((ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                 for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        table = np.fromiter(chain.from_iterable(pairs), np.int32).reshape(-1, 3)
        self.pairs = PairTable(*(table if len(table) else np.array([[0, 0, NO_PAIR]], np.int32)).T)
        self._forget()

    def _forget(self) -> None:
        self.known = Numbers()
        self.ids = np.zeros(0, np.int32)
        self.begin = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text begins in it."""
        if len(self.known) > CACHED_PIECES:
            self._forget()
        pieces = [self.split(text) for text in texts]
        flat = list(chain.from_iterable(pieces))
        before = len(self.known)
        order = np.fromiter(map(self.known.__getitem__, flat), np.int64, len(flat))
        if len(self.known) > before:
            ids = self._merge([p.encode() for p in islice(self.known, before, None)])
            ends = np.cumsum([len(i) for i in ids]) + self.begin[-1]
            self.ids, self.begin = np.concatenate([self.ids, *ids]), np.concatenate([self.begin, ends])
        sizes = self.begin[order + 1] - self.begin[order]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        take = np.arange(ends[-1]) + np.repeat(self.begin[order] - ends[:-1], sizes)
        return self.ids[take], ends[np.concatenate([[0], np.cumsum([len(p) for p in pieces], dtype=np.int64)])]

    def _merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of each piece."""
        out: list = [None] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(lengths, kind="stable")
        short = order[:np.searchsorted(lengths[order], LONG_PIECE, "right")]
        start = 0
        while start < len(short):
            # Rows of at most one and a half times the shortest length share a matrix.
            longest = max(lengths[short[start]] * 3 // 2, 4)
            stop = min(np.searchsorted(lengths[short], longest, "right"), start + MATRIX_CELLS // longest)
            rows = short[start:stop]
            for row, ids in zip(rows, self._merge_matrix([pieces[r] for r in rows])):
                out[row] = ids
            start = stop
        for row in order[len(short):]:
            out[row] = self._merge_long(pieces[row])
        return out

    def _merge_matrix(self, pieces: list[bytes]) -> list[np.ndarray]:
        width = max(map(len, pieces)) + 1
        data = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(-1, width)
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        columns = np.arange(width)
        ids = np.where(columns < size[:, None], self.byte_ids[data], -1)
        ranks = self.pairs.find(ids[:, :-1], ids[:, 1:])
        out: list = [None] * len(pieces)
        row = np.arange(len(pieces))
        while len(row):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(row)), at]
            going = lowest < NO_PAIR
            for r, tokens in zip(row[~going], ids[~going]):
                out[r] = tokens[tokens >= 0]
            row, ids, ranks, at, lowest = row[going], ids[going], ranks[going], at[going], lowest[going]
            each = np.arange(len(row))
            ids[each, at] = lowest
            ids = np.where(columns[:-1] > at[:, None], ids[:, 1:], ids[:, :-1])
            ids = np.concatenate([ids, np.full((len(row), 1), -1, np.int32)], axis=1)
            ranks[:, :-1] = np.where(columns[:-2] > at[:, None], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NO_PAIR
            ranks[each, at] = self.pairs.find(lowest, ids[each, at + 1])
            before = np.maximum(at - 1, 0)
            left = self.pairs.find(ids[each, before], lowest)
            ranks[each, before] = np.where(at > 0, left, ranks[each, before])
        return out

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """One long piece. Each pass does many of the matrix' rounds at once, with the same result.

        Places of the lowest pair merge from the left, up to the first whose new neighbours
        form a pair of a still lower rank, since that one would come next.
        """
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            ranks = self.pairs.find(ids[:-1], ids[1:])
            lowest = ranks.min()
            if lowest == NO_PAIR:
                break
            at = np.flatnonzero(ranks == lowest)
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            merged, padded = np.full(len(at), lowest), np.concatenate([[-1], ids, [-1]])
            before = np.where(np.diff(at, prepend=-3) == 2, lowest, padded[at]).astype(np.int32)
            lower = np.minimum(self.pairs.find(before, merged), self.pairs.find(merged, padded[at + 3])) < lowest
            at = at[:int(np.argmax(lower)) + 1] if lower.any() else at
            ids[at] = lowest
            ids = np.delete(ids, at + 1)
        return ids


@lru_cache(maxsize=1)
def token_bytes(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each token by its id, which is its rank."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {int(rank): base64.b64decode(token) for token, rank in lines}


@lru_cache(maxsize=1)
def tokenizer(rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Tokenizer:
    return Tokenizer(rank_file, pattern)


def read_ranks(path: str) -> bytes:
    """The bytes of a vocabulary file, to hand to the functions that use it."""
    with open(path, "rb") as file:
        return file.read()


def encode(documents: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """Add ``token_ids``, an array of the ids of the whole ``text``.

    With ``decoded``, also add the bytes that the ids stand for, in the same pass, for a
    check of the round trip. Strings that look like special tokens are ordinary text. Null
    and empty texts have no ids. All columns are kept; existing ones of these names are replaced.
    """
    added = [("token_ids", ArrayType(IntegerType())), ("decoded", BinaryType())][:1 + decoded]
    kept = [name for name in documents.columns if name.lower() not in dict(added)]
    documents = documents.select(*[f"`{name}`" for name in kept])
    schema = StructType(list(documents.schema))
    for name, kind in added:
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            # Small batches go back, so that a task never holds the ids of many texts.
            for texts in slices(batch.column(kept.index("text"))):
                ids, ends = tokenizer(rank_file, pattern).encode(texts)
                found = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))]
                if decoded:
                    found.append(pa.array([join_tokens(rank_file, ids[a:b].tolist()) for a, b in zip(ends, ends[1:])], pa.binary()))
                some = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(some.columns + found, schema.names)
                start += len(texts)

    return documents.mapInArrow(run, schema)


def digest(ids: Column) -> Column:
    """SHA-256, in hexadecimal, of the decimal ids joined by commas."""
    return F.sha2(F.array_join(F.coalesce(ids, F.array()).cast("array<string>"), ",").cast("binary"), 256)


def join_tokens(rank_file: bytes, ids: list[int]) -> bytes:
    return b"".join(map(token_bytes(rank_file).__getitem__, ids))


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``token_ids`` stand for; null ids give no bytes."""
    def bytes_of(ids: pa.Array) -> pa.Array:
        return pa.array([join_tokens(rank_file, row.as_py() or []) for row in ids], pa.binary())

    return encoded.withColumn("decoded", F.arrow_udf(bytes_of, returnType="binary")(F.col("token_ids")))
