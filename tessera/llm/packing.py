"""Packing of tokenised documents into training sequences of one length.

Documents come one by one. Whole sequences are cut from a long one; the rest goes, in
one piece, into a window that is still open. Which one is decided by an array that
counts open windows by fill level: the piece goes where the sum of the squared counts
grows least. That keeps open windows spread over all levels, so that most rests find a
window which they fill exactly, and few windows stay open.

Windows that are still open at the end are filled up from each other, which cuts a few
more documents. The last one is cut at powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tessera.llm.byte_bpe import SPLIT_PATTERN
from tessera.llm.spans import slices

SEQUENCE = 2048
# More open windows than this are filled up from each other before the end.
MOST_OPEN = 1024
BATCH_ROWS = 2000
VERY_LONG = 500_000
PIECES = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class Piece(NamedTuple):
    """A run of a document's ids, from ``start`` on."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, size: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:size]), self._replace(start=self.start + size, ids=self.ids[size:])


class Packer:
    """Packs pieces into windows of ``size`` ids. Finished windows are added to ``done``."""

    def __init__(self, size: int = SEQUENCE, most_open: int = MOST_OPEN):
        self.size, self.most_open = size, most_open
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.done: list[list[Piece]] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        rest = Piece(doc_id, 0, ids, len(ids))
        while len(rest.ids) >= self.size:
            whole, rest = rest.cut(self.size)
            self.done.append([whole])
        if len(rest.ids):
            # A copy, so that an open window doesn't hold the whole document.
            self.place(rest._replace(ids=rest.ids.copy()))

    def level_for(self, length: int) -> int:
        """The fill level of the window to put so many ids into; 0 opens a new one. Ties go to the fullest."""
        now, then = self.counts[:self.size - length + 1], self.counts[length:]
        # One window less at its old level and one more at its new one, unless it is then full.
        growth = 2 * (then - now) + 2
        growth[-1] -= 1
        growth[now == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * then[0] + 1
        return len(growth) - 1 - int(np.argmin(growth[::-1]))

    def place(self, piece: Piece) -> None:
        level = self.level_for(len(piece.ids))
        window = self.windows[level].pop() if level else []
        self.counts[level] -= level > 0
        self.keep(window + [piece], level + len(piece.ids))
        if self.counts.sum() > self.most_open:
            self.fill_up()

    def keep(self, window: list[Piece], level: int) -> None:
        if level == self.size:
            self.done.append(window)
        else:
            self.windows[level].append(window)
            self.counts[level] += 1

    def fill_up(self) -> None:
        """Fill the fullest open windows with pieces of the emptiest, until one is left at most."""
        waiting = [(level, window) for level in range(1, self.size) for window in self.windows[level]]
        self.counts[:] = 0
        self.windows = [[] for _ in range(self.size)]
        total = sum(level for level, _ in waiting)
        # As many of the fullest windows stay as the ids of all can fill; the others give theirs.
        kept = waiting[len(waiting) - total // self.size:] if total >= self.size else []
        spare = [piece for _, window in waiting[:len(waiting) - len(kept)] for piece in window]
        for level, window in reversed(kept):
            while level < self.size:
                part, rest = spare.pop().cut(self.size - level)
                window, level = window + [part], level + len(part.ids)
                if len(rest.ids):
                    spare.append(rest)
            self.done.append(window)
        if spare:
            self.keep(spare, sum(len(piece.ids) for piece in spare))

    def finish(self) -> None:
        """Close all windows; the last one becomes sequences whose lengths are powers of two."""
        self.fill_up()
        left = [piece for level in self.windows for window in level for piece in window][::-1]
        total = sum(len(piece.ids) for piece in left)
        while total:
            room = 1 << (total.bit_length() - 1)
            total, window = total - room, []
            while room:
                part, rest = left.pop().cut(room)
                window, room = window + [part], room - len(part.ids)
                if len(rest.ids):
                    left.append(rest)
            self.done.append(window)


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def patient_encoder(vocabulary: bytes) -> Tokenizer:
    # Spark runs a task per core, so a task must not start threads of its own.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    made = Tokenizer.from_buffer(vocabulary)
    made.encode_special_tokens = True
    return made


def token_ids(text: str, vocabulary: bytes, ranks: bytes) -> list[int]:
    """The ids of a text by one vocabulary, given as a tokenizer file and as a rank file.

    The encoder for rank files is five times as fast, but it fails on about a million
    blanks in a row. Texts that could hold so many go to the other one.
    """
    if len(text) < VERY_LONG:
        return encoder(ranks).encode_ordinary(text)
    return patient_encoder(vocabulary).encode(text, add_special_tokens=False).ids


def pack(documents: DataFrame, vocabulary: bytes, ranks: bytes, end_id: int = 1, size: int = SEQUENCE) -> DataFrame:
    """Pack whole documents into sequences of ``size`` ids; returns the pieces that they consist of.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. ``vocabulary`` and
    ``ranks`` are the contents of a tokenizer file and of the rank file of the same vocabulary. Each document's ids are followed by ``end_id``; null and empty
    texts have only that one, and strings that look like special tokens are ordinary text. Equal
    documents are packed each for themselves. An empty table gives no pieces.

    A piece has ``ids`` (little-endian 32-bit numbers), ``start`` in its document of
    ``doc_tokens`` ids, and ``offset`` in its sequence. Each task packs its own documents, so
    nothing is shuffled and a lost task can be repeated alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, sequence = Packer(size), TaskContext.get().partitionId() << 33

        def rows(least: int) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            if len(packer.done) < least:
                return
            found = []
            for window in packer.done:
                offset = 0
                for piece in window:
                    found.append((piece.doc_id, piece.start, piece.ids.tobytes(), piece.doc_tokens, sequence, offset))
                    offset += len(piece.ids)
                sequence += 1
            packer.done.clear()
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                                             ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            keys = iter(batch["doc_id"].to_pylist())
            for texts in slices(batch["text"]):
                for text, key in zip(texts, keys):
                    packer.add(key, np.array(token_ids(text, vocabulary, ranks) + [end_id], "<u4"))
                yield from rows(BATCH_ROWS)
        packer.finish()
        yield from rows(1)

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)
