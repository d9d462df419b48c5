"""Vectorised access to the words and characters of a batch of texts.

Texts arrive as Arrow string arrays. They are handled in blocks of about
256 KB: the UTF-8 bytes of a block lie in one numpy array, each text
followed by one line feed, so that words and n-grams of all texts are found
with array operations instead of a loop over characters. A text longer than a
block gets a block of its own; no text is ever cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 1024

# Words are runs of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# One random 64-bit value per byte, and the base of the rolling hash.
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15 | 3


class Block:
    """Some texts of a batch: ``data`` holds them, text i at ``starts[i]:starts[i + 1]``.

    Each text is followed by a line feed that belongs to its range.
    """

    def __init__(self, texts: list[bytes], lower: bool = False):
        joined = b"\n".join(texts) + b"\n"
        self.texts = texts
        self.data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
        lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.starts = np.concatenate([[0], np.cumsum(lengths)])

    def __len__(self) -> int:
        return len(self.texts)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end offsets of all words, in order."""
        return self.pieces(~IS_SPACE)

    def pieces(self, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end offsets of all runs of bytes that ``keep`` (256 flags) allows."""
        inside = keep[self.data]
        inside[self.starts[1:] - 1] = False
        before = np.concatenate([[False], inside[:-1]])
        return np.flatnonzero(inside & ~before), np.flatnonzero(~inside & before)

    @cached_property
    def running_hash(self) -> np.ndarray:
        up = _powers(_table_size(len(self.data)))[0]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[self.data] * up[:len(self.data)])])

    def hash_spans(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of ``data[begin[i]:end[i]]``, equal for equal bytes in any block.

        A rolling hash: differences of one running sum over the block, shifted to a
        common origin, so the cost doesn't depend on how the spans overlap.
        """
        down = _powers(_table_size(len(self.data)))[1]
        return mix((self.running_hash[end] - self.running_hash[begin]) * down[begin])

    def rows(self, offsets: np.ndarray) -> np.ndarray:
        """The index of the text that holds each of the ascending offsets."""
        return np.repeat(np.arange(len(self)), np.diff(np.searchsorted(offsets, self.starts)))


def as_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string array as UTF-8; null counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary()).to_pylist()]


def text_udf(function: Callable[[list[bytes]], pa.Array], returns: str):
    """A column function from whole texts; ``function`` gets them as UTF-8, null as empty."""
    def apply(texts: pa.Array) -> pa.Array:
        # Workers live on between tasks; what the last batch took goes back to the system.
        pa.default_memory_pool().release_unused()
        return function(as_bytes(texts))
    return F.arrow_udf(apply, returnType=returns)


def slices(texts: pa.Array, size: int = 1 << 18) -> Iterator[list[str]]:
    """The texts of an Arrow array, null as empty, in lists of about ``size`` bytes.

    Python strings and what is made from them take many times the space of the Arrow
    array, so it pays to hold few at once. No text is ever cut.
    """
    # The constant keeps lists of very short texts short.
    weights = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 64
    ends = np.flatnonzero(np.diff(np.cumsum(weights) // size, append=-1)) + 1
    for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
        yield [text or "" for text in texts.slice(start, end - start).to_pylist()]


def blocks(texts: list[bytes], lower: bool = False) -> Iterator[Block]:
    """Cut a batch into blocks of about ``BLOCK_BYTES``, never within a text."""
    first = size = 0
    for i, text in enumerate(texts):
        if i > first and (size + len(text) > BLOCK_BYTES or i - first == BLOCK_ROWS):
            yield Block(texts[first:i], lower)
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield Block(texts[first:], lower)


def _table_size(length: int) -> int:
    return 1 << max(19, length.bit_length())


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return row(BASE), row(pow(BASE, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def hash_ngrams(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of the ``size`` bytes (8 at most) from each offset on, but for the last ones."""
    count = len(data) - size + 1
    key = np.full(max(count, 0), size, np.uint64)
    for i in range(size):
        key = (key << np.uint64(8)) ^ (key >> np.uint64(56)) ^ data[i:i + count]
    return mix(key)
