"""Document quality by supervised subword embeddings.

Words and character n-grams are hashed to vectors that are learned together with
a softmax layer, by stochastic gradient descent in numpy. A document is the mean
of the vectors of everything found in it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.sampling import sample_labelled
from tessera.llm.spans import Block, blocks, hash_ngrams, text_udf

BUCKET_BITS = 14
NGRAM_BYTES = (3, 4)
CLASSES = 2


@dataclass
class Model:
    """Vectors of the buckets, and the softmax layer (a row per class)."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray


def subwords(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text index and bucket of each word and character n-gram of a block, case kept."""
    begin, end = block.words()
    rows, found = [block.rows(begin)], [block.hash_spans(begin, end)]
    text_of = np.repeat(np.arange(len(block)), np.diff(block.starts))
    for size in NGRAM_BYTES:
        hashes = hash_ngrams(block.data, size)
        whole = text_of[:len(hashes)] == text_of[len(text_of) - len(hashes):]
        rows.append(text_of[:len(hashes)][whole])
        found.append(hashes[whole])
    return np.concatenate(rows), (np.concatenate(found) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def bucket_shares(texts: list[bytes]) -> pa.Array:
    """Each text's buckets and their shares of all it holds: 32-bit integers, then 32-bit floats."""
    packed = []
    for block in blocks(texts):
        rows, found = subwords(block)
        pairs, counts = np.unique(rows << BUCKET_BITS | found, return_counts=True)
        cuts = np.searchsorted(pairs, np.arange(1, len(block)) << BUCKET_BITS)
        buckets = np.split((pairs & (1 << BUCKET_BITS) - 1).astype(np.int32), cuts)
        packed += [b.tobytes() + (c / max(c.sum(), 1)).astype(np.float32).tobytes()
                   for b, c in zip(buckets, np.split(counts, cuts))]
    return pa.array(packed, pa.binary())


def softmax(values: np.ndarray) -> np.ndarray:
    values = np.exp(values - values.max(axis=1, keepdims=True))
    return values / values.sum(axis=1, keepdims=True)


def fit(shares: np.ndarray, target: np.ndarray, size: int = 12, epochs: int = 40,
        rate: float = 20.0, batch: int = 32, seed: int = 5) -> Model:
    """Learn vectors and softmax layer from rows of bucket shares and class numbers."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (shares.shape[1], size)).astype(np.float32)
    layer = random.normal(0, 0.5, (CLASSES, size)).astype(np.float32)
    bias = np.zeros(CLASSES, np.float32)
    wanted = np.eye(CLASSES, dtype=np.float32)[target]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = random.permutation(len(shares))
        for i in range(0, len(order), batch):
            rows = order[i:i + batch]
            means = shares[rows] @ vectors
            error = (softmax(means @ layer.T + bias) - wanted[rows]) / len(rows)
            change = shares[rows].T @ (error @ layer)
            layer -= step / 20 * error.T @ means
            bias -= step / 200 * error.sum(axis=0)
            vectors -= step * change
    return Model(vectors, layer, bias)


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_size: int = 3000) -> Model:
    """Train on at most ``sample_size`` documents with a 0/1 label; null labels are left out.

    Only the bucket shares of the sample come to the driver. Without labelled rows
    every text later gets the score 0.5.
    """
    known = labels.select("doc_id", F.col(label).alias("wanted")).dropna()
    rows = (sample_labelled(documents, known, "doc_id", sample_size)
            .select("doc_id", text_udf(bucket_shares, "binary")("text").alias("found"), "wanted").collect())
    rows.sort(key=lambda r: (r.doc_id, bytes(r.found)))
    shares = np.zeros((len(rows), 1 << BUCKET_BITS), np.float32)
    for row, held in enumerate(rows):
        half = len(held.found) // 2
        shares[row, np.frombuffer(held.found[:half], np.int32)] = np.frombuffer(held.found[half:], np.float32)
    if not rows:
        return Model(np.zeros((1 << BUCKET_BITS, 1)), np.zeros((CLASSES, 1)), np.zeros(CLASSES))
    return fit(shares, np.array([int(r.wanted) for r in rows]))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability of label 1 from 0 to 1, judged from ``text`` alone.

    Null and empty texts get one fixed score. All columns are kept; an existing
    column ``score`` is replaced. The layer is applied to the vectors once, so a
    text costs one table lookup per word and n-gram.
    """
    gains = (model.vectors @ (model.layer[1] - model.layer[0])).astype(np.float64)
    start = float(model.bias[1] - model.bias[0])

    def predict(texts: list[bytes]) -> pa.Array:
        found = [np.zeros(0)]
        for block in blocks(texts):
            rows, buckets = subwords(block)
            total = np.bincount(rows, gains[buckets], len(block))
            means = total / np.maximum(np.bincount(rows, minlength=len(block)), 1)
            found.append(1 / (1 + np.exp(-np.clip(means + start, -30, 30))))
        return pa.array(np.concatenate(found))

    return documents.withColumn("score", text_udf(predict, "double")(F.col("text")))
