"""Language identification with string kernels.

Two texts are as alike as the sets of character n-grams they contain (a blended
spectrum kernel over presence, scaled by the sizes of the sets). Nyström landmarks
stand for the whole kernel, and one ridge regression per language separates it
from the rest. A batch of texts is scored by two matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.sampling import sample_by_class
from tessera.llm.spans import blocks, hash_ngrams, text_udf

NGRAM_BYTES = (1, 2, 3)
BUCKET_BITS = 13
UNDETERMINED = "und"

# ASCII letters and bytes of other characters stay, everything else separates words.
LETTERS_ONLY = np.full(256, 32, np.uint8)
LETTERS_ONLY[97:123] = np.arange(97, 123)
LETTERS_ONLY[128:] = np.arange(128, 256)


@dataclass
class Model:
    """N-gram sets of the landmarks, their sizes' roots, and weights per language."""

    languages: list[str]
    landmarks: np.ndarray
    roots: np.ndarray
    weights: np.ndarray


def ngram_sets(texts: list[bytes]):
    """Yield, for each block of texts, a 0/1 row per text over the hashed n-grams."""
    for block in blocks(texts, lower=True):
        data = LETTERS_ONLY[block.data]
        row_of = np.repeat(np.arange(len(block)) << BUCKET_BITS, np.diff(block.starts))
        sets = np.zeros(len(block) << BUCKET_BITS, bool)
        for size in NGRAM_BYTES:
            hashes = (hash_ngrams(data, size) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
            # The line feed after a text became a space, so an n-gram never joins two texts' words.
            sets[row_of[:len(hashes)] + hashes] = True
        yield sets.reshape(len(block), 1 << BUCKET_BITS)


def packed_sets(texts: list[bytes]) -> pa.Array:
    return pa.array([row.tobytes() for sets in ngram_sets(texts) for row in np.packbits(sets, axis=1)], pa.binary())


def kernel(sets: np.ndarray, landmarks: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of the set sizes."""
    sets = sets.astype(np.float32)
    return sets @ landmarks.T / np.maximum(np.sqrt(sets.sum(axis=1)), 1)[:, None] / roots


def fit(sets: np.ndarray, language: np.ndarray, landmarks_per_language: int = 32, ridge: float = 0.1) -> Model:
    """Fit one-versus-rest ridge regressions in the space of the landmarks."""
    languages = sorted(set(language))
    chosen = np.concatenate([np.flatnonzero(language == name)[:landmarks_per_language] for name in languages])
    landmarks = sets[chosen].astype(np.float32)
    roots = np.maximum(np.sqrt(landmarks.sum(axis=1)), 1)
    values, vectors = np.linalg.eigh(kernel(sets[chosen], landmarks, roots).astype(np.float64))
    large = values > 1e-6 * values.max()
    to_space = vectors[:, large] / np.sqrt(values[large])
    inputs = kernel(sets, landmarks, roots) @ to_space
    wanted = np.where(language[:, None] == np.array(languages), 1.0, -1.0)
    share = 1 / np.array([(language == name).sum() for name in language])
    share *= len(language) / share.sum()
    weights = np.linalg.solve(inputs.T @ (inputs * share[:, None]) + ridge * np.eye(inputs.shape[1]),
                              inputs.T @ (wanted * share[:, None]))
    return Model(languages, landmarks, roots, (to_space @ weights).astype(np.float32))


def train(documents: DataFrame, sample_per_language: int = 400) -> Model | None:
    """Learn from ``text`` and ``lang`` of about ``sample_per_language`` rows per language.

    Rows with a null language or text are left out. Only the n-gram sets of the
    sample (a kilobyte each) come to the driver. None if no row is labelled.
    """
    rows = sample_by_class(documents.where("lang is not null and text is not null"), "text", "lang",
                           sample_per_language).select("lang", text_udf(packed_sets, "binary")("text").alias("found"))
    rows = sorted((r.lang, bytes(r.found)) for r in rows.collect())
    if not rows:
        return None
    order = np.random.default_rng(3).permutation(len(rows))
    sets = np.unpackbits(np.frombuffer(b"".join(rows[i][1] for i in order), np.uint8).reshape(len(rows), -1), axis=1)
    return fit(sets, np.array([rows[i][0] for i in order]))


def identify(documents: DataFrame, model: Model | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), judged from ``text`` alone.

    A null text, one without letters, or any text without a model is ``und`` with
    score 0. All columns are kept; existing columns of these names are replaced.
    """
    def predict(texts: list[bytes]) -> pa.Array:
        names, scores = [], []
        for sets in ngram_sets(texts):
            values = kernel(sets, model.landmarks, model.roots) @ model.weights
            names += [model.languages[k] for k in values.argmax(axis=1)]
            scores.append(np.clip((values.max(axis=1) + 1) / 2, 0, 1).astype(np.float64))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([np.zeros(0), *scores]))], ["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    found = nothing if model is None else F.when(
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)),
        text_udf(predict, "struct<lang string, score double>")(F.col("text"))).otherwise(nothing)
    kept = documents.withColumn("__found", found)
    return kept.withColumns({"lang_pred": F.col("__found.lang"), "score": F.col("__found.score")}).drop("__found")
