"""Toxicity by a chain of linear classifiers.

The categories have an order. The model of each is a logistic regression on the
words of a text and on the probabilities of the categories before it. While the
chain is trained, those probabilities are out-of-fold predictions, so that a later
model learns how far it can trust the earlier ones on texts they have not seen.

A word is a run of letters and digits; its first few bytes count as features too,
which catches inflected and compound forms. Each feature counts once per text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.sampling import sample_labelled
from tessera.llm.spans import Block, blocks, mix, text_udf

FEATURE_BITS = 20
PREFIX_BYTES = (4, 5, 6, 7)
FOLDS = 5

# Letters and digits, and every byte of characters beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[48:58] = WORD_BYTES[65:91] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True


@dataclass
class Chain:
    """A trained chain: which features count, and each category's weights.

    ``position`` gives the column of each feature, or -1. The weights of category
    k stand for the features, the k earlier probabilities and a constant.
    """

    categories: list[str]
    position: np.ndarray
    weights: list[np.ndarray]
    thresholds: list[float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        inputs = features
        for weights in self.weights:
            inputs = np.column_stack([inputs, sigmoid(inputs @ weights[:-1] + weights[-1])])
        return inputs[:, features.shape[1]:]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def word_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Text index and feature of each word and word beginning of a block."""
    begin, end = block.pieces(WORD_BYTES)
    rows = block.rows(begin)
    found = [(rows, block.hash_spans(begin, end))]
    for size in PREFIX_BYTES:
        longer = end - begin > size
        start = begin[longer]
        found.append((rows[longer], mix(block.hash_spans(start, start + size) + np.uint64(size))))
    features = np.concatenate([f for _, f in found]) >> np.uint64(64 - FEATURE_BITS)
    return np.concatenate([r for r, _ in found]), features.astype(np.int64)


def distinct_features(texts: list[bytes]) -> pa.Array:
    """The distinct features of each text, packed as 32-bit integers."""
    packed = []
    for block in blocks(texts, lower=True):
        rows, features = word_features(block)
        pairs = np.unique(rows << FEATURE_BITS | features)
        cuts = np.searchsorted(pairs, np.arange(1, len(block)) << FEATURE_BITS)
        packed += [p.tobytes() for p in np.split((pairs & (1 << FEATURE_BITS) - 1).astype(np.uint32), cuts)]
    return pa.array(packed, pa.binary())


def fit_logistic(inputs: np.ndarray, target: np.ndarray, ridge: float = 2.0, steps: int = 12) -> np.ndarray:
    """Weights and constant of a logistic regression with a ridge penalty, by Newton's method."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    penalty = np.append(np.full(inputs.shape[1] - 1, ridge), 1e-3)
    weights = np.zeros(inputs.shape[1])
    for _ in range(steps):
        chance = sigmoid(inputs @ weights)
        gradient = inputs.T @ (chance - target) + penalty * weights
        curvature = (inputs.T * (chance * (1 - chance))) @ inputs + np.diag(penalty)
        change = np.linalg.solve(curvature, gradient)
        weights -= change
        if np.abs(change).max() < 1e-4:
            break
    return weights


def telling_features(sets: list[np.ndarray], target: np.ndarray, count: int) -> np.ndarray:
    """The features whose share of texts differs most between the classes, in standard errors."""
    size = 1 << FEATURE_BITS
    with_it = np.bincount(np.concatenate([s for s, t in zip(sets, target) if t] or [np.zeros(0, int)]), minlength=size)
    total = np.bincount(np.concatenate(sets), minlength=size)
    positive, n = max(target.sum(), 1), len(target)
    negative = max(n - positive, 1)
    overall = (total + 1) / (n + 2)
    gap = (with_it + 0.5) / (positive + 1) - (total - with_it + 0.5) / (negative + 1)
    score = np.abs(gap) / np.sqrt(overall * (1 - overall) * (1 / positive + 1 / negative))
    return np.argsort(-score, kind="stable")[:count]


def best_threshold(scores: np.ndarray, target: np.ndarray) -> float:
    """The cutoff with the best F1 on scores of unseen texts; 0.5 without positives."""
    if not target.any():
        return 0.5
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(target[order])
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + target.sum())
    best = int(np.argmax(f1))
    below = scores[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((scores[order[best]] + below) / 2)


def presence(sets: list[np.ndarray], chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The column of each chosen feature (-1 for others), and which texts have it."""
    position = np.full(1 << FEATURE_BITS, -1, np.int32)
    position[chosen] = np.arange(len(chosen))
    inputs = np.zeros((len(sets), len(chosen)))
    for row, found in enumerate(sets):
        at = position[found]
        inputs[row, at[at >= 0]] = 1
    return position, inputs


def chosen_features(sets: list[np.ndarray], targets: list[np.ndarray], rows: np.ndarray, count: int) -> np.ndarray:
    """The telling features of every category, judged by the given rows alone."""
    known = [sets[i] for i in rows]
    return np.unique(np.concatenate([telling_features(known, t[rows], count) for t in targets]))


def unseen_chances(sets: list[np.ndarray], targets: list[np.ndarray], count: int) -> np.ndarray:
    """Each text's probability per category, from models whose features and weights never saw its labels."""
    fold = np.arange(len(sets)) % FOLDS
    chances = np.zeros((len(sets), len(targets)))
    parts = [(fold != k, fold == k) for k in range(min(FOLDS, len(sets)))]
    # A single text has nothing to learn from.
    designs = [presence(sets, chosen_features(sets, targets, np.flatnonzero(kept), count))[1] if kept.any() else None
               for kept, _ in parts]
    for category, target in enumerate(targets):
        for (kept, out), design in zip(parts, designs):
            if design is not None:
                inputs = np.column_stack([design, chances[:, :category]])
                weights = fit_logistic(inputs[kept], target[kept])
                chances[out, category] = sigmoid(inputs[out] @ weights[:-1] + weights[-1])
    return chances


def fit_chain(sets: list[np.ndarray], targets: dict[str, np.ndarray], features_per_category: int = 200) -> Chain:
    """Train a chain on the feature sets of texts and 0/1 targets per category, in order."""
    values = list(targets.values())
    unseen = unseen_chances(sets, values, features_per_category)
    position, inputs = presence(sets, chosen_features(sets, values, np.arange(len(sets)), features_per_category))
    weights = [fit_logistic(np.column_stack([inputs, unseen[:, :k]]), target) for k, target in enumerate(values)]
    thresholds = [best_threshold(unseen[:, k], target) for k, target in enumerate(values)]
    return Chain(list(targets), position, weights, thresholds)


def train(documents: DataFrame, labels: DataFrame, categories: list[str], sample_size: int = 6000) -> Chain:
    """Train a chain on at most ``sample_size`` labelled documents.

    ``labels`` has ``doc_id`` and a 0/1 column per category; rows with a null label
    are left out. Only the feature sets of the sample come to the driver. Without
    any labelled row the chain gives every text the probability 0.5 and flags none.
    """
    known = labels.select("doc_id", *categories).dropna()
    features = text_udf(distinct_features, "binary")
    rows = (sample_labelled(documents, known, "doc_id", sample_size)
            .select("doc_id", features("text").alias("found"), *categories).collect())
    rows.sort(key=lambda r: (r.doc_id, bytes(r.found)))
    if not rows:
        none = [np.zeros(k + 1) for k in range(len(categories))]
        return Chain(categories, np.full(1 << FEATURE_BITS, -1, np.int32), none, [1.0] * len(categories))
    sets = [np.frombuffer(r.found, np.uint32).astype(np.int64) for r in rows]
    return fit_chain(sets, {c: np.array([float(r[c]) for r in rows]) for c in categories})


def score(documents: DataFrame, chain: Chain) -> DataFrame:
    """Add ``toxicity``: a struct with each category's probability and, as ``is_<name>``, its verdict.

    Null and empty texts are scored as texts without words. All columns are kept;
    an existing column ``toxicity`` is replaced.
    """
    width = int(chain.position.max()) + 1

    def predict(texts: list[bytes]) -> pa.Array:
        found = [np.zeros((0, len(chain.categories)))]
        for block in blocks(texts, lower=True):
            rows, features = word_features(block)
            at = chain.position[features]
            inputs = np.zeros((len(block), width))
            inputs[rows[at >= 0], at[at >= 0]] = 1
            found.append(chain.probabilities(inputs))
        values = np.concatenate(found)
        names = chain.categories + [f"is_{c}" for c in chain.categories]
        return pa.StructArray.from_arrays(
            [pa.array(v) for v in values.T] + [pa.array(v > t) for v, t in zip(values.T, chain.thresholds)], names)

    kinds = ", ".join([f"`{c}` double" for c in chain.categories] + [f"`is_{c}` boolean" for c in chain.categories])
    return documents.withColumn("toxicity", text_udf(predict, f"struct<{kinds}>")(F.col("text")))
