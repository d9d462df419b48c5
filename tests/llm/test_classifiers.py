"""Toxicity chain, quality classifier and language kernels: held-out accuracy and odd rows."""

import os

import pytest
import numpy as np
from pyspark.sql import functions as F

from tessera.llm import language_id, quality_classifier, toxicity
from tessera.llm.sampling import remainder


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def test_chain_finds_toxic_texts_it_has_not_seen(tables):
    documents, labels = tables
    labels = labels.withColumn("low_quality", 1 - F.col("quality"))
    chain = toxicity.train(documents, labels.where(remainder("doc_id", 4) != 0), ["low_quality", "toxic"])
    found = (toxicity.score(documents, chain).join(labels.where(remainder("doc_id", 4) == 0), "doc_id")
             .groupBy("toxic").agg(F.avg(F.col("toxicity.is_toxic").cast("int")).alias("flagged")))
    shares = {r.toxic: r.flagged for r in found.collect()}
    assert shares[1] >= 0.5 and shares[0] <= 0.03


def test_quality_scores_separate_unseen_texts(tables):
    documents, labels = tables
    model = quality_classifier.train(documents, labels.where(remainder("doc_id", 4) != 0))
    rows = (quality_classifier.score(documents, model).join(labels.where(remainder("doc_id", 4) == 0), "doc_id")
            .select("quality", "score").collect())
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert wins / (len(good) * len(bad)) >= 0.85


def test_languages_of_unseen_texts(tables):
    documents = tables[0]
    model = language_id.train(documents.where(remainder("doc_id", 3) != 1))
    right = (language_id.identify(documents, model).where(remainder("doc_id", 3) == 1)
             .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0])
    assert right >= 0.98


def test_odd_rows_are_scored_and_kept(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(i, i % 2, None if i == 4 else i % 3 == 0) for i in range(13)],
                                   "doc_id bigint, quality int, toxic boolean").withColumn("toxic", F.col("toxic").cast("int"))
    chain = toxicity.train(odd_documents, labels, ["toxic"])
    model = quality_classifier.train(odd_documents, labels)
    languages = language_id.train(odd_documents)
    for documents in (odd_documents, no_documents):
        rows = toxicity.score(quality_classifier.score(documents, model), chain).collect()
        assert len(rows) == documents.count()
        assert all(0 <= r.score <= 1 and 0 <= r.toxicity.toxic <= 1 for r in rows)
        found = language_id.identify(documents, languages).collect()
        assert all((r.lang_pred == "und") == (r.text is None or not any(c.isalpha() for c in r.text)) for r in found)


def test_without_labels(odd_documents, no_documents, spark):
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert not any(r.toxicity.is_toxic for r in toxicity.score(
        odd_documents, toxicity.train(odd_documents, none, ["toxic"])).collect())
    assert {r.score for r in quality_classifier.score(
        odd_documents, quality_classifier.train(odd_documents, none)).collect()} == {0.5}
    assert language_id.train(no_documents) is None
    assert {r.lang_pred for r in language_id.identify(odd_documents, None).collect()} == {"und"}


def test_unseen_chances_know_nothing_of_the_labels_they_predict():
    # Made up for the test: features and labels have nothing to do with each other.
    random = np.random.default_rng(5)
    sets = [np.unique(random.integers(0, 5000, 60)) for _ in range(400)]
    targets = [random.permutation(np.arange(400) % 2).astype(float) for _ in range(2)]
    chances = toxicity.unseen_chances(sets, targets, 200)
    for chance, target in zip(chances.T, targets):
        higher = (chance[target == 1][:, None] > chance[target == 0]).mean()
        assert 0.4 < higher < 0.6
    one = toxicity.fit_chain(sets[:1], {"toxic": np.ones(1)})
    assert one.probabilities(np.zeros((1, int(one.position.max()) + 1))).shape == (1, 1)
