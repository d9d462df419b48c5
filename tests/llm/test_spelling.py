"""Spelling variants against a comparison of all words with each other."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts: dict[str, int], ratio: float = 5) -> dict[str, tuple]:
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {w: min(v, key=lambda x: (-counts[x], x)) if v else None for w, v in near.items()}
    form = {w: f if f and counts[f] >= ratio * counts[w] else None for w, f in form.items()}
    out = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out[word] = (n, len(near[word]), form[word], counts.get(form[word]), root)
    return out


@pytest.mark.parametrize("portion", [7, 1 << 22])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, portion):
    monkeypatch.setattr(spelling, "PORTION", portion)
    draw, counts = random.Random(3), {}
    for _ in range(60):
        word = "".join(draw.choices("abñ×z", k=draw.randint(6, 9)))
        for _ in range(6):
            counts[word] = draw.choice([5, 6, 25, 30, 125, 700])
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "a", "bb", "ÿ"]) + word[at + 1:]
    counts = {w: n for w, n in counts.items() if len(w) >= 6}
    counts["q" * 3000], counts["q" * 2999] = 50, 5
    given = spark.createDataFrame([*counts.items(), ("rareword", 4), ("short", 99)], "word string, times int")
    rows = given.select("word", F.explode(F.sequence(F.lit(1), "times")).alias("n")).union(
        spark.createDataFrame([(None, 1)] * 9, "word string, n int"))
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.variants(rows).collect()}
    assert found == plain_variants(counts)


def test_words_keep_accented_capitals(spark, odd_documents, no_documents):
    texts = odd_documents.select("text", spelling.words(F.col("text")).alias("words")).union(
        spark.range(1).select(F.lit("Été ÀB×c d'X_y"), spelling.words(F.lit("Été ÀB×c d'X_y"))))
    for row in texts.collect():
        plain = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(spelling.LETTERS, row.text or "")]
        assert (row.words or []) == plain
    assert Counter(texts.select(F.explode("words")).toPandas()["col"])["Été".replace("E", "e")] == 1
    rows = no_documents.select(F.explode(spelling.words(F.col("text"))).alias("word"))
    assert spelling.variants(rows).count() == 0
