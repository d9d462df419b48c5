"""Quality rules, source mixing and SimHash groups against brute force."""

import math
import random
import re

import xxhash
from pyspark.sql import functions as F

from tessera.llm import mixing, quality_rules, simhash


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(again)]


def test_counts_equal_plain_counts(spark, odd_documents, no_documents):
    pick = random.Random(2)
    texts = ["".join(pick.choices(["a ", "b ", "c\n", "d|\t", "é "], k=pick.randint(0, 60))) for _ in range(60)]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    for documents in (made, odd_documents.where("length(text) < 4000 or text is null")):
        for row in quality_rules.measure(documents).collect():
            assert [row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words] == plain_counts(row.text)
    assert quality_rules.judge(quality_rules.measure(no_documents), []).count() == 0


def test_binomial_tail_is_exact(spark):
    cases = [(0, 100), (1, 300), (9, 900), (30, 2500), (50, 100)]
    table = spark.createDataFrame(cases, "k bigint, n int")
    for row in table.withColumn("p", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02)).collect():
        n = int(row.n)
        exact = sum(math.comb(n, i) * 0.02**i * 0.98**(n - i) for i in range(row.k + 1))
        assert math.isclose(row.p, exact if row.k < n * 0.02 else 1.0, rel_tol=1e-9)


def test_cutoffs_need_proof_and_spare_good_documents(spark):
    pick = random.Random(4)

    def text(signs):
        return " ".join("".join(pick.choices("abcdef", k=5)) + "#" * signs for _ in range(60))

    rows = [(i, text(0), 1) for i in range(700)] + [(i, text(3), 0) for i in range(700, 800)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    measured = quality_rules.measure(documents)
    cutoffs = quality_rules.learn_cutoffs(measured, documents)
    verdict = quality_rules.judge(measured, cutoffs)
    assert {(r.quality, r.kept) for r in verdict.select("quality", "kept").distinct().collect()} == {(1, True), (0, False)}
    assert quality_rules.learn_cutoffs(measured, documents.limit(50)) == []


def test_cutoffs_of_a_rare_length_class_use_all_its_labels(spark):
    # One in a hundred documents is long; 600 of them prove a cutoff, a sample of 20,000 documents would hold 200.
    text = F.when(F.col("id") % 100 == 0, F.array_join(F.transform(F.sequence(F.lit(1), F.lit(250)), lambda i: i.cast("string")), " "))
    short = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(50)), lambda i: i.cast("string")), " ")
    documents = spark.range(60_000).select(F.col("id").alias("doc_id"), F.coalesce(text, short).alias("text"), F.lit(1).alias("quality"))
    cutoffs = quality_rules.learn_cutoffs(quality_rules.measure(documents), documents)
    assert {(r.stratum, r.rule) for r in cutoffs} == {(k, rule) for k in (0, 1) for rule in quality_rules.CUTOFFS}


def test_budgets_fill_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 100), ("b", "z", 100)], "d string, s string, tokens bigint")
    found = {r.s: r.budget for r in mixing.leaf_budgets(leaves, ["d", "s"], {"d": {"a": 1, "b": 1}}, 120, 1).collect()}
    assert found == {"x": 10, "y": 50, "z": 60}
    found = {r.s: r.budget for r in mixing.leaf_budgets(leaves, ["d", "s"], {"d": {"a": 9, "b": 1}}, 150, 1).collect()}
    assert found == {"x": 10, "y": 100, "z": 40}


def test_mix_takes_prefixes_within_the_budget(spark, odd_documents, no_documents):
    pick = random.Random(6)
    rows = [(i, "w " * pick.randint(1, 9), "big" if i % 3 else "small") for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    words = {i: len(t.split()) for i, t, _ in rows}
    total = sum(words.values())
    size = sum(words[i] for i, _, s in rows if s == "small")
    taken = mixing.select_mix(documents, {"source": F.col("source")}, {}, share=0.9, epochs=2).collect()
    used = {s: sum(r.copies * words[r.doc_id] for r in taken if r.source == s) for s in ("big", "small")}
    budget = {"small": min(0.45 * total, 2 * size)}
    budget["big"] = 0.9 * total - budget["small"]
    assert all(budget[s] - 9 <= used[s] <= budget[s] + 1e-6 for s in used)
    assert {r.copies for r in taken if r.source == "small"} <= {1, 2}
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    assert mixing.select_mix(odd_documents, levels, {}).columns == [*odd_documents.columns, "copies"]
    assert mixing.select_mix(odd_documents, levels, {}, share=1.0, epochs=1).count() == odd_documents.count()
    assert mixing.select_mix(no_documents, levels, {}).count() == 0


def test_fingerprint_equals_a_plain_one():
    text = b"The cat sat on the mat the cat sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    assert simhash.simhash(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(b"A b", 3) == xxhash.xxh64_intdigest(b"a b", 42) and simhash.simhash(b" ", 3) == 0


def test_links_connect_what_brute_force_connects(spark):
    pick = random.Random(1)
    found = set()
    for size, flips in [(5, 4)] * 40 + [(300, 5)]:
        start = pick.getrandbits(64)
        for _ in range(size):
            found.add(start ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, flips))))
    marks = sorted(map(simhash.signed, found))
    root = {m: m for m in marks}
    for _ in range(12):
        for a in marks:
            for b in marks:
                if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame([(m,) for m in marks], "fp bigint")
    roots = {r.node: r.root for r in simhash.connected_components(simhash.near_links(table)).collect()}
    assert {m: roots.get(m, m) for m in marks} == root


def test_one_document_of_each_group_stays(odd_documents, no_documents):
    rows = simhash.near_duplicates(odd_documents).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == odd_documents.count() and group[0] == group[1] == group[2] == 0 and group[6] == 5
    kept = simhash.keep_one(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()) - {None})
    assert simhash.near_duplicates(no_documents).count() == 0
