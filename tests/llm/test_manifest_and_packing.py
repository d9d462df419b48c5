"""The Merkle manifest and sequence packing against plain versions."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle, packing
from tessera.llm.byte_bpe import read_ranks


def plain_root(nodes: list[str], proofs: list[list[str]]) -> str:
    """The root over digests; each leaf's siblings are added to its list of ``proofs``."""
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for one, other in ((i, i + 1), (i + 1, i)):
                for leaf in under[one]:
                    proofs[leaf].append(nodes[other])
        pairs = range(0, len(nodes), 2)
        nodes, under = ([sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in pairs],
                        [sum(under[i:i + 2], []) for i in pairs])
    return nodes[0]


def test_addresses_are_a_permutation_and_keep_subtrees_together():
    for levels in range(1, 12):
        found = [merkle.address(level, np.arange(1 << level), levels) for level in range(levels)]
        assert sorted(np.concatenate(found).tolist()) == list(range((1 << levels) - 1))
    # Four levels: two above, then four subtrees of three nodes each.
    assert merkle.address(2, np.arange(4), 4).tolist() == [3, 6, 9, 12]
    assert merkle.address(3, np.arange(8), 4).tolist() == [4, 5, 7, 8, 10, 11, 13, 14]


@pytest.mark.parametrize("height", [2, 10])
def test_manifest_equals_a_plain_tree(spark, odd_documents, monkeypatch, height):
    monkeypatch.setattr(merkle, "HEIGHT", height)
    rows = odd_documents.unionByName(spark.range(100, 145).select(
        F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit("fr").alias("lang"),
        F.lit("s").alias("source"), F.lit(1).alias("whole"), F.lit("").alias("score")))
    # Awkward names: columns called like those of the manifest.
    rows = rows.select("doc_id", "lang", merkle.leaf(F.col("doc_id"), F.col("lang"), F.col("text")).alias("leaf"),
                       F.col("score").alias("tree"), F.col("whole").alias("Place"))
    found = merkle.prove(merkle.build(rows, "lang", "doc_id")).withColumn(
        "folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    given = sorted(rows.collect(), key=lambda r: (r.lang is not None, r.lang or "", r.doc_id is not None,
                                                  r.doc_id or 0, r.leaf))
    assert sorted(map(repr, given)) == sorted(repr(r.row) for r in found)
    names = [None, *sorted({r.lang for r in given if r.lang})]
    groups = [[r for r in given if r.lang == name] for name in names]
    proofs = [[[] for _ in group] for group in groups]
    subroots = [plain_root([r.leaf for r in group], p) for group, p in zip(groups, proofs)]
    above = [[] for _ in names]
    root = plain_root(subroots, above)
    wanted = sorted((r.leaf, subroot, root, "".join(proof + rest)) for group, subroot, own, rest in
                    zip(groups, subroots, proofs, above) for r, proof in zip(group, own))
    assert sorted((r.leaf, r.subroot, r.root, "".join(s.left + s.right for s in r.proof)) for r in found) == wanted
    assert {r.folded for r in found} == {root}
    assert all(r.leaf == r.row.leaf for r in found)


def test_leaf_counts_bytes_and_marks_nulls(spark):
    row = spark.range(1).select(merkle.leaf(F.lit(7), F.lit(None), F.lit("é"), F.lit("")).alias("leaf")).first()
    assert row.leaf == sha256("1:7-2:é0:".encode()).hexdigest()


def test_an_empty_dataset_has_an_empty_manifest(no_documents):
    rows = no_documents.select("doc_id", "lang", F.lit("").alias("leaf"))
    assert merkle.prove(merkle.build(rows, "lang", "doc_id")).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    """A tokenizer file and the rank file of the same vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    return [read_ranks(os.path.join(folder, f"byte_bpe_50k.{kind}")) for kind in ("json", "tiktoken")]


def test_pieces_cover_every_document_once_and_need_no_padding(odd_documents, no_documents, vocabulary):
    pieces = packing.pack(odd_documents, *vocabulary).collect()
    texts, coder = {}, packing.patient_encoder(vocabulary[0])
    for row in odd_documents.collect():
        texts.setdefault(row.doc_id, []).append(coder.encode(row.text or "", add_special_tokens=False).ids + [1])
    assert 50256 not in texts[11][0]
    for key, copies in texts.items():
        own = sorted((p.start, bytes(p.ids)) for p in pieces if p.doc_id == key)
        ids = np.frombuffer(b"".join(i for _, i in own), np.uint32)
        assert len(ids) == sum(map(len, copies))
        if len(copies) == 1:
            assert ids.tolist() == copies[0]
            assert [s for s, _ in own] == np.cumsum([0] + [len(i) // 4 for _, i in own])[:-1].tolist()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, len(p.ids) // 4))
    for parts in sequences.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= 2048 and end & (end - 1) == 0
    assert packing.pack(no_documents, *vocabulary).count() == 0


def test_each_piece_goes_where_the_sum_of_squares_grows_least():
    draw = random.Random(5)
    packer = packing.Packer(size=32, most_open=10**6)
    for _ in range(2000):
        length = draw.randint(1, 31)
        counts = packer.counts.tolist()

        def squares(level):
            after = counts.copy()
            after[level] -= level > 0
            after[level + length] += 1
            return sum(n * n for n in after[1:32])

        allowed = [h for h in range(32 - length + 1) if h == 0 or counts[h]]
        assert packer.level_for(length) == max(allowed, key=lambda h: (-squares(h), h))
        packer.add(0, np.zeros(length, "<u4"))


def test_few_documents_are_cut_and_open_windows_stay_bounded():
    draw = random.Random(6)
    packer = packing.Packer(size=256, most_open=20)
    sizes = [draw.choice([3, 100, 130, 140, 200, 300]) for _ in range(3000)]
    for i, size in enumerate(sizes):
        packer.add(i, np.full(size, i, "<u4"))
        assert packer.counts.sum() <= 20
    packer.finish()
    pieces = [p for window in packer.done for p in window]
    assert sum(len(p.ids) for p in pieces) == sum(sizes)
    assert all(sum(len(p.ids) for p in w) == 256 for w in packer.done[:-8])


def test_both_encoders_give_the_same_ids(vocabulary):
    draw, signs = random.Random(1), "abs'tTré LLDdm \n\t\u00a0\u3000\r 0123.,!?<|endoftext|>日🙂\u0301\u200d\x1c\x85  \n"
    coder = packing.patient_encoder(vocabulary[0])
    for text in ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(10_000)]:
        assert packing.token_ids(text, *vocabulary) == coder.encode(text, add_special_tokens=False).ids
    assert len(packing.token_ids(" " * 1_500_000 + "a", *vocabulary)) == 1_500_000
