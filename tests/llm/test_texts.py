"""Byte-level BPE, chat trees, edit embedding and language model against plain versions."""

import base64
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, chat_tree, edit_embedding, kneser_ney
from tessera.session import shuffles_removed


def test_ids_equal_the_public_encoder_and_decode_exactly(odd_documents, no_documents):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    table = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(odd_documents, ranks), ranks).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert row.token_ids == public.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.encode(no_documents, ranks).count() == 0


def test_escapes_are_reversible():
    random.seed(1)
    parts = ["<", "[", "\\", "/", "s>", "INST]", "|im_end|>", "|im_start|>", "<SYS>>", "x", "\n"]
    for _ in range(3000):
        text = "".join(random.choices(parts, k=random.randint(0, 9)))
        assert chat_tree.unescape(chat_tree.escape(text)) == text
        assert not any(c in chat_tree.escape(text) for c in chat_tree.CONTROL_STRINGS)


def test_conversations_come_back_and_share_their_beginnings(spark):
    # Made-up turns: many conversations begin alike, some are equal, some have odd turns.
    rows = [(c, 0, "system", "Be brief.") for c in range(40)] + [(c, 1, "user", f"q{c % 5}</s>") for c in range(40)]
    rows += [(c, 2, "assistant", f"a{c % 10}") for c in range(40)]
    rows += [(90, None, None, None), (90, 1, "us\\n\ner", ""), (None, 0, "user", "x"), (91, 0, "assistant", "[INST]")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    packs = chat_tree.pack(table).cache()
    back = {r.conv_id: r for r in chat_tree.read_back(packs).collect()}
    wanted = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0)):
        wanted.setdefault(conv, []).append((role or "", text or ""))
    assert {c: [(t.role, t.text) for t in r.turns] for c, r in back.items()} == wanted
    assert all("".join(r.learned) == "".join(t.text for t in r.turns if t.role == "assistant") for r in back.values())
    assert sum(len(p.text) for p in packs.collect()) < sum(len(r.formatted) for r in back.values()) / 2
    for p in packs.collect():
        for turn in p.turns:
            places = [i for span in turn.attends for i in range(span.begin, span.end)]
            assert [p.position_ids[i] for i in places] == list(range(len(places)))
    assert chat_tree.read_back(chat_tree.pack(table.limit(0))).count() == 0


def test_batches_are_unpacked_in_small_parts():
    batches = pa.table({"n": list(range(10))}).to_batches(max_chunksize=7)
    assert [[r["n"] for r in part] for part in chat_tree.in_parts(batches, 3)] == [[0, 1, 2], [3, 4, 5], [6], [7, 8, 9]]


def test_walks_equal_a_plain_walk():
    text = "".join(random.Random(3).choices("abcdefgh ", k=1500))
    symbol = {c: 1 + ((ord(c) * 0x9E3779B97F4A7C15 % 2**64) >> 40) % 255 for c in set(text)}
    classes, at, written = [symbol[c] for c in text] + [0], 0, []
    while classes[at]:
        stride, step = divmod(len(written), edit_embedding.STRIDE)
        written.append(classes[at])
        at += int(edit_embedding.coins(stride)[step][classes[at]])
    wanted = [written[s] for s in edit_embedding.SAMPLED if s < len(written)]
    # Many texts walk by array operations, a few by plain steps.
    for others in (1, 2 * edit_embedding.FEW):
        marks = edit_embedding.fingerprints(["x", text, "", *[text + "y"] * others])
        assert list(bytes.fromhex(marks[1])) == wanted and marks[2] == ""


def test_a_sentence_inserted_at_the_start_of_a_long_text_keeps_it_near():
    pick = random.Random(8)
    texts = ["".join(pick.choices("abcdefghij klm", k=60_000)) for _ in range(15)]
    marks = edit_embedding.fingerprints(texts)
    others = edit_embedding.fingerprints(["A sentence put first. " + t for t in texts])
    near = sorted(map(edit_embedding.likeness, marks, others))
    assert near[len(near) // 2] > 0.8


def test_small_edits_stay_near(odd_documents, no_documents):
    pick = random.Random(5)
    texts = ["".join(pick.choices("abcdefghij klm", k=3000)) for _ in range(30)]
    edited = [t[:1500] + "#" + t[1502:] for t in texts]
    marks, others = edit_embedding.fingerprints(texts), edit_embedding.fingerprints(edited)
    near = sorted(map(edit_embedding.likeness, marks, others))
    far = sorted(map(edit_embedding.likeness, marks, others[1:] + others[:1]))
    assert near[len(near) // 2] > 0.8 and far[-1] < near[0]
    rows = odd_documents.select("text", edit_embedding.fingerprint(F.col("text")).alias("f")).collect()
    marks = {}
    assert all(marks.setdefault(r.text or "", r.f) == r.f for r in rows)
    assert edit_embedding.likeness("", "") == 1.0
    assert no_documents.select(edit_embedding.fingerprint(F.col("text"))).count() == 0


def test_bands_propose_near_texts_of_neighbouring_lengths_and_few_others(spark):
    pick = random.Random(9)
    texts = ["".join(pick.choices("abcdefghij klm", k=size)) for size in (3060, 4090, 7160) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(i + 1000, t + "twenty more letters.") for i, t in enumerate(texts)]
    marks = spark.createDataFrame(rows, "node bigint, text string").select(
        "node", edit_embedding.fingerprint(F.col("text")).alias("fingerprint"))
    found = {(r.a, r.b) for r in edit_embedding.candidates(marks).collect()}
    near = {(i, i + 1000) for i in range(len(texts))}
    assert near <= found and len(found - near) < 20


def test_near_texts_of_a_corpus_are_grouped(spark, odd_documents, no_documents):
    pick = random.Random(10)
    texts = ["".join(pick.choices("abcdefghij klm", k=2000)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(i + 100, t[:-9]) for i, t in enumerate(texts)]
    # One text has far more near copies than a bucket compares in pairs.
    rows += [(1000 + i, texts[7][:1900 - i] + "#" + texts[7][1901 - i:]) for i in range(20 * edit_embedding.CROWD)]
    marks = spark.createDataFrame(rows, "doc_id bigint, text string").select(
        "doc_id", edit_embedding.fingerprint(F.col("text")).alias("fingerprint"))
    found = {r.doc_id: r.near_id for r in edit_embedding.near_groups(marks).collect()}
    assert found == {i: 7 if i >= 1000 else i % 100 for i, _ in rows}
    for documents in (odd_documents, no_documents):
        marked = documents.select("doc_id", edit_embedding.fingerprint(F.col("text")).alias("fingerprint"))
        assert edit_embedding.near_groups(marked).count() == documents.count()


def test_near_texts_meet_in_crowded_buckets(spark):
    # Made-up fingerprints: all share each bucket, and each is near only to the one that follows it in its pair.
    pick = np.random.default_rng(4)
    shared = pick.integers(1, 256, 320, dtype=np.uint8)
    marks = []
    for _ in range(200):
        own = shared.copy()
        own[:256] = pick.integers(1, 256, 256)
        # The last range decides the buckets and half of the likeness.
        twin = own.copy()
        twin[:64] = pick.integers(1, 256, 64)
        marks += [own.tobytes().hex(), twin.tobytes().hex()]
    table = spark.createDataFrame(list(enumerate(marks)), "doc_id bigint, fingerprint string")
    found = {r.doc_id: r.near_id for r in edit_embedding.near_groups(table).collect()}
    assert found == {i: i - i % 2 for i in range(len(marks))}


def test_probabilities_equal_a_plain_model(odd_documents, no_documents):
    model = kneser_ney.train(odd_documents, shards=3)
    split = [(r.text or "").encode().lower().split() + [None] for r in odd_documents.collect()]
    count = Counter(w for t in split for w in t)
    pairs = Counter(p for t in split for p in zip(["begin", *t[:-1]], t))
    contexts, heads = Counter(w for _, w in pairs), Counter()
    for (v, _), c in pairs.items():
        heads[v] += c
    assert (model.total, model.distinct, model.pairs) == (sum(count.values()), len(count), len(pairs))
    low, high = kneser_ney.discounts(model.word_classes), kneser_ney.discounts(model.pair_classes)
    spread = sum(low[min(c, 3)] for c in contexts.values()) / len(pairs)

    def chance(v, w):
        alone = (contexts[w] - low[min(contexts[w], 3)]) / len(pairs) + spread / (len(count) + 1)
        rest = sum(high[min(c, 3)] for (x, _), c in pairs.items() if x == v) / heads[v]
        return (pairs[v, w] - high[min(pairs[v, w], 3)]) / heads[v] + rest * alone

    for row in kneser_ney.score(odd_documents, model).collect():
        words = (row.text or "").encode().lower().split() + [None]
        wanted = sum(math.log10(chance(v, w)) for v, w in zip(["begin", *words[:-1]], words))
        base = sum(math.log10((count[w] + 1) / (model.total + len(count) + 1)) for w in words)
        assert math.isclose(row.lm.score, wanted, rel_tol=1e-9) and math.isclose(row.lm.base_score, base, rel_tol=1e-9)
        assert row.lm.n_tokens == row.lm.n_known == len(words)
    empty = kneser_ney.train(no_documents)
    assert kneser_ney.score(odd_documents, empty).where("lm.score <= 0 and lm.n_known = 0").count() == odd_documents.count()


def test_long_pieces_merge_like_short_ones(monkeypatch):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = byte_bpe.token_bytes(ranks)
    table = {token: rank for rank, token in tokens.items()}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
    # Tokens with a part that has a higher rank than the whole: there, merges can make lower pairs.
    odd = [t for t, r in table.items() if any(table.get(t[:i], 0) > r or table.get(t[i:], 0) > r for i in range(1, len(t)))]
    letters = [t.decode() for t in odd if t.isascii() and t.isalpha()]
    draw = random.Random(2)
    monkeypatch.setattr(byte_bpe, "LONG_PIECE", 0)
    coder = byte_bpe.Tokenizer(ranks)
    texts = ["".join(draw.choices(letters, k=draw.randint(1, 30))) for _ in range(400)]
    texts += [draw.choice(letters) * 40 for _ in range(200)] + ["ab" * 5_000]
    ids, ends = coder.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [public.encode_ordinary(t) for t in texts]


def test_stored_steps_outlive_their_shuffles(spark, tmp_path):
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    with shuffles_removed(spark):
        assert spark.conf.get(setting) == "true"
        stored = spark.range(100).repartition(3, "id").checkpoint()
    assert stored.count() == 100 and spark.conf.get(setting) == before
