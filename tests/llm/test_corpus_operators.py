"""Near duplicates, mixing, packing, top-k and the rest against brute force on small tables."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chanscope.llm import chat, fingerprint, language, mixing, packing, simhash, topk, url_filter
from chanscope.llm.successors import with_next

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeghilmnorst", k=rng.randint(2, 8))) for _ in range(n)]


def roots(nodes, links) -> dict:
    """Smallest node reachable from each node, by plain union-find."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


def test_covering_masks_miss_no_pair():
    for step in (1, 7):
        masks = simhash.covering_masks(4, step)
        rng = random.Random(1)
        for _ in range(3_000):
            flipped = sum(1 << i for i in rng.sample(range(64), 4))
            assert any(not m & flipped for m in masks)


def plain_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[i:i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    base = words(rng, 300)
    texts = [None, "", " \t\n", "One two", "one  TWO", "É e f g h"]
    for i in range(150):
        copy = list(base)
        for _ in range(i % 6):
            copy[rng.randrange(300)] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(words(rng, 40)) for _ in range(60)]
    df = spark.createDataFrame([(i, t, "x", None, 1) for i, t in enumerate(texts)], DOCS)
    codes = [plain_fingerprint(t) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if (codes[a] ^ codes[b]).bit_count() <= 4]
    expected = roots(range(len(texts)), links)
    for long_bucket in (512, 4):  # also by way of the finer masks
        monkeypatch.setattr(simhash, "LONG_BUCKET", long_bucket)
        got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(df).collect()}
        assert got == {i: (f"{codes[i]:016x}", expected[i]) for i in range(len(texts))}
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def plain_targets(sizes: list[int]) -> list[float]:
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    rest = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if rest * weights[i] / total > 3 * sizes[i] + 1e-9]
        if not full:
            for i in open_:
                targets[i] = rest * weights[i] / total
            break
        for i in full:
            targets[i] = 3.0 * sizes[i]
        rest -= sum(targets[i] for i in full)
        open_ -= set(full)
    return targets


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    sources = ["a", "b", "é", "z", None, "empty"]
    rows = [(i, " ".join(["w"] * rng.randint(1, 40)), None, rng.choice(sources[:5]), 0) for i in range(1_200)]
    rows += [(5_000, None, None, "empty", 0), (5_001, " \t", None, "empty", 0), (5_002, "w " * 9, None, "a", 0)]
    df = spark.createDataFrame(rows, DOCS)
    got = mixing.mix(df).collect()
    assert len(got) == len(rows)
    of = {r[0]: r[3] for r in rows}
    order = ["a", "b", "empty", "z", "é", None]
    size = {s: sum(len((r[1] or "").split()) for r in rows if r[3] == s) for s in order}
    target = dict(zip(order, plain_targets([size[s] for s in order])))
    taken = dict.fromkeys(order, 0)
    for r in got:
        assert (r.source_size, 0 <= r.repeats <= 3) == (size[of[r.doc_id]], True)
        assert r.target == pytest.approx(target[of[r.doc_id]])
        taken[of[r.doc_id]] += r["size"] * r.repeats
    assert all(abs(taken[s] - target[s]) <= 20 for s in order)
    again = mixing.mixed_documents(df.repartition(7))
    assert again.columns == df.columns
    assert again.count() == sum(r.repeats for r in got)
    assert mixing.mix(df.limit(0)).count() == 0


def test_all_rows_of_the_closing_document_count(spark):
    sized = spark.createDataFrame([(1, "sa", 5, 10)] * 400 + [(2, "sa", 6, 8), (None, "sa", 7, 10)],
                                  "id bigint, source_key string, position bigint, size bigint")
    cuts = spark.createDataFrame([("sa", 5, 10.0)], "source_key string, cut bigint, gap double")
    assert [r.closing for r in mixing._closing(sized, cuts).collect()] == [2]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_pieces_restore_every_document(spark, tokenizer):
    rng = random.Random(4)
    texts = [None, "", "Don't  stop\x01 now!! %%%", "É É ß İ ΑΣ Σ 12 4.5", "<|endoftext|> a<|ENDOFTEXT|>b",
             "snow 雪 😀　x", " ".join(words(rng, 9_000))] + [" ".join(words(rng, rng.randint(1, 900))) for _ in range(60)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, offset string")
    rows = packing.pack_documents(df.repartition(3)).collect()
    sequences: dict = {}
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own)][:-1]
        assert {r.doc_tokens for r in own} == {len(ids)}
    for r in rows:
        sequences.setdefault((r.sequence_id, r.sequence_length), []).append((r.offset, r.length))
    for (_, size), pieces in sequences.items():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] == size <= 4096 and size.bit_count() == 1
    assert packing.pack_documents(df.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "LEAF_ROWS", 16)
    monkeypatch.setattr(topk, "SHARD_ROWS", 150)
    monkeypatch.setattr(topk, "BLOCK_ROWS", 10)
    rng = np.random.default_rng(0)
    vectors = [[float(x) for x in np.round(rng.normal(size=5), 1)] for _ in range(600)]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    df = spark.createDataFrame([*enumerate(vectors), *((1_000 + i, v) for i, v in enumerate(odd)), (None, vectors[0])],
                               "vec_id bigint, embedding array<float>")
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(int)
    got: dict = {}
    for r in topk.top_k(df, df.where("vec_id % 20 = 0"), 20).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(got) == set(range(0, 600, 20))
    for q, found in got.items():
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(600) if i != q)[:20]
        assert sorted(found) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert topk.top_k(df.limit(0), df.limit(0), 20).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    own = {"aa": words(rng, 80), "bb": words(rng, 80), "cc": words(rng, 80)}
    rows = [(f"{i}: " + " ".join(rng.choices(w, k=30)) + ".", lang) for lang, w in own.items() for i in range(40)]
    models = language.learn(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    asked = [(" ".join(rng.choices(w, k=20)), lang) for lang, w in own.items() for _ in range(20)]
    asked += [(None, "und"), ("", "und"), ("12 + 3 = 15!", "und")]
    df = spark.createDataFrame(asked, "text string, lang string")
    got = df.select("lang", language.predict_language("text", models).alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in got)
    assert df.select(language.predict_language("text", []).alias("p")).where("p.lang <> 'und'").count() == 0


def test_rows_of_one_id_are_dealt_to_all_shards(spark, monkeypatch):
    trees, stage = [], topk.stage

    def keep(df, name):
        staged = stage(df, name)
        trees.extend([staged[0]] if name == "trees" else [])
        return staged

    monkeypatch.setattr(topk, "stage", keep)
    monkeypatch.setattr(topk, "SHARD_ROWS", 100)
    df = spark.range(1_000).selectExpr("if(id < 900, 7L, id) vec_id", "array(1.0D, double(id % 5)) embedding")
    found = topk.top_k(df, df.where("vec_id = 950"), 20).collect()
    assert len(found) == 20 and {(r.vec_id, r.score) for r in found} == {(7, 64 * 64)}
    assert max(len(r.ids) // 8 for r in trees[0].collect()) < 200


def test_copies_do_not_change_what_a_language_teaches(spark):
    rng = random.Random(8)
    once = spark.createDataFrame([(" ".join(words(rng, 9)), lang) for lang in ("aa", "bb", "cc") for _ in range(12)],
                                 "text string, lang string")
    copies = once.crossJoin(spark.range(2_000)).drop("id")
    few, many = language.learn(once), language.learn(copies)
    assert [m.lang for m in many] == ["aa", "bb", "cc"]
    assert all(a.learned == b.learned and np.array_equal(a.owner, b.owner) and np.array_equal(a.target, b.target) for a, b in zip(few, many))


def test_phrases_equal_a_greedy_parse():
    text = "abracadabra cadabra"
    model = language.suffix_automaton(text, "x")
    for sample in ("abra cad", "zzz", "dabra abra", "a"):
        phrases, at = 0, 0
        while at < len(sample):
            end = at + 1
            while end < len(sample) and sample[at:end + 1] in text:
                end += 1
            phrases, at = phrases + 1, end
        codes = np.array([ord(c) for c in sample], np.int32)
        assert language._phrases(language._blocks(codes, np.array([len(sample)]))[0], model).tolist() == [phrases]


def test_fingerprints_of_equal_edited_and_other_texts(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, 600)) for _ in range(12)] + ["short", "", None, "a" * 500]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts * 2)], "doc_id bigint, text string")
    rarity = fingerprint.learn_rarity(df)
    prints = {r.doc_id: r.f for r in df.select("doc_id", fingerprint.fingerprint("text", rarity).alias("f")).collect()}
    n = len(texts)
    assert all(prints[i] == prints[i + n] for i in range(n)) and prints[13] == prints[14] == ""
    edited = fingerprint.digests([(texts[i][:3_000] + texts[i + 1][:1_000]).encode() for i in range(11)], np.array(rarity))
    for i in range(11):
        assert fingerprint.likeness(prints[i], edited[i]) > 0.5 > 0.3 > fingerprint.likeness(prints[i], prints[i + 1])
    data = np.frombuffer(texts[0].encode()[:400], np.uint8)
    exact = [-sum(c / 64 * np.log2(c / 64) for c in np.bincount(data[i:i + 64]) if c) for i in range(len(data) - 63)]
    assert np.abs(np.array(exact) / 6 * 1023 - fingerprint.entropy_levels(data)).max() <= 1


def test_every_row_meets_its_successor(spark):
    ids = random.Random(9).sample(range(10**6), 1_700)
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "id bigint, text string")
    got = {r.id: r.after for r in with_next(df, "id", {"after": "text"}).collect()}
    ids.sort()
    assert got == {a: f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1])}
    assert with_next(df.limit(1), "id", {"after": "text"}).where("after = text").count() == 1
    assert with_next(df.limit(0), "id", {"after": "text"}).count() == 0


def test_urls(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    cases = [("HTTP://A.Example.COM/en/1?x", "a.example.com", "/en/1", "example.com/en/", "block"),
             ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
             ("http://example.com", "example.com", "", None, "allow"), ("http://xcom/", "xcom", "/", None, "allow"),
             ("https://a.org/xxx-files", "a.org", "/xxx-files", None, "block"),
             ("https://a.org/exxxtra", "a.org", "/exxxtra", None, "allow"),
             ("https://bet.org/free/casino", "bet.org", "/free/casino", None, "block"),
             ("https://a.org/free/casino", "a.org", "/free/casino", None, "allow"),
             (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("no scheme", "", "", None, "allow")]
    df = spark.createDataFrame(cases, "url string, host string, path string, rule string, verdict string")
    for r in df.select("*", url_filter.judge_urls("url", rules).alias("j")).collect():
        assert (r.j.host, r.j.path, r.j.rule, r.j.verdict) == (r.host, r.path, r.rule, r.verdict), r.url


def test_only_maximal_conversations_stay(spark):
    # Made-up chat turns: 2 begins 1, 3 equals 1, 4 differs in its first turn's role.
    rows = [(1, 0, "user", "hi"), (1, 1, "bot", "yo"), (1, 2, "user", None), (2, 0, "user", "hi"), (2, 1, "bot", "yo"),
            (3, 5, "user", "hi"), (3, 6, "bot", "yo"), (3, 7, "user", None), (4, 0, None, "hi"), (4, 1, "bot", "yo"),
            (5, 0, "user", "hi"), (5, 0, "user", "hi"), (None, 0, "user", "hi"), (6, 0, "user", "")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: (r.turns, r.copies, r.text) for r in chat.format_conversations(df).collect()}
    assert {k: v[:2] for k, v in got.items()} == {1: (3, 2), 4: (2, 1), 6: (1, 1)}
    assert got[1][2] == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>bot\nyo<|im_end|>\n<|im_start|>user\n<|im_end|>\n")
    assert chat.format_conversations(df.limit(0)).count() == 0


def test_a_conversation_of_a_million_turns(spark):
    # Made-up chat turns: 2 begins 1.
    logs = spark.range(1_200_000).selectExpr("1L conv", "id turn", "'user' role", "'hi' text")
    kept = chat.maximal_conversations(logs.union(logs.where("turn < 3").withColumn("conv", F.lit(2).cast("bigint"))))
    assert [tuple(r) for r in kept.collect()] == [(1, 1_200_000, 1)]


def test_conversations_with_tied_turns_against_a_prefix_search(spark):
    # Chat turns made up for the test: few texts and turn numbers, so that many conversations begin others.
    rng = random.Random(12)
    logs = [(conv, rng.choice([None, 1, 1, 2, 3]), rng.choice([None, "user", "user"]), rng.choice([None, "", "a", "b", "c"]))
            for conv in range(400) for _ in range(rng.randint(1, 4))]
    df = spark.createDataFrame(logs, "conv_id int, turn int, role string, text string")
    # Each conversation alone is rendered whole, as a list of turns.
    alone = {}
    marked = df.withColumn("digest", F.xxhash64(F.lit(0), F.col("text").isNull(), F.col("text"))).distinct().collect()
    for r in marked:
        alone.setdefault(r["conv_id"], []).append(
            ((r["turn"] is not None, r["turn"] or 0), (r["role"] is not None, r["role"] or ""), r["digest"], r["text"] or ""))
    alone = {conv: tuple(sorted(turns)) for conv, turns in alone.items()}
    turns = {conv: tuple(t[1:] for t in x) for conv, x in alone.items()}
    begun = {x[:n] for x in turns.values() for n in range(len(x))}
    want = {x for x in turns.values() if x not in begun}
    got = chat.format_conversations(df).collect()
    assert {turns[r["conv_id"]] for r in got} == want and len(got) == len(want)
    assert {r["conv_id"]: r["text"] for r in got} == {conv: "".join(
        f"<|im_start|>{role[1] or 'unknown'}\n{text}<|im_end|>\n" for role, _, text in turns[conv])
        for conv in (r["conv_id"] for r in got)}


def test_automata_stay_small_with_large_alphabets():
    rng = random.Random(4)
    text = "".join(chr(0x4E00 + rng.randrange(3_000)) for _ in range(40_000))
    model = language.suffix_automaton(text, "x")
    assert sum(a.nbytes for a in (model.base, model.owner, model.target, model.start)) < 2_000_000
    sample = np.array([ord(c) for c in text[500:700] + text[90:95] + "z"], np.int32)
    assert language._phrases(language._blocks(sample, np.array([len(sample)]))[0], model).tolist() == [3]
