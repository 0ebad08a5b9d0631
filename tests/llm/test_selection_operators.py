"""Vector codes, benchmark overlap and importance resampling against brute force on small tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from chanscope.llm import codebooks, decontamination, importance, jobs
from chanscope.llm.words import word_slices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD_TEXTS = [None, "", " \n ", "one", "ONE two", "É é Été ÉTÉ 中文字 x", "a\n\nb\r\nc", "...!?", "\n", "kK K"]


def plain_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(LOWER))


def prose(rng: random.Random, n: int, vocabulary: int = 12) -> str:
    """Words of a small vocabulary, so that runs of words often recur by chance."""
    return "".join(f"W{rng.randrange(vocabulary)}" + rng.choice([" ", " ", ", ", ".\n", "\n\n"]) for _ in range(n))


def test_word_slices_join_to_all_words(monkeypatch):
    monkeypatch.setattr("chanscope.llm.words.SLICE_BYTES", 7)
    texts = ODD_TEXTS + [prose(random.Random(2), 50), "x" * 40 + " y"]
    got = defaultdict(list)
    for s in word_slices(pa.array(texts)):
        for word, text in list(zip(s.words, s.text.tolist()))[s.repeated:]:
            got[text].append(word.decode())
    assert [got[i] for i in range(len(texts))] == [plain_words(t) for t in texts]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, n)) for i, n in enumerate([30, 12, 10, 9, 3, 1, 0, 25])]
    items += [(8, None), (None, "w1 w2 w3"), (1, items[0][1])]
    texts = ODD_TEXTS + [prose(rng, rng.randrange(80)) for _ in range(60)]
    texts += [prose(rng, 15) + items[0][1] + items[7][1] * 2, items[3][1].upper(), texts[20], texts[20]]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, texts[20])]
    return docs, items, spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(
        items, "item_id bigint, text string")


def overlap(text: str | None, items: list, window: int) -> tuple[int, int, list[str], int]:
    """Words, words inside windows, items with a window, longest match: by comparing everything."""
    words, hit, found, longest = plain_words(text), set(), set(), 0
    for name, item in items:
        other = plain_words(item)
        need = min(window, len(other))
        for i in range(len(other) - need + 1 if other else 0):
            for k in range(len(words)):
                n = 0
                while i + n < len(other) and k + n < len(words) and other[i + n] == words[k + n]:
                    n += 1
                if n >= need:
                    hit.update(range(k, k + need))
                    found.add(name)
                    longest = max(longest, n)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None), longest


@pytest.mark.parametrize("blocks,shard", [(4_000, 1 << 20), (4, 64)])
def test_overlap_equals_comparing_everything(monkeypatch, corpus, blocks, shard):
    monkeypatch.setattr(decontamination, "BLOCK_PIECES", blocks)
    docs, items, docs_df, items_df = corpus
    for window in (10, 4):
        got = decontamination.search(docs_df, items_df, window).collect()
        for row in got:
            f = row["found"]
            places = {i for h in f["hits"] for i in range(h["start"], h["stop"])}
            assert (f["n_words"], len(places), f["items"], f["longest"]) == overlap(row["text"], items, window)
    kept = decontamination.decontaminate(docs_df, items_df).collect()
    assert Counter(map(tuple, kept)) == Counter(d for d in docs if not overlap(d[1], items, 10)[1])
    assert decontamination.search(docs_df, items_df.limit(0)).where("found.longest > 0").count() == 0
    assert decontamination.search(docs_df.limit(0), items_df).count() == 0


def test_shards_cut_long_texts_without_loss(monkeypatch):
    rng = random.Random(8)
    texts = [prose(rng, 700, 3), prose(rng, 300, 3)]
    pieces = [{"item": str(i), "words": " ".join(plain_words(prose(rng, n, 3))).encode()} for i, n in enumerate((40, 6))]
    test = decontamination._suffixes(pieces, 10)
    whole = decontamination.search_texts(pa.array(texts), test)
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 50)
    monkeypatch.setattr(decontamination, "PIECE_WORDS", 40)
    assert decontamination.search_texts(pa.array(texts), test).to_pylist() == whole.to_pylist()


def test_ranks_equal_counting_every_feature(corpus, spark):
    docs, items, docs_df, items_df = corpus

    def buckets(text):
        w = plain_words(text)
        return [crc32(f.encode()) % 10_000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]

    s, t = (Counter(b for _, x in rows for b in buckets(x)) for rows in (docs, items))

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))

    want = []
    for i, text in docs:
        found = buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        want.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in want if r[1] >= 39), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(able[:len(able) // 4])}
    got = importance.rank_documents(docs_df, items_df).collect()
    assert Counter(map(tuple, got)) == Counter((*r, ranks.get(r[0])) for r in want)
    drawn = importance.resample(docs_df.withColumn("rank", docs_df["text"]), items_df)
    assert {r["doc_id"] for r in drawn.collect()} == set(ranks) - {None}
    assert importance.rank_documents(docs_df.limit(0), items_df.limit(0)).count() == 0


def lloyd(rows: list, parts: int, entries: int, rounds: int) -> tuple[dict, np.ndarray]:
    points = np.array([v for _, v in sorted(rows)], np.int64).reshape(len(rows), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()

    def nearest():
        return ((points[:, :, None] - books) ** 2).sum(axis=3)

    for _ in range(rounds):
        codes = nearest().argmin(axis=2)
        for j in range(parts):
            for e in set(codes[:, j].tolist()):
                own = points[codes[:, j] == e, j]
                books[j, e] = own.sum(axis=0) // len(own)
    return {i: (c, d) for (i, _), c, d in zip(sorted(rows), nearest().argmin(axis=2).tolist(),
                                              nearest().min(axis=2).sum(axis=1).tolist())}, books


@pytest.mark.parametrize("n,shard", [(3, 100), (400, 100), (400, 10_000)])
def test_codes_equal_plain_lloyd(monkeypatch, spark, n, shard):
    monkeypatch.setattr(codebooks, "SHARD_ROWS", shard)
    rng = random.Random(n)
    # Few distinct values make ties between entries, and entries that no part is nearest to.
    rows = [(i, [rng.choice([-1.5, -0.26, 0.0, 0.25, 1.0]) for _ in range(8)]) for i in range(0, 3 * n, 3)]
    odd = [(1, None), (4, []), (7, [1.0] * 7), (10, [float("nan")] * 8), (13, [float("inf")] * 8), (16, [None] * 8),
           (9_999_999, [1.0] * 12)]
    df = spark.createDataFrame([(*r, "x") for r in [*odd, *rows]], "vec_id bigint, embedding array<float>, code string")
    coded, books = codebooks.compress(df, parts=4, factor=8)
    want, want_books = lloyd([(i, [math.floor(8 * x) for x in v]) for i, v in rows], 4, 16, 6)
    assert books.tolist() == want_books.tolist()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()} == want


def test_trees_spare_comparisons():
    rng = np.random.default_rng(3)
    centres = rng.integers(-4_000, 4_000, (16, 8))
    points = centres[rng.integers(0, 16, 5_000)] + rng.integers(-300, 300, (5_000, 8))
    codes, totals, counts, compared = codebooks.assign(points, codebooks.build_tree(points, 8), centres)
    assert codes.tolist() == ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1).tolist()
    assert totals.sum(axis=0).tolist() == points.sum(axis=0).tolist() and counts.sum() == len(points)
    assert compared < 0.1 * len(points) * len(centres)


def test_jobs_on_odd_and_empty_tables(spark, odd_root, tmp_path):
    for name in ("documents", "embeddings", "benchmark"):
        spark.read.parquet(f"{odd_root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    n = spark.read.parquet(f"{odd_root}/documents.parquet").count()
    assert jobs.benchmark_overlap(spark, odd_root).count() == jobs.benchmark_like_documents(spark, odd_root).count() == n
    assert jobs.compressed_vectors(spark, odd_root).where("length(code) <> 16 or label_error < error").count() == 0
    for job in (jobs.benchmark_overlap, jobs.benchmark_like_documents, jobs.compressed_vectors):
        assert job(spark, str(tmp_path)).count() == 0
