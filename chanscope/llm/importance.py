"""Draw the documents that look most like a target set (importance resampling).

Features are single words and pairs of successive words, counted in a fixed
number of hash buckets (Xie et al., "Data Selection for Language Models via
Importance Resampling", 2023).  A bucket's gain says how much more frequent it
is in the target than in the corpus.  A document's weight is its mean gain, and
seeded Gumbel noise turns the highest weights into a draw without replacement.

The corpus is counted by lines: a line end separates words, so a line's
features are counted once, however many documents repeat it, and multiplied by
its occurrences.  Pairs that cross a line end are added per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.llm.words import word_slices
from chanscope.operators.sampling import ordered_index
from chanscope.session import ship_by_value
from chanscope.staging import stage

BUCKETS = 10_000
SEED = 7
_COUNTS = "bucket int, n bigint"


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all words and pairs, with the number of each one's text."""
    for words, text, _, repeated in word_slices(texts):
        ones = np.fromiter(map(crc32, words), np.int64, len(words))
        yield ones[repeated:] % BUCKETS, text[repeated:]
        # A checksum continues where that of the first word ended.
        pairs = np.fromiter(map(crc32, map(b" ".__add__, words[1:]), ones.tolist()), np.int64, len(words) - 1)
        same = text[1:] == text[:-1]
        yield pairs[same] % BUCKETS, text[1:][same]


def _as_rows(total: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(total)
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["bucket", "n"])


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        occurrences = batch["occurrences"].to_numpy()
        for bucket, line in _features(batch["line"]):
            total += np.bincount(bucket, occurrences[line], BUCKETS).astype(np.int64)
    yield _as_rows(total)


def _count_crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for words, text, line, _ in word_slices(batch["text"]):
            across = np.flatnonzero((text[1:] == text[:-1]) & (line[1:] != line[:-1])).tolist()
            total += np.bincount([crc32(words[i] + b" " + words[i + 1]) % BUCKETS for i in across],
                                 minlength=BUCKETS).astype(np.int64)
    yield _as_rows(total)


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    texts = texts.select(F.col(text_col).alias("text")).where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(
        F.count(F.lit(1)).alias("occurrences"))
    found = lines.mapInArrow(_count_lines, _COUNTS).union(texts.mapInArrow(_count_crossings, _COUNTS))
    total = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # BUCKETS rows at most
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target and in the corpus, smoothed by one."""
    both = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * both[0] / ((s + 1) * both[1])))
                     for t, s in zip(target.astype(float).tolist(), corpus.astype(float).tolist())], np.int64)


def weigh(text: str, gains: np.ndarray) -> Column:
    """A text's number of features and their mean gain, rounded down (0 without features)."""
    @F.arrow_udf("n_features bigint, weight bigint")
    def of(texts: pa.Array) -> pa.Array:
        n, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for bucket, owner in _features(texts):
            n += np.bincount(owner, minlength=len(texts))
            total += np.bincount(owner, gains[bucket], len(texts)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(n), pa.array(total // np.maximum(n, 1))], ["n_features", "weight"])

    return of(F.col(text))


def _noise(id_col: str, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(float(1 << 32)))))


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = SEED,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, ``n_features``, ``weight``, ``score`` and ``rank``; rows not drawn have no rank.

    ``percent`` of the texts with ``min_words`` or more are drawn, rounded
    down: those with the highest scores, ties going to the smaller id.  A NULL
    text has no words.  A NULL id is drawn like any other, before others of the
    same score.  Repeated rows count, and may be drawn, once each.  An empty
    target makes all weights reflect the corpus alone; an empty corpus gives an
    empty result.
    """
    gains = bucket_gains(bucket_counts(target), bucket_counts(docs, text_col))
    scored, _ = stage(docs.select(F.col(id_col).alias("id"), weigh(text_col, gains).alias("w")).select(
        "id", "w.*").withColumn("score", F.col("weight") + _noise("id", seed)), "scores")
    # A text of w words has w single words and w - 1 pairs.
    eligible = F.col("n_features") >= 2 * min_words - 1
    drawn = scored.where(eligible).count() * percent // 100
    ranked = ordered_index(scored.where(eligible).withColumn("_order", -F.col("score")),
                           ["_order", "id", "n_features"], "rank").drop("_order")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") < drawn, F.col("rank") + 1))
    return ranked.unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("bigint"))).select(
        F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = SEED,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents drawn by :func:`rank_documents`, with all their columns.

    Rows that repeat an id stay together: all are there if one was drawn.
    Rows without an id are left out.
    """
    drawn = rank_documents(docs, target, percent, min_words, seed, id_col, text_col).where("rank is not null")
    return docs.join(drawn.select(id_col), id_col, "left_semi").select(docs.columns)


ship_by_value(__name__)
