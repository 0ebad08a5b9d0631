"""Similarity digests of documents from their most improbable passages.

The design follows Roussev's similarity digests ("Data Fingerprinting with
Similarity Digests", 2010).  Every window of :data:`WINDOW` bytes has an
entropy, and an entropy that few windows of the corpus have makes a window
improbable.  A window that is the most improbable one in many of the windows
around it becomes a feature.  Features go into a chain of Bloom filters, and two
documents are compared by how far their filters' common bits exceed chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.session import ship_by_value

WINDOW = 64
#: How many of the surrounding windows a feature must win.
LEAST_WINS = 16
#: A filter has 2**11 bits and takes up to 160 features, each as five bits.
FILTER_BITS, PER_FILTER, HASHES = 2048, 160, 5
LEVELS = 1024
#: Windows below this entropy level (runs of few characters) never become features.
PLAIN = 256
_CHUNK = 1 << 18

_COUNT = np.arange(WINDOW + 1)
_BITS = np.rint(_COUNT * np.log2(np.maximum(_COUNT, 1)) * (1 << 20)).astype(np.int64)
_GAIN = np.diff(_BITS)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level (0 to LEVELS - 1) of the window at each position but the last WINDOW - 1.

    Only the leaving and the entering byte change a window's entropy.  Their
    numbers of equals in the window come from comparing the data with itself
    shifted by 1 to WINDOW - 1 bytes.
    """
    n = len(data)
    ahead, behind = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for d in range(1, WINDOW):
        same = (data[:-d] == data[d:]).view(np.uint8)
        ahead[:-d] += same
        behind[d:] += same
    start = _BITS[np.bincount(data[:WINDOW], minlength=256)].sum()
    change = _GAIN[behind[WINDOW:]] - _GAIN[ahead[:n - WINDOW]]
    sums = start + np.concatenate(([0], np.cumsum(change)))
    full = int(_BITS[WINDOW])
    return ((full - sums) * (LEVELS - 1) // full).astype(np.int32)


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about _CHUNK bytes together."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t) + WINDOW
        if size >= _CHUNK:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def _laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with WINDOW zeros around each, every text's first position, and which windows lie in a text."""
    gap = bytes(WINDOW)
    data = np.frombuffer(gap + gap.join(texts) + gap, np.uint8)
    sizes = np.array([len(t) for t in texts])
    first = WINDOW + np.cumsum(sizes + WINDOW) - sizes - WINDOW
    edges = np.zeros(len(data) + 1, np.int8)
    whole = sizes >= WINDOW
    edges[first[whole]] = 1
    edges[(first + sizes - WINDOW + 1)[whole]] -= 1
    return data, first, np.cumsum(edges[:len(data) - WINDOW + 1]).astype(bool)


def learn_rarity(docs: DataFrame, text_col: str = "text") -> list[int]:
    """Rank of every entropy level over all windows of all texts, the rarest first.

    One row of counts per level is collected, however large the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            texts = [t.encode() for t in batch.column(0).to_pylist() if t]
            for a, b in _chunks(texts):
                data, _, inside = _laid_out(texts[a:b])
                total += np.bincount(entropy_levels(data)[inside], minlength=LEVELS)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS), pa.int32()), pa.array(total)], ["level", "n"])

    rows = docs.select(text_col).mapInArrow(count, "level int, n bigint").groupBy("level").agg(
        F.sum("n").alias("n")).collect()
    counts = np.zeros(LEVELS, np.int64)
    for r in rows:
        counts[r["level"]] = r["n"]
    rank = np.empty(LEVELS, np.int64)
    rank[np.lexsort((np.arange(LEVELS), counts))] = np.arange(LEVELS)
    return rank.tolist()


def _features(texts: list[bytes], rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every selected window, in order."""
    data, first, inside = _laid_out(texts)
    levels = entropy_levels(data)
    usable = inside & (levels >= PLAIN)
    wide = len(levels) >= 1 << 20
    kind, shift = (np.int64, 40) if wide else (np.int32, 20)
    # Rank and position in one number: its minimum is the leftmost of the rarest windows.
    best = (np.where(usable, rank[levels], LEVELS).astype(kind) << shift) + np.arange(len(levels), dtype=kind)
    reach = 1
    while reach < WINDOW:
        best = np.minimum(best[:-reach], best[reach:])
        reach *= 2
    wins = np.bincount(best & ((1 << shift) - 1), minlength=len(levels))
    at = np.flatnonzero((wins >= LEAST_WINS) & usable)
    words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at].view("<u8")
    h = np.full(len(at), 0x9E3779B97F4A7C15, np.uint64)
    for k in range(WINDOW // 8):
        h = (h ^ words[:, k]) * np.uint64(0xFF51AFD7ED558CCD)
        h ^= h >> np.uint64(32)
    return h, np.searchsorted(first, at, side="right") - 1


def digests(texts: list[bytes], rank: np.ndarray) -> list[str]:
    """Hex text of every text's Bloom filters."""
    h, owner = _features(texts, rank)
    found = np.bincount(owner, minlength=len(texts))
    # A text without features counts as one feature itself.
    bare = [i for i, t in enumerate(texts) if t and not found[i]]
    h = np.concatenate((h, np.array([xxhash.xxh64_intdigest(texts[i]) for i in bare], np.uint64)))
    owner = np.concatenate((owner, np.array(bare, np.int64)))
    order = np.argsort(owner, kind="stable")
    h, owner = h[order], owner[order]
    found = np.bincount(owner, minlength=len(texts))
    filters = -(-found // PER_FILTER)
    begin = np.cumsum(filters) - filters
    nth = np.arange(len(h)) - (np.cumsum(found) - found)[owner]
    slot = (begin[owner] + nth // PER_FILTER) * FILTER_BITS
    bits = np.zeros(int(filters.sum()) * FILTER_BITS, bool)
    for k in range(HASHES):
        bits[slot + ((h >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    text = np.packbits(bits).tobytes().hex()
    width = FILTER_BITS // 4
    return [text[b * width:(b + n) * width] for b, n in zip(begin.tolist(), filters.tolist())]


def likeness(one: str, other: str) -> float:
    """0 to 1: the shorter chain's mean best overlap with a filter of the longer one, beyond chance."""
    if one == other:
        return 1.0
    width = FILTER_BITS // 4
    a, b = ([int(x[i:i + width], 16) for i in range(0, len(x), width)] for x in sorted((one, other), key=len))
    if not a:
        return 0.0
    sizes = [y.bit_count() for y in b]
    total = 0.0
    for x in a:
        m, best = x.bit_count(), 0.0
        for y, n in zip(b, sizes):
            chance = m * n / FILTER_BITS
            best = max(best, ((x & y).bit_count() - chance) / (min(m, n) - chance))
        total += best
    return min(1.0, total / len(a))


def fingerprint(text: str, rarity: list[int]) -> Column:
    """The digest of a text column, as hex text; equal texts have equal digests.

    NULL and empty texts have an empty digest.  Texts shorter than
    :data:`WINDOW` bytes, or without an improbable window, have one feature,
    the whole text.
    """
    rank = np.array(rarity, np.int64)

    @F.arrow_udf("string")
    def of(column: pa.Array) -> pa.Array:
        texts = [(t or "").encode() for t in column.to_pylist()]
        return pa.array([d for a, b in _chunks(texts) for d in digests(texts[a:b], rank)], pa.string())

    return of(F.col(text))


def similarity(one: str, other: str) -> Column:
    """Likeness (0 to 1) of two digest columns; NULL counts as an empty digest.

    Two empty digests are equal (1), and an empty one is unlike any other (0).
    """
    @F.arrow_udf("double")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([likeness(x or "", y or "") for x, y in zip(a.to_pylist(), b.to_pylist())], pa.float64())

    return of(F.col(one), F.col(other))


ship_by_value(__name__)
