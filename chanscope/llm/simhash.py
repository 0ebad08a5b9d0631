"""Near-duplicate detection by SimHash and covering locality-sensitive hashing.

A text's fingerprint has a bit set where more than half of its word shingles'
hashes have it set.  Two texts are linked when their fingerprints differ in
at most ``radius`` bits.  Links are found with the covering masks of Pagh
("CoveringLSH", 2016): every bit position gets a non-zero vector of
``radius + 1`` bits, and each non-zero vector v of that length gives one mask,
of the positions whose vector has an odd overlap with v.  Any ``radius``
positions leave some v orthogonal to all of them, so two linked fingerprints
agree on at least one whole mask: no link is missed.

Copies are merged before the search, so a mask bucket holds distinct
fingerprints only.  Within a bucket a breadth-first search emits the links of
a spanning forest, never all pairs; a long bucket is first split by a second
set of covering masks over its free bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.operators.components import connected_components
from chanscope.session import ship_by_value
from chanscope.staging import stage

BITS = 64
HASH_SEED = 42
LONG_BUCKET = 512
_HASHES_AT_ONCE = 1 << 16


def covering_masks(radius: int, step: int = 1) -> list[int]:
    """The ``2**(radius+1) - 1`` masks; ``step`` varies how positions get vectors."""
    n = (1 << (radius + 1)) - 1
    vectors = [1 + (i * step + i // n) % n for i in range(BITS)]
    return [sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2)
            for v in range(1, n + 1)]


def _fingerprint(raw: bytes | None, shingle: int) -> int:
    words = raw.lower().split() if raw else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:-1].tolist()][:max(1, len(words) - shingle + 1)]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), _HASHES_AT_ONCE):
        part = slice(k, k + _HASHES_AT_ONCE)
        h = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[part], stops[part])],
                     dtype="<u8")
        votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: str, shingle: int) -> Column:
    """The 64-bit fingerprint of a text column, as a bigint.

    A-Z are lower-cased and words are runs of characters other than ASCII
    white space.  A text with fewer than ``shingle`` words is one shingle; a
    NULL text or one without words gets fingerprint 0.
    """
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(x.as_buffer().to_pybytes() if x.is_valid else None, shingle)
                         for x in texts], pa.int64())

    return of(F.col(text))


def _near(one: np.ndarray, many: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count(one ^ many) <= radius


def _forest(codes: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links (as positions) that join every component of one bucket."""
    left, links = np.arange(len(codes)), []
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            hit = _near(codes[at], codes[left], radius)
            found, left = left[hit], left[~hit]
            links += [(at, x) for x in found.tolist()]
            frontier += found.tolist()
    return links


def _runs(sorted_keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, stop) of every run of at least two equal keys."""
    edges = np.flatnonzero(np.concatenate(([True], sorted_keys[1:] != sorted_keys[:-1], [True])))
    long = np.flatnonzero(np.diff(edges) > 1)
    return zip(edges[long].tolist(), edges[long + 1].tolist())


def _bucket_links(codes: np.ndarray, ids: np.ndarray, mask: int, radius: int,
                  finer: list[int]) -> list[tuple[int, int]]:
    if len(codes) <= LONG_BUCKET:
        return [(int(ids[a]), int(ids[b])) for a, b in _forest(codes, radius)]
    links: set[tuple[int, int]] = set()
    for other in finer:
        keys = codes & np.uint64(other & ~mask)
        order = np.argsort(keys, kind="stable")
        for a, b in _runs(keys[order]):
            at = order[a:b]
            links.update((int(ids[at[i]]), int(ids[at[j]])) for i, j in _forest(codes[at], radius))
    return list(links)


def near_links(codes: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) between ids of distinct fingerprints (``code``, ``id``).

    The links join exactly the components that all pairs within ``radius``
    bits would join; not every pair is listed.
    """
    masks = covering_masks(radius)
    finer = covering_masks(radius, step=7)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = codes.select("code", "id", F.posexplode(F.array(
        *[F.col("code").bitwiseAND(F.lit(m)) for m in signed])).alias("mask", "key"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            t = pa.Table.from_batches(kept)
            mask, key, code, ident = (t[c].to_numpy() for c in ("mask", "key", "code", "id"))
            same = np.concatenate(([False], (mask[1:] == mask[:-1]) & (key[1:] == key[:-1])))
            group = np.cumsum(~same)
            stop = len(group) if last else int(np.searchsorted(group, group[-1]))
            kept[:] = [] if last else t.slice(stop).combine_chunks().to_batches()
            group, code, mask = group[:stop], code[:stop].view(np.uint64), mask[:stop]
            # Buckets of two are the common case: test them all at once.
            size = np.bincount(group, minlength=1)[group] if stop else group
            first = np.flatnonzero((size == 2) & ~same[:stop])
            hit = first[_near(code[first], code[first + 1], radius)] if len(first) else first
            links = list(zip(ident[hit].tolist(), ident[hit + 1].tolist()))
            rest = np.flatnonzero(size > 2)
            for a, b in _runs(group[rest]) if len(rest) else ():
                at = slice(rest[a], rest[b - 1] + 1)
                links += _bucket_links(code[at], ident[:stop][at], masks[mask[at][0]], radius, finer)
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        rows = 0
        for batch in batches:
            kept.append(batch)
            rows += batch.num_rows
            if rows > 500_000:
                yield from flush(False)
                rows = sum(x.num_rows for x in kept)
        if rows:
            yield from flush(True)

    return (keyed.repartition("mask", "key").sortWithinPartitions("mask", "key")
            .mapInArrow(search, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and duplicate group of every row: (id, ``fingerprint``, ``component_id``).

    ``component_id`` is the smallest id reachable over links, the row's own
    included.  Rows with equal texts, and all rows without words, share a
    group.  A NULL id belongs to its text's group but never names one unless
    the whole group has no other id (then ``component_id`` is NULL).  Repeated
    rows are kept.  An empty table gives an empty result.
    """
    prints, _ = stage(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle).alias("code")),
                      "fingerprints")
    codes = prints.groupBy("code").agg(F.min("id").alias("id"))
    groups = connected_components(near_links(codes.where("id is not null"), radius), "a", "b")
    named = (codes.join(groups, codes["id"] == groups["node"], "left")
             .select("code", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "code").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
        "component_id")


ship_by_value(__name__)
