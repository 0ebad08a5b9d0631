"""Find and remove documents that hold passages of test items.

Every batch of documents becomes suffix arrays over its words, a shard of about
a million words at a time.  Every suffix of every test item is looked up in
them by binary search, one word after another, until no document goes on like
the item.  That gives the longest verbatim matches and all their places.  A
match counts from ``window`` words on; an item with fewer words must occur as a
whole.

The test set is cut into blocks of bounded size, of which one at a time is sent
to the tasks.  All documents are searched for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanscope.llm.words import word_slices
from chanscope.session import ship_by_value
from chanscope.staging import stage

WINDOW = 10
SHARD_WORDS = 1 << 20
#: Longer items are cut into pieces of this many words, which overlap by a window less one word.
PIECE_WORDS = 1_000
#: Pieces searched at once; with PIECE_WORDS it bounds what is sent to a task.
BLOCK_PIECES = 4_000
_FOUND = "n_words bigint, longest int, hits array<struct<start: bigint, stop: bigint>>, items array<string>"


class Suffixes(NamedTuple):
    """All suffixes of one block of test items that can begin a match."""

    vocabulary: dict[bytes, int]
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    needed: np.ndarray
    item: np.ndarray
    names: np.ndarray


def item_pieces(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Pieces of all items (``item``, ``words`` joined by spaces); an item without words has none."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, pieces = [], []
            for i, item in enumerate(batch["item"].to_pylist()):
                words = [w for s in word_slices(batch["text"].slice(i, 1)) for w in s.words[s.repeated:]]
                for at in range(0, max(len(words) - window, 0) + 1 if words else 0, PIECE_WORDS - window + 1):
                    owner.append(item)
                    pieces.append(b" ".join(words[at:at + PIECE_WORDS]))
            yield pa.RecordBatch.from_arrays([pa.array(owner, pa.string()), pa.array(pieces, pa.binary())],
                                             ["item", "words"])

    return items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).mapInArrow(
        cut, "item string, words binary").distinct()


def _suffixes(pieces: list, window: int) -> Suffixes:
    vocabulary: dict[bytes, int] = {}
    texts = [[vocabulary.setdefault(w, len(vocabulary) + 1) for w in bytes(p["words"]).split()] for p in pieces]
    size = np.array([len(t) for t in texts], np.int64)
    needed = np.minimum(size, window)
    begins = np.cumsum(size) - size
    # The last suffixes of an item are too short to hold a window.
    able = size - needed + 1
    item = np.repeat(np.arange(len(texts)), able)
    offset = np.arange(len(item)) - np.repeat(np.cumsum(able) - able, able)
    return Suffixes(vocabulary, np.array([w for t in texts for w in t], np.int64), begins[item] + offset,
                    size[item] - offset, needed[item], item, np.array([p["item"] for p in pieces], object))


def _expand(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers of all ranges, one range after another."""
    size = high - low
    return np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)


def suffix_array(words: np.ndarray, shortest: int, longest: int) -> np.ndarray:
    """Places of all suffixes of a row of word numbers, sorted by their first ``longest`` words.

    Word 0 is in no test item and ends a suffix.  Runs of other words shorter
    than ``shortest`` can't hold a match and are left out.
    """
    n = len(words)
    places = np.arange(n)
    left = np.minimum.accumulate(np.where(words == 0, places, n)[::-1])[::-1] - places  # words up to the run's end
    run = left[np.maximum.accumulate(np.where(np.append(True, words[:-1] == 0), places, 0))] if n else left
    order = np.flatnonzero((words > 0) & (run >= shortest))
    order = order[np.argsort(words[order], kind="stable")]
    keys, known, open_, rank = words[order], 1, np.arange(len(order)), np.zeros(n + 1, np.int64)
    # Suffixes are sorted by their first ``known`` words.  The ranks of what follows those words double that.
    while len(open_):
        fresh = np.append(True, keys[1:] != keys[:-1])
        rank[order[open_]] = 1 + open_[np.maximum.accumulate(np.where(fresh, np.arange(len(open_)), 0))]
        open_ = open_[~(fresh & np.append(fresh[1:], True)) & (left[order[open_]] >= known)]
        if known >= longest:
            break
        at = order[open_]
        keys = rank[at] * (n + 1) + rank[at + known]
        by = np.argsort(keys, kind="stable")
        order[open_], keys, known = at[by], keys[by], known * 2
    return order


def _narrow(words: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int,
            wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The part of each range of a suffix array whose word number ``depth`` is the wanted one."""
    def bound(upto: np.ndarray) -> np.ndarray:
        a, b = low.copy(), high.copy()
        while (busy := np.flatnonzero(a < b)).size:
            middle = (a[busy] + b[busy]) // 2
            below = words[order[middle] + depth] < upto[busy]
            a[busy[below]], b[busy[~below]] = middle[below] + 1, middle[~below]
        return a

    return bound(wanted), bound(wanted + 1)


def search_shard(words: np.ndarray, test: Suffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Look up all test suffixes in the suffix array of one shard.

    Returns the length of the longest match that begins at each word, and
    pairs of a word where a whole window begins and the window's number; then
    pairs of a window's number and an item that has it.
    """
    reach = np.zeros(len(words), np.int64)
    longest = int(test.length.max(initial=0))
    order = suffix_array(words, int(test.needed.min(initial=WINDOW)), longest)
    first, wanted = words[order], test.words[test.start]
    words = np.append(words, np.zeros(longest, np.int64))
    low, high = np.searchsorted(first, wanted, "left"), np.searchsorted(first, wanted, "right")
    active, depth, windows = np.flatnonzero(high > low), 1, 0
    low, high = low[active], high[active]
    begun, shared = [np.empty((2, 0), np.int64)], [np.empty((2, 0), np.int64)]
    while len(active):
        matched = np.flatnonzero(test.needed[active] <= depth)
        # Suffixes that begin alike have the same range.
        a, at = np.unique(low[matched], return_index=True)
        reach[order[_expand(a, high[matched][at])]] = depth
        whole = np.flatnonzero(test.needed[active] == depth)
        a, at, number = np.unique(low[whole], return_index=True, return_inverse=True)
        b = high[whole][at]
        begun.append(np.stack((order[_expand(a, b)], windows + np.repeat(np.arange(len(a)), b - a))))
        shared.append(np.stack((windows + number, test.item[active[whole]])))
        windows += len(a)
        on = test.length[active] > depth
        active, low, high = active[on], low[on], high[on]
        low, high = _narrow(words, order, low, high, depth, test.words[test.start[active] + depth])
        on = high > low
        active, low, high, depth = active[on], low[on], high[on], depth + 1
    return reach, np.concatenate(begun, axis=1), np.concatenate(shared, axis=1)


def _items_by_text(begun: np.ndarray, shared: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Distinct pairs of a text and an item of which it holds a window."""
    pairs = np.unique(np.stack((owner[begun[0]], begun[1])), axis=1)
    shared = np.unique(shared, axis=1)
    low, high = np.searchsorted(shared[0], pairs[1], "left"), np.searchsorted(shared[0], pairs[1], "right")
    return np.unique(np.stack((np.repeat(pairs[0], high - low), shared[1][_expand(low, high)])), axis=1)


def search_texts(texts: pa.Array, test: Suffixes) -> pa.Array:
    """For each text its number of words, longest match, matched ranges of words, and items with a window in it."""
    numbers, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for s in word_slices(texts):
        numbers.append(np.fromiter(map(test.vocabulary.get, s.words[s.repeated:], repeat(0)), np.int64,
                                   len(s.words) - s.repeated))
        owners.append(s.text[s.repeated:])
    owner, n = np.concatenate(owners), len(texts)
    n_words = np.bincount(owner, minlength=n)
    # A 0 behind each text keeps matches within it.
    begins = np.cumsum(n_words) - n_words + np.arange(n)
    stream = np.zeros(len(owner) + n, np.int64)
    stream[np.arange(len(owner)) + owner] = np.concatenate(numbers)
    owner = np.repeat(np.arange(n), n_words + 1)
    edges, longest = np.zeros(len(stream) + 1, np.int64), np.zeros(n, np.int64)
    hits: list[list] = [[] for _ in range(n)]
    items: list[set] = [set() for _ in range(n)]
    for at in range(0, len(stream), SHARD_WORDS):
        part = slice(at, at + SHARD_WORDS + PIECE_WORDS)
        reach, begun, shared = search_shard(stream[part], test)
        starts = np.flatnonzero(reach)
        np.add.at(edges, at + starts, 1)
        np.add.at(edges, at + starts + reach[starts], -1)
        np.maximum.at(longest, owner[part][starts], reach[starts])
        for text, item in _items_by_text(begun, shared, owner[part]).T.tolist():
            items[text].add(test.names[item])
    covered = np.cumsum(edges) > 0
    turns = np.flatnonzero(np.diff(covered, prepend=False))
    for start, stop in turns.reshape(-1, 2).tolist():
        text = owner[start]
        hits[text].append({"start": start - begins[text], "stop": stop - begins[text]})
    return pa.StructArray.from_arrays(
        [pa.array(n_words), pa.array(longest), pa.array(hits, pa.list_(pa.struct([("start", pa.int64()),
                                                                                 ("stop", pa.int64())]))),
         pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string()))],
        ["n_words", "longest", "hits", "items"])


def _both(before: str, more: Column) -> Column:
    return F.struct(
        F.col(f"{before}.n_words"), F.greatest(f"{before}.longest", more["longest"]).alias("longest"),
        F.concat(f"{before}.hits", more["hits"]).alias("hits"),
        F.array_sort(F.array_union(f"{before}.items", more["items"])).alias("items"))


def search(docs: DataFrame, items: DataFrame, window: int = WINDOW, text_col: str = "text", item_id_col: str = "item_id",
           item_text_col: str = "text", out_col: str = "found") -> DataFrame:
    """``docs`` with one more column, what each text shares with the test items.

    Its fields: ``n_words``; ``longest``, the longest verbatim match in words
    (at most PIECE_WORDS); ``hits``, the ranges of words (from 0, ``stop``
    exclusive) inside matches, which overlap only if there are several blocks;
    ``items``, the ids of the items of which a window occurs, as sorted
    strings.  A NULL text has no words.  Items with a NULL id are searched but
    not listed; items without words match nothing.  Rows and items may repeat.
    """
    spark = docs.sparkSession
    pieces, _ = stage(item_pieces(items, item_id_col, item_text_col, window), "test-items")
    blocks = pieces.count() // BLOCK_PIECES + 1
    for block in range(blocks):
        rows = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        # Sent as a plain tuple, which workers read without this package.
        sent = spark.sparkContext.broadcast(tuple(_suffixes(rows, window)))
        found = F.arrow_udf(lambda texts, sent=sent: search_texts(texts, Suffixes(*sent.value)), _FOUND)(F.col(text_col))
        if block:
            docs, _ = stage(docs, "searched")
            found = _both(out_col, found)
        docs = docs.withColumn(out_col, found)
    return docs


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW, text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents that share no window with any test item."""
    found = search(docs, items, window, text_col, item_id_col, item_text_col, "_found")
    return found.where(F.size("_found.hits") == 0).select(docs.columns)


ship_by_value(__name__)
