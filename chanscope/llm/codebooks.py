"""Compress vectors to short codes: product quantisation with a dual-tree Lloyd iteration.

Vectors are cut into equal parts, and every part position has a codebook of a
few entries.  Lloyd's iteration assigns each part to its nearest entry and
moves every entry to the mean of its parts, all in integers, so results don't
depend on how rows are dealt to tasks.

Per shard of vectors and part position, a tree over the parts keeps the
bounding box, sum and count of every node.  Another tree holds the entries.
Both are descended together: a pair of nodes goes when one entry is nearer than
all entries of the pair throughout the box of its parts.  A node with one entry
left is assigned as a whole, through its sum.  Only leaves that stay uncertain
compare their parts with the entries left.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanscope.llm.topk import scaled
from chanscope.session import ship_by_value
from chanscope.staging import stage

SHARD_ROWS = 32_768
LEAF_ROWS = 8
#: Scaled components are held within this bound, so that squared distances fit 64 bits.
LIMIT = 1 << 27


class Tree(NamedTuple):
    """A balanced tree: level l has 2**l nodes, stored behind those of the levels above.

    Node k of level l holds ``order[n * k >> l:n * (k + 1) >> l]``.
    """

    order: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


def _edges(n: int, level: int) -> np.ndarray:
    return np.arange((1 << level) + 1) * n >> level


def build_tree(points: np.ndarray, leaf_rows: int) -> Tree:
    """Halve the points along the widest side of their box until leaves have ``leaf_rows`` or fewer."""
    n, width = points.shape
    depth = max(0, (max(n, 1) - 1) // leaf_rows).bit_length()
    order = np.arange(n)
    low, high, total = (np.zeros(((2 << depth) - 1, width), np.int64) for _ in range(3))
    for level in range(depth + 1):
        edges = _edges(n, level).tolist()
        halves = _edges(n, level + 1)[1::2].tolist()
        for k, (a, b, half) in enumerate(zip(edges, edges[1:], halves)):
            if a == b:
                continue
            node, part = (1 << level) - 1 + k, points[order[a:b]]
            low[node], high[node], total[node] = part.min(axis=0), part.max(axis=0), part.sum(axis=0)
            if level < depth and a < half < b:
                widest = int(np.argmax(high[node] - low[node]))
                order[a:b] = order[a:b][np.argpartition(part[:, widest], half - a)]
    return Tree(order, low, high, total)


def _places(edges: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Places in a tree's order of all points of some nodes."""
    size = edges[nodes + 1] - edges[nodes]
    return np.arange(size.sum()) + np.repeat(edges[nodes] - np.cumsum(size) + size, size)


def assign(points: np.ndarray, tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest entry of every point, ties to the lower one.

    Returns the codes, each entry's sum and number of points, and how many
    distances between a point and an entry were computed.
    """
    n, m = len(points), len(entries)
    codes, totals, counts = np.zeros(n, np.int64), np.zeros_like(entries), np.zeros(m, np.int64)
    guide = build_tree(entries, 1)
    depth, guide_depth = (len(t.low).bit_length() - 1 for t in (tree, guide))
    level, upper_level = 0, 0
    node, group = np.zeros(1, np.int64), np.zeros(1, np.int64)
    while True:
        edges, groups = _edges(n, level), _edges(m, upper_level)
        filled = (edges[node] < edges[node + 1]) & (groups[group] < groups[group + 1])
        node, group = node[filled], group[filled]
        a, b = (1 << level) - 1 + node, (1 << upper_level) - 1 + group
        # The entry nearest to a box's middle beats a group if it is nearer in the worst corner of the box.
        here, own = np.unique(node, return_inverse=True)
        middle = (tree.low[(1 << level) - 1 + here] + tree.high[(1 << level) - 1 + here]) // 2
        rival = entries[((middle[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)][own]
        lead = np.max([(corner - rival) ** 2 - np.maximum(np.maximum(guide.low[b] - corner, corner - guide.high[b]), 0) ** 2
                       for corner in (tree.low[a], tree.high[a])], axis=0).sum(axis=1)
        node, group = node[lead >= 0], group[lead >= 0]
        if upper_level == guide_depth:
            sure = np.bincount(node, minlength=1 << level)[node] == 1
            done, entry = node[sure], guide.order[groups[group[sure]]]
            np.add.at(totals, entry, tree.total[(1 << level) - 1 + done])
            np.add.at(counts, entry, edges[done + 1] - edges[done])
            codes[tree.order[_places(edges, done)]] = np.repeat(entry, edges[done + 1] - edges[done])
            node, group = node[~sure], group[~sure]
            if level == depth or not len(node):
                break
        else:
            upper_level += 1
            node, group = np.repeat(node, 2), np.repeat(2 * group, 2) + np.tile((0, 1), len(group))
        if level < depth:
            level += 1
            node, group = np.repeat(2 * node, 2) + np.tile((0, 1), len(node)), np.repeat(group, 2)
    best, compared = np.full(n, np.iinfo(np.int64).max), 0
    entry = guide.order[groups[group]]
    for e in np.unique(entry).tolist():
        at = tree.order[_places(edges, node[entry == e])]
        distance = ((points[at] - entries[e]) ** 2).sum(axis=1)
        closer = distance < best[at]
        best[at[closer]], codes[at[closer]] = distance[closer], e
        compared += len(at)
    open_ = tree.order[_places(edges, np.unique(node))]
    np.add.at(totals, codes[open_], points[open_])
    counts += np.bincount(codes[open_], minlength=m)
    return codes, totals, counts, compared


def _trees(parts: int, width: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                members = batch["members"].slice(i, 1).flatten()
                points = members.field("v").flatten().to_numpy().reshape(-1, parts, width)
                trees = [build_tree(points[:, j], LEAF_ROWS) for j in range(parts)]
                rows = pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), members.field("row"))
                yield pa.RecordBatch.from_arrays(
                    [rows, pa.array([points.astype(np.int32).tobytes()]),
                     pa.array([[np.stack([t[k] for t in trees]).tobytes() for k in range(4)]])],
                    ["rows", "points", "trees"])

    return build


def _read(batch: pa.RecordBatch, i: int, parts: int, width: int) -> Iterator[tuple[np.ndarray, Tree]]:
    """Points and tree of every part position of one shard."""
    points = np.frombuffer(batch["points"][i].as_py(), np.int32).reshape(-1, parts, width).astype(np.int64)
    order, *boxes = (np.frombuffer(x, np.int64) for x in batch["trees"][i].as_py())
    for j, own in enumerate(order.reshape(parts, -1)):
        yield points[:, j], Tree(own, *[x.reshape(parts, -1, width)[j] for x in boxes])


def _moved(shards: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                for j, (points, tree) in enumerate(_read(batch, i, parts, width)):
                    _, t, c, _ = assign(points, tree, books[j])
                    total[j] += t
                    count[j] += c
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(books.size)), pa.array(total.ravel()), pa.array(np.repeat(count.ravel(), width))],
            ["at", "total", "n"])

    moved = books.copy().ravel()
    # One row for each component of the codebooks, however many vectors there are.
    for row in shards.mapInArrow(sums, "at bigint, total bigint, n bigint").groupBy("at").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0").collect():
        moved[row["at"]] = row["total"] // row["n"]
    return moved.reshape(books.shape)


def compress(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, factor: int = 4096,
             id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component).

    Returned rows have the other columns of ``vectors``, and new ones ``code``
    (one number from 0 for each part) and ``error`` (squared distance to the
    entries), which replace any of the same names.
    Components count as ``floor(factor * x)``, held within LIMIT.  A codebook
    begins with the parts of the rows with the smallest ids (NULL last), fewer
    than ``entries`` if there are fewer rows.  An entry that no part is nearest
    to stays.  Vectors that are NULL, empty or hold a NULL or non-finite
    component take no part; neither do those that can't be cut into equal
    parts, or differ in length from the first that can.  Repeated rows count
    once each.  An empty table gives an empty result.
    """
    kept = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    held = F.transform(scaled(vector_col, factor), lambda x: F.greatest(F.least(x, F.lit(LIMIT)), F.lit(-LIMIT)))
    usable = vectors.select(F.struct(*kept).alias("row"), held.alias("v")).where(
        (F.size("v") > 0) & (F.size("v") % parts == 0))
    by_id = [F.col(f"row.{id_col}").asc_nulls_last(), F.col("v")]
    first = [r["v"] for r in usable.orderBy(*by_id).select("v").limit(1).collect()]
    size = len(first[0]) if first else parts
    usable = usable.where(F.size("v") == size)
    first = [r["v"] for r in usable.orderBy(*by_id).select("v").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)
    row_type = usable.schema["row"].dataType
    shards = usable.count() // SHARD_ROWS + 1
    packed = usable.groupBy(F.pmod(F.xxhash64("row", F.monotonically_increasing_id()), F.lit(shards)).alias("shard")).agg(
        F.collect_list(F.struct("row", "v")).alias("members")).select("members")
    trees, _ = stage(packed.mapInArrow(_trees(parts, size // parts), T.StructType([
        T.StructField("rows", T.ArrayType(row_type)), T.StructField("points", T.BinaryType()),
        T.StructField("trees", T.ArrayType(T.BinaryType()))])), "part-trees")
    for _ in range(rounds if len(first) else 0):
        books = _moved(trees, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes, error = [], np.zeros(len(batch["rows"][i]), np.int64)
                for book, (points, tree) in zip(books, _read(batch, i, parts, size // parts)):
                    codes.append(assign(points, tree, book)[0])
                    error += ((points - book[codes[-1]]) ** 2).sum(axis=1)
                flat = np.stack(codes, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch["rows"].slice(i, 1).flatten(), pa.array(list(flat), pa.list_(pa.int64())), pa.array(error)],
                    ["row", "code", "error"])

    coded = trees.mapInArrow(encode, T.StructType([
        T.StructField("row", row_type), T.StructField("code", T.ArrayType(T.LongType())),
        T.StructField("error", T.LongType())]))
    return coded.select("row.*", "code", "error"), books


ship_by_value(__name__)
