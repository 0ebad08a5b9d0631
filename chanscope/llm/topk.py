"""Exact nearest vectors by inner product, with a k-d tree per shard.

Vectors are dealt to shards of bounded size.  Each shard's tree splits at
medians along its widest dimension down to small leaves with tight bounding
boxes.  A query visits a shard's leaves in the order of the best product its
box allows, and stops when no box can beat its k-th best score.  Queries visit
one shard first; the k-th scores found there prune all other shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chanscope.session import ship_by_value
from chanscope.staging import stage

SHARD_ROWS = 16_384
BLOCK_ROWS = 1_024
LEAF_ROWS = 256
_LOWEST = -(1 << 62)


def scaled(vector: str, factor: int = 64) -> Column:
    """``floor(factor * x)`` per component; NULL for a vector that is NULL, empty or not finite throughout."""
    finite = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0),
                  F.transform(vector, lambda x: F.floor(F.lit(float(factor)) * x.cast("double"))))


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    todo, leaves = [np.arange(len(points))], []
    while todo:
        at = todo.pop()
        if len(at) <= LEAF_ROWS:
            leaves.append(np.sort(at))
            continue
        part = points[at]
        widest = int(np.argmax(part.max(axis=0) - part.min(axis=0)))
        half = len(at) // 2
        order = np.argpartition(part[:, widest], half)
        todo += [at[order[:half]], at[order[half:]]]
    return leaves


def _packed(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_values("id")
    return rows["id"].to_numpy(np.int64), np.stack(rows["v"].to_numpy()).astype(np.int64)


def build_tree(rows: pd.DataFrame) -> pd.DataFrame:
    """One shard as one row: ids and vectors in leaf order, leaf sizes and boxes."""
    ids, points = _packed(rows)
    leaves = _leaves(points)
    order = np.concatenate(leaves)
    boxes = np.stack([np.stack((points[x].min(axis=0), points[x].max(axis=0))) for x in leaves])
    return pd.DataFrame({
        "shard": [rows["shard"].iloc[0]], "dim": [points.shape[1]], "ids": [ids[order].tobytes()],
        "points": [points[order].tobytes()],
        "leaves": [np.array([len(x) for x in leaves], np.int64).tobytes()], "boxes": [boxes.tobytes()]})


def build_block(rows: pd.DataFrame) -> pd.DataFrame:
    """One block of queries as one row."""
    ids, points = _packed(rows)
    return pd.DataFrame({"block": [rows["block"].iloc[0]], "dim": [points.shape[1]], "query_ids": [ids.tobytes()],
                         "queries": [points.tobytes()]})


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer products of rows; through floats, which are much faster, where those are exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 1 << 52:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _merge(scores: np.ndarray, ids: np.ndarray, more: np.ndarray, more_ids: np.ndarray, k: int
           ) -> tuple[np.ndarray, np.ndarray]:
    """Best k of both per row: higher scores first, then smaller ids."""
    s, i = np.concatenate((scores, more), axis=1), np.concatenate((ids, more_ids), axis=1)
    if s.shape[1] > 4 * k:
        # What is below the k-th score can't enter; ties with it can.
        kth = np.partition(s, -k, axis=1)[:, -k]
        width = int((s >= kth[:, None]).sum(axis=1).max())
        keep = np.argpartition(-s, min(width, s.shape[1]) - 1, axis=1)[:, :width]
        s, i = np.take_along_axis(s, keep, axis=1), np.take_along_axis(i, keep, axis=1)
    order = np.lexsort((i, -s), axis=1)[:, :k]
    return np.take_along_axis(s, order, axis=1), np.take_along_axis(i, order, axis=1)


def search_tree(row: dict, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-first search of a block of queries in one tree: query ids, scores and ids of the best."""
    dim = row["dim"]
    own = np.frombuffer(row["query_ids"], np.int64)
    queries = np.frombuffer(row["queries"], np.int64).reshape(-1, dim)
    ids = np.frombuffer(row["ids"], np.int64)
    points = np.frombuffer(row["points"], np.int64).reshape(-1, dim)
    sizes = np.frombuffer(row["leaves"], np.int64)
    boxes = np.frombuffer(row["boxes"], np.int64).reshape(-1, 2, dim)
    floor = np.full(len(own), _LOWEST) if row["floors"] is None else np.frombuffer(row["floors"], np.int64)
    begin = np.cumsum(sizes) - sizes
    bound = (_product(np.maximum(queries, 0), boxes[:, 1]) + _product(np.minimum(queries, 0), boxes[:, 0]))
    visits = np.argsort(-bound, axis=1)
    scores, found = np.full((len(own), k), _LOWEST), np.full((len(own), k), -1)
    active = np.arange(len(own))
    for turn in range(len(sizes)):
        leaf = visits[active, turn]
        needed = bound[active, leaf] >= np.maximum(scores[active, -1], floor[active])
        active, leaf = active[needed], leaf[needed]
        if not len(active):
            break
        for x in np.unique(leaf):
            at, part = active[leaf == x], slice(begin[x], begin[x] + sizes[x])
            more = _product(queries[at], points[part])
            more[own[at][:, None] == ids[part]] = _LOWEST
            scores[at], found[at] = _merge(scores[at], found[at], more, np.broadcast_to(ids[part], more.shape), k)
    return own, scores, found


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
          vector_col: str = "embedding", factor: int = 64) -> DataFrame:
    """The ``k`` best vectors for each query: (``query_id``, ``rank``, id, ``score``).

    Components count as ``floor(factor * x)`` and the score is their integer
    inner product.  Ties go to the smaller id.  A query never finds its own id,
    and finds all others if they are fewer than ``k``.  Rows with a NULL id,
    and vectors that are NULL, empty or hold a NULL or non-finite component
    take no part.  Vectors of different lengths never meet.  Rows that repeat an id count
    once each as candidates, and once as queries.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).cast("bigint").alias("id"), scaled(vector_col, factor).alias("v")).where(
            "id is not null and v is not null")

    rows, asked = usable(vectors), usable(queries).dropDuplicates(["id"])
    spread = F.xxhash64("id")
    n = {r["dim"]: (r["n"] // SHARD_ROWS + 1) for r in rows.groupBy(F.size("v").alias("dim")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    if not n:
        n = {0: 1}
    shards = F.create_map(*[F.lit(x) for pair in n.items() for x in pair])[F.size("v")]
    # Any shard may hold any candidate, so rows that repeat an id are dealt like all others.
    dealt = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), shards).cast("int")
    trees, _ = stage(rows.withColumn("shard", F.struct(F.size("v").alias("dim"), dealt.alias("nr")))
                     .withColumn("shard", F.concat_ws("/", "shard.dim", "shard.nr"))
                     .groupBy("shard").applyInPandas(build_tree, "shard string, dim int, ids binary, points binary, "
                                                     "leaves binary, boxes binary"), "trees")
    blocks_n = asked.count() // BLOCK_ROWS + 1
    blocks, _ = stage(asked.withColumn("block", F.concat_ws("/", F.size("v"), F.pmod(spread, F.lit(blocks_n))))
                      .groupBy("block").applyInPandas(build_block, "block string, dim int, query_ids binary, "
                                                      "queries binary"), "query-blocks")
    per_dim = F.create_map(*[F.lit(x) for pair in n.items() for x in pair])[F.col("dim")]
    home = F.pmod(F.xxhash64("block"), per_dim).cast("int")

    def visit(pairs: DataFrame) -> DataFrame:
        def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                for row in part.to_dict("records"):
                    own, scores, found = search_tree(row, k)
                    real = scores > _LOWEST
                    yield pd.DataFrame({"block": row["block"], "query_id": np.repeat(own, real.sum(axis=1)),
                                        "id": found[real], "score": scores[real]})

        return pairs.join(trees.drop("dim"), "shard").mapInPandas(
            run, "block string, query_id bigint, id bigint, score bigint")

    first, _ = stage(visit(blocks.withColumn("shard", F.concat_ws("/", "dim", home)).withColumn(
        "floors", F.lit(None).cast("binary"))), "first-shard")

    def kth(part: pd.DataFrame) -> pd.DataFrame:
        least = part.groupby("query_id")["score"].agg(["min", "size"])
        return pd.DataFrame({"block": [part["block"].iloc[0]], "floors": [
            np.where(least["size"] >= k, least["min"], _LOWEST).astype(np.int64).tobytes()],
            "known": [least.index.to_numpy(np.int64).tobytes()]})

    floors = first.groupBy("block").applyInPandas(kth, "block string, floors binary, known binary")
    others = (blocks.join(floors, "block", "left")
              .withColumn("floors", F.when(F.col("known") == F.col("query_ids"), F.col("floors"))).drop("known")
              .withColumn("nr", F.explode(F.sequence(F.lit(0), per_dim - 1))).where(F.col("nr") != home)
              .withColumn("shard", F.concat_ws("/", "dim", "nr")).drop("nr"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return first.unionByName(visit(others)).withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


ship_by_value(__name__)
