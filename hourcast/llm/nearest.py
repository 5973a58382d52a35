"""Exact top-k search by inner product, with a KD-tree per shard.

Vectors are dealt into shards of bounded size. Each shard is split at medians
into a KD-tree whose nodes have tight bounding boxes. A query opens nodes best
first: a box's bound is the largest inner product any point in it could have,
and a node whose bound is below the query's kth score so far can't help.

The kth score travels: every query first searches one shard, then carries what
it found there to all others. Ties go to the smaller id, so a node is only
passed over if its bound is strictly lower.

Vectors are compared in whole numbers, floor(``SCALE`` * x), whose inner products must fit 64 bits. Defined results:
a vector that is null or holds a null or a non-finite component takes no part;
vectors of different lengths are not compared; a query never finds rows of its
own id; a query with fewer candidates than k returns them all. Every other row
is a candidate, so rows that repeat an id can each be found; a query whose id
repeats is asked once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.storage import one_row_per_id
from hourcast.sources.workspace import work_root

SCALE = 256
SHARD_ROWS = 16_384
LEAF_ROWS = 512
QUERY_BLOCK = 16_384  # as many as a shard's rows, so that neither side is copied much more often than the other
ANY_SCORE = -2**63
FOUND = "query_id long, vec_id long, score long"


class KDTree:
    """Nodes as (low corner, high corner, children or rows)."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.points, self.low, self.high, self.parts = points, [], [], []
        self._add(np.arange(len(points)), leaf_rows)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _add(self, rows: np.ndarray, leaf_rows: int) -> int:
        node, own = len(self.parts), self.points[rows]
        low, high = own.min(0), own.max(0)
        self.low.append(low)
        self.high.append(high)
        self.parts.append(rows)
        axis = int(np.argmax(high - low)) if own.shape[1] else 0
        if len(rows) > leaf_rows and high[axis] > low[axis]:  # equal points stay together
            order, half = np.argpartition(own[:, axis], len(rows) // 2), len(rows) // 2
            self.parts[node] = (self._add(rows[order[:half]], leaf_rows), self._add(rows[order[half:]], leaf_rows))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product with a point of each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search(tree: KDTree, ids: np.ndarray, query: np.ndarray, own_id: int, bound: np.ndarray, k: int, kth: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the query's best rows in one tree, k at most, that reach ``kth``."""
    best_ids, best = np.zeros(0, np.int64), np.zeros(0, tree.points.dtype)
    queue = [(-bound[0], 0)]
    while queue and -queue[0][0] >= kth:
        part = tree.parts[heapq.heappop(queue)[1]]
        if isinstance(part, tuple):
            for child in part:
                heapq.heappush(queue, (-bound[child], child))
            continue
        score = tree.points[part] @ query
        at = np.flatnonzero((score >= kth) & (ids[part] != own_id))
        best_ids, best = np.concatenate([best_ids, ids[part[at]]]), np.concatenate([best, score[at]])
        order = np.lexsort((best_ids, -best))[:k]
        best_ids, best = best_ids[order], best[order]
        if len(best) == k:
            kth = max(kth, best[-1])
    return best_ids, best


def _exact(points: np.ndarray) -> np.ndarray:
    """As floats if every inner product fits them exactly, else as whole numbers."""
    return points if np.abs(points).max(initial=0) ** 2 * points.shape[1] < 2**53 else points.astype(np.int64)


def _search_shard(k: int):
    def run(points: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(points) and len(queries):
            both = _exact(np.array([*points.vector, *queries.vector], np.float64))
            tree, ids, asked = KDTree(both[:len(points)]), points.id.to_numpy(), both[len(points):]
            for i, (own, kth) in enumerate(zip(queries.id, queries.kth)):
                if i % 256 == 0:
                    bound = tree.bounds(asked[i:i + 256])
                near, score = search(tree, ids, asked[i], own, bound[i % 256], k, kth)
                found.append(pd.DataFrame({"query_id": own, "vec_id": near, "score": score.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = SCALE, shard_rows: int = SHARD_ROWS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's k best rows. ``queries`` has the same columns as ``vectors``."""
    work_root(vectors.sparkSession)

    def whole(df: DataFrame) -> DataFrame:
        x = F.col(vector_col)
        fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf")))
        return (df.filter(F.col(id_col).isNotNull() & fine)
                .select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector"), F.size(x).alias("size")))

    points, asked = whole(vectors), whole(queries)
    asked = one_row_per_id(asked, asked.select("id"), "id")
    shards = -(-points.count() // shard_rows) or 1
    home = F.pmod(F.xxhash64("id"), F.lit(shards))
    points = points.withColumn("shard", home)
    n_asked = asked.count()
    keys = ["shard", "block", "size"]

    def searched(some: DataFrame, blocks: int) -> DataFrame:
        """What each query finds in its ``shard``. Every block of queries gets its own copy of the shard."""
        copies = points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        some = some.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)))
        return copies.groupBy(*keys).cogroup(some.groupBy(*keys)).applyInPandas(_search_shard(k), FOUND)

    any_score = F.lit(ANY_SCORE).cast("long")
    first = searched(asked.withColumns({"shard": home, "kth": any_score}), -(-n_asked // (shards * query_block)) or 1).checkpoint()
    kth = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    others = (asked.join(kth, "id", "left").withColumns({"kth": F.coalesce("kth", any_score), "shard": F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))})
              .filter(F.col("shard") != home))
    found = first if shards == 1 else first.unionByName(searched(others, -(-n_asked // query_block) or 1))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
