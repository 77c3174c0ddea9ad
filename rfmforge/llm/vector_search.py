"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors.

A tree splits its vectors at the median of the widest component and keeps a tight bounding box
for every node. The largest inner product that a query can reach in a box bounds the node, so a
best-first traversal stops once no open box can beat the k-th best score so far. Every query is
first answered in one shard; the k-th score found there travels with it to the other shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmforge.session import checkpointed

LEAF = 512
SHARD_NUMBERS = 20_000_000  # components in a shard at most: 160 MB, held up to three times
FEW_VECTORS = 10_000        # smaller shards than this gain nothing from more cores
LOWEST = -(2**63)
HIT_TYPE = "query_id long, vec_id long, score long"
_EXACT = 2**53


def integer_vectors(column: pa.Array, scale: int) -> list[np.ndarray | None]:
    """floor(scale * x) of each vector's components; None for a vector that takes no part."""
    out = []
    for vector in column.to_pylist():
        values = np.array([np.nan if vector is None else 0.0,
                           *(np.nan if x is None else x for x in vector or [])], np.float64)
        out.append(np.floor(scale * values[1:]) if np.isfinite(values).all() else None)
    return out


def dot(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer inner products of integral float vectors."""
    most = np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * max(1, len(query))
    if most < _EXACT:
        return (vectors @ query).astype(np.int64)
    return vectors.astype(np.int64) @ query.astype(np.int64)


class KdTree:
    """Median-split tree with tight boxes over vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.rows = np.arange(len(ids))
        self.spans, self.children, low, high = [], [], [], []
        todo = [(0, len(ids), -1)]
        while todo:
            start, stop, parent = todo.pop()
            part = vectors[self.rows[start:stop]]
            node = len(self.spans)
            self.spans.append((start, stop))
            self.children.append([])
            low.append(part.min(0))
            high.append(part.max(0))
            if parent >= 0:
                self.children[parent].append(node)
            if stop - start > LEAF and (high[-1] > low[-1]).any():
                widest, half = np.argmax(high[-1] - low[-1]), (stop - start) // 2
                order = np.argpartition(part[:, widest], half)
                self.rows[start:stop] = self.rows[start:stop][order]
                todo += [(start, start + half, node), (start + half, stop, node)]
        self.low, self.high = np.array(low), np.array(high)
        self.ids, self.vectors = ids[self.rows], vectors[self.rows]

    def search(self, query_id: int, query: np.ndarray, k: int,
               kth: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors that reach ``kth``; ties to smaller ids."""
        above, below = np.maximum(query, 0), np.minimum(query, 0)
        bounds = self.high @ above + self.low @ below
        # Rounding of bounds beyond 2**53 must not close a box too early.
        bounds += np.where(np.abs(bounds) < _EXACT, 0, np.abs(bounds) * 1e-9)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= kth:
            node = heapq.heappop(queue)[1]
            for child in self.children[node]:
                heapq.heappush(queue, (-bounds[child], child))
            if not self.children[node]:
                start, stop = self.spans[node]
                found = dot(self.vectors[start:stop], query)
                good = (found >= kth) & (self.ids[start:stop] != query_id)
                ids = np.concatenate([ids, self.ids[start:stop][good]])
                scores = np.concatenate([scores, found[good]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    kth = max(kth, int(scores[-1]))
        return ids, scores


def _search_shards(vectors: DataFrame, queries: DataFrame, shards: int, k: int,
                   scale: int) -> DataFrame:
    """Answer ``queries`` (shard, query_id, vector, kth) in their shard of ``vectors``.

    Each task reads a shard's vectors, then streams its queries through the shard's trees.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held, trees = None, {}, None
        for batch in batches:
            found = []
            for at, is_query, row_id, vector, kth in zip(
                    batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                    batch.column(2).to_pylist(), integer_vectors(batch.column(3), scale),
                    batch.column(4).to_pylist()):
                if at != shard:
                    shard, held, trees = at, {}, None
                if vector is None:
                    continue
                if not is_query:
                    held.setdefault(len(vector), []).append((row_id, vector))
                    continue
                if trees is None:
                    trees = {n: KdTree(np.array([i for i, _ in rows], np.int64),
                                       np.array([v for _, v in rows]).reshape(len(rows), n))
                             for n, rows in held.items()}
                    held = {}
                if len(vector) in trees:
                    ids, scores = trees[len(vector)].search(row_id, vector, k, kth)
                    found += [(row_id, i, s) for i, s in zip(ids.tolist(), scores.tolist())]
            query_ids, ids, scores = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int64()) for x in (query_ids, ids, scores)],
                ["query_id", "vec_id", "score"])

    rows = vectors.select("shard", F.lit(False).alias("is_query"), "vec_id", "embedding",
                          F.lit(LOWEST).cast("long").alias("kth")).unionByName(
        queries.select("shard", F.lit(True).alias("is_query"), "vec_id", "embedding", "kth"))
    return (rows.repartition(shards, "shard").sortWithinPartitions("shard", "is_query")
            .mapInArrow(search, HIT_TYPE))


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: int) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    ``vectors`` has vec_id and embedding; rows where ``is_query`` holds are the queries. Scores
    use floor(scale * component) and must fit a long. Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id; a query with fewer than ``k`` others gets them all.
    Rows with a null id or vector, or a null or non-finite component, take no part; vectors are
    compared with those of their own length. Of rows that repeat a vec_id only the smallest vector
    counts. An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding",
                          F.coalesce(is_query, F.lit(False)).alias("asks")
                          ).where("vec_id is not null and embedding is not null")
    n, ids, numbers = rows.agg(F.count(F.lit(1)), F.count_distinct("vec_id"),
                               F.sum(F.size("embedding"))).first()
    if ids < n:
        rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"),
                                          F.bool_or("asks").alias("asks"))
    shards = max((numbers or 0) // SHARD_NUMBERS + 1,
                 min(vectors.sparkSession.sparkContext.defaultParallelism, n // FEW_VECTORS))
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    rows = rows.withColumn("shard", home)
    asked = rows.where("asks")
    near = checkpointed(_search_shards(
        rows, asked.withColumn("kth", F.lit(LOWEST).cast("long")), shards, k, scale),
        "nearest_in_shard")
    kth = near.groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(LOWEST).alias("kth"))
    others = (asked.join(kth, F.col("vec_id") == F.col("query_id"), "left")
              .withColumn("kth", F.coalesce("kth", F.lit(LOWEST)))
              .withColumn("home", F.col("shard"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
              .where("shard != home"))
    hits = near.unionByName(_search_shards(rows, others, shards, k, scale))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
