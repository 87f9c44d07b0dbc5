"""Exact top-k search by inner product with a KD-tree in every shard.

Vectors are dealt to shards of bounded size. In each shard a KD-tree splits them at the
median of the widest dimension and keeps the tight bounding box of every node. A query
visits nodes best first: the largest inner product that a box allows is its bound, and the
search ends when no bound beats the k-th best score so far. A query first searches the shard
it lives in; that k-th score then prunes its search of all other shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonemart.llm.tables import ship_package, stored

SHARD_VECTORS = 8_192
QUERY_BLOCK = 2_048
LEAF_VECTORS = 1_024
SCALE = 256
# Doubles hold all whole numbers up to this one, so sums below it are exact.
EXACT = 2.0**53

HITS = "asked bigint, query_id bigint, vec_id bigint, score bigint"
HITS_SCHEMA = pa.schema([(name, pa.int64()) for name in ("asked", "query_id", "vec_id", "score")])


class KDTree:
    """Vectors in leaves of at most LEAF_VECTORS; each node keeps its box and smallest id.

    rows tells vectors with the same id apart.
    """

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.rows, self.ids, self.vectors = rows[order], ids[order], vectors[order]
        self.low, self.high, self.first_id, self.children, self.members = [], [], [], [], []
        if len(ids):
            self._add(np.arange(len(ids)))
            self.low, self.high = np.array(self.low), np.array(self.high)

    def _add(self, rows: np.ndarray) -> int:
        node, points = len(self.low), self.vectors[rows]
        self.low.append(points.min(axis=0))
        self.high.append(points.max(axis=0))
        self.first_id.append(self.ids[rows].min())
        self.children.append(())
        self.members.append(rows)
        spread = self.high[node] - self.low[node]
        if len(rows) > LEAF_VECTORS and spread.size and spread.max() > 0:
            by_widest = rows[np.argsort(points[:, spread.argmax()], kind="stable")]
            half = len(rows) // 2
            self.members[node] = None
            self.children[node] = (self._add(np.sort(by_widest[:half])), self._add(np.sort(by_widest[half:])))
        return node

    def bound(self, query: np.ndarray, node: int) -> int:
        """The largest inner product that a vector in the node's box can have with query."""
        return int(np.maximum(query * self.low[node], query * self.high[node]).sum())

    def search(self, query: np.ndarray, own_row: int, k: int, worst: int | None) -> list[tuple[int, int]]:
        """The k best (score, -id), without own_row and without scores below worst."""
        best: list[tuple[int, int]] = []
        if not len(self.ids):
            return best
        queue = [(-self.bound(query, 0), 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            bound = -bound
            if worst is not None and bound < worst:
                break
            if len(best) == k and (bound, -self.first_id[node]) < best[0]:
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-self.bound(query, child), child))
                continue
            rows = self.members[node]
            scores = self.vectors[rows] @ query
            keep = (self.rows[rows] != own_row) & (scores >= (best[0][0] if len(best) == k else -np.inf))
            rows, scores = rows[keep], scores[keep]
            top = np.lexsort((self.ids[rows], -scores))[:k]
            for row, score in zip(rows[top], scores[top], strict=True):
                entry = (int(score), -int(self.ids[row]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        return best


def whole_vectors(vectors: DataFrame, vector: str = "embedding", *more: Column) -> DataFrame:
    """(vec_id, v) and more: components as floor(SCALE * x); vectors with null or non-finite ones are left out."""
    x = F.col(vector).cast("array<double>")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & F.col("vec_id").isNotNull() & usable).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda c: F.floor(c * SCALE)).alias("v"), *more
    )


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of doubles where products stay exact, else as Python integers."""
    column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return flat.astype(float) if _exact(flat) else flat.astype(object)


def _exact(flat: np.ndarray) -> bool:
    return not flat.size or float(np.abs(flat.astype(float)).max()) ** 2 * flat.shape[1] < EXACT


def _search_shard(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return HITS_SCHEMA.empty_table()
        points, wanted = _matrix(vectors.column("v")), _matrix(queries.column("query"))
        if points.dtype != wanted.dtype:
            points, wanted = points.astype(object), wanted.astype(object)
        tree = KDTree(vectors.column("row").to_numpy(), vectors.column("vec_id").to_numpy(), points)
        out = []
        asked, query_ids, worsts = (queries.column(name).to_pylist() for name in ("asked", "query_id", "worst"))
        for row, query_id, query, worst in zip(asked, query_ids, wanted, worsts, strict=True):
            out += [(row, query_id, -negative_id, score) for score, negative_id in tree.search(query, row, k, worst)]
        columns = zip(*out, strict=True) if out else ((), (), (), ())
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=HITS_SCHEMA)

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vector: str = "embedding") -> DataFrame:
    """The k vectors with the highest inner product for every query, itself left out.

    Queries are the rows of vectors for which is_query holds. Returns (query_id, rank, vec_id,
    score), ranks from 1; equal scores go to the smaller vec_id. Scores are exact inner
    products of whole_vectors; only vectors of equal length are compared. Every row counts: one
    that repeats a vec_id is a candidate, and a query, of its own. With fewer than k other
    vectors all are returned.

    Shards and query blocks bound what a task holds: about SHARD_VECTORS vectors and
    QUERY_BLOCK queries.
    """
    ship_package(vectors.sparkSession)
    rows = stored(
        whole_vectors(vectors, vector, F.coalesce(is_query, F.lit(False)).alias("is_query"))
        .withColumn("n", F.size("v"))
        .withColumn("row", F.monotonically_increasing_id()),
        "vectors",
    )
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    n_shards, n_blocks = -(-n_rows // SHARD_VECTORS) or 1, -(-n_queries // QUERY_BLOCK) or 1
    # Both sides of a cogroup need keys of one type: an int and an equal bigint go to different partitions.
    shard = F.pmod(F.xxhash64("row"), F.lit(n_shards)).cast("int")
    block = F.pmod(F.xxhash64(F.lit("block"), F.col("row")), F.lit(n_blocks)).cast("int")
    points = rows.select("n", shard.alias("shard"), "row", "vec_id", "v")
    queries = rows.where("is_query").select(
        F.col("n").alias("length"),
        shard.alias("home"),
        block.alias("block"),
        F.col("row").alias("asked"),
        F.col("vec_id").alias("query_id"),
        F.col("v").alias("query"),
    )

    at_home = _searched(
        points.withColumn("block", F.lit(0)),
        queries.select(
            "length",
            F.col("home").alias("shard"),
            F.lit(0).alias("block"),
            "asked",
            "query_id",
            "query",
            F.lit(None).cast("long").alias("worst"),
        ),
        k,
    )
    at_home = stored(at_home, "home_hits")
    if n_shards == 1:
        return _best(at_home, k)
    kth = at_home.groupBy(F.col("asked").alias("of_query")).agg(F.when(F.count("*") >= k, F.min("score")).alias("worst"))
    elsewhere = (
        queries.join(kth, F.col("asked") == F.col("of_query"), "left")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))).alias("shard"))
        .where("shard != home")
        .select("length", "shard", "block", "asked", "query_id", "query", "worst")
    )
    everywhere = points.select("*", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    return _best(at_home.unionByName(_searched(everywhere, elsewhere, k)), k)


def _searched(points: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    by_shard = points.groupBy("n", "shard", "block")
    return by_shard.cogroup(queries.groupBy("length", "shard", "block")).applyInArrow(_search_shard(k), HITS)


def _best(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
