"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves its points again and again by the plane between two of them.  A query walks all
trees through one shared priority queue, nearest cells first, and ranks the points of the cells
it has seen by their exact inner product.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class ProjectionForest:
    """Random-projection trees over unit-length copies of the points."""

    def __init__(self, points: np.ndarray, trees: int = 16, leaf: int = 64, seed: int = 0):
        rng, unit = np.random.default_rng(seed), points / np.linalg.norm(points, axis=1, keepdims=True)
        planes, cuts, self.children, self.leaves, self.roots = [], [], [], [], []
        for _ in range(trees):
            todo = [(np.arange(len(points)), None, 0)]
            while todo:
                rows, parent, side = todo.pop()
                plane = np.subtract(*unit[rng.choice(rows, 2, replace=False)]) if len(rows) > leaf else None
                if plane is None:
                    node = -1 - len(self.leaves)
                    self.leaves.append(rows)
                else:
                    length, node = np.linalg.norm(plane), len(planes)
                    plane = plane / length if length > 1e-9 else rng.normal(size=len(plane))
                    order = np.argsort(unit[rows] @ plane, kind="stable")
                    half = len(rows) // 2  # by place, so that equal points are halved too
                    planes.append(plane)
                    cuts.append(unit[rows[order[half]]] @ plane)
                    self.children.append([0, 0])
                    todo += [(rows[order[:half]], node, 0), (rows[order[half:]], node, 1)]
                if parent is None:
                    self.roots.append(node)
                else:
                    self.children[parent][side] = node
        self.planes, self.cuts = np.array(planes).reshape(len(planes), points.shape[1]), np.array(cuts)

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query a mask of at least ``wanted`` points, those of the cells nearest to it in any tree."""
        n = max((rows.max(initial=-1) for rows in self.leaves), default=-1) + 1
        for distances in queries / np.linalg.norm(queries, axis=1, keepdims=True) @ self.planes.T - self.cuts:
            queue, seen, found = [(0.0, root) for root in self.roots], np.zeros(n, bool), 0
            while queue and found < wanted:
                far, node = heapq.heappop(queue)
                while node >= 0:
                    distance, (low, high) = distances[node], self.children[node]
                    node, other = (high, low) if distance >= 0 else (low, high)
                    heapq.heappush(queue, (max(far, abs(distance)), other))
                rows = self.leaves[-1 - node]
                found += len(rows) - np.count_nonzero(seen[rows])
                seen[rows] = True
            yield seen


def best(points: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int) -> list[tuple[float, int]]:
    """The k highest (inner product, id), ties to the smaller id."""
    rough = points @ query
    if len(rough) > k:  # a product of matrices may round equal vectors differently, so leave some room
        at = np.flatnonzero(rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + np.abs(rough).max()))
        points, ids = points[at], ids[at]
    scores = (points * query).sum(axis=1)
    order = np.lexsort((ids, -scores))[:k]
    return list(zip(scores[order].tolist(), ids[order].tolist()))


def nearest(vectors: DataFrame, is_query: str, k: int = 20, share: float = 0.5, trees: int = 16,
            shard_rows: int = 32_768, block_rows: int = 1_024) -> DataFrame:
    """Each query's k nearest found: ``query_id, rank, vec_id, score``, by the largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on the rows.  All rows
    but the query's own are candidates.  Vectors that are null, zero, or hold a null or non-finite
    component take no part.  Rows that repeat a vec_id are one vector, the smallest of them, and
    vectors of another length take no part in a query.

    Every vector is indexed: the rows are dealt into shards with a forest each.  Queries meet
    the shards in blocks, so a task holds one shard and one block whatever the table's size.
    ``share`` is the part of a shard that a query looks at, but at least ``200 * k`` points.  A half
    finds over 0.9 of the true neighbours of vectors without any structure, the hardest case;
    clustered ones need less.
    """
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(embedding, x -> x != 0)"
    rows = (vectors.where("vec_id IS NOT NULL").where(finite).selectExpr("cast(vec_id as bigint) vec_id", "cast(embedding as array<double>) vector")
            .groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector")))
    n, n_queries = rows.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    shards, blocks = -(-n // shard_rows) or 1, -(-n_queries // block_rows) or 1

    def copies(of: DataFrame, name: str, n: int) -> DataFrame:
        return of.withColumn(name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))))

    points = copies(rows.withColumn("shard", F.expr(f"pmod(xxhash64(vec_id), {shards})")), "block", blocks)
    queries = copies(rows.where(is_query).withColumn("block", F.expr(f"pmod(xxhash64(vec_id, 1), {blocks})")), "shard", shards)

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(asked):
            shard = shard.sort_values("vec_id")
            matrix, ids = np.stack(shard["vector"].to_numpy()), shard["vec_id"].to_numpy()
            wanted, questions = max(int(share * len(ids)), 200 * k), np.stack(asked["vector"].to_numpy())
            for own, query, seen in zip(asked["vec_id"], questions, ProjectionForest(matrix, trees).candidates(questions, wanted)):
                at = np.flatnonzero(seen & (ids != own))
                out += [(own, i, score) for score, i in best(matrix[at], ids[at], query, k)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["shard", "block", "width"]
    hits = points.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
