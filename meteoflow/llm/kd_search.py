"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class KdTree:
    """Median splits on the widest side; each node has the tight box of its points."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf: int = 128):
        self.order, self.low, self.high, self.spans, self.children = np.arange(len(ids)), [], [], [], []
        todo = [(0, len(ids), None)]
        while todo:
            start, stop, parent = todo.pop()
            rows = points[self.order[start:stop]]
            low, high, node = rows.min(0), rows.max(0), len(self.spans)
            self.low.append(low), self.high.append(high), self.spans.append((start, stop)), self.children.append([])
            if parent is not None:
                self.children[parent].append(node)
            side = int(np.argmax(high - low))
            if stop - start > leaf and high[side] > low[side]:
                half = (stop - start) // 2
                self.order[start:stop] = self.order[start:stop][np.argpartition(rows[:, side], half)]
                todo += [(start, start + half, node), (start + half, stop, node)]
        self.points, self.ids = points[self.order], ids[self.order]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def search(self, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int):
        """For each query its best (score, id) pairs, best first, none below the query's floor.

        Nodes are taken by their box's highest possible score; a search ends when that is
        below the kth score, which starts at the floor.
        """
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        for query, own, floor, bound in zip(queries, query_ids, floors, bounds):
            heap, best = [(-bound[0], 0)], []
            while heap and -heap[0][0] >= floor:
                node = heapq.heappop(heap)[1]
                if self.children[node]:
                    for child in self.children[node]:
                        if bound[child] >= floor:
                            heapq.heappush(heap, (-bound[child], child))
                    continue
                start, stop = self.spans[node]
                scores, ids = self.points[start:stop] @ query, self.ids[start:stop]
                good = np.flatnonzero((scores >= floor) & (ids != own))
                if len(good) > k:
                    good = good[np.lexsort((ids[good], -scores[good]))[:k]]
                best = sorted(best + [(-scores[i], ids[i]) for i in good])[:k]
                if len(best) == k:
                    floor = max(floor, -best[-1][0])
            yield [(int(-s), int(i)) for s, i in best]


def matrix(column: pd.Series) -> np.ndarray:
    """Whole numbers as doubles, whose products stay exact below 2**53; larger ones as integers."""
    values = np.stack(column.to_numpy()).astype(np.int64)
    return values.astype(np.float64) if float(np.abs(values).max(initial=0)) ** 2 * values.shape[1] < 2 ** 53 else values


def top_k(vectors: DataFrame, is_query: str, k: int = 5, shard_rows: int = 16_384, block_rows: int = 8_192) -> DataFrame:
    """Each query's k highest inner products: ``query_id, rank, vec_id, score``; ties to the smaller vec_id.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers); ``is_query`` is a condition on
    the rows.  All rows but the query's own are candidates; vectors of another length take no
    part in a query, and null vectors in none.  Rows that repeat a vec_id are one vector.

    First each query searches its own shard, whose kth score then is the floor for all
    shards.  Queries meet shards in blocks, so a task holds one shard and one block whatever
    the table's size.
    """
    rows = (vectors.where("vec_id IS NOT NULL AND size(vector) > 0").select("vec_id", "vector", F.expr(is_query).alias("asks"))
            .dropDuplicates(["vec_id"]).withColumn("width", F.size("vector")))
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-n // shard_rows) or 1, -(-n_queries // block_rows) or 1
    rows = rows.withColumn("shard", F.expr(f"pmod(xxhash64(vec_id), {shards})"))

    def own_floor(shard: pd.DataFrame) -> pd.DataFrame:
        points, ids, asks = matrix(shard["vector"]), shard["vec_id"].to_numpy(), shard["asks"].to_numpy(bool)
        found = KdTree(points, ids).search(points[asks], ids[asks], np.full(asks.sum(), -np.inf), k)
        out = shard.loc[asks, ["vec_id", "vector", "width"]].copy()
        out["floor"] = [float(best[-1][0]) if len(best) == k else -np.inf for best in found]
        return out

    kind = rows.schema["vector"].dataType.simpleString()
    queries = (rows.groupBy("shard", "width").applyInPandas(own_floor, f"vec_id long, vector {kind}, width int, floor double")
               .withColumn("block", F.expr(f"pmod(xxhash64(vec_id, 1), {blocks})"))
               .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))
    candidates = rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(shard) and len(asked):
            tree, ids = KdTree(matrix(shard["vector"]), shard["vec_id"].to_numpy()), asked["vec_id"].to_numpy()
            found = tree.search(matrix(asked["vector"]), ids, asked["floor"].to_numpy(), k)
            out = [(q, i, s) for q, best in zip(ids, found) for s, i in best]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["shard", "block", "width"]
    hits = (candidates.groupBy(*keys).cogroup(queries.groupBy(*keys))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def quantised(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, vector``: each component x as floor(scale * x); vectors with a null or non-finite one are left out."""
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    return embeddings.where(finite).selectExpr(
        "vec_id", f"transform(embedding, x -> cast(floor({scale} * cast(x as double)) as bigint)) AS vector")
