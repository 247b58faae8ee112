"""Exact top-k search by inner product with two cover trees.

Vectors are dealt into groups of bounded size; every block of queries meets every group once. There, queries
and data are each indexed by a cover tree, and both trees are searched together: a pair of nodes is left
out when no inner product between them can reach the worst k-th score of the queries in the node.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sanitas.llm.common import read
from sanitas.session import settle

#: Vectors indexed by one tree, about; a task holds one block of queries and one of data.
DATA_BLOCK, QUERY_BLOCK = 16384, 4096
FAN_OUT, LEAF = 16, 64
NO_SCORE = np.iinfo(np.int64).min


@dataclass
class Node:
    """The rows of a subtree, the centre among them, and the largest distance from it (covering radius)."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None, centre: int = 0) -> Node:
    """Each level keeps its parent's centre and adds the point farthest from all centres so far, again and
    again; so centres of a level lie at least as far apart as the radius that covers the points."""
    rows = np.arange(len(points)) if rows is None else rows
    middle = points[rows[centre]]
    near = np.sqrt(((points[rows] - middle) ** 2).sum(axis=1))
    node = Node(rows, middle, float(near.max(initial=0)), float(np.sqrt((middle**2).sum())))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    centres, owner, far = [centre], np.zeros(len(rows), np.int64), near.copy()
    while len(centres) < FAN_OUT and far.max() > 0:
        new = int(far.argmax())
        distance = np.sqrt(((points[rows] - points[rows[new]]) ** 2).sum(axis=1))
        owner[distance < far] = len(centres)
        far = np.minimum(far, distance)
        centres.append(new)
    for i, c in enumerate(centres):
        mine = np.flatnonzero(owner == i)
        node.children.append(cover_tree(points, rows[mine], int(np.searchsorted(mine, c))))
    return node


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids `[query, k]` of the best rows that have another id; `NO_SCORE` where there are fewer."""
    best = np.full((len(queries), k), NO_SCORE)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * max(1, data.shape[1])
    exact = np.float64 if largest < 2**53 else np.int64
    q_float, d_float, q_exact, d_exact = queries.astype(float), data.astype(float), queries.astype(exact), data.astype(exact)

    def bound(q: Node, d: Node) -> float:
        most = q.centre @ d.centre + q.norm * d.radius + d.norm * q.radius + q.radius * d.radius
        return most + 1e-9 * abs(most) + 1

    def compare(q: Node, d: Node) -> None:
        scores = (q_exact[q.rows] @ d_exact[d.rows].T).astype(np.int64)
        scores[query_ids[q.rows][:, None] == ids[d.rows]] = NO_SCORE
        better = np.flatnonzero(scores.max(axis=1) >= best[q.rows, -1])
        if len(better):
            at = q.rows[better]
            both = np.concatenate([best[at], scores[better]], axis=1)
            both_ids = np.concatenate([best_ids[at], np.broadcast_to(ids[d.rows], (len(at), len(d.rows)))], axis=1)
            order = np.lexsort((both_ids, ~both), axis=1)[:, :k]
            best[at], best_ids[at] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)

    pairs = [(np.inf, cover_tree(q_float), cover_tree(d_float))]
    while pairs:
        most, q, d = pairs.pop()
        if most < best[q.rows, -1].min():
            continue
        if not q.children and not d.children:
            compare(q, d)
            continue
        split_query = q.children and (not d.children or q.radius > d.radius)
        below = [(c, d) for c in q.children] if split_query else [(q, c) for c in d.children]
        pairs += sorted(((bound(*p), *p) for p in below), key=lambda p: p[0])
    return best, best_ids


HITS = "query_id long, vec_id long, score long"


def top_k(queries: DataFrame, data: DataFrame, k: int = 10) -> DataFrame:
    """`query_id, rank, vec_id, score`: the `k` rows of `data` with the highest inner product for each query.

    Both tables hold `vec_id` and `vector` (integers). Equal scores go to the lower id; a row is never its
    own query's hit. Only vectors of the query's length are compared. Vectors that are null or hold a null
    take no part; a query with fewer candidates gets all of them. Rows that repeat an id count as several
    candidates, but as one query, with the lowest of their vectors. Other columns are not read.
    """
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    asked, held = (d.where(usable).selectExpr("vec_id", "CAST(vector AS array<long>) AS vector") for d in (queries, data))
    queries = settle(asked.groupBy("vec_id").agg(F.min("vector").alias("vector")).selectExpr("*", "vec_id AS row", "size(vector) AS dim"))
    data = settle(held.selectExpr("*", "monotonically_increasing_id() AS row", "size(vector) AS dim"))
    query_blocks, data_blocks = -(-queries.count() // QUERY_BLOCK), -(-data.count() // DATA_BLOCK)
    if not query_blocks or not data_blocks:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    deal = "pmod(xxhash64(row), {})"
    left = queries.selectExpr("*", f"{deal.format(query_blocks)} AS q", f"explode(sequence(0L, {data_blocks - 1}L)) AS d")
    right = data.selectExpr("*", f"explode(sequence(0L, {query_blocks - 1}L)) AS q", f"{deal.format(data_blocks)} AS d")

    def hits(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not asked.num_rows or not held.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        dim = asked.column("dim")[0].as_py()
        q, d = (t.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(t.num_rows, dim) for t in (asked, held))
        q_ids, d_ids = (t.column("vec_id").to_numpy() for t in (asked, held))
        scores, found = search(q, q_ids, d, d_ids, k)
        real = scores != NO_SCORE
        return pa.table({"query_id": np.repeat(q_ids, k)[real.ravel()], "vec_id": found[real], "score": scores[real]})

    found = left.groupBy("q", "d", "dim").cogroup(right.groupBy("q", "d", "dim")).applyInArrow(hits, HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(vectors: DataFrame, column: str = "embedding", scale: int = 1024) -> DataFrame:
    """`vec_id, vector`: components times `scale`, rounded down; without vectors that hold a null, NaN or infinity."""
    finite = f"{column} IS NOT NULL AND NOT exists({column}, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    return vectors.where(finite).selectExpr("vec_id", f"transform({column}, x -> floor({scale} * double(x))) AS vector")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all `embeddings` for every vector whose id is divisible by 100."""
    vectors = scaled(read(spark, root, "embeddings"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
