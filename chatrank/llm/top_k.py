"""Exact top-k inner products by a dual-tree search over cover trees.

Queries and candidates are indexed together in one cover tree for each block
of vectors. A pair of nodes is searched only if the inner product of their
centres, widened by both covering radii, can still reach the worst k-th score
of the queries below the query node; otherwise neither node's vectors are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors below which a node is compared as a whole, children of one node at most, and shrinking of the radius by level.
LEAF = 256
CHILDREN = 16
SHRINK = 0.5

#: Candidate vectors and queries of one task.
CANDIDATES = 16_384
QUERIES = 4_096


@dataclass
class Node:
    """Rows of a block with their centre, the distance that covers them and the parts they split into."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray) -> Node:
    """Split rows into balls around chosen members: each next centre is the row furthest from all centres so far,

    until every row lies within half of the parent's radius or the node has enough children.
    """
    centre = vectors[rows].mean(axis=0)
    distance = np.linalg.norm(vectors[rows] - centre, axis=1)
    node = Node(rows, centre, float(distance.max(initial=0)))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    nearest, owner = np.full(len(rows), np.inf), np.zeros(len(rows), np.int64)
    pick = int(distance.argmax())
    for child in range(CHILDREN):
        away = np.linalg.norm(vectors[rows] - vectors[rows[pick]], axis=1)
        closer = away < nearest
        nearest[closer], owner[closer] = away[closer], child
        pick = int(nearest.argmax())
        if nearest[pick] <= SHRINK * node.radius:
            break
    parts = [rows[owner == c] for c in range(child + 1)]
    if max(map(len, parts)) < len(rows):
        node.children = [cover_tree(vectors, p) for p in parts if len(p)]
    return node


class DualTree:
    """The k best candidates of every query, in one block of candidates."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int):
        self.v, self.ids, self.q, self.query_ids, self.k = vectors, ids, queries, query_ids, k
        self.score = np.full((len(queries), k), -np.inf)
        self.best = np.full((len(queries), k), np.iinfo(np.int64).max)

    def search(self, queries: Node, found: Node) -> None:
        """Descend into both nodes, the most promising candidates first, unless no query can gain from them."""
        worst = self.score[queries.rows, -1].min()
        if self._reach(queries, found) < worst:  # an equal score may still win by its smaller id
            return
        if found.children:
            for part in sorted(found.children, key=lambda n: -self._reach(queries, n)):
                self.search(queries, part)
        elif queries.children:
            for part in queries.children:
                self.search(part, found)
        else:
            self._compare(queries.rows, found.rows)

    def _reach(self, a: Node, b: Node) -> float:
        """The largest inner product that two vectors of the nodes can have, with room for rounding."""
        na, nb = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
        top = a.centre @ b.centre + na * b.radius + nb * a.radius + a.radius * b.radius
        return float(top + 1e-9 * (na + a.radius) * (nb + b.radius) + 0.5)

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        score = self.q[queries] @ self.v[rows].T
        ids = np.broadcast_to(self.ids[rows], score.shape)
        score = np.where(ids == self.query_ids[queries, None], -np.inf, score)
        score, ids = np.hstack([self.score[queries], score]), np.hstack([self.best[queries], ids])
        if score.shape[1] > 4 * self.k:  # only rows that reach the k-th score need a full order
            edge = np.partition(score, -self.k, axis=1)[:, [-self.k]]
            width = int((score >= edge).sum(axis=1).max())
            keep = np.argsort(score < edge, axis=1, kind="stable")[:, :width]
            score, ids = np.take_along_axis(score, keep, 1), np.take_along_axis(ids, keep, 1)
        order = np.lexsort((ids, -score), axis=1)[:, : self.k]
        self.score[queries], self.best[queries] = np.take_along_axis(score, order, 1), np.take_along_axis(ids, order, 1)


def whole_vectors(table: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and the vector ``floor(scale * x)``; rows with a NULL or non-finite part are left out."""
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter(F.col("embedding").isNotNull()).filter(finite).select("vec_id", parts.alias("v"))


def nearest_vectors(table: DataFrame, query_rows, k: int = 10, scale: int = 1024) -> DataFrame:
    """For each query the ``k`` other rows with the highest integer inner products, ties to the smaller id.

    ``query_rows`` is a condition on the rows that are queries. Vectors are
    compared as ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``. Vectors of different lengths are never compared;
    an empty table gives no rows.
    """
    spark = table.sparkSession
    vectors = whole_vectors(table, scale).withColumn("width", F.size("v"))
    queries = vectors.filter(query_rows)
    n, m = vectors.count(), queries.count()
    blocks, groups = max(1, -(-n // CANDIDATES)), max(1, -(-m // QUERIES))
    # Each task holds one block of candidates and one group of queries.
    def every(count: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    candidates = vectors.select(
        "width", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), every(groups).alias("group"), F.lit(False).alias("asks"), "vec_id", "v"
    )
    asked = queries.select(
        "width",
        every(blocks).alias("block"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).alias("group"),
        F.lit(True).alias("asks"), "vec_id", "v",
    )

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pa.Table.from_batches(list(parts)).combine_chunks()
        width = part["width"][0].as_py()
        ids = part["vec_id"].to_numpy()
        values = part["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), width)
        asks = part["asks"].to_numpy()
        if asks.all() or not asks.any():
            return
        # One index over both; each side's nodes are the parts of the common tree that hold its rows.
        tree = cover_tree(values, np.arange(len(ids)))
        place = np.cumsum(asks) - 1, np.cumsum(~asks) - 1
        found = DualTree(values[~asks], ids[~asks], values[asks], ids[asks], k)
        found.search(_side(tree, asks, place[0]), _side(tree, ~asks, place[1]))
        row, col = np.nonzero(np.isfinite(found.score))
        yield pa.RecordBatch.from_pydict(
            {"query_id": ids[asks][row], "vec_id": found.best[row, col], "score": found.score[row, col].astype(np.int64)}
        )

    near = candidates.union(asked).groupBy("width", "block", "group").applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _side(node: Node, member: np.ndarray, place: np.ndarray) -> Node:
    """The part of a tree that holds the member rows, renumbered; centres and radii stay."""
    rows = node.rows[member[node.rows]]
    children = [_side(c, member, place) for c in node.children if member[c.rows].any()]
    return Node(place[rows], node.centre, node.radius, children)
